"""Cross-validation of file classifiers and predictions on arriving readings."""

from collections import Counter

import numpy as np

from tessel.operators import svm
from tessel.plans import  tsv
from tessel.sources import grid as source


def test_cross_validation_equals_brute_force(spark, small):
    got = {r.file_path: r for r in tsv.cross_validation(spark, small).collect()}
    rows = tsv.sequenced(spark, small).toPandas().sort_values(["file_path", "seq"])
    assert set(got) == set(rows.file_path)
    for path, own in rows.groupby("file_path"):
        x, y = np.array(own.features.tolist(), float), own.label.to_numpy(bool)
        right = Counter()
        for fold in range(10):
            test = np.arange(len(y)) % 10 == fold
            if not test.any():
                continue
            known, labels = x[~test], y[~test]
            right["svm"] += (svm.fit(known, labels, tsv.FIT_KERNEL, 1.0).predict(x[test]) == y[test]).sum()
            for row, label in zip(x[test], y[test]):
                near = np.argsort(np.sqrt(((known - row) ** 2).sum(1)), kind="stable")
                # On a tie the label that reaches the top count first wins, so the last vote of the other doesn't count.
                votes, first = Counter(), None
                for v in labels[near[:9]]:
                    votes[v] += 1
                    first = v if first is None or votes[v] > votes[first] else first
                right["knn"] += first == label
                right["local"] += svm.fit(known[near[:7]], labels[near[:7]], svm.Kernel("linear"), 1.0).predict(row[None])[0] == label
        assert (got[path].n, got[path].n_correct_knn) == (len(y), right["knn"])
        # Rows with a decision near zero may go either way.
        assert abs(got[path].n_correct_svm - right["svm"]) <= 1 and abs(got[path].n_correct_local_svm - right["local"]) <= 1


def test_load_jobs_store_their_tables(spark, small, tmp_path):
    loaded = tsv.dataset_load(spark, small, path=f"{tmp_path}/rows")
    assert spark.read.parquet(f"{tmp_path}/rows").exceptAll(loaded).count() == 0 < loaded.count()
