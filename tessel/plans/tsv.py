"""Jobs over labelled tab-separated data files: parsing, profiling, encoding and per-file models.

Every file is an independent labelled table. Per-file work is grouped by ``file_path``: the
kNN joins are blocked (a large file is split into blocks, never sent whole to one task), and
kernel fits run in Arrow tasks over groups whose size is checked against the solver limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cascade, svm
from ..operators.encoding import discrete_steps, fit_cyclical
from ..operators.knn import arrow_matrix, knn_join, majority_vote
from ..operators.merged_svm import decide, fit_merged
from ..operators.rows import assign_batches, pin, spread, with_seq
from ..operators.sequential import incremental_svm
from ..sources import tsv as source
from .common import stored, table
from .grid import accuracy_by

BATCH = 100
K = 9
LOCAL_K = 7
FIT_KERNEL = svm.Kernel("rbf", gamma=3.0)
FIT_C = 1.0


def raw(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "tsv_lines")


def rows_of(spark, base) -> DataFrame:
    rows, _ = source.load(raw(spark, base))
    return rows


def dataset_load(spark, base, path: str | None = None) -> DataFrame:
    """Valid labelled rows, stored at ``path``: file_path, line_no, features, label."""
    return stored(rows_of(spark, base), "labelled-rows", path)


def quarantine(spark, base) -> DataFrame:
    _, q = source.load(raw(spark, base))
    return q


def dataset_profile(spark, base) -> DataFrame:
    """Per file: valid rows, feature count, positives and quarantined lines."""
    r = raw(spark, base)
    parsed = source.parse(r)
    counts = parsed.groupBy("file_path").agg(
        F.count_if(F.col("reason").isNull()).alias("n_rows"),
        F.count_if(F.col("label")).alias("n_positive"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
    )
    hdr = source.headers(source.lines_of(r)).select(
        "file_path", F.when(F.col("target_pos") > 0, F.col("n_cells") - 1).cast("int").alias("n_features")
    )
    files = r.select("file_path").distinct()
    return (
        files.join(hdr, "file_path", "left")
        .join(counts, "file_path", "left")
        .select(
            "file_path",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            "n_features",
            F.coalesce("n_positive", F.lit(0)).cast("long").alias("n_positive"),
            F.coalesce("n_quarantined", F.lit(0)).cast("long").alias("n_quarantined"),
        )
    )


def sequenced(spark, base) -> DataFrame:
    """Valid rows with ``seq``, the 0-based position in line order within the file."""
    return with_seq(rows_of(spark, base), ["file_path"], ["line_no"], "seq")


def batches(spark, base, batch: int = BATCH) -> DataFrame:
    return assign_batches(sequenced(spark, base), batch).select("file_path", "line_no", "seq", "batch_id")


def shuffled_batches(spark, base, batch: int = BATCH, seed: int = 0) -> DataFrame:
    """Batches of B rows in an order that depends on the seed and each row's place alone."""
    drawn = rows_of(spark, base).select("file_path", "line_no", F.xxhash64(F.lit(seed), "file_path", "line_no").alias("draw"))
    ordered = with_seq(drawn, ["file_path"], ["draw", "line_no"], "seq")
    return assign_batches(ordered, batch).select("file_path", "line_no", "seq", "batch_id")


def _cells(rows: DataFrame) -> DataFrame:
    return rows.select("file_path", "line_no", F.posexplode("features").alias("column_index", "value")).withColumn(
        "column_index", F.col("column_index").cast("int")
    )


def discrete_step(spark, base) -> DataFrame:
    """Per file and feature: whether the values lie on a regular grid, and its step."""
    _, steps = discrete_steps(_cells(rows_of(spark, base)), ["file_path", "column_index"], "value")
    names = source.feature_names(raw(spark, base))
    return steps.join(names, ["file_path", "column_index"]).select(
        "file_path", "column_index", "column_name", "n_distinct", "step"
    )


def cyclical_encode(spark, base) -> DataFrame:
    """Sine and cosine of every feature value, with the angle fitted on its file's column."""
    cells = _cells(rows_of(spark, base))
    enc = fit_cyclical(cells, ["file_path", "column_index"], "value")
    return cells.join(enc, ["file_path", "column_index", "value"]).select(
        "file_path", "line_no", "column_index", "sin", "cos"
    )


def neighbours(rows: DataFrame, k: int) -> DataFrame:
    """k nearest rows of every row in its own file (itself included), ties by line_no."""
    return knn_join(
        rows.select("file_path", "line_no", "features"),
        rows.select("file_path", F.col("line_no").alias("n_line"), "features", F.col("label").alias("n_label")),
        k,
        by=["file_path"],
        query_id="line_no",
        cand_order="n_line",
        payload=["n_label"],
    )


def knn_accuracy(spark, base, k: int = K) -> DataFrame:
    rows = pin(rows_of(spark, base))  # lines are parsed once, though rows are read several times
    votes = majority_vote(neighbours(rows, k), ["file_path", "line_no"], label="n_label")
    truth = rows.select("file_path", "line_no", "label")
    return accuracy_by(votes.join(truth, ["file_path", "line_no"]), ["file_path"]).select(
        "file_path", "n", "n_correct", "accuracy"
    )


def local_svm_predict(spark, base, k: int = LOCAL_K, C: float = 1.0) -> DataFrame:
    """Label of unanimous neighbours, else the side of a linear SVM fitted on the k neighbours.

    Unanimous rows are settled with plain aggregation; only the rest reach Python, each with its
    k neighbour rows gathered into one array (k is a parameter, so the group size is bounded).
    """
    # Both are read several times, and parsing the lines takes long.
    rows = pin(rows_of(spark, base).select("file_path", "line_no", "features", "label"))
    return _local_svm(pin(neighbours(rows, k)), rows, C)


def _local_svm(nb: DataFrame, rows: DataFrame, C: float) -> DataFrame:
    agree = nb.groupBy("file_path", "line_no").agg(
        F.min(F.col("n_label").cast("int")).alias("__lo"), F.max(F.col("n_label").cast("int")).alias("__hi")
    )
    settled = agree.where(F.col("__lo") == F.col("__hi")).select(
        "file_path", "line_no", F.lit(True).alias("unanimous"), (F.col("__lo") == 1).alias("prediction")
    )
    split_rows = agree.where(F.col("__lo") != F.col("__hi")).select("file_path", "line_no")
    feats = rows.select("file_path", F.col("line_no").alias("n_line"), F.col("features").alias("n_features"))
    gathered = (
        nb.join(split_rows, ["file_path", "line_no"], "left_semi")
        .join(feats, ["file_path", "n_line"])
        .groupBy("file_path", "line_no")
        .agg(F.collect_list(F.struct("rank", "n_features", "n_label")).alias("__nb"))
        .join(rows.select("file_path", "line_no", "features"), ["file_path", "line_no"])
    )
    kernel = svm.Kernel("linear")

    def decide(batches):
        for rb in batches:
            tbl = pa.Table.from_batches([rb])
            groups, asked = tbl.column("__nb").combine_chunks(), tbl.column("features").combine_chunks()
            preds = np.zeros(tbl.num_rows, dtype=bool)
            # Files differ in their number of features, and small ones have fewer neighbours.
            shapes = np.stack([pc.list_value_length(groups).to_numpy(), pc.list_value_length(asked).to_numpy()], axis=1)
            for n, width in np.unique(shapes, axis=0):
                at = np.flatnonzero((shapes == (n, width)).all(1))
                near = groups.take(pa.array(at)).flatten()
                x = arrow_matrix(pc.struct_field(near, "n_features"), len(near)).reshape(len(at), n, width)
                y = pc.struct_field(near, "n_label").to_numpy(zero_copy_only=False).reshape(len(at), n)
                preds[at] = svm.predict_each(x, y, arrow_matrix(asked.take(pa.array(at)), len(at)), kernel, C)
            yield pa.RecordBatch.from_arrays(
                [tbl.column("file_path").combine_chunks(), tbl.column("line_no").combine_chunks(),
                 pa.array([False] * tbl.num_rows), pa.array(preds)],
                names=["file_path", "line_no", "unanimous", "prediction"],
            )

    schema = T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("unanimous", T.BooleanType()),
        T.StructField("prediction", T.BooleanType()),
    ])
    fitted = spread(gathered.select("file_path", "line_no", "features", "__nb"), ["file_path", "line_no"]).mapInArrow(decide, schema)
    truth = rows.select("file_path", "line_no", "label")
    return settled.unionByName(fitted).join(truth, ["file_path", "line_no"]).select(
        "file_path", "line_no", "unanimous", "prediction", "label"
    )


def local_svm_accuracy(spark, base, k: int = LOCAL_K, C: float = 1.0) -> DataFrame:
    p = local_svm_predict(spark, base, k, C)
    return (
        p.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("unanimous").alias("n_unanimous"),
            F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))
    )


FIT_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("decision", T.DoubleType()),
    T.StructField("prediction", T.BooleanType()),
])


def _fit_file(kernel: svm.Kernel, C: float):
    def fit(tbl: pa.Table) -> pa.Table:
        x = arrow_matrix(tbl.column("features"), tbl.num_rows)
        model = svm.fit(x, tbl.column("label").to_numpy(zero_copy_only=False), kernel, C)
        dec = model.decision(x)
        return pa.Table.from_arrays(
            [tbl.column("file_path"), tbl.column("line_no"), pa.array(dec, pa.float64(), mask=np.isnan(dec)), pa.array(model.predict(x))],
            names=["file_path", "line_no", "decision", "prediction"],
        )

    return fit


def svm_fit(spark, base, kernel: svm.Kernel = FIT_KERNEL, C: float = FIT_C, max_rows: int = svm.MAX_FIT_ROWS) -> DataFrame:
    """Decision value and prediction of every valid row by a C-SVM fitted on all rows of its file.

    A file with up to ``max_rows`` valid rows is fitted and scored in one task. Larger ones are fitted in
    parts whose support vectors are merged, and scored in blocks.
    """
    rows = rows_of(spark, base).select("file_path", "line_no", "features", "label")
    large = pin(rows.groupBy("file_path").count().where(F.col("count") > max_rows).select("file_path"))
    if large.isEmpty():
        return spread(rows, ["file_path"]).groupBy("file_path").applyInArrow(_fit_file(kernel, C), FIT_SCHEMA)
    small = spread(rows.join(large, "file_path", "left_anti"), ["file_path"]).groupBy("file_path").applyInArrow(_fit_file(kernel, C), FIT_SCHEMA)
    split = pin(rows.join(large, "file_path", "left_semi").withColumnRenamed("line_no", "id"))
    scored = decide(split, fit_merged(split, "file_path", kernel, C), "file_path", kernel)
    return small.unionAll(scored.select("file_path", F.col("id").alias("line_no"), "decision", "prediction"))


def svm_train_accuracy(spark, base) -> DataFrame:
    fitted = svm_fit(spark, base)
    truth = rows_of(spark, base).select("file_path", "line_no", "label")
    return accuracy_by(fitted.join(truth, ["file_path", "line_no"]), ["file_path"]).select(
        "file_path", "n", "n_correct", "accuracy"
    )


def _folded_svm(spark, base, batch: int, kernel: svm.Kernel, C: float) -> DataFrame:
    """Support vectors of each file's last model after folding over all its batches of B rows."""
    first = F.col("seq") < batch
    tagged = sequenced(spark, base).withColumn("batch_id", F.when(~first, F.floor(F.col("seq") / batch)).cast("long"))
    model = incremental_svm(tagged, "file_path", kernel, C, window=None, output="model")
    return model.withColumn("batch_id", F.greatest("batch_id", F.lit(0).cast("long")))


def svm_support_vectors(spark, base, batch: int = BATCH, kernel: svm.Kernel = FIT_KERNEL, C: float = FIT_C) -> DataFrame:
    """The support vectors of each file's last fit, on earlier support vectors plus the last batch.

    Each is tagged 'carried' or 'new' and has its dual coefficient y·alpha.
    """
    return _folded_svm(spark, base, batch, kernel, C).select("file_path", "line_no", "origin", "dual_coef")


def incremental_svm_model(spark, base, batch: int = BATCH, kernel: svm.Kernel = FIT_KERNEL, C: float = FIT_C) -> DataFrame:
    """Support vectors of each file's last model after folding over its batches of B rows.

    The first batch trains the first model; every later batch is fitted together with the
    support vectors carried from the previous step. Returns file_path, batch_id (last batch),
    line_no, dual_coef and intercept.
    """
    return _folded_svm(spark, base, batch, kernel, C).drop("origin")


FOLDS = 10


def cross_validation(spark, base, k: int = K, local_k: int = LOCAL_K, kernel: svm.Kernel = FIT_KERNEL, C: float = FIT_C, folds: int = FOLDS) -> DataFrame:
    """How often each classifier is right about rows that it has not learned from, per file.

    Row number modulo ``folds`` is a row's fold, and each row is predicted from the file's other folds: by
    the vote of its k nearest rows, by a linear SVM among the ``local_k`` nearest, and by a kernel
    SVM, fitted once per fold. Rows: file_path, n and the right predictions of each. Files with a
    single row have nothing to learn from and are left out.
    """
    rows = pin(sequenced(spark, base).select("file_path", "line_no", "features", "label", (F.col("seq") % folds).cast("int").alias("fold")))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("own")))
    # Every row is handed to the folds that may learn from it, so that no pair has to be thrown away.
    known = rows.withColumnRenamed("fold", "own").withColumn("fold", others)
    nb = pin(knn_join(
        rows.select("file_path", "fold", "line_no", "features"),
        known.select("file_path", "fold", F.col("line_no").alias("n_line"), "features", F.col("label").alias("n_label")),
        max(k, local_k), by=["file_path", "fold"], query_id="line_no", cand_order="n_line", payload=["n_label"]))
    votes = majority_vote(nb.where(F.col("rank") <= k), ["file_path", "line_no"], label="n_label")
    local = _local_svm(nb.where(F.col("rank") <= local_k), rows, C)

    def predict_fold(tbl: pa.Table) -> pa.Table:
        x, y = arrow_matrix(tbl["features"], tbl.num_rows), tbl["label"].to_numpy(zero_copy_only=False).astype(bool)
        asked = tbl["asked"].to_numpy(zero_copy_only=False).astype(bool)
        found = svm.fit(x[~asked], y[~asked], kernel, C).predict(x[asked]) if asked.any() and not asked.all() else []
        kept = tbl.filter(pa.array(asked)) if len(found) else tbl.slice(0, 0)
        return pa.table({"file_path": kept["file_path"], "line_no": kept["line_no"], "prediction": pa.array(found, pa.bool_())})

    both = rows.withColumn("asked", F.lit(True)).unionByName(known.drop("own").withColumn("asked", F.lit(False)))
    whole = spread(both, ["file_path", "fold"]).groupBy("file_path", "fold").applyInArrow(predict_fold, "file_path string, line_no long, prediction boolean")
    right = None
    for name, found in (("knn", votes), ("local_svm", local), ("svm", whole)):
        part = found.select("file_path", "line_no", "prediction", F.lit(name).alias("classifier"))
        right = part if right is None else right.unionAll(part)
    judged = right.join(rows.select("file_path", "line_no", "label"), ["file_path", "line_no"])
    count = lambda name: F.count_if((F.col("classifier") == name) & (F.col("prediction") == F.col("label"))).alias(f"n_correct_{name}")
    return judged.groupBy("file_path").agg(F.count_if(F.col("classifier") == "svm").alias("n"), *map(count, ("knn", "local_svm", "svm")))


CASCADE_UNITS = 4
CASCADE_EPOCHS = 10
CASCADE_RATE = 0.001
CASCADE_ACTIVATION = "tanh"


def cascade_fit(spark, base, units: int = CASCADE_UNITS, epochs: int = CASCADE_EPOCHS, rate: float = CASCADE_RATE,
                activation: str | cascade.Activation = CASCADE_ACTIVATION) -> DataFrame:
    """Grow a cascade network per file and return its loss history and the trained network.

    Rows: file_path, step (0-based position in the history), n_hidden (units at that point), phase
    ('initial', 'frozen' or 'full'), loss and network. The last step of each file has the trained units
    in ``network``, hidden ones first; on earlier steps it is null.
    """
    rows = rows_of(spark, base).withColumnRenamed("file_path", "key")
    return cascade.grow_by_key(rows, units, activation, epochs, rate).withColumnRenamed("key", "file_path")


def cascade_units(spark, base, path: str | None = None, **training) -> DataFrame:
    """The network of each file that `cascade_fit` trains, one row per unit, stored for scoring.

    Training options are those of `cascade_fit`; ``path`` says where the table is written.
    """
    trained = cascade_fit(spark, base, **training).where("network is not null")
    return stored(trained.select("file_path", F.inline("network")), "cascade-units", path)
