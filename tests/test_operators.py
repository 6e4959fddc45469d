"""Properties, golden values and brute-force checks of the operators on small built inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessel.operators import hopfield, images, svm
from tessel.operators.encoding import discrete_steps, fit_cyclical
from tessel.operators.knn import knn_join, majority_vote
from tessel.operators.rows import assign_batches, batch_counts, concat_ordered, select_positions, with_seq
from tessel.operators.templates import match_templates
from tessel.sources import tsv


def test_with_seq_is_dense_per_group_even_for_a_hot_group(spark):
    # One group holds most rows, so it spans every range partition.
    rows = [(1, i * 3) for i in range(5000)] + [(g, i) for g in range(2, 40) for i in range(7)]
    df = spark.createDataFrame(rows, "g long, k long")
    got = {(r.g, r.k): r.seq for r in with_seq(df, ["g"], ["k"]).collect()}
    for g in {r[0] for r in rows}:
        keys = sorted(k for gg, k in rows if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


def test_with_seq_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 3, (i * 7919) % 1000) for i in range(1000)], "g long, k long").dropDuplicates()
    a = {(r.g, r.k): r.seq for r in with_seq(df.repartition(1), ["g"], ["k"]).collect()}
    b = {(r.g, r.k): r.seq for r in with_seq(df.repartition(13), ["g"], ["k"]).collect()}
    assert a == b


def test_cyclical_encoding_golden_values(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 2, 1, 0, -1, -2, -3]], "x double")
    enc = {r.x: (r.sin, r.cos) for r in fit_cyclical(df, [], "x").collect()}
    expected = {-3: (0, 1), -2: (0.781831, 0.623490), -1: (0.974928, -0.222521), 0: (0.433884, -0.900969),
                1: (-0.433884, -0.900969), 2: (-0.974928, -0.222521), 3: (-0.781831, 0.623490)}
    for x, (s, c) in expected.items():
        assert enc[float(x)][0] == pytest.approx(s, abs=1e-5)
        assert enc[float(x)][1] == pytest.approx(c, abs=1e-5)


def test_discrete_step_rank_spacing_and_continuous_case(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 5.0), ("b", 0.0), ("b", 0.5), ("b", 0.7), ("c", 4.0)], "g string, v double")
    _, steps = discrete_steps(df, ["g"], "v")
    s = {r.g: r.step for r in steps.collect()}
    assert s == {"a": 1.0, "b": 0.0, "c": 0.0}
    enc = {(r.g, r.v): r.angle for r in fit_cyclical(df, ["g"], "v").collect()}
    assert enc[("a", 5.0)] == pytest.approx(2 * math.pi * 2 / 3)  # rank, not value, spaces {0, 1, 5}
    assert enc[("b", 0.7)] == pytest.approx(2 * math.pi)  # continuous: max maps onto min
    assert enc[("c", 4.0)] == 0.0


def test_batches_keep_the_short_last_one(spark):
    df = with_seq(spark.range(208).withColumnRenamed("id", "k"), [], ["k"])
    sizes = sorted(r.n for r in batch_counts(assign_batches(df, 100), []).collect())
    assert sizes == [8, 100, 100]


def test_stream_split_batch_counts(spark):
    df = spark.range(45312).withColumnRenamed("id", "seq")
    b500 = batch_counts(assign_batches(df, 500, offset=1000), []).collect()
    assert len(b500) == 89 and min(r.n for r in b500) == 312
    assert batch_counts(assign_batches(df, 100, offset=1000), []).count() == 444


def test_select_positions_orders_and_repeats(spark):
    df = with_seq(spark.createDataFrame([(i * 10,) for i in range(6)], "k long"), [], ["k"])
    got = [(r.out_pos, r.k) for r in select_positions(df, [5, 0, 5, 2]).orderBy("out_pos").collect()]
    assert got == [(0, 50), (1, 0), (2, 50), (3, 20)]
    with pytest.raises(Exception):
        select_positions(df, [9]).collect()


def test_concat_keeps_duplicates_in_order(spark):
    a = spark.createDataFrame([(3,), (1,)], "k long")
    b = spark.createDataFrame([(2,), (1,)], "k long")
    got = [(r.seq, r.k) for r in concat_ordered(a, b, ["k"]).orderBy("seq").collect()]
    assert got == [(0, 1), (1, 3), (2, 1), (3, 2)]


def _brute_knn(q, c, k):
    out = {}
    for qi, qv in q:
        d = sorted((math.dist(qv, cv), ci) for ci, cv in c)
        out[qi] = [ci for _, ci in d[:k]]
    return out


def test_knn_join_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(3)
    cands = [(i, rng.integers(0, 4, 3).astype(float).tolist()) for i in range(300)]  # many exact ties
    queries = [(1000 + i, rng.integers(0, 4, 3).astype(float).tolist()) for i in range(40)]
    qdf = spark.createDataFrame(queries, "query_id long, features array<double>")
    cdf = spark.createDataFrame(cands, "cand_id long, features array<double>")
    got = knn_join(qdf, cdf, 5, block_rows=64).collect()
    by_q = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_q.setdefault(r.query_id, []).append(r.cand_id)
    assert by_q == _brute_knn(queries, cands, 5)


def test_knn_high_dimension_keeps_exact_zero_distance(spark):
    v = [0.1] * 100
    qdf = spark.createDataFrame([(1, v)], "query_id long, features array<double>")
    cdf = spark.createDataFrame([(7, v), (8, [0.2] * 100)], "cand_id long, features array<double>")
    r = knn_join(qdf, cdf, 1).collect()[0]
    assert r.cand_id == 7 and r.distance == 0.0


def test_vote_tie_goes_to_label_reaching_count_first(spark):
    nb = spark.createDataFrame([(1, 1, 3), (1, 2, 5), (1, 3, 5), (1, 4, 3)], "q long, rank int, label int")
    assert majority_vote(nb, ["q"]).first().prediction == 5


def test_hopfield_weights_golden(spark):
    pats = [[1, -1, -1, 1], [1, 1, -1, 1], [1, 1, 1, 1], [1, 1, 1, 1]]
    df = spark.createDataFrame([(i, [v > 0 for v in p]) for i, p in enumerate(pats)], "label int, pixels array<boolean>")
    w = {(r.i, r.j): r.weight for r in hopfield.weights(df).collect()}
    expected = [[0, .5, 0, 1], [.5, 0, .5, .5], [0, .5, 0, 0], [1, .5, 0, 0]]
    for i in range(4):
        for j in range(4):
            assert w[(i, j)] == pytest.approx(expected[i][j])


def test_hopfield_step_equals_dense_weights_and_tie_rules():
    rng = np.random.default_rng(0)
    x = rng.choice([-1, 1], size=(2, 6))  # few short patterns give many zero fields
    mem = hopfield.HopfieldMemory(x)
    w = (x.T @ x) / 2.0
    np.fill_diagonal(w, 0.0)
    s = rng.choice([-1, 1], size=(200, 6))
    field = s @ w.T
    assert (mem.step_real(s) == np.sign(field)).all()
    assert (mem.step_bool(s) == np.where(field >= 0, 1, -1)).all()
    # A zero field: 0 for real states, true for Boolean ones.
    tie = hopfield.HopfieldMemory(np.array([[1, 1, 1], [1, -1, -1]]))
    state = np.array([[1, 1, -1]])
    assert list(tie.step_real(state)[0]) == [0, -1, 1]
    assert list(tie.step_bool(state)[0]) == [1, -1, 1]


def test_hopfield_recall_detects_fixed_points_and_cycles():
    x = np.array([[1, 1, -1, -1]])
    mem = hopfield.HopfieldMemory(x)
    out, status, steps = mem.recall(np.array([[1, 1, -1, -1], [1, 1, 1, -1]]), 50)
    assert status[0] == "fixed" and steps[0] == 1 and (out[0] == x[0]).all()
    assert status[1] in ("fixed", "cycle")


def test_add_noise_flips_an_exact_count_independent_of_partitioning(spark):
    rows = [(i, [bool((i + j) % 3 == 0) for j in range(64)]) for i in range(8)]
    df = spark.createDataFrame(rows, "image_id long, pixels array<boolean>")
    a = images.add_noise(df.repartition(1), 0.5, 7).collect()
    b = images.add_noise(df.repartition(5), 0.5, 7).collect()
    assert sum(r.n_flipped for r in a) == 256
    assert {r.image_id: r.pixels for r in a} == {r.image_id: r.pixels for r in b}
    orig = dict(rows)
    assert all(sum(p != q for p, q in zip(orig[r.image_id], r.pixels)) == r.n_flipped for r in a)


def test_mask_right_blanks_last_columns(spark):
    df = spark.createDataFrame([(1, [True] * 64, 8)], "image_id long, pixels array<boolean>, width int")
    px = df.select(images.mask_right(F.col("pixels"), F.col("width"), 0.25).alias("p")).first().p
    grid = np.array(px).reshape(8, 8)
    assert grid[:, :6].all() and not grid[:, 6:].any()


def test_random_images_are_balanced(spark):
    df = images.random_images(spark, 10, 32, seed=5)
    mean = df.select(F.avg(F.aggregate(F.col("pixels"), F.lit(0), lambda a, p: a + p.cast("int")) / F.lit(1024.0))).first()[0]
    assert 0.45 <= mean <= 0.55


def test_template_match_later_template_wins(spark):
    templates = spark.createDataFrame([(2, 0, [True, False]), (8, 1, [False, True])], "label int, template_order int, pixels array<boolean>")
    imgs = spark.createDataFrame([(1, [False, True]), (2, [True, False]), (3, [True, True])], "image_id long, pixels array<boolean>")
    got = {r.image_id: (r.prediction, r.matched) for r in match_templates(imgs, templates).collect()}
    assert got == {1: (8, True), 2: (2, True), 3: (-1, False)}


def test_svm_meets_optimality_conditions():
    rng = np.random.default_rng(1)
    x = rng.random((200, 4))
    y = (x[:, 0] + 0.2 * rng.standard_normal(200)) > 0.5
    k = svm.Kernel("rbf", gamma=2.0)
    yy = np.where(y, 1.0, -1.0)
    alpha, b = svm.solve(k(x, x), yy, 1.0)
    margin = yy * (k(x, x) @ (alpha * yy) + b)
    free = (alpha > 1e-8) & (alpha < 1 - 1e-8)
    assert abs((alpha * yy).sum()) < 1e-9
    assert np.abs(margin[free] - 1).max() < 1e-3
    assert (margin[alpha <= 1e-8] >= 1 - 1e-3).all()
    assert (margin[alpha >= 1 - 1e-8] <= 1 + 1e-3).all()


def test_svm_one_label_is_constant_and_linear_case_separates():
    m = svm.fit(np.zeros((5, 2)), np.ones(5, dtype=bool), svm.Kernel("linear"), 1.0)
    assert m.constant is True and m.predict(np.ones((3, 2))).all()
    x = np.array([[0.0], [1.0], [3.0], [4.0]])
    m = svm.fit(x, np.array([False, False, True, True]), svm.Kernel("linear"), 10.0)
    assert m.decision(np.array([[2.0]]))[0] == pytest.approx(0.0, abs=1e-3)
    assert list(m.predict(np.array([[0.5], [3.5]]))) == [False, True]


def test_unknown_kernel_is_rejected():
    with pytest.raises(ValueError):
        svm.Kernel("laplace")


def test_tsv_parsing_odd_lines(spark):
    # Made-up files for the test: target in the middle, CR endings, bad label, empty and NA cells.
    lines = [
        ("a.tsv", 1, "x\ttarget\ty\r"), ("a.tsv", 2, "1.5\t1\t2\r"), ("a.tsv", 3, "2\t1.0\t3"),
        ("a.tsv", 4, "3\t2\t4"), ("a.tsv", 5, "4\t0\t"), ("a.tsv", 6, "5\t0\tNA"), ("a.tsv", 7, "1\t0"),
        ("a.tsv", 8, ""), ("b.TSV", 1, "p\tq"), ("b.TSV", 2, "1\t2"),
    ]
    raw = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    rows, q = tsv.load(raw)
    got = {(r.file_path, r.line_no): (r.features, r.label) for r in rows.collect()}
    assert got == {("a.tsv", 2): ([1.5, 2.0], True), ("a.tsv", 3): ([2.0, 3.0], True)}
    reasons = {(r.file_path, r.line_no): r.reason for r in q.collect()}
    assert reasons == {("a.tsv", 4): "bad_label", ("a.tsv", 5): "bad_cell", ("a.tsv", 6): "bad_cell",
                       ("a.tsv", 7): "cell_count", ("b.TSV", 2): "no_target"}


def test_resize_laws():
    from tessel.sources.scans import grey, resize

    img = np.random.default_rng(0).random(36)
    assert np.allclose(resize(img, 6, 6, 6), img)
    assert np.allclose(resize(np.full(20, 0.3), 4, 5, 7), 0.3)
    assert np.allclose(grey(bytes([51] * 12), 2, 2, 3), 51 / 255)


def test_scans_keep_colours_apart_and_align_pixel_centres():
    from tessel.sources.scans import grey, resize

    # One red and one blue pixel, in blue-green-red order.
    assert np.allclose(grey(bytes([0, 0, 255, 255, 0, 0]), 1, 2, 3), [0.299, 0.114])
    grown = resize(np.array([0.0, 1.0, 2.0, 3.0]), 2, 2, 4).reshape(4, 4)
    assert np.allclose(grown[0], [0, 0.25, 0.75, 1]) and np.allclose(grown[:, 0], [0, 0.5, 1.5, 2])


def test_file_jobs_use_every_row(spark, small):
    """The last model of each file comes from its last batch, however many there are."""
    from tessel.plans import tsv

    batches = {r.file_path: r.last for r in tsv.batches(spark, small, 20).groupBy("file_path").agg(F.max("batch_id").alias("last")).collect()}
    model = tsv.incremental_svm_model(spark, small, 20).groupBy("file_path").agg(F.max("batch_id").alias("last")).collect()
    assert model and all(batches[r.file_path] == r.last for r in model)
    assert max(batches.values()) > 2
    found = tsv.svm_support_vectors(spark, small, 20)
    assert {r.origin for r in found.select("origin").distinct().collect()} == {"carried", "new"}


def test_shuffled_batches_are_a_permutation_that_the_seed_fixes(spark, small):
    from tessel.plans import tsv

    draws = [tsv.shuffled_batches(spark, small, seed=s).toPandas().sort_values(["file_path", "line_no"]).reset_index(drop=True) for s in (1, 1, 2)]
    assert draws[0].equals(draws[1]) and not draws[0].equals(draws[2])
    for _, rows in draws[0].groupby("file_path"):
        assert sorted(rows.seq) == list(range(len(rows))) and (rows.batch_id == rows.seq // 100).all()


def test_quarantine_and_load_cover_every_scan_and_image(spark, small):
    from tessel.plans import digits, scans

    listed = scans.folder_listing(spark, small).count()
    assert scans.folder_load(spark, small, 4).count() + scans.folder_quarantine(spark, small).count() == listed
    assert digits.set_load(spark, small, (*range(10), -1)).count() + digits.set_quarantine(spark, small).count() == spark.read.parquet(f"{small}/digit_images.parquet").count()


def test_a_large_file_is_folded_whole_and_leaves_the_others_alone(spark, tmp_path):
    from tessel.plans import tsv

    # Made-up files for the test: two well-separated labels, 12,500 rows in one file and 40 in the other.
    rows = [(name, i + 2, f"{i % 2}\t{i % 2 * 4 + i % 7 / 10}") for name, n in (("large.tsv", 12_500), ("small.tsv", 40)) for i in range(n)]
    rows += [(name, 1, "target\tx") for name in ("large.tsv", "small.tsv")]
    spark.createDataFrame(rows, "file_path string, line_no long, line string").write.parquet(f"{tmp_path}/tsv_lines.parquet")
    model = tsv.incremental_svm_model(spark, str(tmp_path), 12_400, svm.Kernel("linear")).toPandas()
    assert set(model.file_path) == {"large.tsv", "small.tsv"}
    for _, found in model.groupby("file_path"):
        assert abs(found.dual_coef.sum()) < 1e-6 and found.dual_coef.abs().max() <= 1


def test_svm_with_rows_on_demand_and_an_earlier_model_finds_the_same_optimum(monkeypatch):
    rng = np.random.default_rng(8)
    x, y = rng.standard_normal((300, 3)), rng.random(300) < 0.4
    kernel = svm.Kernel("rbf", gamma=3.0)
    first = svm.fit(x[:200], y[:200], kernel, 1.0)
    rows = np.concatenate([first.support, np.arange(200, 300)])
    whole = svm.fit(x[rows], y[rows], kernel, 1.0)
    monkeypatch.setattr(svm, "MATRIX_ROWS", 10)
    resumed = svm.fit(x[rows], y[rows], kernel, 1.0, earlier=first)
    assert np.allclose(whole.decision(x), resumed.decision(x), atol=1e-4)


def test_sliding_memories_without_a_shuffle_of_the_stream(spark):
    from tessel.plans import grid

    stream = spark.createDataFrame([(f, s, [float(s)]) for f in (1, 2) for s in range(7)], "feed_id long, seq long, features array<double>")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        memory = grid.memory_rows(stream, window=4, batch=2)
        assert "SortMergeJoin" not in memory._jdf.queryExecution().toString()
        found = {tuple(r) for r in memory.select("feed_id", "batch_id", "seq").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {(f, b, s) for f in (1, 2) for b in (0, 1) for s in range(2 * b, 2 * b + 4)}
