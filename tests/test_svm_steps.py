"""The kernel classifier's solver: few steps near the optimum, and many small fits at once."""

import numpy as np

from tessel.operators import svm


def overlapping(n, width, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.random((n, width))
    return x, x[:, 0] + rng.normal(0, 0.3, n) > 0.5


def test_optimum_in_few_steps():
    x, labels = overlapping(800, 6)
    kernel, y = svm.Kernel("rbf", gamma=2.0), np.where(labels, 1.0, -1.0)
    K = kernel(x, x)
    alpha, b = svm.solve(K, y, 1.0, max_iter=800)
    margin = y * (K @ (alpha * y) + b)
    assert abs(alpha @ y) < 1e-9 and alpha.min() >= 0 and alpha.max() <= 1
    assert (margin[alpha == 0] > 1 - 1e-4).all() and (margin[alpha == 1] < 1 + 1e-4).all()
    assert np.allclose(margin[(alpha > 0) & (alpha < 1)], 1, atol=1e-4)


def test_equal_rows_with_both_labels():
    x = np.repeat(np.arange(6.0)[:, None], 20, axis=0)
    labels = (np.arange(120) % 20 < 5) ^ (x[:, 0] > 2)
    model = svm.fit(x, labels, svm.Kernel("linear"), 1.0)
    assert (model.predict(np.array([[0.0], [5.0]])) == [False, True]).all()


def test_small_fits_at_once_equal_single_ones():
    rng = np.random.default_rng(1)
    x, labels = np.round(rng.normal(0, 3, (500, 7, 4)), 1), rng.random((500, 7)) < 0.4
    x[::9, 3] = x[::9, 0]
    for kernel in (svm.Kernel("linear"), svm.Kernel("rbf", gamma=0.5)):
        got = svm.predict_each(x, labels, x[:, 0], kernel, 1.0)
        for own, side, found in zip(x, labels, got):
            model = svm.fit(own, side, kernel, 1.0)
            assert found == model.predict(own[:1])[0] or abs(model.decision(own[:1])[0]) < 1e-4


def test_rows_leave_their_bound_in_a_joint_move():
    x, labels = overlapping(300, 6)
    kernel, y = svm.Kernel("rbf", gamma=2.0), np.where(labels, 1.0, -1.0)
    K = kernel(x, x)
    # A feasible start whose few free rows leave most of the gain to rows on a bound.
    alpha = np.zeros(300)
    alpha[np.flatnonzero(labels)[:5]] = alpha[np.flatnonzero(~labels)[:5]] = 0.5
    slope = y - K @ (alpha * y)
    svm._move_joined(K, y, 1.0, alpha, slope, K.diagonal())
    assert np.count_nonzero(alpha) > 10
    assert abs(alpha @ y) < 1e-6 and alpha.min() >= 0 and alpha.max() <= 1
    assert np.allclose(slope, y - K @ (alpha * y), atol=1e-8)
