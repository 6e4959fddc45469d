"""Soft-margin kernel classifiers (C-SVM) for Boolean labels.

The solver is sequential minimal optimisation with second-order working-set selection
(Fan, Chen and Lin, JMLR 2005), written with NumPy. Near the optimum, where steps of two rows gain
little, all rows between the bounds are moved at once by solving their linear equations. It runs inside Arrow tasks on one group: a
sliding window, a batch plus carried support vectors, a file, or a query's k neighbours. Small
groups have their whole kernel matrix in memory; larger ones compute its rows when they are
needed, so memory grows with the rows and not with their square. Labels map to +1 (true) and
-1 (false), so a positive decision value always means true.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

KERNELS = ("linear", "rbf", "poly", "sigmoid")
TAU = 1e-12
MAX_FIT_ROWS = 12_000  # rows that a sampled fit takes unless told otherwise; the solver has no limit
MATRIX_ROWS = 2048  # up to so many rows the whole kernel matrix is held
HELD_BYTES = 256 << 20  # of kernel rows that a larger fit keeps
NEAR_GAP = 0.1  # violation from which on the free rows are moved together
PAIR_STEPS = 25  # steps of two rows between such moves
QUICK_GAP, QUICK_STEPS = 0.3, 10  # the same two for quick fits
JOINING_ROWS = 20  # rows on a bound that may leave it in a joint move of a quick fit
MAX_FREE_ROWS = 1500  # up to so many free rows are moved together
SHARED_STEPS = 200  # steps that small fits take together before the rest are fitted singly


@dataclass(frozen=True)
class Kernel:
    name: str
    gamma: float = 2.0
    degree: int = 1
    coef0: float = 0.0

    def __post_init__(self):
        if self.name not in KERNELS:
            raise ValueError(f"unknown kernel {self.name!r}; expected one of {KERNELS}")

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.of_products(a @ b.T, (a * a).sum(1)[:, None], (b * b).sum(1)[None, :])

    def of_products(self, dot: np.ndarray, a_sq: np.ndarray, b_sq: np.ndarray) -> np.ndarray:
        """Kernel values from inner products and the squared lengths of both sides."""
        if self.name == "rbf":
            # In place, as new arrays of this size take longer than the sums.
            sq = np.asarray(a_sq + b_sq)
            sq -= 2.0 * dot
            np.maximum(sq, 0.0, out=sq)
            sq *= -self.gamma
            return np.exp(sq, out=sq)
        if self.name == "linear":
            return dot
        if self.name == "poly":
            return (self.gamma * dot + self.coef0) ** self.degree
        return np.tanh(self.gamma * dot + self.coef0)


class KernelRows:
    """Kernel matrix of ``x`` with itself whose rows are computed on demand; the latest are kept."""

    def __init__(self, kernel: Kernel, x: np.ndarray):
        sq = (x * x).sum(1)
        self._diagonal = kernel.of_products(sq, sq, sq)
        self._row = lru_cache(max(2, HELD_BYTES // (8 * len(x))))(lambda i: kernel.of_products(x @ x[i], sq[i], sq))

    def __getitem__(self, i: int) -> np.ndarray:
        return self._row(i)

    def diagonal(self) -> np.ndarray:
        return self._diagonal


@dataclass
class SvmModel:
    """Support vectors ``sv`` with coefficients ``coef = y·alpha`` and intercept ``b``.

    ``constant`` is set (to the shared label) when the training rows had one label only.
    ``support`` indexes the training rows that are support vectors. ``sums`` holds the decision
    values of the support vectors without the intercept, from which a later fit can go on.
    """

    kernel: Kernel
    sv: np.ndarray
    coef: np.ndarray
    b: float
    support: np.ndarray
    constant: bool | None = None
    sums: np.ndarray | None = None

    def decision(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(x.shape[0], np.nan)
        out = np.empty(x.shape[0])
        for s in range(0, x.shape[0], 2048):
            out[s:s + 2048] = self.kernel(x[s:s + 2048], self.sv) @ self.coef + self.b
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(x.shape[0], self.constant, dtype=bool)
        return self.decision(x) > 0


def solve(K: np.ndarray, y: np.ndarray, C: float, eps: float = 1e-5, max_iter: int | None = None) -> tuple[np.ndarray, float]:
    """Dual C-SVM: alpha and intercept b for kernel matrix K and labels y in {-1, +1}."""
    alpha, b, _ = _optimise(K, y.astype(np.float64), C, eps, np.zeros(len(y)), -np.ones(len(y)), max_iter)
    return alpha, b


def _optimise(K: np.ndarray | KernelRows, y: np.ndarray, C: float, eps: float, alpha: np.ndarray, G: np.ndarray,
              max_iter: int | None = None, quick: bool = False) -> tuple[np.ndarray, float, np.ndarray]:
    """Improves a feasible ``alpha`` with gradient ``G`` up to the optimum: alpha, intercept, gradient."""
    n = len(y)
    diagonal = K.diagonal()
    max_iter = max_iter or max(500_000, 100 * n)
    pos = y > 0
    slope = -y * G
    # Added to the slopes, these rule out rows whose alpha can't move up or down along y.
    up = np.where(np.where(pos, alpha < C, alpha > 0), 0.0, -np.inf)
    down = np.where(np.where(pos, alpha > 0, alpha < C), 0.0, np.inf)
    wait = 0
    near, pairs, move = (QUICK_GAP, QUICK_STEPS, _move_joined) if quick else (NEAR_GAP, PAIR_STEPS, _move_free)
    for _ in range(max_iter):
        i = int((slope + up).argmax())
        top = slope[i] + up[i]
        gap = top - (slope + down)
        widest = gap.max()
        if not widest >= eps:
            break
        wait -= 1
        if widest < near and wait < 0:
            wait = pairs
            move(K, y, C, alpha, slope, diagonal)
            up = np.where(np.where(pos, alpha < C, alpha > 0), 0.0, -np.inf)
            down = np.where(np.where(pos, alpha > 0, alpha < C), 0.0, np.inf)
            continue
        row = K[i]
        # The partner that promises the largest gain; a curvature of 0 or less counts as TAU.
        curve = np.maximum(diagonal + diagonal[i] - 2.0 * row, TAU)
        j = int((np.square(np.maximum(gap, 0.0)) / curve).argmax())
        room_i = C - alpha[i] if pos[i] else alpha[i]
        room_j = alpha[j] if pos[j] else C - alpha[j]
        step = min(gap[j] / curve[j], room_i, room_j)
        for k, direction, room in ((i, 1, room_i), (j, -1, room_j)):
            rising = pos[k] == (direction > 0)
            # A row that uses up its room lands on the bound exactly.
            alpha[k] = (C if rising else 0.0) if step == room else alpha[k] + (step if rising else -step)
            can_rise, can_fall = alpha[k] < C, alpha[k] > 0
            up[k] = 0.0 if (can_rise if pos[k] else can_fall) else -np.inf
            down[k] = 0.0 if (can_fall if pos[k] else can_rise) else np.inf
        slope -= step * (row - K[j])
    else:
        raise RuntimeError(f"no solution within {max_iter} steps for {n} rows")
    G = -y * slope
    # Intercept: average over free variables, else the middle of the feasible interval.
    yG = y * G
    free = (alpha > 0) & (alpha < C)
    if free.any():
        rho = yG[free].mean()
    else:
        ub_mask = np.where(pos, alpha <= 0, alpha >= C)
        lb_mask = np.where(pos, alpha >= C, alpha <= 0)
        ub = yG[ub_mask].min() if ub_mask.any() else np.inf
        lb = yG[lb_mask].max() if lb_mask.any() else -np.inf
        rho = (ub + lb) / 2 if np.isfinite(ub) and np.isfinite(lb) else (ub if np.isfinite(ub) else lb)
    return alpha, -float(rho), G


def _move_free(K: np.ndarray | KernelRows, y: np.ndarray, C: float, alpha: np.ndarray, slope: np.ndarray, diagonal: np.ndarray) -> None:
    """Moves all rows between the bounds to their joint optimum; one that meets a bound on the way stays there."""
    free = np.flatnonzero((alpha > 0) & (alpha < C))
    if not 2 <= len(free) <= MAX_FREE_ROWS:
        return
    rows = K[free] if isinstance(K, np.ndarray) else np.array([K[i] for i in free])
    among, sign = rows[:, free], y[free]
    now, pull = alpha[free], slope[free]
    own = np.arange(len(free))
    while len(own) >= 2:
        n = len(own)
        system = np.ones((n + 1, n + 1))
        system[:n, :n] = among[np.ix_(own, own)]
        # Equal rows make the equations singular; the ridge picks one of their solutions.
        system.flat[:-1:n + 2] += 1e-10 * max(diagonal.max(), TAU)
        system[n, n] = 0.0
        try:
            move = np.linalg.solve(system, np.append(pull[own], 0.0))[:n]
        except np.linalg.LinAlgError:
            break
        if not np.isfinite(move).all() or not move @ pull[own] > 0:
            break
        rise = move * sign[own]
        with np.errstate(divide="ignore", invalid="ignore"):
            room = np.where(rise == 0, np.inf, np.where(rise > 0, C - now[own], now[own]) / np.abs(rise))
        first = room.argmin()
        share = min(1.0, room[first])
        moved = np.clip(now[own] + share * rise, 0.0, C)
        if share < 1:
            moved[first] = C if rise[first] > 0 else 0.0
        pull -= ((moved - now[own]) * sign[own]) @ among[own]
        now[own] = moved
        if share == 1:
            break
        own = own[(moved > 0) & (moved < C)]
    slope -= ((now - alpha[free]) * sign) @ rows
    alpha[free] = now


def _move_joined(K: np.ndarray | KernelRows, y: np.ndarray, C: float, alpha: np.ndarray, slope: np.ndarray, diagonal: np.ndarray) -> None:
    """As ``_move_free``, joined by the rows that gain most by leaving their bound."""
    chosen = (alpha > 0) & (alpha < C)
    if not 2 <= np.count_nonzero(chosen) <= MAX_FREE_ROWS:
        return
    urge = (slope - slope[chosen].mean()) * np.where((alpha > 0) == (y > 0), -1.0, 1.0)
    urge[chosen] = 0.0
    joining = np.argpartition(urge, -min(JOINING_ROWS, len(y)))[-min(JOINING_ROWS, len(y)):]
    chosen[joining[urge[joining] > 1e-6]] = True
    free = np.flatnonzero(chosen)
    rows = K[free] if isinstance(K, np.ndarray) else np.array([K[i] for i in free])
    among, sign = rows[:, free], y[free]
    now, pull = alpha[free], slope[free]
    n = len(free)
    system = np.ones((n + 1, n + 1))
    system[:n, :n] = among
    # Equal rows make the equations singular; the ridge picks one of their solutions.
    system.flat[:-1:n + 2] += 1e-8 * max(diagonal.max(), TAU)
    system[n, n] = 0.0
    try:
        inverse = np.linalg.inv(system)[:n, :n]
    except np.linalg.LinAlgError:
        return
    inside = np.ones(n, dtype=bool)
    for _ in range(n - 1):
        move = inverse @ pull
        if not 0 < move @ pull < np.inf:
            break
        rise = move * sign
        room = np.where(inside, np.where(rise > 0, C - now, now) / np.maximum(np.abs(rise), 1e-300), np.inf)
        first = room.argmin()
        share = min(1.0, room[first])
        moved = np.clip(now + share * rise, 0.0, C)
        if share < 1:
            moved[first] = C if rise[first] > 0 else 0.0
        pull -= ((moved - now) * sign) @ among
        now = moved
        if share == 1:
            break
        # Takes the row out of the equations, which is far cheaper than to solve the rest anew.
        inside[first] = False
        inverse -= np.multiply.outer(inverse[:, first] / inverse[first, first], inverse[first])
        inverse[first] = inverse[:, first] = 0.0
    slope -= ((now - alpha[free]) * sign) @ rows
    alpha[free] = now


def fit(x: np.ndarray, labels: np.ndarray, kernel: Kernel, C: float, eps: float = 1e-5, earlier: SvmModel | None = None,
        quick: bool = False) -> SvmModel:
    """Fit on rows ``x`` with Boolean ``labels``; one-label input gives a constant model.

    ``earlier`` is a model with the same kernel and C whose support vectors are the first rows of
    ``x``. The fit then starts from its solution, which saves steps and changes no optimum.

    ``quick`` takes other steps to the same optimum. It is for models that only predict: which rows with a
    coefficient near 0 count as support vectors depends on the steps.
    """
    labels = np.asarray(labels, dtype=bool)
    n = len(labels)
    if n == 0:
        raise ValueError("no rows to fit")
    if labels.all() or not labels.any():
        return SvmModel(kernel, x[:0], np.zeros(0), 0.0, np.zeros(0, dtype=np.int64), constant=bool(labels[0]))
    y = np.where(labels, 1.0, -1.0)
    alpha, G = np.zeros(n), -np.ones(n)
    if earlier is not None and earlier.constant is None:
        k = len(earlier.coef)
        alpha[:k] = earlier.coef * y[:k]
        G += y * np.concatenate([earlier.sums, earlier.decision(x[k:]) - earlier.b])
    alpha, b, G = _optimise(kernel(x, x) if n <= MATRIX_ROWS else KernelRows(kernel, x), y, C, eps, alpha, G, quick=quick)
    support = np.flatnonzero(alpha > 0)
    return SvmModel(kernel, x[support], (alpha * y)[support], b, support, sums=(y * (G + 1.0))[support])


def predict_each(x: np.ndarray, labels: np.ndarray, asked: np.ndarray, kernel: Kernel, C: float, eps: float = 1e-5) -> np.ndarray:
    """One small fit per entry of ``x`` (fits, rows, features), each of which predicts its row of ``asked``.

    The fits take their steps together, so their number costs little; those that need many are finished
    singly.
    """
    labels = labels.astype(bool)
    found = labels[:, 0].copy()  # right where all labels are equal
    left = np.flatnonzero((labels != labels[:, :1]).any(1))
    x_sq = np.square(x).sum(2)
    K = kernel.of_products(x @ x.transpose(0, 2, 1), x_sq[:, :, None], x_sq[:, None, :])[left]
    pos = labels[left]
    y = np.where(pos, 1.0, -1.0)
    alpha, slope = np.zeros(y.shape), y.copy()
    for _ in range(SHARED_STEPS):
        if not len(left):
            break
        each = np.arange(len(left))
        diagonal = K.diagonal(axis1=1, axis2=2)
        rises, falls = np.where(pos, alpha < C, alpha > 0), np.where(pos, alpha > 0, alpha < C)
        i = np.where(rises, slope, -np.inf).argmax(1)
        gap = slope[each, i][:, None] - np.where(falls, slope, np.inf)
        done = ~(gap.max(1) >= eps)
        if done.any():
            at = left[done]
            product = (x[at] @ asked[at][:, :, None])[:, :, 0]
            values = kernel.of_products(product, x_sq[at], np.square(asked[at]).sum(1)[:, None])
            found[at] = (values * (alpha * y)[done]).sum(1) + _intercepts(slope[done], rises[done], falls[done]) > 0
            left, K, pos, y, alpha, slope = (a[~done] for a in (left, K, pos, y, alpha, slope))
            continue
        row = K[each, i]
        curve = np.maximum(diagonal + diagonal[each, i][:, None] - 2.0 * row, TAU)
        j = (np.square(np.maximum(gap, 0.0)) / curve).argmax(1)
        room_i = np.where(pos[each, i], C - alpha[each, i], alpha[each, i])
        room_j = np.where(pos[each, j], alpha[each, j], C - alpha[each, j])
        step = np.minimum(gap[each, j] / curve[each, j], np.minimum(room_i, room_j))
        for k, direction, room in ((i, 1.0, room_i), (j, -1.0, room_j)):
            rising = pos[each, k] == (direction > 0)
            bound = np.where(rising, C, 0.0)
            alpha[each, k] = np.where(step == room, bound, alpha[each, k] + np.where(rising, step, -step))
        slope -= step[:, None] * (row - K[each, j])
    for at in left:
        found[at] = fit(x[at], labels[at], kernel, C, eps).predict(asked[at][None])[0]
    return found


def _intercepts(slope: np.ndarray, rises: np.ndarray, falls: np.ndarray) -> np.ndarray:
    """Per fit the mean slope of the rows between the bounds, else the middle of what the others allow."""
    free = rises & falls
    n = free.sum(1)
    mean = np.where(free, slope, 0.0).sum(1) / np.maximum(n, 1)
    low, high = np.where(rises, slope, -np.inf).max(1), np.where(falls, slope, np.inf).min(1)
    low, high = np.where(np.isfinite(low), low, high), np.where(np.isfinite(high), high, low)
    return np.where(n > 0, mean, (low + high) / 2)
