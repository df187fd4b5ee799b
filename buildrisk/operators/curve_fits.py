"""Least-squares fits of spend-curve families, with the data-sized work on executors.

A fit minimises the mean squared error of a curve f(x; theta) against points
(x, y), which enter as (x, count, sum y, sum y^2) with loss sum(f^2 cnt - 2 f sy + syy).
One pass sums all points in narrow cells of x.  Inside a cell a curve is as good as
the cubic through four of its values, so the cells' sums give the loss of any parameters
to about nine digits, whatever the number of points.  A grid search and a few Newton steps
on these sums, one task per group, find the best parameters.  Their exact loss is then
evaluated on every partition with numpy (``mapInPandas``).  Parameters may live on a log
scale and inside a box.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildrisk.functions.special import betainc
from buildrisk.sources.workspace import saved

Model = Callable[[np.ndarray, np.ndarray], np.ndarray]


def beta_cdf_model(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Beta CDF at x (n,) for parameter rows p (m, 2) -> (n, m)."""
    return betainc(p[None, :, 0], p[None, :, 1], x[:, None])


def logistic_model(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-p[None, :, 0] * (x[:, None] - p[None, :, 1])))


def gompertz_model(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.exp(-p[None, :, 0] * np.exp(-p[None, :, 1] * x[:, None]))


def power_model(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.power(x[:, None], p[None, :, 0])


@dataclass(frozen=True)
class Family:
    """A curve family: model, parameter box, log-scale flags and whether the box binds."""
    name: str
    model: Model
    lower: tuple[float, ...]
    upper: tuple[float, ...]
    log: tuple[bool, ...]
    bounded: bool = True


BETA = Family("beta", beta_cdf_model, (1e-3, 1e-3), (1e3, 1e3), (True, True), bounded=False)
LOGISTIC = Family("logistic", logistic_model, (0.05, -2.0), (50.0, 3.0), (True, False))
GOMPERTZ = Family("gompertz", gompertz_model, (0.01, 0.01), (100.0, 100.0), (True, True))
POWER = Family("power", power_model, (0.05,), (8.0,), (True,))


def point_statistics(points: DataFrame, group: str = "group_name") -> DataFrame:
    """(group, x, cnt, sy, syy) of single points: as ``collapse_points``, but without an exchange."""
    y = F.col("y")
    return points.select(group, "x", F.lit(1).alias("cnt"), y.alias("sy"), (y * y).alias("syy"))


def collapse_points(points: DataFrame, group: str = "group_name") -> DataFrame:
    """(group, x, cnt, sy, syy): exact sufficient statistics of squared loss per x."""
    return points.groupBy(group, "x").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))


def _to_internal(fam: Family, v: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(np.array(fam.log), np.log(v), v)


def _to_params(fam: Family, u: np.ndarray) -> np.ndarray:
    return np.where(np.array(fam.log), np.exp(u), u)


def _grid(centre: np.ndarray, half: np.ndarray, lo: np.ndarray, hi: np.ndarray, bounded: bool,
          steps: int) -> np.ndarray:
    axes = []
    for c, h, a, b in zip(centre, half, lo, hi):
        left, right = c - h, c + h
        if bounded:
            left, right = max(left, a), min(right, b)
        axes.append(np.linspace(left, right, steps))
    mesh = np.meshgrid(*axes, indexing="ij")
    return np.stack([m.ravel() for m in mesh], axis=1)


def _loss(fam: Family, part: pd.DataFrame, u: np.ndarray, kind: str) -> np.ndarray:
    """The loss of each candidate over rows (x, cnt) with, for 'sse', sy and syy."""
    params, total = _to_params(fam, u), np.zeros(len(u))
    columns = ("x", "cnt", "sy", "syy") if kind == "sse" else ("x", "cnt")
    values = [part[c].to_numpy(float) for c in columns]
    for lo in range(0, len(part), 2048):
        x, cnt, *sums = (v[lo:lo + 2048] for v in values)
        f = fam.model(x, params)
        f = np.where(np.isfinite(f), f, np.nan)
        if kind == "sse":
            sy, syy = sums
            total += (f * f * cnt[:, None] - 2 * f * sy[:, None] + syy[:, None]).sum(axis=0)
        else:
            total -= (f * cnt[:, None]).sum(axis=0)
    return total


def _losses_fn(fams: dict[str, Family], cands: dict[str, np.ndarray], group: str, kind: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[str, np.ndarray] = {}
        for b in batches:
            for g, part in b.groupby(group):
                if g in cands:
                    acc[g] = acc.get(g, 0.0) + _loss(fams[g], part, cands[g], kind)
        for g, loss in acc.items():
            yield pd.DataFrame({group: g, "cand": np.arange(len(loss)), "sse": loss})
    return run


CELL = 1 / 64  # width
KNOTS = np.arange(4) / 3  # places in a cell whose values fix the cubic


def _place(kind: str) -> Column:
    """Where x lies on the scale of the cells: its logit for curves from 0 to 1, else its logarithm."""
    if kind == "nll":
        return F.log("x")
    x = F.least(F.greatest("x", F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(x) - F.log1p(-x)


def _at_place(u: np.ndarray, kind: str) -> np.ndarray:
    return np.exp(u) if kind == "nll" else 1 / (1 + np.exp(-u))


def cell_sums(stats: DataFrame, group: str = "group_name", kind: str = "sse") -> DataFrame:
    """The statistics of all points per narrow cell, weighted by each point's share in the cell's cubic."""
    at = _place(kind) / CELL
    s = at - F.floor(at)
    shares = []
    for k in KNOTS:
        others = [o for o in KNOTS if o != k]
        shares.append(reduce(mul, [s - float(o) for o in others]) / float(np.prod(k - np.array(others))))
    columns = ("cnt", "sy", "syy") if kind == "sse" else ("cnt",)
    rows = stats.select(group, F.floor(at).alias("cell"), s.alias("s"), *columns, *[w.alias(f"w{i}") for i, w in enumerate(shares)])
    sums = [F.sum(c).alias(c) for c in columns] + [(F.sum(F.col("s") * F.col("cnt")) / F.sum("cnt")).alias("mean")]
    sums += [F.sum(F.col(f"w{i}") * F.col("sy" if kind == "sse" else "cnt")).alias(f"b{i}") for i in range(4)]
    if kind == "sse":
        sums += [F.sum(F.col(f"w{i}") * F.col(f"w{j}") * F.col("cnt")).alias(f"a{i}{j}") for i in range(4) for j in range(i + 1)]
    return rows.groupBy(group, "cell").agg(*sums)


def _cell_loss(fam: Family, cells: pd.DataFrame, u: np.ndarray, kind: str) -> np.ndarray:
    """The loss of each candidate over all points behind ``cells``."""
    cell, params = cells["cell"].to_numpy(float), _to_params(fam, u)
    f = [fam.model(_at_place((cell + k) * CELL, kind), params) for k in KNOTS]
    linear = sum(cells[f"b{i}"].to_numpy() @ f[i] for i in range(4))
    if kind == "nll":
        return -linear
    square = sum((1 if i == j else 2) * (cells[f"a{i}{j}"].to_numpy() @ (f[i] * f[j])) for i in range(4) for j in range(i + 1))
    return square - 2 * linear + cells["syy"].sum()


def _stencil(u: np.ndarray, h: float) -> np.ndarray:
    """``u``, a step of ``h`` up and down each axis, and one along each two axes."""
    axes = np.eye(len(u)) * h
    pairs = [axes[i] + axes[j] for i in range(len(u)) for j in range(i)]
    return u + np.array([0 * u, *axes, *-axes, *pairs])


def _newton(losses: np.ndarray, k: int, h: float) -> np.ndarray:
    """The way from the centre of a stencil to the minimum of the parabola through its losses."""
    if not np.isfinite(losses).all():
        return np.zeros(k)
    up, down, pairs = losses[1:k + 1], losses[k + 1:2 * k + 1], iter(losses[2 * k + 1:])
    slope = (up - down) / (2 * h)
    bend = np.diag(up + down - 2 * losses[0]) / h ** 2
    for i in range(k):
        for j in range(i):
            bend[i, j] = bend[j, i] = (next(pairs) - up[i] - up[j] + losses[0]) / h ** 2
    if np.linalg.eigvalsh(bend)[0] <= 0:
        return np.zeros(k)
    return np.clip(-np.linalg.solve(bend, slope), -10 * h, 10 * h)


def fit_family(stats: DataFrame, fam: Family, group: str = "group_name",
               rounds: int = 9, steps: int = 13, groups: Sequence[str] | None = None,
               kind: str = "sse", families: dict[str, Family] | None = None,
               cells: DataFrame | None = None) -> dict[str, tuple[np.ndarray, float, int]]:
    """Per group: (parameters, mean loss, points) minimising the loss of ``fam``.

    ``kind`` 'sse' minimises squared error over statistics of points
    (x, cnt, sy, syy); 'nll' minimises the negative log-likelihood where the
    model returns log densities and ``stats`` holds (x, cnt).  ``families`` may
    give a group its own box (data-dependent scales).  ``rounds`` and ``steps``
    are those of the grid search.  ``cells`` are the saved ``cell_sums`` of
    ``stats``, for callers that fit several families.
    """
    cells = saved(cell_sums(stats, group, kind)) if cells is None else cells
    counts = {r[0]: int(r[1]) for r in cells.groupBy(group).agg(F.sum("cnt")).collect()}
    names = [g for g in (groups if groups is not None else sorted(counts)) if counts.get(g)]
    if not names:
        return {}
    fams = {g: (families or {}).get(g, fam) for g in names}

    def near(cells: pd.DataFrame) -> pd.DataFrame:
        g = cells[group].iloc[0]
        means = cells.assign(x=_at_place((cells["cell"] + cells["mean"]) * CELL, kind))
        u, _ = _search(lambda c: _loss(fams[g], means, c, kind), fams[g], rounds, steps)
        return pd.DataFrame({group: [g], "u": [_polish(lambda c: _cell_loss(fams[g], cells, c, kind), fams[g], u).tolist()]})

    # One row per group, as are all results that follow.
    found = cells.where(F.col(group).isin(names)).groupBy(group).applyInPandas(near, f"{group} string, u array<double>")
    best = {r[group]: np.array([r.u]) for r in found.collect()}
    exact = stats.mapInPandas(_losses_fn(fams, best, group, kind), f"{group} string, cand long, sse double")
    losses = {r[group]: r.sse for r in exact.groupBy(group).agg(F.sum("sse").alias("sse")).collect()}
    return {g: (_to_params(fams[g], u[0]), losses[g] / counts[g], counts[g]) for g, u in best.items()
            if losses.get(g) is not None and np.isfinite(losses[g])}


def _polish(loss: Callable[[np.ndarray], np.ndarray], fam: Family, u: np.ndarray) -> np.ndarray:
    """The best parameters that a few Newton steps from ``u`` find."""
    lo, hi = (_to_internal(fam, np.array(v, float)) for v in (fam.lower, fam.upper))
    best_u, best = u, np.inf
    for h in (0.02, 0.01, 0.005, 0.005, 0.005):
        cands = _stencil(u, h)
        if fam.bounded:
            cands = np.clip(cands, lo, hi)
        losses = loss(cands)
        if np.isfinite(losses).any() and np.nanmin(losses) < best:
            best_u, best = cands[np.nanargmin(losses)], np.nanmin(losses)
        step = _newton(losses, len(u), h) if np.array_equal(cands, _stencil(u, h)) else np.zeros(len(u))
        u = u + step if np.any(step) else best_u
    if fam.bounded:
        u = np.clip(u, lo, hi)
    return u if loss(u[None, :])[0] < best else best_u


def _search(loss: Callable[[np.ndarray], np.ndarray], fam: Family, rounds: int, steps: int) -> tuple[np.ndarray, float]:
    """The best candidate of a grid that narrows around the best one so far, and its loss."""
    lo = _to_internal(fam, np.array(fam.lower, float))
    hi = _to_internal(fam, np.array(fam.upper, float))
    centre, half = (lo + hi) / 2, (hi - lo) / 2
    best_u, best = centre, np.inf
    for _ in range(rounds):
        cands = _grid(centre, half, lo, hi, fam.bounded, steps)
        losses = loss(cands)
        losses = np.where(np.isfinite(losses), losses, np.inf)
        i = int(np.argmin(losses))
        if losses[i] < best:
            best_u, best = cands[i], float(losses[i])
        at_edge = (np.abs(best_u - (centre - half)) < 1e-12) | \
            (np.abs(best_u - (centre + half)) < 1e-12)
        shrink = np.where(at_edge & (not fam.bounded), 1.0, 0.3)
        centre, half = best_u, half * shrink
    return best_u, best


def fit_local(x: np.ndarray, y: np.ndarray, fam: Family, rounds: int = 9,
              steps: int = 13) -> tuple[np.ndarray, float]:
    """The grid search alone, on in-memory points (for small, bounded groups)."""
    def loss(cands: np.ndarray) -> np.ndarray:
        return ((fam.model(x, _to_params(fam, cands)) - y[:, None]) ** 2).sum(axis=0)

    u, best = _search(loss, fam, rounds, steps)
    return _to_params(fam, u), best / len(x)


STEEPNESS = (1.0, 3.0)  # largest log parameter of flat and of bent curves
STARTS = len(STEEPNESS) + 1


def fit_beta_curves(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, steps: int = 25, rounds: int = 60
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Beta CDF of each of many small series: parameters, mean squared error, and its value at every point.

    ``x`` and ``y`` hold the points of one series after the other, ``sizes`` their numbers.  Each
    series starts at the best candidates of a common grid among flat, bent and steep curves, as each
    of these may have its own minimum.  Damped Gauss-Newton steps then improve all starts at once.
    """
    fam, first = BETA, np.cumsum(sizes) - sizes
    lo, hi = (_to_internal(fam, np.array(v, float)) for v in (fam.lower, fam.upper))
    grid = _grid((lo + hi) / 2, (hi - lo) / 2, lo, hi, True, steps)
    cells, cell = np.unique(np.round(x * 512), return_inverse=True)
    table = fam.model(np.clip(cells / 512, 1e-6, 1 - 1e-6), _to_params(fam, grid))
    u, best = np.zeros((STARTS, len(sizes), len(lo))), np.full((STARTS, len(sizes)), np.inf)
    for g, values in zip(grid, table.T):
        kind = int(np.searchsorted(STEEPNESS, g.max()))
        loss = np.add.reduceat((values[cell] - y) ** 2, first)
        better = loss < best[kind]
        u[kind, better], best[kind, better] = g, loss[better]
    series, u = len(sizes), u.reshape(-1, len(lo))
    x, y, sizes = np.tile(x, STARTS), np.tile(y, STARTS), np.tile(sizes, STARTS)
    first = np.cumsum(sizes) - sizes

    def curve(u: np.ndarray, at: np.ndarray, points: np.ndarray) -> np.ndarray:
        return betainc(*np.repeat(_to_params(fam, u), sizes[at], axis=0).T, x[points])

    every, h = np.arange(len(sizes)), 1e-5
    fitted = curve(u, every, np.arange(len(x)))
    best = np.add.reduceat((fitted - y) ** 2, first)
    damping, left = np.full(len(sizes), 1e-3), every
    for _ in range(rounds):
        points = np.flatnonzero(np.repeat(np.isin(every, left), sizes))
        starts = np.cumsum(sizes[left]) - sizes[left]
        off = fitted[points] - y[points]
        slopes = np.stack([(curve(u[left] + h * e, left, points) - fitted[points]) / h for e in np.eye(len(lo))], axis=1)
        bend = np.add.reduceat(slopes[:, :, None] * slopes[:, None, :], starts)
        diagonal = np.einsum("nii->ni", bend)
        diagonal += damping[left, None] * diagonal + 1e-12  # flat curves have no slope
        step = -np.linalg.solve(bend, np.add.reduceat(slopes * off[:, None], starts)[:, :, None])[:, :, 0]
        step = np.clip(step, -1.0, 1.0)
        tried = curve(u[left] + step, left, points)
        loss = np.add.reduceat((tried - y[points]) ** 2, starts)
        better = loss < best[left]
        gain = np.where(better, best[left] - loss, np.inf)
        kept = np.repeat(better, sizes[left])
        fitted[points[kept]] = tried[kept]
        u[left[better]] += step[better]
        best[left[better]] = loss[better]
        damping[left] *= np.where(better, 0.2, 8.0)
        left = left[(gain > 1e-12 + 1e-9 * best[left]) & (damping[left] < 1e8)]
        if not len(left):
            break
    kind, own = np.argmin(best.reshape(STARTS, series), axis=0), np.arange(series)
    chosen, sizes = kind * series + own, sizes[:series]
    values = fitted.reshape(STARTS, -1)[np.repeat(kind, sizes), np.arange(sizes.sum())]
    return _to_params(fam, u[chosen]), best[chosen] / sizes, values
