"""Feature scaling: Yeo-Johnson power transform, z-scores and min-max scaling.

Statistics (lambdas, means, deviations, bounds) are single-row global aggregates that
are broadcast back; no feature row ever leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.stats import fitted_values


def yeo_johnson_expr(x: Column, lam: float | Column) -> Column:
    """The Yeo-Johnson transform of ``x`` (Yeo and Johnson, 2000).

    ``lam`` may be a number or a column; the limits at lambda 0 and 2 use logarithms.
    """
    lam_c = F.lit(float(lam)) if isinstance(lam, (int, float)) else lam
    eps = F.lit(1e-12)
    pos = F.when(F.abs(lam_c) < eps, F.log1p(x)).otherwise(F.expm1(lam_c * F.log1p(x)) / lam_c)
    two = F.lit(2.0) - lam_c
    neg = F.when(F.abs(two) < eps, -F.log1p(-x)).otherwise(-F.expm1(two * F.log1p(-x)) / two)
    return F.when(x >= 0, pos).otherwise(neg)


def _grid(center: float, half_width: float, points: int) -> list[float]:
    step = 2 * half_width / (points - 1)
    return [center - half_width + i * step for i in range(points)]


def yeo_johnson_lambdas(df: DataFrame, columns: Sequence[str], points: int = 41,
                        start_half_width: float = 5.0, tolerance: float = 1e-5,
                        max_passes: int = 1000) -> dict[str, float]:
    """Maximum-likelihood lambda per column.

    Each pass evaluates the profile log-likelihood
    ``-(n/2) ln var_pop(y) + (lambda - 1) sum(sign(x) ln(1 + |x|))`` on a grid of lambdas for
    all columns at once.  The executors transform each Arrow batch for every grid
    point with NumPy and return shifted sums and sums of squares (shifted by the
    transform of the column mean, which keeps the variance free of cancellation); only
    those sums reach the driver.  The grid then narrows around the best value (or
    shifts when the best value lies on an edge of the first window).
    """
    from segmentkit.operators.clustering import batch_sums

    cols = list(columns)
    xs = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist()
    try:
        base = xs.agg(F.count(F.lit(1)).alias("n"),
                      *[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[F.sum(F.signum(F.col(c)) * F.log1p(F.abs(F.col(c)))).alias(f"s_{c}") for c in cols]).first()
        n = base["n"]
        if n == 0:
            return {c: 1.0 for c in cols}
        jac = {c: base[f"s_{c}"] or 0.0 for c in cols}
        mean = {c: base[f"m_{c}"] or 0.0 for c in cols}
        state = {c: (0.0, start_half_width) for c in cols}
        done: dict[str, float] = {}
        for _ in range(max_passes):
            active = [c for c in cols if c not in done]
            if not active:
                break
            grids = {c: np.array(_grid(state[c][0], state[c][1], points)) for c in active}
            shifts = {c: _yj_numpy(np.array([mean[c]]), grids[c])[0] for c in active}
            positions = [cols.index(c) for c in active]

            def kernel(x, grids=grids, shifts=shifts, active=active, positions=positions):
                def transform(v, lams):
                    v = v[:, None]
                    lam = lams[None, :]
                    pos = np.where(np.abs(lam) < 1e-12, np.log1p(np.maximum(v, 0.0)),
                                   np.expm1(lam * np.log1p(np.maximum(v, 0.0))) / np.where(np.abs(lam) < 1e-12, 1.0, lam))
                    two = 2.0 - lam
                    neg = np.where(np.abs(two) < 1e-12, -np.log1p(np.maximum(-v, 0.0)),
                                   -np.expm1(two * np.log1p(np.maximum(-v, 0.0))) / np.where(np.abs(two) < 1e-12, 1.0, two))
                    return np.where(v >= 0, pos, neg)
                out = []
                with np.errstate(over="ignore", invalid="ignore"):
                    for c, p in zip(active, positions):
                        y = transform(x[:, p], grids[c]) - shifts[c][None, :]
                        out.append(y.sum(axis=0))
                        out.append((y * y).sum(axis=0))
                return np.concatenate(out)

            sums = batch_sums(xs, cols, kernel, 2 * points * len(active))
            for j, c in enumerate(active):
                s1 = sums[2 * points * j:2 * points * j + points]
                s2 = sums[2 * points * j + points:2 * points * (j + 1)]
                var = s2 / n - (s1 / n) ** 2
                best_i, best_ll = 0, -math.inf
                for i, lam in enumerate(grids[c]):
                    if not math.isfinite(var[i]) or var[i] <= 0:
                        continue
                    ll = -0.5 * n * math.log(var[i]) + (lam - 1.0) * jac[c]
                    if ll > best_ll:
                        best_i, best_ll = i, ll
                _, half = state[c]
                step = 2 * half / (points - 1)
                best = float(grids[c][best_i])
                if best_i in (0, points - 1) and half >= start_half_width:
                    state[c] = (best, half)
                    continue
                if step <= tolerance:
                    done[c] = best
                else:
                    state[c] = (best, step)
        if len(done) < len(cols):
            raise RuntimeError(f"the search for lambda did not settle in {max_passes} passes")
        return done
    finally:
        xs.unpersist()


def _yj_numpy(v: np.ndarray, lams: np.ndarray) -> np.ndarray:
    """Yeo-Johnson transform of values ``v`` for each lambda (rows: values, columns: lambdas)."""
    v = v[:, None].astype(np.float64)
    lam = lams[None, :]
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        safe = np.where(np.abs(lam) < 1e-12, 1.0, lam)
        pos = np.where(np.abs(lam) < 1e-12, np.log1p(np.maximum(v, 0.0)),
                       np.expm1(lam * np.log1p(np.maximum(v, 0.0))) / safe)
        two = 2.0 - lam
        safe_two = np.where(np.abs(two) < 1e-12, 1.0, two)
        neg = np.where(np.abs(two) < 1e-12, -np.log1p(np.maximum(-v, 0.0)),
                       -np.expm1(two * np.log1p(np.maximum(-v, 0.0))) / safe_two)
    return np.where(v >= 0, pos, neg)


def apply_yeo_johnson(df: DataFrame, lambdas: dict[str, float], suffix: str = "_yj") -> DataFrame:
    """Add ``<col><suffix>`` for every column of ``lambdas``."""
    return df.withColumns({f"{c}{suffix}": yeo_johnson_expr(F.col(c).cast("double"), lam)
                           for c, lam in lambdas.items()})


def yeo_johnson(lrfm: DataFrame, columns: Sequence[str] = ("length", "frequency", "monetary")) -> DataFrame:
    """Yeo-Johnson transform of the chosen LRFM columns; recency passes unchanged."""
    lambdas = yeo_johnson_lambdas(lrfm, columns)
    out = apply_yeo_johnson(lrfm, lambdas)
    return out.select("member_id", "length_yj", "recency", "frequency_yj", "monetary_yj")


def z_scores(df: DataFrame, columns: Sequence[str], names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """(x - mean) / population sd per column; a constant column gives 0."""
    stats = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(columns)])
    s = fitted_values(stats)
    exprs = []
    for i, (c, name) in enumerate(zip(columns, names)):
        sd = s[f"_s{i}"]
        exprs.append(F.when(sd > 0, (F.col(c) - s[f"_m{i}"]) / sd).otherwise(F.lit(0.0)).alias(name))
    return df.select(*keep, *exprs)


def z_score(yj: DataFrame) -> DataFrame:
    """Standardise the transformed customer features."""
    return z_scores(yj, ["length_yj", "recency", "frequency_yj", "monetary_yj"],
                    ["z_length", "z_recency", "z_frequency", "z_monetary"], ["member_id"])


def min_max_exprs(columns: Sequence[str], cost: Sequence[str] = (), prefix: str = "_",
                  bounds: dict[str, Column] | None = None) -> tuple[list[Column], list[Column]]:
    """Aggregates for bounds and the scaling expressions that use them.

    The bounds are columns named ``<prefix>lo_<c>`` / ``<prefix>hi_<c>``, or taken from
    ``bounds`` (for example scalar subqueries) under the same names.
    """
    aggs, exprs = [], []
    for c in columns:
        if bounds is not None:
            lo, hi = bounds[f"{prefix}lo_{c}"], bounds[f"{prefix}hi_{c}"]
        else:
            lo, hi = F.col(f"{prefix}lo_{c}"), F.col(f"{prefix}hi_{c}")
        aggs += [F.min(c).alias(f"{prefix}lo_{c}"), F.max(c).alias(f"{prefix}hi_{c}")]
        num = (hi - F.col(c)) if c in cost else (F.col(c) - lo)
        exprs.append(F.when(hi > lo, num / (hi - lo)).otherwise(F.lit(0.0)).cast("double").alias(c))
    return aggs, exprs


def min_max(df: DataFrame, columns: Sequence[str], cost: Sequence[str] = (), keep: Sequence[str] = (),
            by: Sequence[str] = ()) -> DataFrame:
    """Scale columns to [0, 1]; cost columns are reversed; a constant column gives 0.

    With ``by`` the bounds are computed per group and joined back (one row per group).
    """
    if by:
        aggs, exprs = min_max_exprs(columns, cost)
        bounds = df.groupBy(*by).agg(*aggs)
        return df.join(bounds, list(by)).select(*by, *keep, *exprs)
    aggs, _ = min_max_exprs(columns, cost)
    _, exprs = min_max_exprs(columns, cost, bounds=fitted_values(df.agg(*aggs)))
    return df.select(*keep, *exprs)
