"""Clustering, cluster validity, labelling and profiles.

Model fits keep the points on the executors: every iteration is one aggregate over
the feature table whose result is the model parameters (k x d centres), which are fed
back into the next iteration as literals.  Only those parameters reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.functions.stats import fitted_values
from segmentkit.operators.distances import distance_sums
from segmentkit.operators.kmeans import kmeans_restarts
from segmentkit.operators.ordering import ordered_prefix_sum

Z_COLS = ("z_length", "z_recency", "z_frequency", "z_monetary")
RAW_COLS = ("length", "recency", "frequency", "monetary")
EPS = float(np.finfo(np.float64).eps)
UP, DOWN = "↑", "↓"


# ---------------------------------------------------------------------------------
# k-means
# ---------------------------------------------------------------------------------
def _sq_dist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols[1:], centre[1:])),
               (F.col(cols[0]) - F.lit(float(centre[0]))) ** 2)


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """0-based index of the nearest centre (Euclidean); ties go to the lower index."""
    dists = F.array(*[_sq_dist(cols, c) for c in centres])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def batch_sums(points: DataFrame, cols: Sequence[str], kernel, width: int) -> np.ndarray:
    """Sum of ``kernel(X)`` over all Arrow batches of ``points[cols]``.

    ``kernel`` maps an (n x d) float array to a vector of ``width`` sums.  It runs on
    the executors inside ``mapInPandas``; each task emits one row of partial sums, so
    the driver receives one row of ``width`` numbers per partition, never the points.
    The plan has the same shape on every call, so iterative fits that change only
    the model parameters (captured by ``kernel``) do not re-plan large expressions.
    """
    names = [f"s{i}" for i in range(width)]
    schema = ", ".join(f"{n} double" for n in names)

    def run(batches):
        acc = np.zeros(width, dtype=np.float64)
        for pdf in batches:
            if len(pdf):
                acc += kernel(pdf[list(cols)].to_numpy(dtype=np.float64))
        yield pd.DataFrame([acc], columns=names)

    rows = points.select(*cols).mapInPandas(run, schema).collect()
    return np.array([[r[n] for n in names] for r in rows], dtype=np.float64).reshape(-1, width).sum(axis=0)


def kmeans_fits(points: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int = 42,
                key: str = "member_id") -> dict[int, list[list[float]]]:
    """Centres of a k-means partition per k that is a fixed point of Lloyd's iteration, from one seeded start each.

    A k above the number of distinct points has no fit.
    """
    fits = kmeans_restarts(points, cols, [(k, seed) for k in ks], key)
    return {k: fit.centres.tolist() for (k, _), fit in fits.items()}


def assign_clusters(points: DataFrame, cols: Sequence[str], centres: list[list[float]],
                    order_by: str | None = None, key: str = "member_id") -> DataFrame:
    """Label each point with its nearest centre; optionally renumber clusters 0.. by the
    ascending mean of ``order_by`` (a column of ``points``)."""
    labelled = points.withColumn("cluster_id", nearest_centre(cols, centres))
    if order_by is None:
        return labelled
    means = labelled.groupBy("cluster_id").agg(F.avg(order_by).alias("_o"))
    order = means.select("cluster_id", (F.row_number().over(Window.orderBy("_o", "cluster_id")) - 1)
                         .cast("int").alias("_new"))
    return (labelled.join(F.broadcast(order), "cluster_id")
            .drop("cluster_id").withColumnRenamed("_new", "cluster_id"))


# ---------------------------------------------------------------------------------
# silhouette (exact and anchor-sampled) and Davies-Bouldin
# ---------------------------------------------------------------------------------
def _tile(rows: pa.Table, width: int) -> pa.Table:
    """Sums of the distances from each anchor of a tile to its points, per cluster of every ``k_value``."""

    def unpacked(name: str) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
        held = rows[name].combine_chunks().flatten()
        x, labels = (held.field(c).flatten().to_numpy(zero_copy_only=False).reshape(len(held), -1) for c in ("x", "labels"))
        return held, x, labels

    held, anchors, _ = unpacked("anchors")
    _, points, labels = unpacked("points")
    sums = distance_sums(anchors, points, labels, width)
    return pa.table([held.field("member_id"), held.field("at"), *map(pa.array, sums.T.copy())],
                    names=["member_id", "at", *[f"s{i}" for i in range(width)]])


def _place_on_curve(cols: Sequence[str]) -> Column:
    """A number that is mostly close for close points: their coordinates' bits in turn, then a hash that parts equal ones."""
    bits = max(1, 36 // len(cols))
    steps = [F.floor((F.atan(F.col(c).cast("double")) / math.pi + 0.5) * (1 << bits)).cast("long") for c in cols]
    turns = [F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), 24 + bit * len(cols) + i)
             for bit in range(bits) for i, step in enumerate(steps)]
    return reduce(Column.__add__, turns, F.pmod(F.xxhash64("member_id"), F.lit(1 << 24)))


def silhouette_per_anchor(points: DataFrame, anchors: DataFrame, cols: Sequence[str] = Z_COLS,
                          block_rows: int = 65_536) -> DataFrame:
    """Silhouette value ``s`` of every anchor against all points of the same ``k_value``.

    ``points`` and ``anchors`` hold (k_value, member_id, cluster_id, *cols).  Members with their clusters of every
    ``k_value`` are packed into blocks, anchors and points each into as many as they need.  Each block of anchors meets
    each block of points in a task of its own, which reduces the distances to sums per anchor and cluster
    (``distance_sums``).  So a distance is computed once whatever the number of segmentations, and a point is sent once
    per block of anchors.  A block of many members holds close ones, as those far apart take far less work.
    For more than about 16,000 members the sums have a relative error of up to about 1e-5; below, they are exact.
    """
    found = points.groupBy("k_value", "cluster_id").count().orderBy("k_value", "cluster_id").collect()
    if not found:
        return anchors.select("k_value", "member_id", F.lit(0.0).alias("s")).limit(0)
    place = {(row.k_value, row.cluster_id): i for i, row in enumerate(found)}
    ks = sorted({row.k_value for row in found})
    label = F.coalesce(*[F.when((F.col("k_value") == k) & (F.col("cluster_id") == c), i) for (k, c), i in place.items()])

    at = F.xxhash64(*cols).alias("at")  # tells apart a member's points where segmentations use different ones

    def packed(frame: DataFrame, blocks: int, name: str) -> DataFrame:
        labels = F.array(*[F.coalesce(F.max(F.when(F.col("k_value") == k, label)), F.lit(-1)) for k in ks])
        wide = frame.groupBy("member_id", *cols).agg(labels.alias("labels"))
        row = F.struct("member_id", at, F.array(*[F.col(c).cast("double") for c in cols]).alias("x"), "labels")
        block = F.pmod(F.xxhash64("member_id"), F.lit(blocks))
        if blocks > 1 and per_k > block_rows:
            curve = _place_on_curve(cols)
            ends = frame.agg(F.percentile_approx(curve, [i / blocks for i in range(1, blocks)], 100 * blocks)).first()[0]
            block = F.size(F.filter(F.lit(ends), lambda end: end < curve)).cast("long")
        return wide.groupBy(block.alias(f"{name}_block")).agg(F.collect_list(row).alias(name))

    per_k = max(sum(row["count"] for row in found if row.k_value == k) for k in ks)
    most = anchors.groupBy("k_value").count().agg(F.max("count")).first()[0] or 0
    anchor_blocks = max(1, math.ceil(most / block_rows))
    # at least a tile per core, also for few members
    cores = points.sparkSession.sparkContext.defaultParallelism
    point_blocks = max(1, math.ceil(per_k / block_rows), min(math.ceil(cores / anchor_blocks), math.ceil(per_k / 100)))
    left = packed(anchors, anchor_blocks, "anchors").withColumn(
        "points_block", F.explode(F.expr(f"sequence(0L, {point_blocks - 1}L)")))
    right = packed(points, point_blocks, "points").withColumn(
        "anchors_block", F.explode(F.expr(f"sequence(0L, {anchor_blocks - 1}L)")))
    # a fixed number of tasks, since adaptive execution goes by bytes and would put many of these costly tiles into one
    pairs = anchor_blocks * point_blocks
    left, right = (side.repartition(min(4 * pairs, pairs + 1_000), "anchors_block", "points_block") for side in (left, right))
    tiles = left.join(right, ["anchors_block", "points_block"])
    width, names = len(found), [f"s{i}" for i in range(len(found))]
    sums = tiles.groupBy("anchors_block", "points_block").applyInArrow(
        lambda rows: _tile(rows, width), "member_id long, at long, " + ", ".join(f"{c} double" for c in names))
    sums = sums.groupBy("member_id", "at").agg(*[F.sum(c).alias(c) for c in names])

    known = anchors.select("k_value", "member_id", at, label.alias("own")).join(sums, ["member_id", "at"])
    total, count = F.array(*names), F.array(*[F.lit(row["count"]) for row in found])
    same_k = {k: [i for (j, _), i in place.items() if j == k] for k in ks}
    own_sum, own_count = F.get(total, F.col("own")), F.get(count, F.col("own"))
    others = F.coalesce(*[F.when(F.col("k_value") == k, F.array_min(F.array(
        *[F.when(F.col("own") != i, F.col(f"s{i}") / F.lit(found[i]["count"])) for i in at]))) for k, at in same_k.items()])
    a = F.try_divide(own_sum, own_count - 1)
    # points that all coincide have no distances to compare: 0
    s = F.when((own_count <= 1) | F.col("b").isNull(), F.lit(0.0)).otherwise(
        F.try_divide(F.col("b") - a, F.greatest(a, F.col("b"))))
    return known.withColumn("b", others).select("k_value", "member_id", F.coalesce(s, F.lit(0.0)).alias("s"))


def silhouette(points: DataFrame, cols: Sequence[str] = Z_COLS) -> DataFrame:
    """Exact mean Euclidean silhouette per ``k_value`` (0 when there is one cluster)."""
    per = silhouette_per_anchor(points, points, cols)
    return per.groupBy("k_value").agg(F.avg("s").alias("silhouette")) \
        .select(F.col("k_value").cast("int"), "silhouette")


def sample_anchors(points: DataFrame, fraction: float = 0.01, minimum: int = 1000,
                   seed: int = 7) -> DataFrame:
    """A deterministic hash sample of points: a fixed share of the id hash space.

    The share starts at ``fraction`` (or ``minimum / n`` when that is larger) and grows
    until every ``k_value`` has at least ``minimum`` anchors or all its points.
    """
    h = (F.abs(F.xxhash64(F.col("member_id"), F.lit(seed))) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    with_h = points.withColumn("_h", h)
    sizes = {r["k_value"]: r["n"] for r in points.groupBy("k_value").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = max(sizes.values()) if sizes else 0
    share = min(1.0, max(fraction, minimum / n if n else 1.0))
    while share < 1.0:
        got = {r["k_value"]: r["n"] for r in with_h.filter(F.col("_h") < share)
               .groupBy("k_value").agg(F.count(F.lit(1)).alias("n")).collect()}
        if all(got.get(k, 0) >= min(minimum, sizes[k]) for k in sizes):
            break
        share = min(1.0, share * 1.25)
    return with_h.filter(F.col("_h") < share).drop("_h")


def sampled_silhouette(points: DataFrame, cols: Sequence[str] = Z_COLS, fraction: float = 0.01,
                       minimum: int = 1000) -> DataFrame:
    """Silhouette estimated over hash-sampled anchors, each scored against all points."""
    anchors = sample_anchors(points, fraction, minimum)
    per = silhouette_per_anchor(points, anchors, cols)
    return per.groupBy("k_value").agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("anchors")) \
        .select(F.col("k_value").cast("int"), "silhouette", "anchors")


def sampled_silhouette_error(values: DataFrame, anchors: Sequence[int]) -> DataFrame:
    """How far the mean of ``anchors`` silhouette values lies from the mean of all, with its three-sigma bound.

    ``values`` holds the exact value ``s`` of every member (``silhouette_per_anchor``).  The sample is the
    first members by a hash of their id, so a smaller sample is part of every larger one.
    """
    whole = values.groupBy("k_value").agg(F.count(F.lit(1)).alias("N"), F.avg("s").alias("silhouette"),
                                          F.stddev_pop("s").alias("sigma"))
    sizes = {row.k_value: row["N"] for row in whole.select("k_value", "N").collect()}
    share = (max(anchors) + 8 * math.sqrt(max(anchors)) + 8) / max(sizes.values(), default=1)
    while True:  # a share of the hashes that surely holds the sample, so that not all members are ordered
        near = values.filter(F.xxhash64("member_id") / float(1 << 64) + 0.5 <= share)
        held = dict(map(tuple, near.groupBy("k_value").count().collect()))
        if all(held.get(k, 0) >= min(n, max(anchors)) for k, n in sizes.items()):
            break
        share *= 2
    order = Window.partitionBy("k_value").orderBy(F.xxhash64("member_id"), "member_id")
    first = near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= max(anchors))
    sampled = first.withColumn("anchors", F.explode(F.array(*[F.lit(n).cast("bigint") for n in anchors]))).filter(
        "place <= anchors").groupBy("k_value", "anchors").agg(F.avg("s").alias("sample"))
    n, total = F.col("anchors"), F.col("N")
    complete = n >= total
    mean = F.when(complete, F.col("silhouette")).otherwise(F.col("sample"))
    bound = F.when(complete, F.lit(0.0)).otherwise(3 * F.col("sigma") * F.sqrt((total - n) / (n * (total - 1))))
    return sampled.join(F.broadcast(whole), "k_value").select(
        F.col("k_value").cast("int"), "anchors", "silhouette", mean.alias("sampled_silhouette"),
        F.abs(F.col("silhouette") - mean).alias("abs_error"), bound.alias("error_bound"))


def anchors_needed(values: DataFrame, error: float) -> DataFrame:
    """The smallest number of anchors per ``k_value`` whose three-sigma bound is at most ``error``."""
    whole = values.groupBy("k_value").agg(F.count(F.lit(1)).alias("N"), F.stddev_pop("s").alias("sigma"))
    allowed = F.coalesce(F.try_divide(F.lit(error), 3 * F.col("sigma")), F.lit(float("inf")))
    needed = F.ceil(F.col("N") / (1 + (F.col("N") - 1) * allowed * allowed))
    return whole.select(F.col("k_value").cast("int"), F.when(F.col("N") == 1, 1).otherwise(
        F.greatest(needed, F.lit(1))).cast("bigint").alias("anchors"))


def davies_bouldin(points: DataFrame, cols: Sequence[str] = Z_COLS) -> DataFrame:
    """Davies-Bouldin index per ``k_value``; one cluster gives null."""
    cent = points.groupBy("k_value", "cluster_id").agg(*[F.avg(c).alias(f"c_{c}") for c in cols])
    dist = F.sqrt(sum(((F.col(c) - F.col(f"c_{c}")) ** 2 for c in cols[1:]), (F.col(cols[0]) - F.col(f"c_{cols[0]}")) ** 2))
    scatter = (points.join(F.broadcast(cent), ["k_value", "cluster_id"])
               .groupBy("k_value", "cluster_id").agg(F.avg(dist).alias("S")))
    info = cent.join(scatter, ["k_value", "cluster_id"])
    other = info.select("k_value", F.col("cluster_id").alias("j"), F.col("S").alias("Sj"),
                        *[F.col(f"c_{c}").alias(f"o_{c}") for c in cols])
    sep = F.sqrt(sum(((F.col(f"c_{c}") - F.col(f"o_{c}")) ** 2 for c in cols[1:]),
                     (F.col(f"c_{cols[0]}") - F.col(f"o_{cols[0]}")) ** 2))
    ratio = F.try_divide(F.col("S") + F.col("Sj"), sep)  # clusters with one centre have no ratio
    pairs = info.join(other, "k_value").filter(F.col("cluster_id") != F.col("j"))
    worst = pairs.groupBy("k_value", "cluster_id").agg(F.max(ratio).alias("r"))
    scenarios = info.select("k_value").distinct()
    return scenarios.join(worst, "k_value", "left").groupBy("k_value").agg(F.avg("r").alias("davies_bouldin")) \
        .select(F.col("k_value").cast("int"), "davies_bouldin")


def kmeans_sweep(points: DataFrame, ks: Sequence[int] = range(2, 9), cols: Sequence[str] = Z_COLS,
                 seed: int = 42) -> DataFrame:
    """Silhouette and Davies-Bouldin index of a k-means fit for each k; k is not chosen."""
    labelled = None
    fits = kmeans_fits(points, cols, list(ks), seed)
    for k, centres in fits.items():
        part = assign_clusters(points, cols, centres).withColumn("k_value", F.lit(k))
        labelled = part if labelled is None else labelled.unionByName(part)
    labelled = labelled.select("k_value", "member_id", "cluster_id", *cols)
    sil = silhouette(labelled, cols)
    dbi = davies_bouldin(labelled, cols)
    return (sil.join(dbi, "k_value", "left")
            .select(F.col("k_value").alias("k"), "silhouette", F.coalesce("davies_bouldin", F.lit(0.0)).alias("davies_bouldin")))


# ---------------------------------------------------------------------------------
# PCA
# ---------------------------------------------------------------------------------
def pca_projection(points: DataFrame, cols: Sequence[str] = Z_COLS, key: str = "member_id") -> DataFrame:
    """Scores on the two leading principal components of the population covariance.

    Each component is signed so that its largest-magnitude loading is positive; the
    variance ratios are eigenvalue / trace.  The d x d covariance is one aggregate.
    """
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.avg(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(cols)
             for j, b in enumerate(cols) if j >= i]
    r = points.agg(*aggs).first()
    mean = np.array([r[f"m{i}"] or 0.0 for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = (r[f"p{i}_{j}"] or 0.0) - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    trace = float(np.trace(cov)) or 1.0
    comps = []
    for k in range(2):
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    proj = [sum((F.lit(float(v[i])) * (F.col(c) - F.lit(float(mean[i]))) for i, c in enumerate(cols)), F.lit(0.0))
            for v in comps]
    return points.select(key, proj[0].alias("pc1"), proj[1].alias("pc2"),
                         F.lit(float(vals[0] / trace)).alias("ratio1"), F.lit(float(vals[1] / trace)).alias("ratio2"))


# ---------------------------------------------------------------------------------
# fuzzy c-means (Bezdek, 1981), m = 2
# ---------------------------------------------------------------------------------
def _memberships(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> list[Column]:
    inv = [F.lit(1.0) / F.greatest(_sq_dist(cols, v), F.lit(EPS * EPS)) for v in centres]
    total = sum(inv[1:], inv[0])
    return [w / total for w in inv]


def point_summary(points: DataFrame, cols: Sequence[str], width: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Means and sizes of the groups of points that share a cell of a grid.

    The grid bounds their number, whatever the number of points, and every point counts.
    """
    cells = [F.floor(F.col(c) / F.lit(width)) for c in cols]
    rows = points.groupBy(*cells).agg(F.count(F.lit(1)), *[F.avg(c) for c in cols]).collect()
    rows = np.array([tuple(row)[len(cols):] for row in rows], dtype=np.float64).reshape(-1, len(cols) + 1)
    return rows[:, 1:], rows[:, 0]


def _summary_fcm(means: np.ndarray, sizes: np.ndarray, c: int, order: int, tol: float, max_steps: int) -> np.ndarray:
    """Fuzzy c-means (m = 2) on summarised points, used as the start of the distributed fit."""
    if not len(means):
        return np.zeros((c, means.shape[1]))
    ranked = np.argsort(means[:, order], kind="stable")
    parts = np.searchsorted(np.cumsum(sizes[ranked]), sizes.sum() * np.arange(c) / c, "right")
    centres = means[ranked[np.minimum(parts, len(ranked) - 1)]] + 1e-3 * np.arange(c)[:, None]
    for _ in range(max_steps):
        inv = 1.0 / np.maximum(((means[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), EPS * EPS)
        weight = (inv / inv.sum(axis=1, keepdims=True)) ** 2 * sizes[:, None]
        moved = (weight.T @ means) / np.maximum(weight.sum(axis=0), EPS)[:, None]
        step, centres = np.abs(moved - centres).max(), moved
        if step < tol:
            break
    return centres


def fuzzy_cmeans_fit(points: DataFrame, cs: Sequence[int], cols: Sequence[str] = Z_COLS,
                     tol: float = 1e-5, max_steps: int = 10_000,
                     order_col: str = "z_monetary") -> dict[int, list[list[float]]]:
    """Centres per c such that one more update moves the memberships by less than ``tol``.

    All values of c advance together.  One pass over the cached points per step yields,
    for every c, the u^2-weighted sums that give the next centres and the squared
    Frobenius norm of the change of U made by the last update (recomputed from the
    current and previous centres, so U is never stored).  Clusters are returned in
    ascending order of their ``order_col`` centre.
    """
    cached = points.select(*cols).persist()
    d = len(cols)
    try:
        summary = point_summary(cached, cols)
        current = {c: _summary_fcm(*summary, c, list(cols).index(order_col), tol / 10, max_steps) for c in cs}
        previous: dict[int, np.ndarray] = {}
        done: dict[int, np.ndarray] = {}
        for _ in range(max_steps + 1):
            active = [c for c in cs if c not in done]
            if not active:
                break
            cur = {c: current[c] for c in active}
            prev = {c: previous.get(c) for c in active}
            width = sum(c * (d + 1) + 1 for c in active)

            def kernel(x, cur=cur, prev=prev, active=active, floor=EPS * EPS):
                def _fcm_u(pts, centres):
                    # m = 2: u_ij proportional to d_ij^-2, distances floored at machine epsilon
                    inv = 1.0 / np.maximum(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), floor)
                    return inv / inv.sum(axis=1, keepdims=True)
                out = []
                for c in active:
                    u = _fcm_u(x, cur[c])
                    w = u * u
                    out.append(w.sum(axis=0))
                    out.append((w.T @ x).reshape(-1))
                    change = ((u - _fcm_u(x, prev[c])) ** 2).sum() if prev[c] is not None else 0.0
                    out.append(np.array([change]))
                return np.concatenate(out)

            sums = batch_sums(cached, cols, kernel, width)
            pos = 0
            for c in active:
                weights = np.maximum(sums[pos:pos + c], EPS)
                coords = sums[pos + c:pos + c + c * d].reshape(c, d)
                change = sums[pos + c + c * d]
                pos += c * (d + 1) + 1
                if prev[c] is not None and math.sqrt(max(change, 0.0)) < tol:
                    done[c] = prev[c]
                    continue
                previous[c], current[c] = cur[c], coords / weights[:, None]
        if len(done) < len(cs):
            raise RuntimeError(f"fuzzy c-means did not settle in {max_steps} steps")
    finally:
        cached.unpersist()
    idx = list(cols).index(order_col)
    return {c: sorted(([float(v) for v in row] for row in done[c]), key=lambda centre: centre[idx])
            for c in cs}


def fuzzy_memberships(points: DataFrame, centres: list[list[float]], cols: Sequence[str] = Z_COLS,
                      key: str = "member_id") -> DataFrame:
    """Membership array and arg-max label of every point for fixed centres."""
    u = F.array(*_memberships(cols, centres))
    return points.select(key, u.alias("memberships")).withColumn(
        "label", (F.array_position(F.col("memberships"), F.array_max("memberships")) - 1).cast("int"))


def fuzzy_validity(memberships: DataFrame, col: str = "memberships") -> DataFrame:
    """Partition coefficient and partition entropy (u floored at machine epsilon)."""
    sq = F.aggregate(F.col(col), F.lit(0.0), lambda acc, u: acc + u * u)
    ent = F.aggregate(F.col(col), F.lit(0.0),
                      lambda acc, u: acc + F.greatest(u, F.lit(EPS)) * F.log(F.greatest(u, F.lit(EPS))))
    return memberships.agg(F.avg(sq).alias("fpc"), (-F.avg(ent)).alias("pe"))


# ---------------------------------------------------------------------------------
# Kruskal-Wallis
# ---------------------------------------------------------------------------------
def _erfc(x: Column) -> Column:
    """Complementary error function, fractional error below 1.2e-7 (Numerical Recipes erfcc)."""
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def chi2_upper_tail(x: Column, dof: Column | int) -> Column:
    """Upper tail of the chi-square distribution for an integer number of degrees of freedom.

    ``dof`` may be a column.  With h = x / 2 the tail is the regularised upper gamma
    function Q(dof / 2, h): for even dof, exp(-h) times the first dof / 2 terms of the
    exponential series; for odd dof, erfc(sqrt h) plus exp(-h) times the half-integer
    series.  The series are higher-order ``aggregate`` calls, so the expression stays
    small for every dof.
    """
    dof = F.lit(dof) if isinstance(dof, int) else dof
    half = x / 2
    acc0 = F.struct(F.lit(1.0).alias("t"), F.lit(0.0).alias("s"))
    # even: sum_{i=0}^{dof/2 - 1} h^i / i!
    even_terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.floor(dof / 2).cast("int"), F.lit(1))), acc0,
        lambda acc, i: F.struct((acc["t"] * half / i).alias("t"), (acc["s"] + acc["t"]).alias("s")),
        lambda acc: acc["s"])
    even = F.exp(-half) * even_terms
    # odd: sum_{i=1}^{(dof-1)/2} h^(i - 1/2) / Gamma(i + 1/2), first term sqrt(h) / Gamma(3/2)
    first = F.struct((F.sqrt(half) / F.lit(math.gamma(1.5))).alias("t"), F.lit(0.0).alias("s"))
    odd_terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.floor((dof - 1) / 2).cast("int"), F.lit(1))), first,
        lambda acc, i: F.struct((acc["t"] * half / (i + F.lit(0.5))).alias("t"), (acc["s"] + acc["t"]).alias("s")),
        lambda acc: acc["s"])
    odd = _erfc(F.sqrt(half)) + F.when(dof > 1, F.exp(-half) * odd_terms).otherwise(F.lit(0.0))
    return F.when(dof % 2 == 0, even).otherwise(odd)


def kruskal_wallis(values: DataFrame, features: Sequence[str] = RAW_COLS, alpha: float = 0.05,
                   expected_clusters: DataFrame | None = None) -> DataFrame:
    """Kruskal-Wallis H test of each feature across clusters, per ``k_value``.

    ``values`` holds (k_value, cluster_id, *features).  Mid-ranks come from counts per
    distinct value and a distributed prefix sum; H is tie-corrected; p is the upper
    chi-square tail with (clusters - 1) degrees of freedom.  A scenario with an empty
    expected cluster gets p = 1 and status ``error``.
    """
    long = values.unpivot(["k_value", "cluster_id"], list(features), "feature", "v") \
        .select("k_value", "cluster_id", "feature", F.col("v").cast("double").alias("v"))
    per_value = long.groupBy("k_value", "feature", "v").agg(F.count(F.lit(1)).cast("double").alias("t"))
    ranked = ordered_prefix_sum(per_value, ["k_value", "feature"], "v", "t")
    ranked = ranked.withColumn("mid", F.col("before") + (F.col("t") + 1) / 2)
    per_cell = long.groupBy("k_value", "feature", "cluster_id", "v").agg(F.count(F.lit(1)).alias("cnt"))
    rank_sums = (per_cell.join(ranked.select("k_value", "feature", "v", "mid"), ["k_value", "feature", "v"])
                 .groupBy("k_value", "feature", "cluster_id")
                 .agg(F.sum(F.col("cnt") * F.col("mid")).alias("R"), F.sum("cnt").alias("nj")))
    ties = per_value.groupBy("k_value", "feature").agg(
        F.sum("t").alias("N"), F.sum(F.col("t") ** 3 - F.col("t")).alias("T"))
    groups = rank_sums.groupBy("k_value", "feature").agg(
        F.sum(F.col("R") * F.col("R") / F.col("nj")).alias("SR"), F.count(F.lit(1)).alias("groups"))
    stat = groups.join(ties, ["k_value", "feature"])
    N = F.col("N")
    # a feature with one value has no ranks to tell clusters apart: H is 0
    h = F.coalesce(F.try_divide(F.lit(12.0) / (N * (N + 1)) * F.col("SR") - 3 * (N + 1),
                                F.lit(1.0) - F.try_divide(F.col("T"), N ** 3 - N)), F.lit(0.0))
    stat = stat.withColumn("h", h)
    if expected_clusters is not None:
        stat = stat.join(expected_clusters.select("k_value", "expected"), "k_value", "left")
    else:
        stat = stat.withColumn("expected", F.col("groups"))
    p = F.when(F.col("groups") > 1, chi2_upper_tail(F.col("h"), (F.col("groups") - 1).cast("int"))) \
        .otherwise(F.lit(1.0))
    error = F.col("groups") < F.col("expected")
    return stat.select(
        F.col("k_value").cast("int"), "feature",
        F.when(error, F.lit(None).cast("double")).otherwise(F.col("h")).alias("h"),
        F.when(error, F.lit(1.0)).otherwise(p).alias("p_value"),
        (~error & (p < alpha)).alias("significant"),
        F.when(error, F.lit("error")).otherwise(F.lit("ok")).alias("status"))


# ---------------------------------------------------------------------------------
# profiles, flags and labels
# ---------------------------------------------------------------------------------
def cluster_means(segments: DataFrame, lrfm: DataFrame) -> DataFrame:
    """Raw LRFM mean per (k_value, cluster_id)."""
    return (segments.join(lrfm, "member_id")
            .groupBy("k_value", "cluster_id")
            .agg(*[F.avg(c).alias(f"mean_{c}") for c in RAW_COLS]))


def above_average_flags(segments: DataFrame, lrfm: DataFrame, with_means: bool = False) -> DataFrame:
    """Whether each cluster's raw mean is strictly above the mean over all members."""
    overall = fitted_values(lrfm.agg(*[F.avg(c).alias(f"all_{c}") for c in RAW_COLS]))
    means = cluster_means(segments, lrfm)
    flags = [(F.col(f"mean_{c}") > overall[f"all_{c}"]).alias(f"{c}_up") for c in RAW_COLS]
    extra = [f"mean_{c}" for c in RAW_COLS] if with_means else []
    return means.select(F.col("k_value").cast("int"), F.col("cluster_id").cast("int"), *flags, *extra)


def symbol_expr() -> Column:
    """Arrows in L, R, F, M order; recency is inverted (up means recent)."""
    def arrow(c: Column) -> Column:
        return F.when(c, F.lit(UP)).otherwise(F.lit(DOWN))
    return F.concat(arrow(F.col("length_up")), arrow(~F.col("recency_up")),
                    arrow(F.col("frequency_up")), arrow(F.col("monetary_up")))


def label_clusters(flags: DataFrame, taxonomy: DataFrame, unknown: str = "Unclassified") -> DataFrame:
    """Symbol, segment name and category of each cluster (a miss is ``unknown``)."""
    tax = taxonomy.select("symbol", "group_name", "main_category")
    labelled = flags.withColumn("symbol", symbol_expr()).join(F.broadcast(tax), "symbol", "left")
    return labelled.select("k_value", "cluster_id", "symbol",
                           F.coalesce("group_name", F.lit(unknown)).alias("group_name"),
                           F.coalesce("main_category", F.lit(unknown)).alias("main_category"))


def cluster_patterns(segments: DataFrame, lrfm: DataFrame) -> DataFrame:
    """Pattern text such as ``L↑ R↓ F↑ M↑`` per cluster 0..k-1 (recency not inverted).

    Every cluster id below k gets a row; an empty cluster shows ``-`` and null means.
    """
    flags = above_average_flags(segments, lrfm, with_means=True)
    grid = (segments.select("k_value").distinct()
            .select(F.col("k_value").cast("int"),
                    F.explode(F.sequence(F.lit(0), F.col("k_value").cast("int") - 1)).alias("cluster_id")))
    joined = grid.join(flags, ["k_value", "cluster_id"], "left")

    def part(letter: str, c: str) -> Column:
        return F.concat(F.lit(letter), F.when(F.col(f"{c}_up"), F.lit(UP)).otherwise(F.lit(DOWN)))
    pattern = F.concat_ws(" ", part("L", "length"), part("R", "recency"), part("F", "frequency"),
                          part("M", "monetary"))
    return joined.select("k_value", "cluster_id",
                         F.when(F.col("length_up").isNull(), F.lit("-")).otherwise(pattern).alias("pattern"),
                         *[F.col(f"mean_{c}").cast("double") for c in RAW_COLS])


def cluster_profile(segments: DataFrame, lrfm: DataFrame, z: DataFrame, clv: DataFrame) -> DataFrame:
    """Size, mean z-scores and mean/min/max of CLV and raw LRFM per cluster."""
    data = segments.join(lrfm, "member_id").join(z, "member_id").join(clv, "member_id")
    aggs = [F.count(F.lit(1)).alias("members")]
    aggs += [F.avg(c).alias(f"mean_{c}") for c in Z_COLS]
    for c in ("clv", *RAW_COLS):
        aggs += [F.avg(c).alias(f"mean_{c}"), F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return data.groupBy(F.col("k_value").cast("int").alias("k_value"),
                        F.col("cluster_id").cast("int").alias("cluster_id")).agg(*aggs)


def label_clusters_manually(segments: DataFrame, lrfm: DataFrame, taxonomy: DataFrame,
                            symbols: Mapping[tuple[int, int], str]) -> DataFrame:
    """Clusters labelled by a map from (k_value, cluster_id) to a taxonomy symbol, with their raw means.

    Clusters without members, without an entry in the map or with a symbol the taxonomy lacks get no row.
    """
    if not symbols:
        raise ValueError("a map from (k_value, cluster_id) to a symbol is required")
    given = segments.sparkSession.createDataFrame(
        [(k, c, symbol) for (k, c), symbol in symbols.items()], "k_value int, cluster_id int, symbol string")
    named = given.join(taxonomy.select("symbol", "group_name", "main_category"), "symbol")
    means = cluster_means(segments, lrfm).withColumns({c: F.col(c).cast("int") for c in ("k_value", "cluster_id")})
    return means.join(F.broadcast(named), ["k_value", "cluster_id"]).select(
        "k_value", "cluster_id", "symbol", "group_name", "main_category",
        *[F.col(f"mean_{c}").cast("double") for c in RAW_COLS])


def segment_migration(snapshots: DataFrame, old: dt.datetime | None = None, new: dt.datetime | None = None) -> DataFrame:
    """Members per old and new segment name between two stored snapshots of each ``k_value``.

    By default the two latest snapshots are compared.  A member missing from one has ``(none)`` there.
    """
    runs = snapshots.groupBy("k_value").agg(F.sort_array(F.collect_set("created_at"), asc=False).alias("runs"))
    runs = runs.select("k_value", *[(F.get("runs", F.lit(at)) if given is None else F.lit(given)).alias(name)
                                    for at, (name, given) in enumerate((("new", new), ("old", old)))])
    compared = snapshots.join(F.broadcast(runs), "k_value").filter("created_at IN (new, old)")
    sides = [F.coalesce(F.min(F.when(F.col("created_at") == F.col(side), F.struct("segment_id", "group_name")))["group_name"],
                        F.lit("(none)")).alias(f"{side}_segment") for side in ("old", "new")]
    return (compared.groupBy("k_value", "member_id").agg(*sides)
            .groupBy("k_value", "old_segment", "new_segment").agg(F.count(F.lit(1)).alias("members")))
