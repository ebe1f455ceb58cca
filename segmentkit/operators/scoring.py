"""Customer value, service rankings and discounts.

Per-segment bounds are aggregated once per segment and joined back, so a segment that
holds a third of all members still costs one partial aggregate, never one task holding
the whole segment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.functions.stats import fitted_values
from segmentkit.operators.scaling import min_max_exprs
from segmentkit.sources.tables import live

DEFAULT_PANEL = "panel_2024_main"


def weight_values(weights: DataFrame, panel: str, context: str) -> dict[str, float]:
    """The four weights of one (panel, context) as numbers; a missing row is an error."""
    row = (weights.filter((F.col("panel") == panel) & (F.col("context") == context))
           .select("w_length", "w_recency", "w_frequency", "w_monetary").first())
    if row is None:
        raise ValueError(f"no weights for panel {panel!r} and context {context!r}")
    return {k: float(v or 0.0) for k, v in row.asDict().items()}


def clv_score(z: DataFrame, weights: Mapping[str, float], recency_as_cost: bool = False) -> DataFrame:
    """AHP-weighted sum of min-max scaled z-scores, in [0, 1].

    By default recency counts as a benefit, so a longer absence raises the score;
    ``recency_as_cost`` reverses it.
    """
    cols = ["z_length", "z_recency", "z_frequency", "z_monetary"]
    cost = ("z_recency",) if recency_as_cost else ()
    aggs, _ = min_max_exprs(cols, cost=cost)
    _, exprs = min_max_exprs(cols, cost=cost, bounds=fitted_values(z.agg(*aggs)))
    scaled = z.select("member_id", *exprs)
    w = [weights["w_length"], weights["w_recency"], weights["w_frequency"], weights["w_monetary"]]
    clv = sum((F.lit(wi) * F.col(c) for wi, c in zip(w[1:], cols[1:])), F.lit(w[0]) * F.col(cols[0]))
    return scaled.select("member_id", clv.cast("double").alias("clv"))


def saw_score(rfm: DataFrame, weights: Mapping[str, float], by: Sequence[str] = ("k_value", "cluster_id")) -> DataFrame:
    """Simple additive weighting within each group: recency is a cost, F and M benefits."""
    aggs, exprs = min_max_exprs(["recency", "frequency", "monetary"], cost=("recency",))
    bounds = rfm.groupBy(*by).agg(*aggs)
    scaled = rfm.join(bounds, list(by)).select(
        *by, "service_id", *[e for e in exprs])
    scaled = scaled.withColumnsRenamed({"recency": "r_norm", "frequency": "f_norm", "monetary": "m_norm"})
    saw = (F.lit(weights["w_recency"]) * F.col("r_norm") + F.lit(weights["w_frequency"]) * F.col("f_norm")
           + F.lit(weights["w_monetary"]) * F.col("m_norm"))
    return scaled.withColumn("saw", saw.cast("double"))


def top_services(saw: DataFrame, top_n: int = 10, by: Sequence[str] = ("k_value", "cluster_id")) -> DataFrame:
    """Rank 1..n by score within each group, ties by service id; flag the first ``top_n``.

    A group holds one row per service of the catalogue, so the window is bounded by the
    catalogue size, not by the number of sales.
    """
    w = Window.partitionBy(*by).orderBy(F.col("saw").desc(), F.col("service_id").asc())
    ranked = saw.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("is_top", F.col("rank") <= top_n)


def variant_scores(scores: DataFrame, services: DataFrame) -> DataFrame:
    """Keep scores of live services and copy each master's score and rank to its live variants.

    A service that already has its own row in a segment keeps it.
    """
    svc = live(services).select("service_id", "item_name", "master_service_id")
    own = (scores.join(svc.select("service_id", "item_name"), "service_id")
           .select("k_value", "cluster_id", "service_id", "item_name", "saw", "rank", F.lit("self").alias("source")))
    variants = svc.filter(F.col("master_service_id").isNotNull()).select(
        F.col("service_id").alias("_vid"), F.col("master_service_id").alias("service_id"))
    copied = (own.join(variants, "service_id")
              .select("k_value", "cluster_id", F.col("_vid").alias("service_id"), "item_name", "saw", "rank",
                      F.lit("variant").alias("source")))
    copied = copied.join(own.select("k_value", "cluster_id", "service_id"),
                         ["k_value", "cluster_id", "service_id"], "left_anti")
    return own.unionByName(copied)


def discount_bands(segments: DataFrame, policy: Mapping[int, tuple[float, float]] | None = None,
                   default_band: tuple[float, float] = (10.0, 20.0)) -> DataFrame:
    """The discount band of every (k_value, cluster_id) present.

    ``policy`` maps a cluster id to its (low, high) percent; other clusters get
    ``default_band``.  The default policy gives cluster 0 a band of 0 to 5 percent.
    """
    policy = {0: (0.0, 5.0)} if policy is None else policy
    low, high = F.lit(float(default_band[0])), F.lit(float(default_band[1]))
    for cid, (lo, hi) in policy.items():
        low = F.when(F.col("cluster_id") == cid, F.lit(float(lo))).otherwise(low)
        high = F.when(F.col("cluster_id") == cid, F.lit(float(hi))).otherwise(high)
    return (segments.select("k_value", "cluster_id").distinct()
            .select("k_value", "cluster_id", low.alias("min_discount_percent"), high.alias("max_discount_percent")))


def adaptive_discount(segments: DataFrame, clv: DataFrame, bands: DataFrame) -> DataFrame:
    """low + position x (high - low), position = min-max CLV within the cluster (0.5 if constant)."""
    seg = segments.select("k_value", "member_id", "cluster_id").join(clv, "member_id")
    bounds = seg.groupBy("k_value", "cluster_id").agg(F.min("clv").alias("_lo"), F.max("clv").alias("_hi"))
    joined = seg.join(F.broadcast(bounds.join(bands, ["k_value", "cluster_id"], "left")), ["k_value", "cluster_id"])
    pos = F.when(F.col("_hi") > F.col("_lo"), (F.col("clv") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))) \
        .otherwise(F.lit(0.5))
    lo, hi = F.coalesce("min_discount_percent", F.lit(0.0)), F.coalesce("max_discount_percent", F.lit(0.0))
    discount = F.round(lo + pos * (hi - lo), 2)
    return joined.select("k_value", "member_id", "cluster_id", "clv", discount.cast("double").alias("discount"))


def discount_lookup(discounts: DataFrame, requested: DataFrame, k_value: int = 3) -> DataFrame:
    """Discounts for requested member ids (repeats collapse); 0 without a segment.

    The bounds inside ``discounts`` were computed over whole segments before this filter.
    """
    d = discounts.filter(F.col("k_value") == k_value).select("member_id", "discount")
    return (requested.select("member_id").distinct().join(d, "member_id", "left")
            .select("member_id", F.coalesce("discount", F.lit(0.0)).alias("discount")))
