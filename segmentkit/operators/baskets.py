"""Market-basket analysis: session baskets, frequent itemsets, rules and recommendations.

Frequent itemsets come from MLlib's parallel FP-Growth, fitted for each segment with its
own support threshold.  Rules are expanded on the executors from the itemsets (every
split into two non-empty sides), not with MLlib's single-consequent rule generator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.operators.features import master_map
from segmentkit.operators.ordering import numbered
from segmentkit.session import checkpointed
from segmentkit.sources.tables import live

BASKET_STATUSES = ("PAID", "UNKNOWN")


def session_baskets(visits: DataFrame, lines: DataFrame, services: DataFrame,
                    statuses: Sequence[str] = BASKET_STATUSES) -> DataFrame:
    """Distinct master-service names per (visit, start minute), for baskets of 2+ names.

    Within a visit a name is kept only at its earliest line, so later sessions of the
    same visit lose it.
    """
    v = live(visits).filter(F.col("status").isin(*statuses)).select("visit_id")
    mm = master_map(services).select("service_id", F.col("rollup_name").alias("name"))
    rows = (live(lines).filter(F.col("scheduled_date").isNotNull())
            .select("visit_id", "line_id", "service_id", "scheduled_date")
            .join(v, "visit_id", "left_semi")
            .join(mm, "service_id"))
    first = (rows.groupBy("visit_id", "name")
             .agg(F.min(F.struct("scheduled_date", "line_id")).alias("_first"))
             .select("visit_id", "name", F.date_trunc("minute", F.col("_first.scheduled_date")).alias("minute")))
    baskets = first.groupBy("visit_id", "minute").agg(F.array_sort(F.collect_set("name")).alias("items"))
    return baskets.filter(F.size("items") >= 2)


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.005, by: Sequence[str] = ()) -> DataFrame:
    """Itemsets contained in at least ``min_support`` x N baskets of their group.

    Returns (*by, items, count, support) with items sorted by code point.  Each group
    (a segment; their number is bounded by the cluster count) is mined by its own
    FPGrowth fit at its own threshold, so a small group never lowers the threshold of a
    large one.  The baskets are cached for the counting pass and the fits, and the
    itemsets are checkpointed before the cache is released, so the basket plan runs once.
    """
    from pyspark.ml.fpm import FPGrowth

    by = list(by)
    baskets = baskets.persist()
    try:
        counts = baskets.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")) if by else \
            baskets.agg(F.count(F.lit(1)).alias("_n"))
        rows = counts.collect()
        if not rows or all(r["_n"] == 0 for r in rows):
            return _empty_itemsets(baskets, by)
        counts = baskets.sparkSession.createDataFrame(rows, counts.schema)
        # The threshold is lowered by a hair so that float rounding of support x count never
        # drops a qualifying itemset; the exact support filter below decides.
        dtypes = dict(baskets.dtypes)
        parts = []
        for r in rows if by else rows[:1]:
            if r["_n"] == 0:
                continue
            scope = baskets
            for c in by:
                scope = scope.filter(F.col(c) == F.lit(r[c]).cast(dtypes[c]))
            model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0) \
                .fit(scope.select("items"))
            parts.append(model.freqItemsets.select(*[F.lit(r[c]).cast(dtypes[c]).alias(c) for c in by],
                                                   F.array_sort("items").alias("items"), F.col("freq").alias("count")))
        if not parts:
            return _empty_itemsets(baskets, by)
        sets = parts[0]
        for part in parts[1:]:
            sets = sets.unionByName(part)
        sets = sets.join(F.broadcast(counts), by) if by else sets.withColumn("_n", F.lit(rows[0]["_n"]).cast("bigint"))
        sets = sets.withColumn("support", F.col("count") / F.col("_n"))
        result = sets.filter(F.col("support") >= F.lit(min_support)).select(*by, "items", F.col("count").cast("bigint"),
                                                                           "support", F.col("_n").alias("baskets"))
        return checkpointed(result)
    finally:
        baskets.unpersist()


def _empty_itemsets(baskets: DataFrame, by: list[str]) -> DataFrame:
    return baskets.select(*by, F.col("items"), F.lit(0).cast("bigint").alias("count"),
                          F.lit(0.0).alias("support"), F.lit(0).cast("bigint").alias("baskets")).limit(0)


def association_rules(itemsets: DataFrame, by: Sequence[str] = (), min_lift: float = 1.0) -> DataFrame:
    """Every split of every frequent itemset into antecedent -> consequent.

    support = n(A u C) / N, confidence = n(A u C) / n(A), lift = N n(A u C) / (n(A) n(C))
    computed in one division, so a lift of exactly 1 passes ``lift >= min_lift``.
    ``rank`` orders rules by lift (descending), then antecedent and consequent text,
    within each group.
    """
    by = list(by)
    multi = itemsets.filter(F.size("items") >= 2)
    masks = F.explode(F.sequence(F.lit(1).cast("bigint"), F.expr("shiftleft(1L, size(items)) - 2"))).alias("_mask")
    split = multi.select(*by, "items", "count", "baskets", masks)

    def side(bit_set: bool) -> Column:
        def keep(x, i):
            bit = F.floor(F.col("_mask") / F.pow(F.lit(2), i)) % 2
            return bit == 1 if bit_set else bit == 0
        return F.filter("items", keep)
    rules = split.select(*by, side(True).alias("antecedent"), side(False).alias("consequent"),
                         F.col("count").alias("n_ac"), F.col("baskets").alias("n"))
    lookup = itemsets.select(*by, "items", "count")
    rules = (rules.join(lookup.withColumnsRenamed({"items": "antecedent", "count": "n_a"}), [*by, "antecedent"])
             .join(lookup.withColumnsRenamed({"items": "consequent", "count": "n_c"}), [*by, "consequent"]))
    lift = (F.col("n").cast("double") * F.col("n_ac")) / (F.col("n_a").cast("double") * F.col("n_c"))
    rules = rules.select(*by, "antecedent", "consequent",
                         (F.col("n_ac") / F.col("n")).alias("support"),
                         (F.col("n_ac") / F.col("n_a")).alias("confidence"),
                         lift.alias("lift")).filter(F.col("lift") >= F.lit(min_lift))
    texts = [F.array_join("antecedent", ", "), F.array_join("consequent", ", ")]
    if by:
        w = Window.partitionBy(*by).orderBy(F.col("lift").desc(), *texts)
        return rules.withColumn("rank", F.row_number().over(w).cast("int"))
    # numbered by ranges, so that no task sees all rules; the lists themselves tell apart equal texts
    keyed = rules.withColumns({"_lift": -F.col("lift"), "_antecedent": texts[0], "_consequent": texts[1]})
    keys = ["_lift", "_antecedent", "_consequent"]
    return numbered(keyed, [*keys, "antecedent", "consequent"], "rank").withColumn("rank", F.col("rank").cast("int")).drop(*keys)


def top_names(top: DataFrame, n: int = 5, by: Sequence[str] = ("k_value", "cluster_id")) -> DataFrame:
    """The names of ranks 1..n of each segment as one array per segment."""
    return (top.filter(F.col("rank") <= n).groupBy(*by)
            .agg(F.collect_set("item_name").alias("top_names")))


def rules_hitting_top(rules: DataFrame, top: DataFrame, n: int = 5,
                      by: Sequence[str] = ("k_value", "cluster_id")) -> DataFrame:
    """Rules whose consequent shares a name with the segment's n best services.

    The top-name table has one short array per segment, so it is broadcast.
    """
    names = top_names(top, n, by)
    return (rules.join(F.broadcast(names), list(by))
            .filter(F.arrays_overlap("consequent", "top_names")).drop("top_names"))


def resolve_rule_ids(rules: DataFrame, services: DataFrame,
                     by: Sequence[str] = ("k_value", "cluster_id")) -> DataFrame:
    """Replace names with the sorted distinct ids of live services of that exact name.

    Rules with a side that resolves to nothing are dropped.
    """
    by = list(by)
    names = live(services).select(F.col("item_name").alias("_name"), "service_id")
    keyed = rules.withColumn("_rule", F.struct(*by, "antecedent", "consequent"))

    def ids(side: str) -> DataFrame:
        return (keyed.select("_rule", F.explode(side).alias("_name"))
                .join(names, "_name")
                .groupBy("_rule").agg(F.array_sort(F.collect_set("service_id")).alias(f"{side}_ids")))
    return (keyed.join(ids("antecedent"), "_rule").join(ids("consequent"), "_rule")
            .filter((F.size("antecedent_ids") > 0) & (F.size("consequent_ids") > 0))
            .select(*by, "antecedent_ids", "consequent_ids", "support", "confidence", "lift",
                    F.col("rank").alias("rank_n")))


def rule_edges(rules: DataFrame) -> DataFrame:
    """One edge per rule from the lowest antecedent name to the lowest consequent name,
    weighted by the lowest lift among the rules that give that edge."""
    return (rules.select(F.array_min("antecedent").alias("source"), F.array_min("consequent").alias("target"), "lift")
            .groupBy("source", "target").agg(F.min("lift").alias("weight")))


def rule_graph_degree(rules: DataFrame, links: DataFrame, services: DataFrame) -> DataFrame:
    """In- and out-degree and summed lift of each service in the rule graph of each segment.

    A live rule is an edge from its lowest antecedent service to its lowest consequent one.  Rules with
    the same edge make one edge with their lowest lift; a rule without services on a side makes none.
    """
    ends = links.groupBy("rule_id").agg(
        F.min(F.when(F.col("side") == "antecedent", F.col("service_id"))).alias("source"),
        F.min(F.when(F.col("side") == "consequent", F.col("service_id"))).alias("target"))
    edges = (live(rules).join(ends.dropna(), "rule_id")
             .groupBy("k_value", "cluster_id", "source", "target").agg(F.min("lift").alias("lift")))
    no_edge, no_lift = F.lit(0).cast("bigint"), F.lit(0.0)
    one = F.lit(1).cast("bigint")
    sides = F.inline(F.array(
        F.struct(F.col("source").alias("service_id"), no_edge.alias("in_degree"), one.alias("out_degree"),
                 no_lift.alias("in_lift"), F.col("lift").alias("out_lift")),
        F.struct(F.col("target").alias("service_id"), one.alias("in_degree"), no_edge.alias("out_degree"),
                 F.col("lift").alias("in_lift"), no_lift.alias("out_lift"))))
    measures = ("in_degree", "out_degree", "in_lift", "out_lift")
    degrees = (edges.select("k_value", "cluster_id", sides).groupBy("k_value", "cluster_id", "service_id")
               .agg(*[F.sum(c).alias(c) for c in measures]))
    return degrees.join(services.select("service_id", "item_name"), "service_id", "left").select(
        "k_value", "cluster_id", "service_id", "item_name", *measures)


def bundle_report(recommendations: DataFrame, services: DataFrame, labels: DataFrame) -> DataFrame:
    """Recommendations with segment name and comma-joined side names."""
    names = live(services).select(F.col("service_id").alias("_id"), F.col("item_name").alias("_name"))
    keyed = recommendations.withColumn("_rule", F.struct("k_value", "cluster_id", "antecedent_ids", "consequent_ids"))

    def text(side: str, out: str) -> DataFrame:
        return (keyed.select("_rule", F.explode(side).alias("_id")).join(names, "_id")
                .groupBy("_rule").agg(F.array_join(F.array_sort(F.collect_set("_name")), ", ").alias(out)))
    joined = (keyed.join(text("antecedent_ids", "antecedents"), "_rule")
              .join(text("consequent_ids", "consequents"), "_rule")
              .join(F.broadcast(labels.select("k_value", "cluster_id", "group_name")), ["k_value", "cluster_id"], "left"))
    return joined.select("k_value", "cluster_id", "rank_n", "group_name", "antecedents", "consequents",
                         F.concat(F.lit("{"), F.col("antecedents"), F.lit(", "), F.col("consequents"), F.lit("}"))
                         .alias("bundle_text"), "lift")
