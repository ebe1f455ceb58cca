"""Do stored bundle rules still hold?  Each is measured again on the baskets sold after it was stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.features import master_map

SCOPE = ["k_value", "cluster_id", "since"]  # rules of one segment that were stored at the same time


def rule_sides(rules: DataFrame, links: DataFrame, services: DataFrame) -> DataFrame:
    """Rules with services on both sides, all of them known, and the master service names of each side.

    A side with a service whose master is missing has no names: no basket can hold it.
    """
    names = master_map(services).select("service_id", F.col("rollup_name").alias("name"), F.lit(True).alias("known"))

    def side(which: str) -> Column:
        here = F.col("side") == which
        unnamed = F.count_if(here & F.col("name").isNull()) > 0
        return F.when(~unnamed, F.array_sort(F.collect_set(F.when(here, F.col("name"))))).alias(which)

    sides = links.join(names, "service_id", "left").groupBy("rule_id").agg(
        side("antecedent"), side("consequent"), F.count_distinct("side").alias("sides"),
        F.count_if(F.col("known").isNull()).alias("unknown"))
    return (rules.select("rule_id", "k_value", "cluster_id", F.col("created_at").alias("since"))
            .join(sides.filter("sides = 2 AND unknown = 0").drop("sides", "unknown"), "rule_id"))


def members_at(scopes: DataFrame, segments: DataFrame) -> DataFrame:
    """The members of each scope's segment in the latest segmentation stored by then."""
    runs = segments.select("k_value", F.col("created_at").alias("run")).distinct()
    latest = (scopes.join(runs, "k_value").filter(F.col("run") <= F.col("since"))
              .groupBy(*SCOPE).agg(F.max("run").alias("run")))
    once = segments.groupBy("k_value", F.col("created_at").alias("run"), "member_id").agg(
        F.min_by("cluster_id", "segment_id").alias("cluster_id"))
    return latest.join(once, ["k_value", "cluster_id", "run"]).select(*SCOPE, "member_id")


def baskets_with(sets: DataFrame, baskets: DataFrame) -> DataFrame:
    """How many baskets of its scope hold all names of each set: (*SCOPE, names, held), sets in none left out.

    ``baskets`` has one row per distinct basket (``items``) with its ``count``.  Each set is filed under its rarest name, so
    a basket meets only sets whose rarest name it holds.
    """
    entries = baskets.select(*SCOPE, "items", "count", F.explode("items").alias("name"))
    sold = entries.groupBy(*SCOPE, "name").agg(F.sum("count").alias("sold"))
    filed = (sets.select(*SCOPE, "names", F.explode("names").alias("name")).join(sold, [*SCOPE, "name"])
             .groupBy(*SCOPE, "names").agg(F.min_by("name", F.struct("sold", "name")).alias("name")))
    return (entries.join(filed, [*SCOPE, "name"]).filter(F.size(F.array_except("names", "items")) == 0)
            .groupBy(*SCOPE, "names").agg(F.sum("count").alias("held")))


def rule_backtest(sides: DataFrame, segments: DataFrame, visits: DataFrame, baskets: DataFrame) -> DataFrame:
    """Support, confidence and lift of each rule of ``sides`` on later baskets of its segment's members.

    ``baskets`` are session baskets of all visits.  A measure whose divisor is 0 is null, and so is ``holds`` without a lift.
    """
    members = members_at(sides.select(*SCOPE).distinct(), segments)
    sold = baskets.join(visits.select("visit_id", "member_id", F.col("scheduled_date").alias("sold_at")), "visit_id")
    later = (sold.join(members, "member_id").filter(F.col("sold_at") > F.col("since"))
             .groupBy(*SCOPE, "items").count())
    sides = sides.withColumn("both", F.array_sort(F.array_union("antecedent", "consequent")))
    columns = ("antecedent", "consequent", "both")
    sets = sides.select(*SCOPE, F.explode(F.array(*columns)).alias("names")).filter("names IS NOT NULL").distinct()
    held = baskets_with(sets, later)
    found = sides.join(later.groupBy(*SCOPE).agg(F.sum("count").alias("baskets")), SCOPE, "left")
    for name in columns:
        found = found.join(held.select(*SCOPE, F.col("names").alias(name), F.col("held").alias(f"n_{name}")), [*SCOPE, name], "left")
    total, first, second, both = (F.coalesce(c, F.lit(0)) for c in ("baskets", *(f"n_{name}" for name in columns)))

    def share(part: Column, whole: Column) -> Column:
        return part / F.nullif(whole, F.lit(0))

    return found.select("rule_id", total.alias("baskets"), share(both, total).alias("support"),
                        share(both, first).alias("confidence"), share(total * both, first * second).alias("lift")
                        ).withColumn("holds", F.col("lift") >= 1)
