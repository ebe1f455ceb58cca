"""The next offer for each member: a bundle that completes what they bought, or else a service they don't know yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.baskets import BASKET_STATUSES
from segmentkit.operators.features import master_map
from segmentkit.sources.tables import live


def bought_names(visits: DataFrame, lines: DataFrame, services: DataFrame,
                 statuses: Sequence[str] = BASKET_STATUSES) -> DataFrame:
    """``member_id`` and the distinct ``names`` of the master services on their live lines."""
    sales = live(visits).filter(F.col("status").isin(*statuses)).select("visit_id", "member_id")
    names = master_map(services).select("service_id", F.col("rollup_name").alias("name")).filter("name IS NOT NULL")
    return (live(lines).select("visit_id", "service_id").join(sales, "visit_id").join(names, "service_id")
            .groupBy("member_id").agg(F.collect_set("name").alias("names")))


def fitting_rules(buyers: DataFrame, rules: DataFrame) -> DataFrame:
    """The best rule for each member: all antecedents bought, no consequent bought, lowest ``rank``.

    ``buyers`` holds ``member_id``, ``cluster_id`` and ``names``; ``rules`` a row per ``cluster_id`` and ``rank`` with
    ``antecedent`` and ``consequent``.  Each rule is filed under the antecedent that the fewest members of its cluster
    bought.  So members meet only rules of which they bought the rarest part, never all of them.
    """
    entries = buyers.select("cluster_id", "member_id", "names", F.explode("names").alias("name"))
    buyers_of = entries.groupBy("cluster_id", "name").agg(F.count(F.lit(1)).alias("buyers"))
    filed = (rules.select("cluster_id", "rank", "consequent", "antecedent", F.explode("antecedent").alias("name"))
             .join(buyers_of, ["cluster_id", "name"])
             .groupBy("cluster_id", "rank").agg(F.min_by(F.struct("name", "antecedent", "consequent"),
                                                         F.struct("buyers", "name")).alias("rule"))
             .select("cluster_id", "rank", "rule.*"))
    met = entries.join(filed, ["cluster_id", "name"])
    fits = (F.size(F.array_except("antecedent", "names")) == 0) & ~F.arrays_overlap("consequent", "names")
    return met.filter(fits).groupBy("member_id").agg(F.min_by("consequent", "rank").alias("bundle"))


def member_offers(members: DataFrame, bought: DataFrame, rules: DataFrame, ranked: DataFrame,
                  discounts: DataFrame) -> DataFrame:
    """One offer per row of ``members`` (``member_id``, ``cluster_id``), with the member's discount.

    Without a fitting bundle the offer is the best service of the cluster in ``ranked`` (``cluster_id``, ``item_name``,
    ``rank``) that the member hasn't bought, or empty if there is none.
    """
    buyers = members.join(bought, "member_id", "left").withColumn(
        "names", F.coalesce("names", F.array().cast("array<string>")))
    best = ranked.filter("item_name IS NOT NULL").groupBy("cluster_id", "item_name").agg(F.min("rank").alias("rank"))
    # one list per cluster, at most as long as the catalogue
    best = best.groupBy("cluster_id").agg(F.sort_array(F.collect_list(F.struct("rank", "item_name"))).alias("best"))
    # of n + 1 services at least one is not among n bought ones
    unknown = F.array_except(F.slice(F.col("best.item_name"), F.lit(1), F.size("names") + 1), "names")
    single = F.coalesce(F.slice(unknown, 1, 1), F.array().cast("array<string>"))
    return (buyers.join(F.broadcast(best), "cluster_id", "left")
            .join(fitting_rules(buyers, rules), "member_id", "left")
            .join(discounts.select("member_id", "discount"), "member_id", "left")
            .select("member_id", "cluster_id", F.col("bundle").isNotNull().alias("is_bundle"),
                    F.coalesce("bundle", single).alias("offer"), "discount"))
