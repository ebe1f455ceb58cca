"""Bundle jobs: session baskets, rules per segment, and stored recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.operators import baskets as B
from segmentkit.operators import backtest, offers
from segmentkit.plans.context import Job
from segmentkit.sources.store import recorded, replace_scope
from segmentkit.sources.tables import live

DEFAULT_MIN_SUPPORT = 0.005
SEGMENT_KEYS = ["k_value", "cluster_id"]


def _baskets(job: Job) -> DataFrame:
    t = job.t
    return B.session_baskets(t.visit, t.visit_line, t.service)


def _segment_baskets(job: Job) -> DataFrame:
    """Baskets tagged with every segment of the visit's member."""
    visits = job.t.visit.select("visit_id", "member_id")
    return (_baskets(job).join(visits, "visit_id")
            .join(job.band_segments, "member_id")
            .select(*SEGMENT_KEYS, "visit_id", "minute", "items"))


def run_session_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of master service names per visit and start minute."""
    return _baskets(Job(spark, data_dir))


def run_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets over all multi-item baskets."""
    sets = B.frequent_itemsets(_baskets(Job(spark, data_dir)), DEFAULT_MIN_SUPPORT)
    return sets.select("items", "count", "support")


def run_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules with lift at least 1 over all baskets."""
    sets = B.frequent_itemsets(_baskets(Job(spark, data_dir)), DEFAULT_MIN_SUPPORT)
    return B.association_rules(sets)


def segment_rules(job: Job) -> DataFrame:
    sets = B.frequent_itemsets(_segment_baskets(job), DEFAULT_MIN_SUPPORT, by=SEGMENT_KEYS)
    return B.association_rules(sets, by=SEGMENT_KEYS)


def run_segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules mined separately per segment, each with its own basket count."""
    return segment_rules(Job(spark, data_dir))


def _top_with_names(job: Job) -> DataFrame:
    names = job.segment_rfm.select(*SEGMENT_KEYS, "service_id", "item_name")
    return job.top.join(names, [*SEGMENT_KEYS, "service_id"])


def top_service_rules(job: Job) -> DataFrame:
    return B.rules_hitting_top(segment_rules(job), _top_with_names(job), n=5)


def run_top_service_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment rules whose consequent hits the segment's five best services."""
    rules = top_service_rules(Job(spark, data_dir))
    return rules.select(*SEGMENT_KEYS, "antecedent", "consequent", "lift", "rank")


def recommendations(job: Job) -> DataFrame:
    return B.resolve_rule_ids(top_service_rules(job), job.t.service)


def save_recommendations(job: Job, recs: DataFrame) -> DataFrame:
    """Replace the stored recommendations of every written segment, even when it has none."""
    scopes = job.band_segments.select(*SEGMENT_KEYS).distinct()
    table = "recommendations"
    stored = job.store.read(table) if job.store.exists(table) else recs.limit(0)
    return job.store.write(table, replace_scope(stored, recs, SEGMENT_KEYS, scopes))


def run_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bundle recommendations with names resolved to live service ids."""
    job = Job(spark, data_dir)
    recs = job.store.write("recommendations_run", recommendations(job))
    save_recommendations(job, recs)
    return recs


def run_bundle_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole bundle flow: scores, baskets, rules, filter and store; returns the stored rows."""
    return run_recommendations(spark, data_dir)


def run_rule_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted edges of the rule graph."""
    return B.rule_edges(run_association_rules(spark, data_dir))


def run_bundle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable bundle report with segment names."""
    job = Job(spark, data_dir)
    return B.bundle_report(recommendations(job), job.t.service, job.labels)


def run_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bundle rules measured on the sales made after they were stored, to find bundles that no longer hold."""
    job = Job(spark, data_dir)
    sides = backtest.rule_sides(job.t.bundle_rule, job.t.bundle_rule_service, job.t.service)
    return backtest.rule_backtest(sides, job.t.member_segment, job.t.visit, _baskets(job))


def run_member_offers(spark: SparkSession, data_dir: str, k_value: int = 3) -> DataFrame:
    """The bundle or service that each member should be offered next, with their discount.

    The stored offers of ``k_value`` are replaced, those of other segmentations stay.
    """
    job = Job(spark, data_dir)

    def scope(df: DataFrame) -> DataFrame:
        return df.filter(F.col("k_value") == k_value).drop("k_value")

    members = scope(job.band_segments).join(live(job.t.member).select("member_id"), "member_id", "left_semi")
    found = offers.member_offers(members, offers.bought_names(job.t.visit, job.t.visit_line, job.t.service),
                                 scope(top_service_rules(job)), scope(_top_with_names(job)), scope(job.discounts))
    rows = recorded(found.withColumn("k_value", F.lit(k_value)), "offer_id")
    table = "member_offers"
    stored = job.store.read(table) if job.store.exists(table) else rows.limit(0)
    scopes = spark.createDataFrame([(k_value,)], "k_value int")
    written = job.store.write(table, replace_scope(stored, rows, ["k_value"], scopes))
    return scope(written).drop("offer_id", "created_at")


def run_segment_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's flagged master or stand-alone services in rank order."""
    from pyspark.sql.window import Window
    job = Job(spark, data_dir)
    svc = live(job.t.service).filter(F.col("master_service_id").isNull()).select("service_id", "item_name")
    flagged = job.top.filter("is_top").join(svc, "service_id")
    w = Window.partitionBy(*SEGMENT_KEYS).orderBy("rank")
    return flagged.select(*SEGMENT_KEYS, "service_id", "item_name", "rank",
                          F.row_number().over(w).cast("int").alias("position"))


# Reference SQL (DuckDB dialect) over the input tables registered as views.
SESSION_BASKETS_SQL = """
WITH lines AS (
    SELECT l.visit_id, l.scheduled_date,
           CASE WHEN s.master_service_id IS NOT NULL THEN m.item_name ELSE s.item_name END AS name
    FROM visit_line l
    JOIN visit v ON v.visit_id = l.visit_id
    JOIN service s ON s.service_id = l.service_id
    LEFT JOIN service m ON m.service_id = s.master_service_id
    WHERE l.deleted_at IS NULL AND v.deleted_at IS NULL AND v.status IN ('PAID', 'UNKNOWN')
      AND l.scheduled_date IS NOT NULL
),
first_lines AS (
    SELECT visit_id, name, CAST(date_trunc('minute', min(scheduled_date)) AS TIMESTAMP) AS minute
    FROM lines WHERE name IS NOT NULL GROUP BY visit_id, name
)
SELECT visit_id, minute, list_sort(list(name)) AS items
FROM first_lines GROUP BY visit_id, minute HAVING count(*) >= 2
"""


def run_rule_graph_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees and lifts of the services in each segment's graph of stored bundle rules."""
    t = Job(spark, data_dir).t
    return B.rule_graph_degree(t.bundle_rule, t.bundle_rule_service, t.service)


RULE_GRAPH_DEGREE_SQL = """
WITH ends AS (
    SELECT rule_id, min(service_id) FILTER (WHERE side = 'antecedent') AS source,
           min(service_id) FILTER (WHERE side = 'consequent') AS target
    FROM bundle_rule_service GROUP BY rule_id
),
edges AS (
    SELECT k_value, cluster_id, source, target, min(lift) AS lift FROM bundle_rule JOIN ends USING (rule_id)
    WHERE deleted_at IS NULL AND source IS NOT NULL AND target IS NOT NULL GROUP BY ALL
),
sides AS (
    SELECT k_value, cluster_id, target AS service_id, 1 AS i, 0 AS o, lift AS il, 0.0 AS ol FROM edges
    UNION ALL SELECT k_value, cluster_id, source, 0, 1, 0.0, lift FROM edges
)
SELECT k_value, cluster_id, service_id, item_name, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
       sum(il) AS in_lift, sum(ol) AS out_lift
FROM sides LEFT JOIN service USING (service_id) GROUP BY ALL
"""
