"""Segmentation jobs: k-means and fuzzy c-means fits, validity, labels and stored segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.operators import clustering, kmeans
from segmentkit.operators.clustering import Z_COLS
from segmentkit.plans import reports as _reports
from segmentkit.plans.context import Job
from segmentkit.sources.store import insert_if_absent, recorded, replace_scope
from segmentkit.sources.tables import live

#: Labels by (k_value, cluster_id) unless an analyst gives others: rare visitors and regulars.
ANALYST_SYMBOLS = {(2, 0): "↓↓↓↓", (2, 1): "↑↑↑↑", (3, 0): "↓↓↓↓", (3, 2): "↑↑↑↑"}


def run_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the frequency segments on the z-scores."""
    return clustering.silhouette(Job(spark, data_dir).segment_points)


def run_sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette estimated from a hash sample of anchors scored against all points."""
    return clustering.sampled_silhouette(Job(spark, data_dir).segment_points)


def run_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index of the frequency segments."""
    return clustering.davies_bouldin(Job(spark, data_dir).segment_points)


def run_kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of k-means fits for k = 2..8."""
    return clustering.kmeans_sweep(Job(spark, data_dir).z_fit, range(2, 9))


def run_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members on the first two principal components of the z-scores."""
    return clustering.pca_projection(Job(spark, data_dir).z_fit)


def run_fuzzy_cmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy c-means memberships for c = 3."""
    z = Job(spark, data_dir).z_fit
    centres = clustering.fuzzy_cmeans_fit(z, [3])[3]
    return clustering.fuzzy_memberships(z, centres)


def run_fuzzy_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition coefficient and entropy of the c = 3 memberships."""
    return clustering.fuzzy_validity(run_fuzzy_cmeans(spark, data_dir))


def run_fuzzy_segment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPC, PE, silhouette and Davies-Bouldin of fuzzy c-means for c = 2..6; saved."""
    job = Job(spark, data_dir)
    z = job.z_fit
    n = z.count()
    if n < 7:
        raise ValueError("fuzzy segment check needs at least 7 members")
    cs = list(range(2, 7))
    fits = clustering.fuzzy_cmeans_fit(z, cs)
    labelled = None
    validity = None
    for c in cs:
        mem = clustering.fuzzy_memberships(z, fits[c])
        part = mem.select("member_id", F.col("label").alias("cluster_id")).withColumn("k_value", F.lit(c))
        labelled = part if labelled is None else labelled.unionByName(part)
        v = clustering.fuzzy_validity(mem).withColumn("c", F.lit(c))
        validity = v if validity is None else validity.unionByName(v)
    points = labelled.join(z, "member_id")
    sil = clustering.silhouette(points).withColumnRenamed("k_value", "c")
    dbi = clustering.davies_bouldin(points).withColumnRenamed("k_value", "c")
    result = (validity.join(sil, "c", "left").join(dbi, "c", "left")
              .select(F.col("c").cast("int"), F.round("fpc", 4).alias("fpc"), F.round("pe", 4).alias("pe"),
                      F.round(F.coalesce("silhouette", F.lit(0.0)), 4).alias("silhouette"),
                      F.round(F.coalesce("davies_bouldin", F.lit(999.0)), 4).alias("davies_bouldin")))
    return job.store.write("fuzzy_evaluation", result)


def run_kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of raw LRFM across the frequency segments."""
    job = Job(spark, data_dir)
    values = job.band_segments.join(job.lrfm, "member_id")
    expected = job.band_segments.select("k_value").distinct().withColumn("expected", F.col("k_value"))
    return clustering.kruskal_wallis(values, expected_clusters=expected)


def run_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean z-scores and CLV and raw LRFM statistics per cluster."""
    job = Job(spark, data_dir)
    return clustering.cluster_profile(job.band_segments, job.lrfm, job.z_fit, job.clv)


def run_above_average_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each cluster's raw means beat the overall means."""
    job = Job(spark, data_dir)
    return clustering.above_average_flags(job.band_segments, job.lrfm)


def run_label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol and taxonomy label per cluster; the stored clusters of each written K are replaced."""
    job = Job(spark, data_dir)
    labels = job.labels
    table = "clusters"
    stored = job.store.read(table).select(labels.columns) if job.store.exists(table) else labels.limit(0)
    job.store.write(table, replace_scope(stored, labels, ["k_value"], labels))
    return labels


def run_label_clusters_manual(spark: SparkSession, data_dir: str,
                              symbols: Mapping[tuple[int, int], str] = ANALYST_SYMBOLS) -> DataFrame:
    """Clusters labelled by an analyst's map, with their raw means; replaces all stored clusters."""
    job = Job(spark, data_dir)
    return job.store.write("clusters", clustering.label_clusters_manually(
        job.band_segments, job.lrfm, job.t.segment_taxonomy, symbols))


def run_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per old and new segment between the two latest stored snapshots of each K."""
    return clustering.segment_migration(Job(spark, data_dir).t.member_segment)


def run_sampled_silhouette_error(spark: SparkSession, data_dir: str, anchors: Sequence[int] = (100, 1000, 10_000),
                                 error: float = 0.02) -> DataFrame:
    """Error of the sampled silhouette per K and anchor count; stores the count that ``error`` needs."""
    job = Job(spark, data_dir)
    points = job.segment_points
    values = job.store.write("silhouette_values", clustering.silhouette_per_anchor(points, points))
    job.store.write("silhouette_anchors", clustering.anchors_needed(values, error))
    return clustering.sampled_silhouette_error(values, anchors)


def run_cluster_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern text per cluster 0..k-1."""
    job = Job(spark, data_dir)
    return clustering.cluster_patterns(job.band_segments, job.lrfm)


def run_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw means with symbol, name and category per cluster."""
    job = Job(spark, data_dir)
    means = job.flags.select("k_value", "cluster_id", *[F.col(f"mean_{c}").cast("double") for c in clustering.RAW_COLS])
    return means.join(job.labels, ["k_value", "cluster_id"])


def frozen_scores(job: Job) -> DataFrame:
    """Raw and z-scored LRFM with integer age for every live member with LRFM."""
    members = live(job.t.member).select("member_id")
    return (job.lrfm.join(members, "member_id", "left_semi")
            .join(job.z_fit, "member_id")
            .join(job.age.select("member_id", F.col("age").cast("int").alias("age")), "member_id", "left"))


def save_customer_scores(job: Job, refresh: bool = False) -> DataFrame:
    """Insert scores of members not stored yet; ``refresh`` overwrites every stored row."""
    scores = frozen_scores(job).select("member_id", "length", "recency", "frequency", "monetary",
                                       *Z_COLS, "age")
    table = "customer_scores"
    if refresh or not job.store.exists(table):
        return job.store.write(table, scores)
    return job.store.write(table, insert_if_absent(job.store.read(table), scores, ["member_id"]))


def run_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen per-member scores (insert only when absent)."""
    job = Job(spark, data_dir)
    stored = save_customer_scores(job)
    return stored.join(frozen_scores(job).select("member_id"), "member_id", "left_semi")


def customer_segment_rows(job: Job, segments: DataFrame) -> DataFrame:
    """One segment row per (k_value, live member) with CLV, churn flag and age."""
    members = live(job.t.member).select("member_id")
    return (segments.join(members, "member_id", "left_semi")
            .join(job.clv, "member_id", "left")
            .join(job.age.select("member_id", "age"), "member_id", "left")
            .select(F.col("k_value").cast("int"), "member_id", F.col("cluster_id").cast("int"),
                    F.coalesce("clv", F.lit(0.0)).alias("clv_score"),
                    F.lit(False).alias("is_churn"),
                    F.coalesce(F.col("age"), F.lit(0.0)).cast("int").alias("age")))


def save_segments(job: Job, rows: DataFrame, table: str = "customer_segments") -> DataFrame:
    """Replace the stored rows of every K present in ``rows``."""
    stored = job.store.read(table) if job.store.exists(table) else rows.limit(0)
    return job.store.write(table, replace_scope(stored, rows, ["k_value"], rows))


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the frequency segments of live members with CLV and age."""
    job = Job(spark, data_dir)
    rows = customer_segment_rows(job, job.band_segments)
    save_segments(job, rows)
    return rows


def _numbered_segments(job: Job, fits: Mapping[int, Sequence[Sequence[float]]]) -> DataFrame:
    """The members' clusters per K for given centres, numbered by ascending mean raw monetary."""
    with_raw = job.z_fit.join(job.lrfm.select("member_id", "monetary"), "member_id")
    parts = [clustering.assign_clusters(with_raw, Z_COLS, centres, order_by="monetary")
             .select(F.lit(k).cast("int").alias("k_value"), "member_id", "cluster_id") for k, centres in fits.items()]
    return reduce(DataFrame.unionByName, parts, job.band_segments.limit(0))


def kmeans_segments(job: Job, ks=(2, 3), seed: int = 42) -> DataFrame:
    """k-means segments per K on the z-scores."""
    return job.store.write("kmeans_assignments",
                           _numbered_segments(job, clustering.kmeans_fits(job.z_fit, Z_COLS, list(ks), seed=seed)))


def run_kmeans_restarts(spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 3),
                        seeds: Sequence[int] = range(42, 52)) -> DataFrame:
    """The best k-means fit per K out of several seeded starts; stores the sum of squares of every start."""
    job = Job(spark, data_dir)
    fits = kmeans.kmeans_restarts(job.z_fit, Z_COLS, [(k, seed) for k in ks for seed in seeds])
    starts = spark.createDataFrame([(k, seed, fit.within_ss) for (k, seed), fit in fits.items()],
                                   "k_value int, seed long, within_ss double")
    job.store.write("kmeans_starts", recorded(starts, "start_id"))
    best = kmeans.best_fits(fits)
    kept = spark.createDataFrame([(k, seed, fit.within_ss) for k, (seed, fit) in best.items()], starts.schema)
    found = _numbered_segments(job, {k: fit.centres.tolist() for k, (_, fit) in best.items()})
    return found.join(F.broadcast(kept), "k_value").select("k_value", "member_id", "cluster_id", "seed", "within_ss")


def run_customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means segmentation for K = 2 and 3 with labels; writes clusters, segments and scores."""
    job = Job(spark, data_dir)
    segs = kmeans_segments(job)
    flags = clustering.above_average_flags(segs, job.lrfm, with_means=True)
    labels = clustering.label_clusters(flags, job.t.segment_taxonomy)
    clusters = labels.join(flags.select("k_value", "cluster_id", *[f"mean_{c}" for c in clustering.RAW_COLS]),
                           ["k_value", "cluster_id"])
    from segmentkit.operators import scoring
    clusters = clusters.join(scoring.discount_bands(segs), ["k_value", "cluster_id"], "left")
    stored = job.store.read("kmeans_clusters") if job.store.exists("kmeans_clusters") else clusters.limit(0)
    job.store.write("kmeans_clusters", replace_scope(stored, clusters, ["k_value"], clusters))
    save_segments(job, customer_segment_rows(job, segs), "kmeans_segments")
    save_customer_scores(job)
    return (segs.join(F.broadcast(labels.select("k_value", "cluster_id", "symbol", "group_name")),
                      ["k_value", "cluster_id"])
            .select("k_value", "member_id", "cluster_id", "symbol", "group_name"))


# Reference SQL (DuckDB dialect) over the input tables registered as views; the frequency
# segments, their LRFM means and the overall means come from the shared report CTE.
_CLUSTER_FLAGS_CTE = _reports._LABELLED_SEGMENTS_CTE + """,
flags AS (
    SELECT CAST(k_value AS INTEGER) AS k_value, CAST(cluster_id AS INTEGER) AS cluster_id,
           means.l AS mean_length, means.r AS mean_recency, means.f AS mean_frequency, means.m AS mean_monetary,
           means.l > o.l AS length_up, means.r > o.r AS recency_up, means.f > o.f AS frequency_up,
           means.m > o.m AS monetary_up
    FROM means, overall o
),
symbols AS (
    SELECT flags.*, (CASE WHEN length_up THEN '↑' ELSE '↓' END) || (CASE WHEN recency_up THEN '↓' ELSE '↑' END)
                    || (CASE WHEN frequency_up THEN '↑' ELSE '↓' END) || (CASE WHEN monetary_up THEN '↑' ELSE '↓' END)
                    AS symbol
    FROM flags
)"""

ABOVE_AVERAGE_FLAGS_SQL = "WITH" + _CLUSTER_FLAGS_CTE + """
SELECT k_value, cluster_id, length_up, recency_up, frequency_up, monetary_up FROM flags
"""

LABEL_CLUSTERS_SQL = "WITH" + _CLUSTER_FLAGS_CTE + """
SELECT k_value, cluster_id, symbol, coalesce(t.group_name, 'Unclassified') AS group_name,
       coalesce(t.main_category, 'Unclassified') AS main_category
FROM symbols LEFT JOIN segment_taxonomy t USING (symbol)
"""

CLUSTER_SUMMARY_SQL = "WITH" + _CLUSTER_FLAGS_CTE + """
SELECT k_value, cluster_id, mean_length, mean_recency, mean_frequency, mean_monetary, symbol,
       coalesce(t.group_name, 'Unclassified') AS group_name, coalesce(t.main_category, 'Unclassified') AS main_category
FROM symbols LEFT JOIN segment_taxonomy t USING (symbol)
"""

CLUSTER_PATTERNS_SQL = "WITH" + _CLUSTER_FLAGS_CTE + """
SELECT CAST(ks.k AS INTEGER) AS k_value, CAST(g.c AS INTEGER) AS cluster_id,
       CASE WHEN f.k_value IS NULL THEN '-'
            ELSE 'L' || (CASE WHEN f.length_up THEN '↑' ELSE '↓' END) || ' R' || (CASE WHEN f.recency_up THEN '↑' ELSE '↓' END)
                 || ' F' || (CASE WHEN f.frequency_up THEN '↑' ELSE '↓' END) || ' M' || (CASE WHEN f.monetary_up THEN '↑' ELSE '↓' END)
       END AS pattern,
       f.mean_length, f.mean_recency, f.mean_frequency, f.mean_monetary
FROM (SELECT DISTINCT k_value AS k FROM segments) ks, generate_series(0, ks.k - 1) g(c)
LEFT JOIN flags f ON f.k_value = ks.k AND f.cluster_id = g.c
"""

LABEL_CLUSTERS_MANUAL_SQL = "WITH" + _CLUSTER_FLAGS_CTE + """
SELECT k_value, cluster_id, t.symbol, t.group_name, t.main_category, mean_length, mean_recency, mean_frequency, mean_monetary
FROM flags JOIN segment_taxonomy t
  ON t.symbol = CASE WHEN cluster_id = 0 THEN '↓↓↓↓' WHEN cluster_id = k_value - 1 THEN '↑↑↑↑' END
"""

SEGMENT_MIGRATION_SQL = """
WITH runs AS (
    SELECT k_value, created_at, row_number() OVER (PARTITION BY k_value ORDER BY created_at DESC) AS place
    FROM (SELECT DISTINCT k_value, created_at FROM member_segment)
),
placed AS (
    SELECT k_value, member_id, place, arg_min(group_name, segment_id) AS segment
    FROM member_segment JOIN runs USING (k_value, created_at) WHERE place <= 2 GROUP BY ALL
)
SELECT k_value, coalesce(o.segment, '(none)') AS old_segment, coalesce(n.segment, '(none)') AS new_segment, count(*) AS members
FROM (SELECT * FROM placed WHERE place = 2) o FULL JOIN (SELECT * FROM placed WHERE place = 1) n USING (k_value, member_id)
GROUP BY ALL
"""
