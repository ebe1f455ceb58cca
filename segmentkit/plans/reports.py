"""Segment reports, data profiles and distribution tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.operators import features, occupancy, profiling
from segmentkit.operators.ordering import exact_percentiles
from segmentkit.plans.context import Job
from segmentkit.sources.tables import EXPORT_TABLES, WAREHOUSE_TABLES, live

STAT_METRICS = ("length", "recency", "frequency", "monetary", "age", "clv")


def _member_metrics(job: Job) -> DataFrame:
    """Long table (member_id, metric, x) of LRFM, age and CLV."""
    wide = (job.lrfm.join(job.age.select("member_id", "age"), "member_id", "left")
            .join(job.clv, "member_id", "left"))
    return wide.select("member_id", *[F.col(c).cast("double").alias(c) for c in STAT_METRICS]) \
        .unpivot(["member_id"], list(STAT_METRICS), "metric", "x")


def _named_segments(job: Job) -> DataFrame:
    return job.band_segments.join(F.broadcast(job.labels.select("k_value", "cluster_id", "group_name")),
                                  ["k_value", "cluster_id"])


def _stats(long: DataFrame, by: list[str]) -> DataFrame:
    basic = long.groupBy(*by).agg(F.avg("x").alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"))
    med = exact_percentiles(long, by, "x", {"median": 0.5})
    out = basic.join(med, by, "left")
    return out.select(*by, *[F.round(c, 2).alias(c) for c in ("mean", "min", "max", "median")])


def run_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min, max and median of each feature per segment name for K = 3."""
    job = Job(spark, data_dir)
    seg = _named_segments(job).filter(F.col("k_value") == 3).select("member_id", "group_name")
    return _stats(seg.join(_member_metrics(job), "member_id"), ["group_name", "metric"])


def run_scenario_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment statistics for K = 2 and K = 3 side by side."""
    job = Job(spark, data_dir)
    seg = _named_segments(job).select("k_value", "member_id", "group_name")
    return _stats(seg.join(_member_metrics(job), "member_id"), ["k_value", "group_name", "metric"])


def run_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of LRFM and age per segment."""
    job = Job(spark, data_dir)
    long = (job.band_segments.join(_member_metrics(job).filter(F.col("metric") != "clv"), "member_id")
            .withColumnRenamed("metric", "feature"))
    return profiling.box_stats(long, ["k_value", "cluster_id", "feature"])


def run_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and percentage per segment name for K = 3."""
    job = Job(spark, data_dir)
    counts = (_named_segments(job).filter(F.col("k_value") == 3)
              .groupBy("group_name").agg(F.count(F.lit(1)).alias("members")))
    total = F.sum("members").over(Window.partitionBy())
    return counts.select("group_name", "members", (100.0 * F.col("members") / total).alias("pct"))


def run_scenario_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of members per segment name within each K."""
    job = Job(spark, data_dir)
    counts = _named_segments(job).groupBy("k_value", "group_name").agg(F.count(F.lit(1)).alias("members"))
    total = F.sum("members").over(Window.partitionBy("k_value"))
    return counts.select("k_value", "group_name", "members", (100.0 * F.col("members") / total).alias("pct"))


def run_scenario_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per segment name and K, zero-filled, in long form."""
    job = Job(spark, data_dir)
    counts = _named_segments(job).groupBy("group_name", "k_value").agg(F.count(F.lit(1)).alias("members"))
    # Zero-fill over the aggregated counts: one column per K, then back to long form.
    wide = counts.groupBy("group_name").pivot("k_value").agg(F.first("members"))
    scenarios = [c for c in wide.columns if c != "group_name"]
    long = wide.unpivot("group_name", scenarios, "k_value", "members")
    return long.select("group_name", F.col("k_value").cast("int"),
                       F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))


def run_approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and P99 of visit totals per segment (bounded-memory sketches)."""
    job = Job(spark, data_dir)
    sales = features.valid_visits(job.t.visit, job.t.visit_line).select("member_id", "total_price")
    joined = sales.join(job.band_segments, "member_id")
    return joined.groupBy("k_value", "cluster_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx("total_price", 0.5, 10000).alias("median"),
        F.percentile_approx("total_price", 0.99, 10000).alias("p99"))


def run_approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members and exact visits per month and branch."""
    v = live(Job(spark, data_dir).t.visit)
    month = F.trunc(F.to_date("scheduled_date"), "month")
    return v.groupBy(month.alias("month"), "branch_id").agg(
        F.approx_count_distinct("member_id", 0.01).alias("members"),
        F.count(F.lit(1)).alias("visits"))


def run_monthly_unknown_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count and total of visits whose status is UNKNOWN in any case."""
    v = live(Job(spark, data_dir).t.visit)
    return monthly_unknown_trend(v)


def monthly_unknown_trend(visits: DataFrame) -> DataFrame:
    unknown = visits.filter(F.upper(F.col("status")) == "UNKNOWN")
    return unknown.groupBy(F.trunc(F.to_date("scheduled_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("total_price").alias("total"))


def run_branch_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatments and visitors that each branch has at the same time in every hour, to plan staff and rooms."""
    t = Job(spark, data_dir).t
    valid = features.valid_visits(t.visit, t.visit_line).select("visit_id")
    branches = t.visit.select("visit_id", "branch_id").join(valid, "visit_id", "left_semi")
    return occupancy.hourly_load(occupancy.treatments(branches, t.visit_line))


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw status for visits and lines, tombstoned rows included."""
    t = Job(spark, data_dir).t
    v = t.visit.groupBy("status").agg(F.count(F.lit(1)).alias("count")).withColumn("table_name", F.lit("visit"))
    ln = t.visit_line.groupBy("status").agg(F.count(F.lit(1)).alias("count")) \
        .withColumn("table_name", F.lit("visit_line"))
    return v.unionByName(ln).select("table_name", "status", "count")


def _exports(job: Job) -> dict[str, DataFrame]:
    return {name: getattr(job.t, name) for name in EXPORT_TABLES}


def run_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of every raw export."""
    return profiling.column_profile(_exports(Job(spark, data_dir)))


def run_profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts and the ten most frequent values of every export text column."""
    return profiling.categorical_profile(_exports(Job(spark, data_dir)))


def run_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier diagnosis of money and duration measures."""
    t = Job(spark, data_dir).t
    long = profiling.long_measures([
        ("visit", "total_price", live(t.visit)),
        ("visit_line", "sale_price", live(t.visit_line)),
        ("visit_line", "duration", live(t.visit_line)),
        ("service", "retail_price", live(t.service)),
    ]).filter(F.col("x").isNotNull())
    rep = profiling.outlier_report(long)
    return rep.select("table_name", "column_name", "skew", "kurtosis", "median", "p99", "max",
                      "outlier_pct", "gap", "severity")


def run_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew of each LRFM feature before and after the Yeo-Johnson transform."""
    job = Job(spark, data_dir)
    raw = job.lrfm.select(*[F.col(c).cast("double").alias(c) for c in ("length", "recency", "frequency", "monetary")])
    yj = job.yeo_johnson.select(F.col("length_yj").alias("length"), F.col("recency").cast("double"),
                                F.col("frequency_yj").alias("frequency"), F.col("monetary_yj").alias("monetary"))
    cols = ["length", "recency", "frequency", "monetary"]
    long = (raw.unpivot([], cols, "feature", "x").withColumn("stage", F.lit("raw"))
            .unionByName(yj.unpivot([], cols, "feature", "x").withColumn("stage", F.lit("transformed"))))
    rep = profiling.outlier_report(long, by=("stage", "feature"), use_gap=False, nulls_in_denominator=True)
    return rep.select("stage", "feature", "skew", "kurtosis", "outlier_pct", "severity")


def run_profile_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and span of every warehouse timestamp column."""
    t = Job(spark, data_dir).t
    return profiling.datetime_profile({name: getattr(t, name) for name in WAREHOUSE_TABLES})


def run_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sturges histogram of live visit totals."""
    return profiling.sturges_histogram(live(Job(spark, data_dir).t.visit), "total_price")


def run_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of live visit totals on 200 points."""
    return profiling.gaussian_kde(live(Job(spark, data_dir).t.visit), "total_price")


def run_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits in 30 equal time bins."""
    return profiling.time_histogram(live(Job(spark, data_dir).t.visit), "scheduled_date")


# Reference SQL (DuckDB dialect) over the input tables registered as views.
MONTHLY_UNKNOWN_TREND_SQL = """
SELECT CAST(date_trunc('month', scheduled_date) AS DATE) AS month, count(*) AS visits, sum(total_price) AS total
FROM visit
WHERE deleted_at IS NULL AND upper(status) = 'UNKNOWN'
GROUP BY 1
"""

STATUS_COUNTS_SQL = """
SELECT 'visit' AS table_name, status, count(*) AS count FROM visit GROUP BY status
UNION ALL
SELECT 'visit_line' AS table_name, status, count(*) AS count FROM visit_line GROUP BY status
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT total_price AS x FROM visit WHERE deleted_at IS NULL AND total_price IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT n, lo, hi, CASE WHEN hi > lo THEN CAST(ceil(log2(n)) AS INTEGER) + 1 ELSE 1 END AS bins FROM s),
w AS (SELECT *, CASE WHEN bins > 1 THEN (hi - lo) / bins ELSE 0.0 END AS width FROM p),
grid AS (SELECT CAST(g AS INTEGER) AS bin FROM w, generate_series(1, w.bins) t(g)),
counts AS (
    SELECT CASE WHEN bins = 1 THEN 1 ELSE least(CAST(floor((x - lo) / width) AS INTEGER) + 1, bins) END AS bin,
           count(*) AS c
    FROM v, w GROUP BY 1
)
SELECT grid.bin, lo + (grid.bin - 1) * width AS lower, lo + grid.bin * width AS upper,
       coalesce(c, 0) AS count
FROM grid CROSS JOIN w LEFT JOIN counts ON counts.bin = grid.bin
"""

TIME_HISTOGRAM_SQL = """
WITH v AS (SELECT epoch_us(scheduled_date) AS us FROM visit WHERE deleted_at IS NULL AND scheduled_date IS NOT NULL),
s AS (SELECT min(us) AS lo, max(us) AS hi, (max(us) - min(us)) / 30.0 AS width FROM v),
counts AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((us - lo) / width) AS INTEGER) + 1, 30) END AS bin,
           count(*) AS c
    FROM v, s GROUP BY 1
)
SELECT CAST(g AS INTEGER) AS bin, make_timestamp(CAST(lo + (g - 1) * width AS BIGINT)) AS bin_start,
       coalesce(c, 0) AS count
FROM s, generate_series(1, 30) t(g) LEFT JOIN counts ON counts.bin = g
"""

DENSITY_CURVE_SQL = """
WITH v AS (SELECT total_price AS x FROM visit WHERE deleted_at IS NULL AND total_price IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
grid AS (SELECT CAST(g AS INTEGER) AS point, lo + (hi - lo) * g / 199.0 AS gx, h, n FROM s, generate_series(0, 199) t(g))
SELECT point, gx AS x,
       sum(exp(-0.5 * ((gx - x) / h) * ((gx - x) / h)) / sqrt(2 * pi())) / (any_value(n) * any_value(h)) AS density
FROM grid, v GROUP BY point, gx
"""

PROFILE_DATETIME_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(min({col}) AS TIMESTAMP) AS min_ts, "
    f"CAST(max({col}) AS TIMESTAMP) AS max_ts, (epoch_us(max({col})) - epoch_us(min({col}))) / 86400000000.0 "
    f"AS span_days FROM {table}"
    for table, cols in (("member", ("created_at", "updated_at", "deleted_at")),
                        ("service", ("created_at", "deleted_at")),
                        ("visit", ("scheduled_date", "created_at", "updated_at", "deleted_at")),
                        ("visit_line", ("scheduled_date", "created_at", "deleted_at")))
    for col in cols)

# Cluster labels of the frequency segments, shared by the share and crosstab references.
_LABELLED_SEGMENTS_CTE = """
cancelled AS (
    SELECT l.visit_id FROM visit_line l JOIN visit v ON v.visit_id = l.visit_id
    WHERE l.deleted_at IS NULL AND v.deleted_at IS NULL AND v.status IN ('UNKNOWN', 'unknown')
    GROUP BY l.visit_id HAVING count(*) = count(*) FILTER (WHERE l.status = 'CANCELED')
),
valid AS (
    SELECT * FROM visit WHERE deleted_at IS NULL AND status IN ('PAID', 'paid', 'UNKNOWN', 'unknown')
      AND visit_id NOT IN (SELECT visit_id FROM cancelled)
),
anchor AS (SELECT max(scheduled_date) AS a FROM visit WHERE deleted_at IS NULL),
lrfm AS (
    SELECT member_id,
           floor((epoch_us(max(scheduled_date)) - epoch_us(min(scheduled_date))) / 86400000000.0) AS length,
           floor((epoch_us(any_value(a)) - epoch_us(max(scheduled_date))) / 86400000000.0) AS recency,
           count(*) AS frequency, sum(total_price) AS monetary
    FROM valid, anchor GROUP BY member_id
),
segments AS (
    SELECT 2 AS k_value, member_id, CASE WHEN frequency <= 2 THEN 0 ELSE 1 END AS cluster_id FROM lrfm
    UNION ALL
    SELECT 3, member_id, CASE WHEN frequency = 1 THEN 0 WHEN frequency <= 4 THEN 1 ELSE 2 END FROM lrfm
),
overall AS (SELECT avg(length) AS l, avg(recency) AS r, avg(frequency) AS f, avg(monetary) AS m FROM lrfm),
means AS (
    SELECT k_value, cluster_id, count(*) AS members, avg(length) AS l, avg(recency) AS r,
           avg(frequency) AS f, avg(monetary) AS m
    FROM segments JOIN lrfm USING (member_id) GROUP BY k_value, cluster_id
),
labels AS (
    SELECT k_value, cluster_id, members, coalesce(t.group_name, 'Unclassified') AS group_name
    FROM (SELECT means.*, (CASE WHEN means.l > o.l THEN '↑' ELSE '↓' END)
                          || (CASE WHEN means.r > o.r THEN '↓' ELSE '↑' END)
                          || (CASE WHEN means.f > o.f THEN '↑' ELSE '↓' END)
                          || (CASE WHEN means.m > o.m THEN '↑' ELSE '↓' END) AS symbol
          FROM means, overall o) x
    LEFT JOIN segment_taxonomy t USING (symbol)
)"""

SEGMENT_SHARE_SQL = "WITH" + _LABELLED_SEGMENTS_CTE + """
SELECT group_name, sum(members) AS members,
       100.0 * sum(members) / (SELECT sum(members) FROM labels WHERE k_value = 3) AS pct
FROM labels WHERE k_value = 3 GROUP BY group_name
"""

SCENARIO_SHARE_SQL = "WITH" + _LABELLED_SEGMENTS_CTE + """
SELECT CAST(k_value AS INTEGER) AS k_value, group_name, sum(members) AS members,
       100.0 * sum(members) / any_value(total) AS pct
FROM labels JOIN (SELECT k_value, sum(members) AS total FROM labels GROUP BY k_value) USING (k_value)
GROUP BY k_value, group_name
"""

SCENARIO_CROSSTAB_SQL = "WITH" + _LABELLED_SEGMENTS_CTE + """
SELECT g.group_name, CAST(k.k_value AS INTEGER) AS k_value, coalesce(sum(l.members), 0) AS members
FROM (SELECT DISTINCT group_name FROM labels) g
CROSS JOIN (SELECT DISTINCT k_value FROM labels) k
LEFT JOIN labels l ON l.group_name = g.group_name AND l.k_value = k.k_value
GROUP BY g.group_name, k.k_value
"""

# Column layouts of the raw exports with their Spark type names (everything else is text).
_EXPORT_LAYOUTS = {
    "member_export": ("page", "id", "name", "date_of_birth", "gender"),
    "catalog_export": ("item_id", "item_name", "variant_name", "treatment_name", "retail_price", "description",
                       "duration", "duration_minutes", "group_name"),
    "invoice_export": ("invoice_no", "customer", "invoice_date", "invoice_time", "status", "location",
                       "gross_total", "branch_id", "branch_name"),
    "line_export": ("ref_no", "client", "service", "price", "duration", "status", "scheduled_date", "time",
                    "branch_id", "branch_name", "created_by"),
}
_EXPORT_TYPES = {"page": "int", "branch_id": "bigint"}

EXPORT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{_EXPORT_TYPES.get(col, 'string')}' AS data_type, "
    f"count({col}) AS non_null, count(*) - count({col}) AS nulls, "
    f"100.0 * (count(*) - count({col})) / count(*) AS null_pct, count(*) AS rows, "
    f"CAST({len(cols)} AS BIGINT) AS columns, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {table})) AS duplicate_rows "
    f"FROM {table}"
    for table, cols in _EXPORT_LAYOUTS.items() for col in cols)

PROFILE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) AS INTEGER) AS rank, {col} AS value, "
    f"count(*) AS count, (SELECT count(DISTINCT {col}) FROM {table}) AS distinct_values "
    f"FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}) WHERE rank <= 10"
    for table, cols in _EXPORT_LAYOUTS.items() for col in cols if col not in _EXPORT_TYPES)

OUTLIER_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{col}' AS column_name, skew, kurtosis, median, p99, mx AS max,
       outlier_pct, gap,
       CASE WHEN gap > 2 OR skew > 3 THEN 'EXTREME' WHEN gap > 1.2 OR skew > 1 THEN 'HIGH' ELSE 'LOW' END AS severity
FROM (
    SELECT coalesce(CASE WHEN stddev_pop(x) = 0 THEN 0.0 ELSE skewness(x) END, 0.0) AS skew, kurtosis(x) AS kurtosis,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.99) AS p99, max(x) AS mx,
           100.0 * count(*) FILTER (WHERE x > fence) / count(*) AS outlier_pct,
           CASE WHEN quantile_cont(x, 0.99) = 0 THEN 0.0 ELSE max(x) / quantile_cont(x, 0.99) END AS gap
    FROM (SELECT CAST({col} AS DOUBLE) AS x FROM {table} WHERE deleted_at IS NULL AND {col} IS NOT NULL),
         (SELECT quantile_cont(CAST({col} AS DOUBLE), 0.75)
                 + 1.5 * (quantile_cont(CAST({col} AS DOUBLE), 0.75) - quantile_cont(CAST({col} AS DOUBLE), 0.25))
                 AS fence
          FROM {table} WHERE deleted_at IS NULL AND {col} IS NOT NULL)
)"""
    for table, col in (("visit", "total_price"), ("visit_line", "sale_price"), ("visit_line", "duration"),
                       ("service", "retail_price")))
