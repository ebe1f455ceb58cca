"""Structured Streaming versions of the LRFM, UNKNOWN-trend and session-basket jobs.

Visits and lines arrive as file streams in arrival (``created_at``) order, and a row may
arrive months after its visit date, so nothing is dropped for lateness and no
watermark is used.  Two patterns are used:

* Month totals of UNKNOWN visits have a small, bounded key space, so they are a
  streaming aggregation in complete mode; each trigger rewrites the result table from
  the checkpointed state store.
* LRFM and baskets depend on rows of both streams and on a global anchor, so each
  micro-batch appends its reduced rows to a state table partitioned by batch id.  A
  replayed batch overwrites its own partition, so a restart after a stop neither loses
  nor double-counts rows.  Results are computed from all state rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentkit.operators import features
from segmentkit.operators.baskets import BASKET_STATUSES
from segmentkit.operators.features import CANCELLED_LINE, UNKNOWN_STATUSES, VALID_STATUSES, master_map
from segmentkit.sources.store import filesystem
from segmentkit.sources.tables import as_utc, live

VISIT_STATE_COLUMNS = ("visit_id", "member_id", "scheduled_date", "total_price", "status", "deleted_at")


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A Parquet folder read as a stream, oldest files first."""
    return as_utc(spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def _read_state(spark: SparkSession, root: str, schema: str) -> DataFrame:
    fs, path = filesystem(spark, root)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch")


# ---------------------------------------------------------------------------------
# LRFM
# ---------------------------------------------------------------------------------
def start_visit_state(visits: DataFrame, state_root: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append each micro-batch of visits (only the columns LRFM needs) to the state table."""
    slim = visits.select(*VISIT_STATE_COLUMNS)
    return (slim.writeStream.foreachBatch(lambda df, bid: _write_batch(df, f"{state_root}/visits", bid))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_line_state(lines: DataFrame, state_root: str, checkpoint: str, trigger: dict,
                     cancelled: str = CANCELLED_LINE) -> StreamingQuery:
    """Reduce each micro-batch of lines to live and cancelled counts per visit and append them."""
    def handle(df: DataFrame, bid: int) -> None:
        counts = (live(df).groupBy("visit_id")
                  .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == cancelled).alias("cancelled")))
        _write_batch(counts, f"{state_root}/line_counts", bid)
    return lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def lrfm_from_state(spark: SparkSession, state_root: str,
                    statuses: Sequence[str] = VALID_STATUSES,
                    unknown_statuses: Sequence[str] = UNKNOWN_STATUSES) -> DataFrame:
    """Customer LRFM from the accumulated visit rows and line counts."""
    visits = _read_state(spark, f"{state_root}/visits",
                         "visit_id bigint, member_id bigint, scheduled_date timestamp, total_price double, "
                         "status string, deleted_at timestamp")
    counts = (_read_state(spark, f"{state_root}/line_counts", "visit_id bigint, lines bigint, cancelled bigint")
              .groupBy("visit_id").agg(F.sum("lines").alias("lines"), F.sum("cancelled").alias("cancelled")))
    alive = live(visits)
    excluded = (alive.filter(F.col("status").isin(*unknown_statuses)).select("visit_id")
                .join(counts, "visit_id").filter((F.col("lines") > 0) & (F.col("lines") == F.col("cancelled")))
                .select("visit_id"))
    sales = (alive.filter(F.col("status").isin(*statuses))
             .select("visit_id", "member_id", "scheduled_date", "total_price")
             .join(excluded, "visit_id", "left_anti"))
    anchor = alive.agg(F.max("scheduled_date"))
    return features.lrfm_from_visits(sales, anchor)


# ---------------------------------------------------------------------------------
# monthly UNKNOWN trend
# ---------------------------------------------------------------------------------
def unknown_trend_stream(visits: DataFrame) -> DataFrame:
    """Streaming aggregate of live visits whose status is UNKNOWN in any letter case."""
    unknown = live(visits).filter(F.upper(F.col("status")) == "UNKNOWN")
    return unknown.groupBy(F.trunc(F.to_date("scheduled_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("total_price").alias("total"))


def start_unknown_trend(visits: DataFrame, result_path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the trend table current: every trigger rewrites it from the state store."""
    def handle(df: DataFrame, bid: int) -> None:
        df.write.mode("overwrite").parquet(result_path)
    return (unknown_trend_stream(visits).writeStream.outputMode("complete").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


# ---------------------------------------------------------------------------------
# session baskets
# ---------------------------------------------------------------------------------
def start_basket_state(lines: DataFrame, visits: DataFrame, services: DataFrame, state_root: str,
                       checkpoint: str, trigger: dict,
                       statuses: Sequence[str] = BASKET_STATUSES) -> StreamingQuery:
    """Append each micro-batch of basket-eligible lines, named by their master service.

    Visits and services are static tables joined to every micro-batch.
    """
    v = live(visits).filter(F.col("status").isin(*statuses)).select("visit_id")
    mm = master_map(services).select("service_id", F.col("rollup_name").alias("name"))

    def handle(df: DataFrame, bid: int) -> None:
        rows = (live(df).filter(F.col("scheduled_date").isNotNull())
                .select("visit_id", "line_id", "service_id", "scheduled_date")
                .join(v, "visit_id", "left_semi").join(mm, "service_id")
                .select("visit_id", "line_id", "scheduled_date", "name"))
        _write_batch(rows, f"{state_root}/basket_lines", bid)
    return lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def baskets_from_state(spark: SparkSession, state_root: str) -> DataFrame:
    """Session baskets from the accumulated lines (same rules as the batch job)."""
    rows = _read_state(spark, f"{state_root}/basket_lines",
                       "visit_id bigint, line_id bigint, scheduled_date timestamp, name string")
    first = (rows.groupBy("visit_id", "name")
             .agg(F.min(F.struct("scheduled_date", "line_id")).alias("_first"))
             .select("visit_id", "name", F.date_trunc("minute", F.col("_first.scheduled_date")).alias("minute")))
    baskets = first.groupBy("visit_id", "minute").agg(F.array_sort(F.collect_set("name")).alias("items"))
    return baskets.filter(F.size("items") >= 2)


def run_until_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """Wait for available-now queries to finish and surface any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
