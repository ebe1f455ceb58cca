"""Customer and service features: which visits count as sales, LRFM, age and service RFM.

All functions take DataFrames and return DataFrames.  Global anchors (one row) are
joined with an explicit broadcast; everything else is a grouped aggregate with
map-side partial aggregation, so a heavy member or service never lands whole in one
task before it has been reduced.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.functions.stats import scalar_fields
from segmentkit.functions.timeutil import utc_midnight, whole_days, whole_months
from segmentkit.sources.tables import live

# Visit statuses that count as sales for customer features (exact spellings).
VALID_STATUSES = ("PAID", "paid", "UNKNOWN", "unknown")
# Status spellings of visits whose payment state is unknown.
UNKNOWN_STATUSES = ("UNKNOWN", "unknown")
CANCELLED_LINE = "CANCELED"

DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)


def all_cancelled_visits(visits: DataFrame, lines: DataFrame,
                         unknown_statuses: Sequence[str] = UNKNOWN_STATUSES,
                         cancelled: str = CANCELLED_LINE) -> DataFrame:
    """Live unknown-status visits that have live lines, all of them cancelled.

    The lines are semi-joined to the candidate visits first, so the aggregate reuses the
    join's partitioning on ``visit_id`` and needs no second shuffle.
    """
    candidates = live(visits).filter(F.col("status").isin(*unknown_statuses)).select("visit_id")
    return (live(lines).select("visit_id", "status")
            .join(candidates, "visit_id", "left_semi")
            .groupBy("visit_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("status") == cancelled).alias("cancelled"))
            .filter(F.col("lines") == F.col("cancelled"))
            .select("visit_id", "lines"))


def valid_visits(visits: DataFrame, lines: DataFrame,
                 statuses: Sequence[str] = VALID_STATUSES,
                 unknown_statuses: Sequence[str] = UNKNOWN_STATUSES) -> DataFrame:
    """Visits that count as sales: live, a sale status, and not wholly cancelled."""
    excluded = all_cancelled_visits(visits, lines, unknown_statuses).select("visit_id")
    return (live(visits).filter(F.col("status").isin(*statuses))
            .select("visit_id", "member_id", "scheduled_date", "total_price")
            .join(excluded, "visit_id", "left_anti"))


def reference_dates(visits: DataFrame) -> DataFrame:
    """One row: the recency anchor (latest schedule) and the age anchor (latest arrival)."""
    return live(visits).agg(F.max("scheduled_date").alias("recency_anchor"),
                            F.max("created_at").alias("age_anchor"))


def lrfm_from_visits(sales: DataFrame, anchor: Column | DataFrame) -> DataFrame:
    """Length, recency, frequency and monetary per member from sales rows.

    ``anchor`` is either a timestamp column or a one-row DataFrame whose single column is
    the anchor; the latter enters the plan as a scalar subquery.
    """
    per_member = sales.groupBy("member_id").agg(
        F.min("scheduled_date").alias("_first"),
        F.max("scheduled_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_price").alias("monetary"))
    anchor_col = scalar_fields(anchor.toDF("_anchor"))["_anchor"] if isinstance(anchor, DataFrame) else anchor
    return per_member.select(
        "member_id",
        whole_days(F.col("_first"), F.col("_last")).alias("length"),
        whole_days(F.col("_last"), anchor_col).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"))


def customer_lrfm(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """LRFM per member over valid visits, with recency measured to the latest live visit."""
    anchor = live(visits).agg(F.max("scheduled_date"))
    return lrfm_from_visits(valid_visits(visits, lines), anchor)


def member_cohorts(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Members who come back in each later month, per month of their first valid visit.

    Every cohort has a row for each month up to the latest valid visit, months without visits included.
    One shuffle reduces the visits to each member's months; what follows handles a few rows per cohort.
    """
    months = valid_visits(visits, lines).groupBy("member_id").agg(
        F.collect_set(F.trunc("scheduled_date", "month")).alias("months"))
    counts = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("members")))
    cohorts = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "members"))).alias("active"), F.max("month").alias("latest"))
    cohorts = cohorts.withColumn("latest", F.max("latest").over(Window.partitionBy()))  # one row per month
    grid = cohorts.select("cohort_month", F.col("active")[F.col("cohort_month")].alias("cohort_size"), "active",
                          F.posexplode(F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH")))
                          .alias("month_offset", "month"))
    active = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0).cast("bigint"))
    return grid.select("cohort_month", "month_offset", "cohort_size", active.alias("active_members"),
                       (active / F.col("cohort_size")).alias("retention"))


def imputed_age(lrfm: DataFrame, members: DataFrame, visits: DataFrame,
                max_months: int = 1188) -> DataFrame:
    """Age in months of 30.436875 days for LRFM members, imputing missing birth dates.

    A missing birth date becomes day 1 of the modal birth year and the modal birth month
    (each found separately among the LRFM members, ties to the lowest), or 2000-01-01.
    """
    people = lrfm.select("member_id").join(members.select("member_id", "date_of_birth"), "member_id", "left")
    modes = scalar_fields(people.agg(F.mode(F.year("date_of_birth"), True).alias("_y"),
                                     F.mode(F.month("date_of_birth"), True).alias("_m")))
    anchor = scalar_fields(live(visits).agg(F.max("created_at").alias("_anchor")))["_anchor"]
    fallback = F.coalesce(F.make_date(modes["_y"], modes["_m"], F.lit(1)), F.lit(_dt.date(2000, 1, 1)))
    dob = F.coalesce(F.col("date_of_birth"), fallback)
    days = whole_days(utc_midnight(dob), anchor)
    age = F.least(F.greatest(F.floor(days / F.lit(30.436875)), F.lit(0)), F.lit(max_months)).cast("double")
    return people.select("member_id", dob.alias("date_of_birth"), age.alias("age"))


def paid_lrfm(members: DataFrame, visits: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
              statuses: Sequence[str] = ("PAID",)) -> DataFrame:
    """LRFM over paid visits only, measured to ``as_of``; zeros for members without history."""
    sales = live(visits).filter(F.col("status").isin(*statuses))
    feats = lrfm_from_visits(sales, F.lit(as_of).cast("timestamp"))
    return (live(members).select("member_id").join(feats, "member_id", "left")
            .select("member_id",
                    F.coalesce("length", F.lit(0)).cast("bigint").alias("length"),
                    F.coalesce("recency", F.lit(0)).cast("bigint").alias("recency"),
                    F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
                    F.coalesce("monetary", F.lit(0.0)).cast("double").alias("monetary")))


def age_at_last_paid(members: DataFrame, visits: DataFrame, statuses: Sequence[str] = ("PAID",)) -> DataFrame:
    """Whole calendar months from birth to the member's latest paid visit arrival; else 0."""
    last = (live(visits).filter(F.col("status").isin(*statuses))
            .groupBy("member_id").agg(F.max("created_at").alias("_end")))
    end_date = F.to_date(F.col("_end"))
    dob = F.col("date_of_birth")
    months = F.when(dob.isNull() | F.col("_end").isNull() | (end_date < dob), F.lit(0)) \
        .otherwise(whole_months(dob, end_date))
    return (live(members).select("member_id", "date_of_birth").join(last, "member_id", "left")
            .select("member_id", months.cast("int").alias("age_months")))


def lines_with_visit(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Live lines of live visits with the visit's member and schedule."""
    v = live(visits).select("visit_id", "member_id", F.col("scheduled_date").alias("visit_date"))
    return live(lines).drop("scheduled_date").join(v, "visit_id")


def _service_rfm_aggs() -> list[Column]:
    revenue = (F.col("quantity") * F.coalesce(F.col("sale_price"), F.lit(0.0))).cast("double")
    return [F.max("visit_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(revenue).alias("monetary")]


def service_rfm(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Per service: days since its latest visit date, line count and revenue, over all lines."""
    anchor = scalar_fields(live(visits).agg(F.max("scheduled_date").alias("_anchor")))["_anchor"]
    per = lines_with_visit(visits, lines).groupBy("service_id").agg(*_service_rfm_aggs())
    return (per
            .select("service_id",
                    whole_days(F.col("_last"), anchor).alias("recency"),
                    F.col("frequency").cast("bigint").alias("frequency"),
                    F.col("monetary").cast("double").alias("monetary")))


def master_map(services: DataFrame) -> DataFrame:
    """service_id -> the id and name it rolls up to (its master, one hop), and the depth."""
    s = services.select("service_id", "item_name", "master_service_id")
    m = services.select(F.col("service_id").alias("_mid"), F.col("item_name").alias("_mname"))
    joined = s.join(m, s.master_service_id == m._mid, "left")
    has_master = F.col("master_service_id").isNotNull()
    return joined.select(
        "service_id",
        F.when(has_master, F.col("master_service_id")).otherwise(F.col("service_id")).alias("rollup_id"),
        F.when(has_master, F.col("_mname")).otherwise(F.col("item_name")).alias("rollup_name"),
        F.when(has_master, F.lit(1)).otherwise(F.lit(0)).alias("depth"))


def segment_service_rfm(visits: DataFrame, lines: DataFrame, services: DataFrame,
                        segments: DataFrame) -> DataFrame:
    """Service RFM per segment on master services, with the global anchor.

    Lines are first reduced per (member, master service); only that much smaller table
    is joined to the segment rows (one per member and scenario) and re-aggregated.  A
    line whose service is not in the service table keeps its own id (and no name).
    """
    anchor = scalar_fields(live(visits).agg(F.max("scheduled_date").alias("_anchor")))["_anchor"]
    mm = master_map(services).select("service_id", "rollup_id", "rollup_name")
    per_member = (lines_with_visit(visits, lines)
                  .join(mm, "service_id", "left")
                  .withColumn("rollup_id", F.coalesce("rollup_id", "service_id"))
                  .groupBy("member_id", "rollup_id", "rollup_name")
                  .agg(*_service_rfm_aggs()))
    seg = segments.select("k_value", "cluster_id", "member_id")
    per_seg = (per_member.join(seg, "member_id")
               .groupBy("k_value", "cluster_id", "rollup_id", "rollup_name")
               .agg(F.max("_last").alias("_last"), F.sum("frequency").alias("frequency"),
                    F.sum("monetary").alias("monetary")))
    return (per_seg
            .select(F.col("k_value").cast("int"), F.col("cluster_id").cast("int"),
                    F.col("rollup_id").alias("service_id"), F.col("rollup_name").alias("item_name"),
                    whole_days(F.col("_last"), anchor).alias("recency"),
                    F.col("frequency").cast("bigint").alias("frequency"),
                    F.col("monetary").cast("double").alias("monetary")))


def frequency_band_segments(lrfm: DataFrame) -> DataFrame:
    """A rule-based segmentation by visit frequency, for K = 2 and K = 3.

    K = 2: cluster 0 for at most two visits, else 1.  K = 3: cluster 0 for one visit,
    1 for at most four, else 2.  It needs no model fit, so its results are exactly
    reproducible; every downstream operator accepts any table of
    (k_value, member_id, cluster_id).
    """
    f = F.col("frequency")
    k2 = F.when(f <= 2, 0).otherwise(1)
    k3 = F.when(f == 1, 0).when(f <= 4, 1).otherwise(2)
    rows = F.array(F.struct(F.lit(2).alias("k_value"), k2.alias("cluster_id")),
                   F.struct(F.lit(3).alias("k_value"), k3.alias("cluster_id")))
    return (lrfm.select("member_id", F.explode(rows).alias("s"))
            .select(F.col("s.k_value").cast("int").alias("k_value"), "member_id",
                    F.col("s.cluster_id").cast("int").alias("cluster_id")))
