"""How many treatments and visitors a branch has at the same time, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.sources.tables import live

MINUTE = 60_000_000  # microseconds
HOUR = 60 * MINUTE


def treatments(valid_visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Branch, visit, start and end (microseconds, end excluded) of each treatment that takes place."""
    takes_place = F.col("scheduled_date").isNotNull() & (F.col("duration") > 0) & (F.upper("status") != "CANCELED")
    start = F.unix_micros("scheduled_date")
    return (live(lines).filter(takes_place)
            .select("visit_id", start.alias("start"), (start + F.round(F.col("duration") * MINUTE).cast("long")).alias("end"))
            .join(valid_visits.select("visit_id", "branch_id"), "visit_id").filter(F.col("end") > F.col("start")))


def hourly_load(treated: DataFrame) -> DataFrame:
    """One row per branch and clock hour (UTC) in which a treatment runs.

    Of the time of a visit, each treatment adds what the earlier ones don't cover.  Both are cut at full hours, and each
    piece is an arrival and a departure, whose running sums are the treatments and visits at a moment.  All that happens at
    one moment is summed first, so a treatment that starts when another ends doesn't overlap it.  Rows are few from there
    on: one per moment of a branch, however many visits it has.
    """
    def hour_of(time: Column) -> Column:
        return F.floor(time / HOUR).cast("long")

    before = Window.partitionBy("branch_id", "visit_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    alone = treated.withColumn("alone", F.greatest("start", F.max("end").over(before)))
    pieces = alone.withColumn("hour", F.explode(F.sequence(hour_of(F.col("start")), hour_of(F.col("end") - 1))))
    begin = F.col("hour") * HOUR
    pieces = pieces.select("branch_id", "hour", *[
        (F.least(F.greatest(c, begin), "end", begin + HOUR) - begin).alias(c) for c in ("start", "alone", "end")])
    arrives = (F.col("alone") < F.col("end")).cast("int")
    moves = pieces.select("branch_id", "hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(0).alias("arrived")),
        F.struct(F.col("alone").alias("at"), F.lit(0).alias("change"), arrives.alias("arrived")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), (-arrives).alias("arrived")))))

    of_branch = Window.partitionBy("branch_id", "hour").orderBy("at")
    moments = moves.groupBy("branch_id", "hour", "at").agg(F.sum("change").alias("change"), F.sum("arrived").alias("arrived"))
    moments = moments.select("branch_id", "hour", (-F.col("change") * F.col("at")).alias("time"),
                             F.sum("change").over(of_branch).alias("treatments"), F.sum("arrived").over(of_branch).alias("visits"))
    return moments.groupBy("branch_id", "hour").agg(
        F.max("treatments").alias("peak_treatments"), F.max("visits").alias("peak_visits"),
        (F.sum("time") / MINUTE).alias("treatment_minutes")).withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600))
