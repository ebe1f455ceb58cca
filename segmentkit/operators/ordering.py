"""Order statistics that never put a whole group into one task.

Prefix sums over an ordered column are computed on range partitions: each partition
sums locally and adds the totals of the partitions before it.  Exact percentiles and
ranks are built on them from counts per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from segmentkit.session import checkpointed


def ordered_prefix_sum(df: DataFrame, group: Sequence[str], order: str, value: str,
                       out: str = "before", partitions: int | None = None) -> DataFrame:
    """Sum of ``value`` over rows with a lower ``order`` within each group.

    The rows are range-partitioned on (group, order); each partition sums locally and
    adds the totals of the partitions before it, so no group ever has to sit in one
    task.  A group that goes on in the next batch of rows keeps its running total.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *group, order).sortWithinPartitions(*group, order)
    schema = T.StructType(df.schema.fields + [T.StructField("_pid", T.IntegerType()), T.StructField("_local", T.DoubleType())])
    cols = df.columns

    def local(it):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        open_group, total = None, 0.0  # the group that the last batch ended in, and its sum so far
        for pdf in it:
            if pdf.empty:
                continue
            new = np.arange(len(pdf)) == 0  # rows that begin a group, or a batch
            for name in group:
                codes = pd.factorize(pdf[name])[0]  # null is a value of its own
                new[1:] |= codes[1:] != codes[:-1]
            heads = np.flatnonzero(new)
            ends = [tuple(None if pd.isna(v) else v for v in pdf[list(group)].iloc[i]) for i in (0, -1)]
            sums = pdf[value].astype("float64").to_numpy()
            before = sums.cumsum() - sums
            starts = before[heads]
            if ends[0] == open_group:
                starts[0] -= total
            before -= np.repeat(starts, np.diff(np.r_[heads, len(pdf)]))
            open_group, total = ends[1], before[-1] + sums[-1]
            yield pdf[cols].assign(_pid=pid, _local=before)

    # stored once: both uses below must see the same ranges
    with_local = checkpointed(ranged.mapInPandas(local, schema))
    totals = with_local.groupBy("_pid", *group).agg(F.sum(value).alias("_t"))
    w = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(w), F.lit(0.0))).select("_pid", *group, "_off")
    return (with_local.join(F.broadcast(offsets), ["_pid", *group])
            .withColumn(out, F.col("_local") + F.col("_off")).drop("_pid", "_local", "_off"))


def numbered(df: DataFrame, order: Sequence[str], out: str, after: Column | int = 0) -> DataFrame:
    """``df`` with gapless row numbers ``after + 1``, ``after + 2``, ... in ``order``, whose values must be distinct.

    Each range partition numbers its own rows and adds the sizes of the partitions before it, so no task sees
    more than one partition's rows.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    # monotonically_increasing_id holds the partition above bit 33 and the row's place in it below;
    # it is stored once, so that both uses below see the same ranges
    placed = checkpointed(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    own = F.col("_place") - F.shiftleft(F.col("_part"), 33)
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(out, F.coalesce(F.lit(after), F.lit(0)) + F.col("_before") + own + 1).drop("_place", "_part", "_before"))


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact percentiles by linear interpolation per group, one column per entry of ``probs``.

    Values are reduced to (group, value, count) first; the position of each distinct
    value comes from a distributed prefix sum, so a huge group is spread over many
    tasks.  For probability p over n values the result interpolates between the values
    at 0-based positions floor((n-1)p) and ceil((n-1)p).
    """
    by = list(by)
    if not by:
        return exact_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs).drop("_all")
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*by, F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).cast("double").alias("_c")))
    placed = ordered_prefix_sum(counts, by, "_v", "_c", out="_before")
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    targets = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        targets.append(F.struct(F.lit(name).alias("name"), F.floor(pos).alias("lo"), F.ceil(pos).alias("hi"),
                                (pos - F.floor(pos)).alias("frac")))
    wanted = sizes.select(*by, F.explode(F.array(*targets)).alias("t"))
    wanted = wanted.select(*by, "t.name", "t.lo", "t.hi", "t.frac")

    def covers(k: str):
        return (F.col("_before") <= F.col(k)) & (F.col(k) < F.col("_before") + F.col("_c"))
    joined = placed.join(wanted, by)
    lo = joined.filter(covers("lo")).select(*by, "name", F.col("_v").alias("_lo"), "frac")
    hi = joined.filter(covers("hi")).select(*by, "name", F.col("_v").alias("_hi"))
    both = lo.join(hi, [*by, "name"])
    val = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("frac")
    long = both.select(*by, "name", val.alias("_q"))
    return long.groupBy(*by).pivot("name", list(probs)).agg(F.first("_q"))


def top_k_per_group(df: DataFrame, group: Sequence[str], sort_by: Sequence[tuple[str, bool]], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``sort_by`` ((column, ascending) pairs).

    Spark applies a limit on a row number before the shuffle too, so each task sends at most ``k`` rows
    per group.
    """
    order = [F.col(c).asc() if a else F.col(c).desc() for c, a in sort_by]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
