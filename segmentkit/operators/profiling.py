"""Data-quality profiles, distribution summaries and the tables behind charts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from segmentkit.functions.stats import sample_kurtosis, sample_skewness, severity
from segmentkit.operators.ordering import exact_percentiles, top_k_per_group


def column_profile(tables: Mapping[str, DataFrame], skip: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Per (table, column): type, non-null and null counts, null percentage, and the
    table's row, column and duplicate-row counts (duplicates ignore ``skip`` columns)."""
    out = None
    for name, df in tables.items():
        cols = [f for f in df.schema.fields if f.name not in skip]
        aggs = [F.count(F.lit(1)).alias("_rows"),
                F.count_distinct(F.struct(*[F.col(f.name) for f in cols])).alias("_distinct")]
        aggs += [F.count(F.col(f.name)).alias(f"_nn_{i}") for i, f in enumerate(cols)]
        r = df.agg(*aggs)
        rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                         F.col(f"_nn_{i}").alias("non_null")) for i, f in enumerate(cols)]
        part = r.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                        F.lit(len(cols)).cast("bigint").alias("columns"),
                        (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"),
                        F.explode(F.array(*rows)).alias("c"))
        out = part if out is None else out.unionByName(part)
    nulls = F.col("rows") - F.col("c.non_null")
    return out.select("table_name", "c.column_name", "c.data_type", F.col("c.non_null").alias("non_null"),
                      nulls.alias("nulls"),
                      F.when(F.col("rows") > 0, 100.0 * nulls / F.col("rows")).otherwise(F.lit(0.0)).alias("null_pct"),
                      "rows", "columns", "duplicate_rows")


def categorical_profile(tables: Mapping[str, DataFrame], top: int = 10) -> DataFrame:
    """Distinct count and the ``top`` most frequent values of every string column."""
    long = None
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not cols:
            continue
        part = (df.select(*cols).unpivot([], cols, "column_name", "value")
                .filter(F.col("value").isNotNull())
                .select(F.lit(name).alias("table_name"), "column_name", "value"))
        long = part if long is None else long.unionByName(part)
    counts = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    best = top_k_per_group(counts, ["table_name", "column_name"], [("count", False), ("value", True)], top)
    return best.join(distinct, ["table_name", "column_name"]).select(
        "table_name", "column_name", "rank", "value", "count", "distinct_values")


def long_measures(measures: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """(table_name, column_name, x) rows from (table, column, one-column frame) triples."""
    out = None
    for table, column, df in measures:
        part = df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.col(column).cast("double").alias("x"))
        out = part if out is None else out.unionByName(part)
    return out


def outlier_report(long: DataFrame, by: Sequence[str] = ("table_name", "column_name"),
                   use_gap: bool = True, nulls_in_denominator: bool = False) -> DataFrame:
    """Skew, kurtosis, median, P99, max, share above the upper IQR fence and severity."""
    by = list(by)
    moments = long.groupBy(*by).agg(sample_skewness("x").alias("skew"), sample_kurtosis("x").alias("kurtosis"),
                                    F.max("x").alias("max"), F.count("x").alias("_n"),
                                    F.count(F.lit(1)).alias("_all"))
    q = exact_percentiles(long, by, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99})
    stats = moments.join(q, by, "left")
    fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    above = (long.join(F.broadcast(stats.select(*by, fence.alias("_fence"))), by)
             .groupBy(*by).agg(F.count_if(F.col("x") > F.col("_fence")).alias("_above")))
    out = stats.join(above, by, "left")
    denom = F.col("_all") if nulls_in_denominator else F.col("_n")
    pct = F.when(denom > 0, 100.0 * F.coalesce("_above", F.lit(0)) / denom).otherwise(F.lit(0.0))
    gap = F.when(F.col("p99") == 0, F.lit(0.0)).otherwise(F.col("max") / F.col("p99"))
    out = out.withColumn("outlier_pct", pct).withColumn("gap", gap)
    sev = severity(F.col("skew"), F.col("gap") if use_gap else None)
    return out.withColumn("severity", sev)


def datetime_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Min, max and span in days of every timestamp column."""
    out = None
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
        if not cols:
            continue
        r = df.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(cols)])
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_lo{i}").alias("min_ts"),
                         F.col(f"_hi{i}").alias("max_ts")) for i, c in enumerate(cols)]
        part = r.select(F.lit(name).alias("table_name"), F.explode(F.array(*rows)).alias("c"))
        out = part if out is None else out.unionByName(part)
    span = (F.unix_micros("c.max_ts") - F.unix_micros("c.min_ts")) / F.lit(86_400_000_000.0)
    return out.select("table_name", "c.column_name", "c.min_ts", "c.max_ts", span.alias("span_days"))


def sturges_histogram(values: DataFrame, col: str) -> DataFrame:
    """Equal-width histogram with ceil(log2 n) + 1 bins; the maximum goes in the last bin.

    Every bin gets a row, empty ones included; all-equal values give one bin.
    """
    x = F.col(col).cast("double")
    stats = values.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    spark = values.sparkSession
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    bins = 1 if hi == lo else math.ceil(math.log2(n)) + 1
    width = (hi - lo) / bins if bins > 1 else 0.0
    idx = F.lit(1) if bins == 1 else F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.filter(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    upper_last = hi if bins > 1 else hi
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == bins, F.lit(upper_last))
                    .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def gaussian_kde(values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an evenly spaced grid.

    Values are first reduced to (value, count), then every distinct value meets the
    grid points and the weighted kernel sums are aggregated per point.
    """
    x = F.col(col).cast("double")
    s = values.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"),
                   F.max(x).alias("hi")).first()
    n, sd, lo, hi = s["n"], s["sd"], s["lo"], s["hi"]
    spark = values.sparkSession
    if not n or not sd:
        return spark.createDataFrame([], "point int, x double, density double")
    h = sd * n ** (-1 / 5)
    step = (hi - lo) / (points - 1)
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    distinct = values.filter(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    pairs = distinct.select("v", "w", grid).withColumn("g", F.lit(lo) + F.col("point") * F.lit(step))
    u = (F.col("g") - F.col("v")) / F.lit(h)
    kernel = F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi) * h)
    return (pairs.groupBy("point", "g").agg((F.sum(F.col("w") * kernel) / F.lit(float(n))).alias("density"))
            .select(F.col("point").cast("int"), F.col("g").alias("x"), "density"))


def time_histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Counts in equal-width time bins between the first and last timestamp."""
    us = F.unix_micros(F.col(col))
    s = values.agg(F.min(us).alias("lo"), F.max(us).alias("hi")).first()
    spark = values.sparkSession
    if s["lo"] is None:
        return spark.createDataFrame([], "bin int, bin_start timestamp, count bigint")
    lo, hi = s["lo"], s["hi"]
    width = (hi - lo) / bins
    idx = F.lit(1) if hi == lo else F.least(F.floor((us - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.filter(F.col(col).isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    start = F.timestamp_micros((F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).cast("bigint"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", start.alias("bin_start"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def box_stats(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (lowest and highest values inside) and outlier counts."""
    by = list(by)
    q = exact_percentiles(long, by, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    joined = long.filter(F.col("x").isNotNull()).join(q, by)
    inside = (F.col("x") >= lo_f) & (F.col("x") <= hi_f)
    agg = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return q.join(agg, by).select(*by, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
