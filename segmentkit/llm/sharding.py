"""Spread documents over shards of nearly equal bytes, with equal texts together.

Longest-processing-time scheduling: groups in order of size, each to the least-loaded shard, which a
heap gives.  Scheduling every group of a large corpus in one place would not scale, and need not: only
groups above a small share of a shard are scheduled by themselves, and there are at most
``shards * PIECES`` of those.  The others are first gathered into that many bundles by hash.

Within a shard, documents are numbered without gaps in hash order.  Counts per hash range give each
range its first number, so that no task handles a whole shard.

Defined results: a null text is empty and grouped with empty texts.  Repeated rows get numbers of
their own.  Columns of the documents are kept whatever their names, unless a result replaces them.  An
empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted, stored, table

SHARDS = 24
PIECES = 400
RANGE_ROWS = 20_000
OVERHEAD = 8


def schedule(jobs: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each job (size, name): largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, name in sorted(jobs, key=lambda job: (-job[0], job[1])):
        load, shard = heapq.heappop(loads)
        placed[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as a struct ``row`` with ``size``, ``text_crc32``, ``shard`` and ``slot``."""
    spark = docs.sparkSession
    text = F.coalesce(quoted(text_col), F.lit(""))
    sized = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"), F.xxhash64(text).alias("group"),
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(quoted(id_col)).alias("order"))
    groups = stored(sized.groupBy("group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    bundles = shards * PIECES
    bundle = F.pmod("group", F.lit(bundles))
    large = F.col("size") * bundles >= total  # so at most as many as there are bundles
    alone = [tuple(r) for r in groups.filter(large).select("size", "group").collect()]
    rest = [tuple(r) for r in groups.filter(~large).groupBy(bundle.alias("bundle")).agg(F.sum("size")).select(
        "sum(size)", "bundle").collect()]
    placed = schedule([(size, (0, name)) for size, name in alone] + [(size, (1, name)) for size, name in rest], shards)
    own = spark.createDataFrame([(n, s) for (kind, n), s in placed.items() if kind == 0], "own long, own_shard int")
    shared = spark.createDataFrame([(n, s) for (kind, n), s in placed.items() if kind == 1], "bundle long, bundle_shard int")

    put = sized.join(F.broadcast(own), F.col("group") == F.col("own"), "left").join(
        F.broadcast(shared), bundle == F.col("bundle"), "left").select(
        "row", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"), "order")
    return numbered(put)


def numbered(put: DataFrame) -> DataFrame:
    """Add ``slot``, gapless from 0 within each ``shard`` by ``order``, and drop ``order``."""
    lean = stored(put.select("shard", "order"))
    ranges = max(1, min(1 << 20, lean.count() // RANGE_ROWS))
    part = F.floor(F.shiftrightunsigned("order", 32) * ranges / float(1 << 32)).cast("int")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = lean.groupBy("shard", part.alias("part")).count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("order")
    return put.withColumn("part", part).join(stored(starts), ["shard", "part"]).withColumn(
        "slot", F.col("start") + F.row_number().over(within) - 1).drop("part", "start", "order")


def sharded_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``."""
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return shard(docs).select(*kept, "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    placed = shard(table(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select("row.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
