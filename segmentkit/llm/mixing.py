"""Mix sources to target weights by word count.

Every document gets a hash-random key, and each source is ordered by it.  Key ranges are summed first
(one small row per source and range), so the running word count of a source is known at the start of
each range.  Only the range in which a source's budget ends is sorted by key, which gives the exact
cut.  Budgets above a source's size take whole passes over it before the cut.

A document is taken in the last pass while at least half of it fits the budget, so a source ends
within half a document of its target.

Defined results: a null or empty text has size 0 and takes nothing.  A null source is a source of its
own, last in order.  Rows that repeat a doc_id are decided alike.  Columns of the documents are kept
whatever their names.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted, stored, table

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096
WEIGHTS = (5, 2, 1)


def word_count(text_col: str) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(quoted(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def mix_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size``: the budget by weight, at most ``most`` sizes.

    What a capped source leaves goes to the others by weight.  With sources ordered by size per weight,
    the common budget per weight is the largest that any split into capped and open sources gives.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    sized = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / rest
    level = sized.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return level.withColumn("target", F.least("cap", F.col("level") * F.col("weight"))).drop("weight", "cap", "level")


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 11,
        id_col: str = "doc_id", source_col: str = "source", size: Column | None = None) -> DataFrame:
    """``docs`` as a struct ``row`` with its ``size``, ``source_size``, ``target`` and ``times`` taken.

    ``size`` is read twice: give a stored column where it takes long to compute.
    """
    key = F.xxhash64(F.lit(seed), quoted(id_col))
    size = word_count("text") if size is None else size
    keyed = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), quoted(source_col).alias("source"),
                        key.alias("key"), F.shiftrightunsigned(key, 52).alias("range"), size.alias("size"))
    lean = stored(keyed.drop("row"))
    ranges = lean.groupBy("source", "range").agg(F.sum("size").alias("size"))
    ranges = stored(ranges)  # at most RANGES rows per source
    sources = mix_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")
    sources = stored(sources.withColumn("passes", passes).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")))

    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("size").over(running), F.lit(0))).withColumnRenamed("size", "held")
    ends = starts.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    ends = stored(ends.filter("start <= rest AND rest < start + held").select("of", F.col("range").alias("last"), "start", "rest"))
    inside = lean.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last")))
    inside = inside.groupBy("source", "key", "start", "rest").agg(F.sum("size").alias("size"))
    taken = Window.partitionBy("source").orderBy("key")
    fits = F.col("start") + F.sum("size").over(taken) - F.col("size") / 2 <= F.col("rest")
    cuts = inside.withColumn("fits", fits).groupBy("source").agg(
        F.max(F.when(F.col("fits"), F.col("key"))).alias("cut_key")).withColumnRenamed("source", "of")
    ends = ends.alias("e").join(cuts.alias("c"), F.col("e.of").eqNullSafe(F.col("c.of")), "left").select("e.of", "last", "cut_key")
    plan = stored(sources.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("planned"), "source_size", "target", "passes", "last", "cut_key"))

    more = (F.col("range") < F.col("last")) | ((F.col("range") == F.col("last")) & (F.col("key") <= F.col("cut_key")))
    mixed = keyed.join(plan, F.col("source").eqNullSafe(F.col("planned")))
    return mixed.select("row", "size", "source_size", "target",
                        (F.col("passes") + F.coalesce(more, F.lit(False)).cast("int")).alias("times"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is taken."""
    return mix(docs).select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into the mix."""
    sized = stored(table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size")))
    mixed = mix(sized, size=F.col("size"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))
