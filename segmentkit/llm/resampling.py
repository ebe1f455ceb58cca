"""Draw the documents whose features are typical of a target text collection.

Features are runs of one to three words, hashed into buckets.  How much more often a bucket occurs in the target
than in the corpus is its gain, and a document's weight is the sum of its features' gains.  A fixed random term per
document (Gumbel noise from a hash of its id) is added, so taking the highest scores draws documents without
replacement, with chances in proportion to the exponential of their weights.

1. One pass counts the buckets of the corpus, one those of the target.  Each task sends one array of counts.
2. One pass scores every document by array lookups.
3. The score that ends the draw is found without sorting all scores.  Each partition sends the median of its
   remaining scores, and the median of these, weighted by how many scores remain in each partition, splits the
   rest.  At least a quarter drops out each time, until the split meets the wanted number exactly.
4. Only the drawn documents are sorted.

Defined results: a null or empty text has no features and weight 0.  Rows that repeat a doc_id share its random
term; where equal rows meet the end of the draw, only as many as fit are drawn.  A row without doc_id has
no score and is never drawn.  With an empty target or corpus all counts on that side are 0.  An empty table gives an
empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted, stored, table
from segmentkit.llm.words import Texts, byte_set, owner, slices
from segmentkit.operators.ordering import numbered

BUCKETS = 10_000
RUN_WORDS = 3
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
APART = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
CHECKSUM = 0xEDB88320  # the polynomial of CRC-32
LOOPED = 63


def _next_byte(state: np.ndarray) -> np.ndarray:
    """CRC-32 states after one more zero byte."""
    for _ in range(8):
        state = (state >> np.uint32(1)) ^ np.where(state & np.uint32(1), np.uint32(CHECKSUM), np.uint32(0))
    return state


def _zero_runs() -> np.ndarray:
    """``[n, k, b]``: what a state's byte ``k`` of value ``b`` becomes after ``n`` zero bytes."""
    runs = [np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)]
    runs = [np.stack(runs)]
    for _ in range(LOOPED):
        runs.append(_next_byte(runs[-1]))
    return np.stack(runs)


ZERO_RUNS = _zero_runs()


def followed(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Checksums of byte strings as they count in a longer string, with ``sizes`` bytes after them."""
    crcs, left = crcs.copy(), sizes.copy()
    at = np.arange(len(crcs))
    while len(at):
        step, state = np.minimum(left[at], LOOPED), crcs[at]
        crcs[at] = (ZERO_RUNS[step, 0, state & np.uint32(255)] ^ ZERO_RUNS[step, 1, (state >> np.uint32(8)) & np.uint32(255)]
                    ^ ZERO_RUNS[step, 2, (state >> np.uint32(16)) & np.uint32(255)] ^ ZERO_RUNS[step, 3, state >> np.uint32(24)])
        left[at] -= step
        at = at[left[at] > 0]
    return crcs


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``: short spans byte by byte together, long ones one by one."""
    sizes = ends - starts
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    at = np.flatnonzero(sizes <= LOOPED)
    step = 0
    while len(at):
        now = state[at]
        state[at] = ZERO_RUNS[1, 0, (now ^ data[starts[at] + step]) & np.uint32(255)] ^ (now >> np.uint32(8))
        step += 1
        at = at[sizes[at] > step]
    state ^= np.uint32(0xFFFFFFFF)
    for k in np.flatnonzero(sizes > LOOPED):
        state[k] = zlib.crc32(data[starts[k]:ends[k]])
    return state


def run_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words, the text of each, and the number of words per text."""
    texts = texts.lowered()
    starts, ends, firsts = texts.spans(APART)
    sizes = ends - starts
    words = span_checksums(texts.data, starts, ends)
    of = owner(firsts, np.arange(len(starts)))
    joined = followed(np.full(len(words), zlib.crc32(b" "), np.uint32), sizes) ^ words  # a space, then the word
    runs, owners, last = [words], [of], words
    for more in range(1, RUN_WORDS):
        last = followed(last[:len(words) - more], sizes[more:] + 1) ^ joined[more:]
        inside = of[more:] == of[:len(of) - more]
        runs.append(last[inside])
        owners.append(of[more:][inside])
    return (np.concatenate(runs) % np.uint32(BUCKETS)).astype(np.int64), np.concatenate(owners), np.diff(firsts)


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                total += np.bincount(run_buckets(texts)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "features"])

    counted = docs.select(quoted(text_col).alias("text")).mapInArrow(run, "bucket long, features long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        out[bucket] = features
    return out


def gains(corpus: Sequence[int], target: Sequence[int]) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    all_corpus, all_target = int(sum(corpus)) + BUCKETS, int(sum(target)) + BUCKETS
    return np.array([math.floor(1000 * math.log((int(t) + 1) * all_corpus / ((int(s) + 1) * all_target)))
                     for s, t in zip(corpus, target, strict=True)], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                buckets, of, words = run_buckets(texts)
                weight = np.zeros(texts.count, np.int64)
                np.add.at(weight, of, gain[buckets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts.count), pa.array(words.astype(np.int64)),
                     pa.array(np.bincount(of, minlength=texts.count)), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_features long, weight long")


def weighted_median(medians: list[tuple], sizes: list[int]):
    """The first of ``medians`` in order with which at least half of all ``sizes`` are passed."""
    half, passed = sum(sizes) / 2, 0
    for median, size in sorted(zip(medians, sizes, strict=True)):
        passed += size
        if passed >= half:
            return median


def key_at(keys: DataFrame, rank: int) -> tuple:
    """The key (``lost``, ``doc_id``) at place ``rank``, from 1, of all keys in ascending order."""
    kind = keys.schema["doc_id"].dataType.simpleString()
    above = below = pivot = None  # the keys between these two remain

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(batch.num_rows for batch in batches):
            return
        rest = pa.Table.from_batches(batches).sort_by([("lost", "ascending"), ("doc_id", "ascending")])
        before = same = 0
        if pivot is not None:
            lost, doc_id = rest["lost"], rest["doc_id"]
            level = pc.equal(lost, pivot[0])
            before = pc.sum(pc.or_(pc.less(lost, pivot[0]), pc.and_(level, pc.less(doc_id, pivot[1])))).as_py()
            same = pc.sum(pc.and_(level, pc.equal(doc_id, pivot[1]))).as_py()
        parts = [(0, before), (before, same), (before + same, rest.num_rows - before - same)]
        places = [start + (size - 1) // 2 if size else None for start, size in parts]
        middle = rest.take(pa.array(places, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([0, 1, 2]), pa.array([size for _, size in parts]), middle["lost"].combine_chunks(),
             middle["doc_id"].combine_chunks()], names=["part", "size", "lost", "doc_id"])

    def beyond(key: tuple) -> Column:
        return (F.col("lost") > key[0]) | ((F.col("lost") == key[0]) & (F.col("doc_id") > key[1]))

    while True:
        rest = keys
        if above is not None:
            rest = rest.filter(beyond(above))
        if below is not None:
            rest = rest.filter(~beyond(below) & ~((F.col("lost") == below[0]) & (F.col("doc_id") == below[1])))
        found = rest.mapInArrow(split, f"part long, size long, lost long, doc_id {kind}").filter("size > 0").collect()
        before, same = (sum(row.size for row in found if row.part == part) for part in (0, 1))
        if pivot is not None and before < rank <= before + same:
            return pivot
        side = 0 if rank <= before else 2
        if pivot is not None:
            above, below = (above, pivot) if side == 0 else (pivot, below)
            rank -= 0 if side == 0 else before + same
        chosen = [row for row in found if row.part == side]
        pivot = weighted_median([(row.lost, row.doc_id) for row in chosen], [row.size for row in chosen])


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Per document ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` percent have a rank: those of highest score, on
    ties of smaller doc_id.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    name = F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = stored(weighed(docs, gain, id_col, text_col).withColumn("score", F.col("weight") + noise))
    usable = scored.filter((F.col("n_words") >= min_words) & F.col("score").isNotNull()).withColumn("lost", -F.col("score"))
    wanted = usable.count() * percent // 100
    out = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    last = key_at(usable.select("lost", "doc_id"), wanted)
    drawn = (F.col("lost") < last[0]) | ((F.col("lost") == last[0]) & (F.col("doc_id") <= last[1]))
    drawn = (F.col("n_words") >= min_words) & F.coalesce(drawn, F.lit(False))
    split = scored.withColumn("lost", -F.col("score"))
    ranked = numbered(split.filter(drawn), ["lost", "doc_id"], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long"))
    return ranked.select(*out, "rank").unionByName(
        split.filter(~drawn).select(*out, F.lit(None).cast("long").alias("rank")))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the twentieth of the documents that resembles the benchmark texts."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
