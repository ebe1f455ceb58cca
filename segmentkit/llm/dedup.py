"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles.  Documents link when the Jaccard similarity of
their full sets reaches the threshold, and linked documents form classes.

1. One pass hashes every shingle once into one of ``BANDS * ROWS`` bins and keeps each bin's minimum.
   An empty bin borrows from the first filled bin in its own fixed random order (optimal
   densification), so short texts have full signatures too.
2. Documents with the same set are one node.  Only these nodes go on, so exact copies cost nothing more.
3. Nodes whose band of bins agrees share a bucket.  Each bucket gives a star: every member is paired with
   one centre.  Pairs are confirmed on the full sets and merged into classes.
4. Buckets whose members are still in different classes go on.  There, bit marks of the sets bound the
   similarity of two members, which rules most members and pairs out exactly.
5. What is left of such a bucket gets a few more centres, which merge most of its classes.  Then every
   member is a centre for those of other classes that the marks leave within reach.  So no link is lost
   for want of a centre, and a bucket of copies never yields all its pairs.

With 48 bands of 6 bins, two sets at similarity 0.8 share no bucket with probability 5e-7.

Defined results: a null, empty or blank text has an empty set and stands alone.  Rows that repeat a
doc_id count as copies.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.common import drop_ids, keep_ids, quoted, stored, table
from segmentkit.llm.components import components
from segmentkit.llm.words import BASE, BLANKS, SLICE_BYTES, mix, owner, slices, windows

BANDS, ROWS = 48, 6
BINS = BANDS * ROWS
CENTRES = 16
MARKS = 64
MARK_COLUMNS = [f"m{i}" for i in range(MARKS)]


def shingle_sets(texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted by text, and the text of each.

    A-Z count as a-z.  A text with fewer words than a shingle has its whole word sequence as its only one.
    """
    texts = texts.lowered()
    starts, ends, firsts = texts.spans(BLANKS)
    hashes = texts.hashes(starts, ends)
    values, at = windows(hashes, firsts, length)
    of = owner(firsts, at)
    count = np.diff(firsts)
    short = np.flatnonzero((count > 0) & (count < length))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(length - 1):
            has = count[short] > k
            whole[has] = whole[has] * np.uint64(BASE) + hashes[firsts[short[has]] + k]
        values, of = np.concatenate([values, mix(whole + np.uint64(1))]), np.concatenate([of, short])
    order = np.lexsort((values, of))
    values, of = values[order], of[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return values[new], of[new]


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bin, all bins in its own random order."""
    return np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1).astype(np.int16)


def bands(values: np.ndarray, of: np.ndarray, count: int) -> np.ndarray:
    """One hash per band for each text (rows of texts without a set mean nothing)."""
    low = np.full(count * BINS, np.iinfo(np.uint64).max, np.uint64)
    spread = mix(values ^ np.uint64(0x51ED270B35A3E1C5))
    place = of * BINS + (spread % np.uint64(BINS)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    place, spread = place[order], spread[order]
    heads = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.zeros(0, np.int64)
    filled = np.zeros(count * BINS, bool)
    if len(heads):
        low[place[heads]] = np.minimum.reduceat(spread, heads)
        filled[place[heads]] = True
    usable = np.repeat(np.bincount(of, minlength=count) > 0, BINS)
    empty = np.flatnonzero(~filled & usable)
    lender = _lenders()
    for turn in range(BINS):
        if not len(empty):
            break
        start = empty // BINS * BINS
        source = start + lender[empty - start, turn]
        found = filled[source]
        low[empty[found]] = low[source[found]]
        empty = empty[~found]
    low = low.reshape(count, BANDS, ROWS)
    out = np.zeros((count, BANDS), np.uint64)
    for row in range(ROWS):
        out = mix(out * np.uint64(BASE) + low[:, :, row])
    return out


def signatures(docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, set size, a 128-bit digest of the set, and the band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                values, of = shingle_sets(texts, length)
                size = np.bincount(of, minlength=texts.count)
                sums = []
                for seed in (0x2545F4914F6CDD1D, 0x6A09E667F3BCC909):
                    total = np.zeros(len(values) + 1, np.uint64)
                    np.cumsum(mix(values ^ np.uint64(seed)), out=total[1:])
                    ends = np.cumsum(size)
                    sums.append(pa.array((total[ends] - total[ends - size]).view(np.int64)))
                keys = bands(values, of, texts.count).view(np.int64).ravel()
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(texts.count + 1, dtype=np.int32) * BANDS), pa.array(keys))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts.count), pa.array(size), *sums, lists],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(quoted(id_col).cast("long").alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, length: int, percent: int,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach the similarity."""
    wanted = stored(pairs.select("a").union(pairs.select("b")).distinct())
    texts = keep_ids(docs.select(quoted(id_col).cast("long").alias("id"), quoted(text_col).alias("text")), wanted, "id")
    texts = stored(texts)
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.zeros(batch.num_rows, bool)
            weight = np.zeros(batch.num_rows + 1, np.int64)
            np.cumsum(sum(pc.binary_length(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                          for c in batch.columns[2:]), out=weight[1:])
            first = 0
            while first < batch.num_rows:  # as many pairs as two slices of text hold, at least one
                last = int(np.searchsorted(weight, weight[first] + 2 * SLICE_BYTES, "right")) - 1
                part = batch.slice(first, max(last, first + 1) - first)
                sides = []
                for column in (part.column(2), part.column(3)):
                    found = [(v, of + at) for at, texts in slices(column) for v, of in [shingle_sets(texts, length)]]
                    sides.append([np.concatenate(x) for x in zip(*found, strict=True)])
                values, of = (np.concatenate(x) for x in zip(*sides, strict=True))
                order = np.lexsort((values, of))
                values, of = values[order], of[order]
                shared = of[1:][(values[1:] == values[:-1]) & (of[1:] == of[:-1])]
                shared = np.bincount(shared, minlength=part.num_rows)
                union = np.bincount(of, minlength=part.num_rows) - shared
                links[first:first + part.num_rows] = (100 * shared >= percent * union) & (union > 0)
                first += part.num_rows
            keep = pa.array(links)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def mixed_buckets(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """Entries (``key``, ``node``, ...) of buckets that hold more than one class, with bucket size and class."""
    placed = entries.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                      F.max("component").alias("high")).filter("low < high").select("key", "size")
    return stored(placed.join(mixed, "key"))


def marked_sets(nodes: DataFrame, docs: DataFrame, length: int, percent: int,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each of ``nodes`` that can have a partner among them: set size ``n``, ``hidden`` and ``m0``, ``m1``, ...

    Shingles that no other node has are left out: they cannot be shared.  Nodes whose other shingles are
    too few for any partner get no row.  Each remaining shingle sets one bit of the marks, and ``hidden``
    counts those whose bit was set already.  So two sets share at most as many shingles as their marks
    share bits, plus the smaller ``hidden``.
    """
    texts = keep_ids(docs.select(quoted(id_col).cast("long").alias("id"), quoted(text_col).alias("text")), nodes, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                values, of = shingle_sets(texts, length)
                size = np.bincount(of, minlength=texts.count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of + first)), pa.array(size[of]), pa.array(values.view(np.int64))],
                    names=["node", "n", "shingle"])

    sets = stored(texts.mapInArrow(run, "node long, n long, shingle long"))
    shared = sets.groupBy("shingle").agg(F.count("*").alias("times")).filter("times > 1")
    held = sets.join(shared, "shingle").groupBy("node", "n").agg(F.collect_list("shingle").alias("held"))
    held = held.filter(F.size("held") * 100 >= F.col("n") * percent)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            place = mix(batch.column(2).flatten().to_numpy(zero_copy_only=False).view(np.uint64)) % np.uint64(64 * MARKS)
            bits = np.zeros((batch.num_rows, 64 * MARKS), bool)
            bits[np.repeat(np.arange(batch.num_rows), size), place.astype(np.int64)] = True
            marks = np.packbits(bits, axis=1).view(np.int64)
            hidden = size - bits.sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(hidden.astype(np.int64)),
                                              *[pa.array(np.ascontiguousarray(m)) for m in marks.T]],
                                             names=["node", "n", "hidden", *MARK_COLUMNS])

    return held.mapInArrow(mark, "node long, n long, hidden long, " + ", ".join(f"{m} long" for m in MARK_COLUMNS))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (smallest doc_id of its class) and ``kept``."""
    signed = stored(signatures(docs, length, id_col, text_col))
    held = signed.filter("n_shingles > 0")
    sets = held.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node"))
    sets = stored(sets)
    nodes = keep_ids(held.select("doc_id", "bands"), stored(sets.select("node"))).dropDuplicates(["doc_id"])
    entries = nodes.select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "key")).select(
        "node", F.xxhash64("band", "key").alias("key"))
    entries = stored(entries)
    crowded = entries.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("centre")).filter("size > 1")
    first = stored(entries.join(crowded, "key").select("key", "node", "centre"))

    links = stored(confirmed(stored(first.filter("node != centre").select(
        F.col("node").alias("a"), F.col("centre").alias("b")).distinct()), docs, length, percent, id_col, text_col))
    classes = stored(components(links))
    open_entries = mixed_buckets(first.filter("node != centre").select("key", "node"), classes).select("key", "node")
    marks = stored(marked_sets(stored(open_entries.select("node").distinct()), docs, length, percent, id_col, text_col))
    open_entries = open_entries.join(marks.select("node"), "node", "left_semi")
    centre_marks = marks.select(*[F.col(c).alias("c_" + c) for c in marks.columns])
    bits = sum((F.bit_count(F.col(m).bitwiseAND(F.col("c_" + m))) for m in MARK_COLUMNS), F.least("hidden", "c_hidden"))
    reachable = bits * (100 + percent) >= (F.col("n") + F.col("c_n")) * percent
    for slot in (F.pmod(F.xxhash64("node"), F.lit(CENTRES)), F.col("node")):
        placed = mixed_buckets(open_entries, classes)
        if placed.isEmpty():
            break
        chosen = stored(placed.groupBy("key", slot.alias("slot")).agg(
            F.min_by(F.struct("node", "component"), "node").alias("c")).select(
            F.col("key").alias("c_key"), F.col("c.node").alias("c_node"), F.col("c.component").alias("c_component")))
        pairs = placed.join(marks, "node").join(
            chosen.join(centre_marks, "c_node"),
            (F.col("key") == F.col("c_key")) & (F.col("component") != F.col("c_component")) & reachable)
        pairs = stored(pairs.select(F.greatest("node", "c_node").alias("a"), F.least("node", "c_node").alias("b")).distinct())
        more = stored(confirmed(pairs, docs, length, percent, id_col, text_col))
        if not more.isEmpty():
            links = links.unionByName(more)
            classes = stored(components(links))
        open_entries = stored(placed.select("key", "node").join(
            chosen.select(F.col("c_key").alias("key"), F.col("c_node").alias("node")), ["key", "node"], "left_anti"))

    named = sets.join(classes, "node", "left").select(
        "set_a", "set_b", F.col("n_shingles"), F.coalesce("component", "node").alias("component_id"))
    found = signed.drop("bands").join(named, ["set_a", "set_b", "n_shingles"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that have a near duplicate of smaller doc_id in their class."""
    return drop_ids(docs, stored(near_duplicates(docs, length, percent).filter("NOT kept").select("doc_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents over two-word shingles at similarity 0.8."""
    return near_duplicates(table(spark, data_dir, "documents"), length=2, percent=80)
