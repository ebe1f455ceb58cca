"""Toxicity scores from the nearest labelled examples.

The labelled rows used are a bounded sample, ``MAX_EXAMPLES``, by hash order.  From it come the words
and word stems that mark toxic texts: those far more frequent there than chance explains.  Toxic texts without
any of them, such as those of a rare language or slang, are then searched for rarer words of their own.
Every document of the corpus is then reduced to its counts of these words in one pass, and the corpus gives their
document frequencies.  A text's score is a vote of its nearest examples by exact cosine over TF-IDF
weights, each vote weighted by similarity and drawn towards the toxic share of the sample.

The search uses an inverted index whose postings are cut into blocks of examples.  Each block has the
largest weight of every word, which bounds the similarity of any example in it.  Blocks are scored
from the highest bound on, until no other can reach the nearest ones found.  All examples as near as
the last one vote too, so ties never depend on row order.

Defined results: a null or empty text, or one without any marking word, has no direction, and its
nearest examples are those without one; it gets their toxic share.  Without labels, every score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.common import drop_ids, keep_ids, quoted, stored, table
from segmentkit.llm.words import BASE, NOT_LETTERS, Texts, owner, slices

MAX_EXAMPLES = 10_000
NEAREST = 25
BLOCK = 64
PRIOR_VOTES = 0.5
TOXIC_FROM = 0.3
MIN_SHARE = 0.03
MIN_Z = 5.0
MIN_CONTEXTS = 3
MIN_DEVIANCE = 4.5 ** 2
STEMS = (4, 5, 6)


def word_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words (runs of letters, A-Z as a-z) and of their stems, and the text of each.

    A stem is a word's first 4, 5 or 6 bytes, so that inflected forms of a word count together.
    """
    texts = texts.lowered()
    starts, ends, firsts = texts.spans(NOT_LETTERS)
    of = owner(firsts, np.arange(len(starts)))
    codes, owners = [texts.hashes(starts, ends)], [of]
    for length in STEMS:
        long = ends - starts > length
        codes.append(texts.hashes(starts[long], starts[long] + length) ^ np.uint64(length))
        owners.append(of[long])
    return np.concatenate(codes), np.concatenate(owners)


def contexts(texts: Texts) -> np.ndarray:
    """For each code of ``word_codes``, a code of the words before and after it in its text."""
    texts = texts.lowered()
    starts, ends, firsts = texts.spans(NOT_LETTERS)
    words = np.r_[np.uint64(0), texts.hashes(starts, ends), np.uint64(0)]
    before, after = words[:-2].copy(), words[2:].copy()
    full = firsts[1:] > firsts[:-1]
    before[firsts[:-1][full]] = 0
    after[firsts[1:][full] - 1] = 0
    around = before * np.uint64(BASE) + after
    return np.concatenate([around, *(around[ends - starts > length] for length in STEMS)])


def code_counts(examples: DataFrame, known: list[int]) -> DataFrame:
    """Per code: toxic texts (``t``) and others (``c``) with it, and its different neighbours in toxic ones (``n``).

    Toxic texts with one of the codes ``known`` do not count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch.column(1).to_numpy(zero_copy_only=False)
            for first, texts in slices(batch.column(0)):
                codes, of = word_codes(texts)
                order = np.lexsort((of, codes))
                codes, of, around = codes[order], of[order], contexts(texts)[order]
                new = np.ones(len(codes), bool)
                new[1:] = (codes[1:] != codes[:-1]) | (of[1:] != of[:-1])
                codes, of, around = codes[new], of[new], around[new]
                toxic = marked[first + of] == 1
                left = ~(toxic & np.isin(of, of[np.isin(codes, np.array(known, np.int64).view(np.uint64))]))
                codes, around, toxic = codes[left], around[left], toxic[left]
                others, times = np.unique(codes[~toxic], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.r_[codes[toxic], others].view(np.int64)),
                    pa.array(np.r_[around[toxic], np.zeros(len(others), np.uint64)].view(np.int64),
                             mask=np.arange(toxic.sum() + len(others)) >= toxic.sum()),
                    pa.array(np.r_[np.ones(toxic.sum(), np.int64), np.zeros(len(others), np.int64)]),
                    pa.array(np.r_[np.zeros(toxic.sum(), np.int64), times])], names=["code", "around", "t", "c"])

    return examples.select("text", "toxic").mapInArrow(run, "code long, around long, t long, c long").groupBy(
        "code", "around").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).groupBy("code").agg(
        F.sum("t").alias("t"), F.sum("c").alias("c"), F.count("around").alias("n"))


def marking_words(examples: DataFrame) -> list[int]:
    """Codes that toxic texts have at least three times as often as others, by more than chance.

    First come those in at least ``MIN_SHARE`` of toxic texts, by ``MIN_Z`` standard errors more than in others.
    In the toxic texts that have none of these, a code needs ``MIN_CONTEXTS`` different neighbours, as all
    words of a text copied a few times are frequent together.  Their number, against the other texts with
    the code, must deviate from the toxic share by ``MIN_DEVIANCE``, a likelihood ratio that also holds
    for small counts.

    ``examples`` has ``text`` and ``toxic`` and is bounded, and so is the number of such codes.
    """
    totals = examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(x or 0) for x in totals)
    if not toxic or not clean:
        return []

    t, c, n = F.col("t"), F.col("c"), F.col("n")
    p, q = (t + 0.5) / (toxic + 1), (c + 0.5) / (clean + 1)
    pooled = (t + c + 1) / (toxic + clean + 2)
    z = (p - q) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean))
    frequent = [row.code for row in code_counts(examples, []).filter(
        (t >= MIN_SHARE * toxic) & (p >= 3 * q) & (z >= MIN_Z)).select("code").collect()]

    share = toxic / (toxic + clean)
    deviance = 2 * (n * F.log(n / ((n + c) * share))
                    + F.when(c > 0, c * F.log(c / ((n + c) * (1 - share)))).otherwise(0))
    rare = code_counts(examples, frequent).filter(
        (n >= MIN_CONTEXTS) & ((n + 0.5) / (toxic + 1) >= 3 * q) & (deviance >= MIN_DEVIANCE)).select("code").collect()
    return sorted({*frequent, *(row.code for row in rare)})


def word_counts(docs: DataFrame, words: list[int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: which of the codes ``words`` it has (``terms``, their indices) and how often (``times``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array(words, np.int64).view(np.uint64)
        order = np.argsort(known)
        known = known[order]
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                terms = of = times = np.zeros(0, np.int64)
                if len(words):
                    codes, of = word_codes(texts)
                    slot = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    same = known[slot] == codes
                    pair, times = np.unique(of[same] * len(words) + order[slot[same]], return_counts=True)
                    of, terms = pair // len(words), pair % len(words)
                places = pa.array(np.searchsorted(of, np.arange(texts.count + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, texts.count),
                    pa.ListArray.from_arrays(places, pa.array(terms.astype(np.int32))),
                    pa.ListArray.from_arrays(places, pa.array(times.astype(np.int32)))],
                    names=["doc_id", "terms", "times"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, terms array<int>, times array<int>")


def unit_weights(times, frequencies: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one text's words, scaled to length 1."""
    weights = (1 + np.log(np.asarray(times, float))) * frequencies
    return weights / np.sqrt((weights * weights).sum())


class Examples:
    """A block-max inverted index over distinct labelled word vectors."""

    def __init__(self, rows: list[tuple[tuple, tuple, int, int]], idf: np.ndarray):
        """``rows``: terms, times, number of examples with this vector, and of toxic ones among them."""
        self.idf = idf
        bare = [r for r in rows if not r[0]]
        self.share = sum(r[3] for r in rows) / max(1, sum(r[2] for r in rows))
        self.bare_share = (sum(r[3] for r in bare) + PRIOR_VOTES * self.share) / (sum(r[2] for r in bare) + PRIOR_VOTES)
        rows = sorted(r for r in rows if r[0])  # alike vectors share a block, which makes its bounds tight
        self.votes = np.array([[r[2], r[3]] for r in rows], float).reshape(-1, 2)
        blocks = -(-len(rows) // BLOCK)
        self.highest = np.zeros((len(idf), blocks))
        postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for i, (terms, times, _, _) in enumerate(rows):
            for term, weight in zip(terms, unit_weights(times, idf[list(terms)]), strict=True):
                postings.setdefault((term, i // BLOCK), []).append((i % BLOCK, weight))
                self.highest[term, i // BLOCK] = max(self.highest[term, i // BLOCK], weight)
        self.postings = {key: (np.array([p[0] for p in x]), np.array([p[1] for p in x])) for key, x in postings.items()}

    def nearest(self, terms: tuple, times: tuple, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Indices and similarities of the vectors of the ``count`` nearest examples, with all ties."""
        weights = unit_weights(times, self.idf[list(terms)])
        bounds = weights @ self.highest[list(terms)]
        at, near, last = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or bounds[block] < last - 1e-9:
                break
            score = np.zeros(BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                if (held := self.postings.get((term, int(block)))) is not None:
                    score[held[0]] += weight * held[1]
            hit = np.flatnonzero(score)
            at, near = np.r_[at, hit + block * BLOCK], np.r_[near, score[hit]]
            order = np.argsort(-near, kind="stable")
            held = np.cumsum(self.votes[at[order], 0])
            if held[-1] >= count:
                last = near[order[np.searchsorted(held, count)]]
                keep = near >= last - 1e-9
                at, near = at[keep], near[keep]
        return at, near

    def score(self, terms: tuple, times: tuple) -> tuple[float, int, float]:
        """The toxic probability, how many examples voted, and the similarity of the nearest."""
        if not terms or not len(self.votes):
            return self.bare_share, 0, 0.0
        at, near = self.nearest(terms, times, NEAREST)
        if not len(at):
            return self.bare_share, 0, 0.0
        votes = self.votes[at] * near[:, None]
        return (float((votes[:, 1].sum() + PRIOR_VOTES * self.share) / (votes[:, 0].sum() + PRIOR_VOTES)),
                int(self.votes[at, 0].sum()), float(near.max()))


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             usable: Column | None = None) -> DataFrame:
    """Per document: ``score`` (0 to 1), ``predicted``, the number of ``votes`` and the ``nearest`` similarity.

    ``labels`` has the document id and ``toxic`` (0 or 1).  ``usable`` limits the labels learned from.
    """
    known = labels.select(quoted(id_col).alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known if usable is None else known.filter(usable)
    known = stored(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    texts = docs.select(quoted(id_col).alias("doc_id"), F.coalesce(quoted(text_col), F.lit("")).alias("text"))
    examples = stored(keep_ids(texts, known.select("doc_id")).join(F.broadcast(known), "doc_id"))
    words = marking_words(examples)
    counted = stored(word_counts(docs, words, id_col, text_col))

    total = counted.count()
    idf = np.full(len(words), math.log(1 + total))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per word
        idf[row.term] = math.log((1 + total) / row["count"])
    idf = np.maximum(idf, 1e-6)
    rows = keep_ids(counted, known.select("doc_id")).join(F.broadcast(known), "doc_id").groupBy("terms", "times").agg(
        F.count("*"), F.sum("toxic")).collect()  # at most MAX_EXAMPLES rows
    rows = [(tuple(r[0]), tuple(r[1]), r[2], r[3]) for r in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, seen = Examples(rows, idf), {}
        for batch in batches:
            out = []
            for terms, times in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                key = (tuple(terms), tuple(times))
                if key not in seen:
                    if len(seen) >= 100_000:
                        seen.clear()
                    seen[key] = index.score(*key)
                out.append(seen[key])
            score, votes, nearest = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64()), pa.array(votes, pa.int64()),
                                              pa.array(nearest, pa.float64())], names=["doc_id", "score", "votes", "nearest"])

    kind = counted.schema["doc_id"].dataType.simpleString()
    scored = counted.mapInArrow(run, f"doc_id {kind}, score double, votes long, nearest double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose score marks them as toxic."""
    return drop_ids(docs, stored(toxicity(docs, labels).filter("predicted = 1").select("doc_id")))


def held_out() -> Column:
    """Whether a ``doc_id`` is kept from learning, to measure on: a quarter of all, by checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    scored = toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), usable=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "votes", "nearest")
