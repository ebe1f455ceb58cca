"""Text quality by weak supervision.

One pass measures every whole text.  Simple rules on these measures vote good, vote bad or abstain.
Expectation-maximisation over the counts of vote patterns estimates how often each rule is right,
without labels, and gives each pattern a posterior probability of good quality.  The patterns are
at most ``3 ** rules`` rows whatever the corpus size, so the fit needs nothing else on the driver.

Defined results: a null or empty text has no words and fails the base rule.  Repeated rows are
judged alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted, stored, table
from segmentkit.llm.words import BLANKS, byte_set, owner, slices, windows

SYMBOLS = byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
CAPITALS = byte_set((ord("A"), ord("Z")))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
           "n_capitals long, n_distinct long, n_lines long"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _repeats(hashes: np.ndarray, of: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For values that belong to texts: which occur twice or more in their text, and distinct ones per text."""
    order = np.lexsort((hashes, of))
    h, o = hashes[order], of[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    group = np.cumsum(new) - 1
    many = np.empty(len(h), bool)
    many[order] = np.bincount(group)[group] > 1 if len(h) else False
    return many, np.bincount(o[new], minlength=count)


def measure(texts) -> dict[str, np.ndarray]:
    """The measures of one slice of texts."""
    starts, ends, firsts = texts.spans(BLANKS)
    hashes = texts.hashes(starts, ends)
    heads = (texts.data & 0xC0) != 0x80  # one byte of each code point
    of = owner(firsts, np.arange(len(starts)))

    run, at = windows(hashes, firsts, REPEAT_WINDOW)
    twice, _ = _repeats(run, owner(firsts, at), texts.count)
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    begin, end, line_firsts = texts.spans(byte_set((10, 10)))
    worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    line_of = owner(line_firsts, np.arange(len(begin)))[worded]
    lines = np.bincount(line_of, minlength=texts.count)
    _, distinct_lines = _repeats(texts.hashes(begin[worded], end[worded]), line_of, texts.count)
    _, distinct = _repeats(hashes, of, texts.count)
    return {
        "n_words": np.diff(firsts),
        "word_chars": texts.per_text(heads & ~BLANKS[texts.data]),
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
        "n_dup_lines": lines - distinct_lines,
        "n_repeat_words": np.bincount(of[repeated], minlength=texts.count),
        "n_capitals": texts.per_text(CAPITALS[texts.data]),
        "n_distinct": distinct,
        "n_lines": lines,
    }


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the measures of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                found = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts.count), *[pa.array(v, pa.int64()) for v in found.values()]],
                    names=["doc_id", *found])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, {MEASURES}")


def vote(bad: Column, good: Column) -> Column:
    """-1 for bad, 1 for good, else 0: the rule abstains."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The rules, each on one trait of a text.  Between its two bounds a rule abstains."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "length": vote(words < MIN_WORDS, words >= 50),
        "symbols": vote(F.col("n_symbols") * 10 > words, F.col("n_symbols") * 100 <= words),
        "repeats": vote(F.col("n_repeat_words") * 100 > words * 30, F.col("n_repeat_words") * 100 <= words * 20),
        "lines": vote((F.col("n_dup_lines") * 10 > F.col("n_lines") * 3) & (F.col("n_dup_lines") >= 3),
                      F.col("n_dup_lines") * 10 <= F.col("n_lines") * 3),
        "capitals": vote(F.col("n_capitals") * 10 > chars * 3, F.col("n_capitals") * 10 <= chars),
        "word_length": vote((chars < words * 2) | (chars > words * 15), (chars >= words * 3) & (chars <= words * 10)),
    }


def fit_votes(votes: np.ndarray, counts: np.ndarray, false_alarms: float = 0.005,
              tolerance: float = 1e-9) -> np.ndarray:
    """Posterior probability of good quality for each vote pattern.

    Each rule has a share of bad votes per class; a rule that abstains says nothing.  The start takes a text that any
    rule votes down for a bad one, since each rule looks for another defect; that also fixes which
    class is the good one.  A rule may vote down at most the share ``false_alarms`` of good texts: without
    that bound, the most frequent defect would become the bad class and take the others for good.
    Nor are more texts bad than some rule votes down.
    Steps go on until no posterior moves by more than ``tolerance``; the likelihood only rises, so they end.
    """
    total = counts.sum()
    if not total:
        return np.zeros(len(votes))
    shown = np.stack([votes == v for v in (-1, 1)], axis=2).astype(float)  # pattern, rule, vote
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    voted_down = counts[(votes < 0).any(axis=1)].sum()
    while True:
        weights = np.stack([counts * (1 - good), counts * good])
        bad = min(weights[0].sum(), voted_down) / total
        prior = np.clip([bad, 1 - bad], 1e-9, 1)
        seen = np.einsum("cp,prv->crv", weights, shown) + 1
        share = seen / seen.sum(axis=2, keepdims=True)
        share[1, :, 0] = np.minimum(share[1, :, 0], false_alarms)
        share[1, :, 1] = 1 - share[1, :, 0]
        chance = np.log(share)
        score = np.log(prior)[:, None] + np.einsum("prv,crv->cp", shown, chance)
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -700, 700)))
        if np.abs(new - good).max() <= tolerance:
            return new
        good = new


def judge(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability) and ``kept`` to stored measures."""
    named = rules()
    pattern = F.concat_ws(",", *[rule.cast("string") for rule in named.values()])
    voted = measured.withColumn("votes", pattern)
    seen = voted.groupBy("votes").count().collect()  # at most 3 ** rules rows
    votes = np.array([[int(v) for v in row.votes.split(",")] for row in seen]).reshape(-1, len(named))
    chance = fit_votes(votes, np.array([row["count"] for row in seen], float))
    posterior = measured.sparkSession.createDataFrame(
        [(row.votes, float(p)) for row, p in zip(seen, chance, strict=True)], "votes string, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return voted.join(F.broadcast(posterior), "votes").withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("quality") >= threshold))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge(stored(measures(table(spark, data_dir, "documents"))))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality", "votes")
