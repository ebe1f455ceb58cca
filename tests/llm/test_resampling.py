"""Drawing documents that resemble a target, against a plain version that scores and sorts everything."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from segmentkit.llm import resampling


def plain(texts, target, percent, min_words):
    """The same scores and ranks from one dictionary per text."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)

    held = [(i, *features(t)) for i, t in texts]
    corpus = sum((c for _, _, c in held), Counter())
    wanted = sum((features(t)[1] for t in target), Counter())
    all_corpus, all_wanted = corpus.total(), wanted.total()

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + 10_000) / ((corpus[b] + 1) * (all_wanted + 10_000))))

    out = []
    for i, words, counts in held:
        weight = sum(n * gain(b) for b, n in counts.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((i, words, counts.total(), weight, weight + noise))
    usable = sorted((-score, i) for i, words, _, _, score in out if words >= min_words)
    ranks = {i: k + 1 for k, (_, i) in enumerate(usable[:len(usable) * percent // 100])}
    return {(i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in out}


def test_scores_and_ranks_match_a_plain_version(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(150)] + ["Éa", "漢字", "X9"]
    texts = [(i, rng.choice([" ", "-", ", "]).join(rng.choice(words, int(rng.integers(1, 60))))) for i in range(300)]
    texts += [(1000, None), (1001, ""), (1002, " .,;\n"), (1003, "one"), (1004, "x" * 500 + " " + "é" * 90 + " end"),
              (1005, " ".join(rng.choice(words, 20_000)))]
    target = [" ".join(rng.choice(words[:20], 30)) for _ in range(10)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "z") for i, t in texts], "doc_id long, text string, rank string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 50, 100):
        found = resampling.resample(docs, wanted, percent=percent)
        assert {tuple(r) for r in found.collect()} == plain(texts, target, percent, 20)


def test_cut_at_every_rank(spark):
    rng = np.random.default_rng(4)
    keys = [(int(a), int(b)) for a, b in zip(rng.integers(0, 12, 60), rng.integers(0, 9, 60), strict=True)]
    frame = spark.createDataFrame(keys, "lost long, doc_id long").repartition(7).cache()
    assert [resampling.key_at(frame, rank) for rank in range(1, 61, 7)] == sorted(keys)[::7]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b " * 30), (1, "a b " * 30), (None, "a b " * 30), (2, None)], "doc_id long, text string")
    empty = docs.limit(0)
    found = resampling.resample(docs, empty.select("text"), percent=50).collect()
    assert len(found) == 4 and [r.rank for r in found if r.rank] == [1]
    assert resampling.resample(empty, docs).count() == 0
