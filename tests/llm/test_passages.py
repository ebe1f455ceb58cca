"""Removal of repeated passages against a plain dictionary of all strings."""

import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest

from segmentkit.llm import passages


def plain(docs, length):
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            key = data[p:p + length]
            first[key] = min(first.get(key, i), i)
    out = set()
    for i, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < i:
                gone[p:p + length] = [True] * length
        edges = [k for k in range(len(data) + 1) if (k > 0 and gone[k - 1]) != (k < len(data) and gone[k])]
        spans = tuple(zip(edges[::2], edges[1::2], strict=True))
        out.add((i, len(data), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


def found(frame, **options):
    return {(r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.spans), bytes(r.kept))
            for r in passages.remove_repeats(frame, **options).collect()}


def test_suffix_order():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 50, 400):
        data = rng.integers(97, 99, size).astype(np.uint8)
        whole = data.tobytes() + bytes(200)
        wanted = rng.random(size) < 0.7
        order = passages.suffix_order(data, 50, wanted)
        assert sorted(order) == list(np.flatnonzero(wanted))
        heads = [whole[p:p + 50] for p in order]
        assert heads == sorted(heads)


@pytest.mark.parametrize("length", [50, 64])
def test_removed_bytes_match_a_plain_search(spark, monkeypatch, length):
    monkeypatch.setattr(passages, "SLICE_BYTES", 3_000)
    monkeypatch.setattr(passages, "TASK_BYTES", 2_000)
    monkeypatch.setattr(passages, "BLOCK", 512)
    rng = np.random.default_rng(2)
    words = ["alpha", "be", "Käse", "漢字", "delta", "of", "x", "longerword"]
    base = [" ".join(rng.choice(words, 60)) for _ in range(6)]
    docs = []
    for i in range(70):
        text = base[rng.integers(6)]
        for _ in range(rng.integers(0, 4)):  # exchanged, added and cut parts
            p = int(rng.integers(len(text)))
            text = text[:p] + str(rng.integers(1000)) + text[p + int(rng.integers(8)):]
        docs.append((int(i), text[int(rng.integers(30)):]))
    docs += [(900, None), (901, ""), (902, "short"), (903, "a" * 700), (904, "a" * 300 + "b"), (905, "ab" * 200),
             (906, base[0][:length - 1]), (907, base[0][:length]), (-5, base[1] * 2), (908, " ".join(base))]
    frame = spark.createDataFrame([(i, t, "z") for i, t in docs], "doc_id long, text string, slice string").repartition(4)
    assert found(frame, length=length) == plain(docs, length)


def test_odd_tables(spark):
    text = "a passage made up for this test, long enough to be found again in others"
    rows = [("b", text), ("b", text), ("a", text), (None, text), ("c", "so " + text)]
    frame = spark.createDataFrame(rows, "doc_id string, text string")
    kept = sorted((r.doc_id or "", bytes(r.kept)) for r in passages.remove_repeats(frame).collect())
    assert kept == [("", text.encode()), ("a", text.encode()), ("b", b""), ("b", b""), ("c", b"so ")]
    assert passages.remove_repeats(frame.limit(0)).count() == 0


def test_a_phrase_in_very_many_surroundings_is_sorted_in_turns():
    rng = np.random.default_rng(3)
    phrase = np.frombuffer(b"a phrase that very many texts hold", np.uint8)
    pieces = [np.r_[rng.integers(97, 99, rng.integers(8, 20)), phrase, rng.integers(97, 99, rng.integers(9, 20))]
              for _ in range(40_000)]
    sizes = np.array([len(piece) for piece in pieces])
    data, begin = np.concatenate(pieces).astype(np.uint8), np.cumsum(sizes) - sizes
    holder = rng.integers(0, 1000, len(pieces))
    smallest, counts = passages.first_holders(data, sizes, holder, 50)
    tracemalloc.start()
    in_turns = passages.holders_in_turns(data, begin, sizes, holder, 50, most=100_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_array_equal(in_turns[0], smallest)
    np.testing.assert_array_equal(in_turns[1], counts)
    assert peak < 30 * len(data)  # all at once take over 100 bytes for each


def test_slices_are_stored_a_few_at_a_time(spark):
    texts = spark.range(0, 20, 1, 1).selectExpr("id AS doc_id", "repeat(sha2(cast(id AS string), 256), 32767) AS text")
    sliced = passages.sliced(texts)
    assert sliced.count() == 20
    for file in sliced.inputFiles():
        held = pq.ParquetFile(file.removeprefix("file://")).metadata
        assert max(held.row_group(i).num_rows for i in range(held.num_row_groups)) <= passages.BATCH_SLICES
