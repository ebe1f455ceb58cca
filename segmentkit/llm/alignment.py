"""Align the tokens that two tokenizers make of the same texts.

Both token sequences of a text spell the same bytes, so tokens are compared by where they end.  For each
tokenizer a dictionary leads from an end to the token that ends there (an array over byte offsets, since ends
are small whole numbers).  Ends that both dictionaries hold cut the two sequences into groups.  Within a group,
every pair of tokens that share a byte is a link.

How typical a link is takes the whole corpus: in how many documents the same two ids are linked.  Texts are
aligned once, in slices of a few megabytes.  A slice keeps its distinct id pairs and, for each document, which
of them it links how often.  Only a slice's distinct pairs are counted over all slices and return to it, so the
many links of a frequent pair are never shuffled.

Defined results: a null or empty text has no tokens, and neither has one that a tokenizer doesn't give back
byte for byte.  Rows that repeat a doc_id are documents of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted, stored, table
from segmentkit.llm.words import slices

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 21
BATCH_SLICES = 8  # that a Python worker holds at once
#: How byte-level BPE splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


class Tokens:
    """A tokenizer: ``encode`` gives the ids of a text, ``spelled`` the bytes that ids stand for."""

    def __init__(self, encode, spellings: dict[int, bytes]):
        self.encode = encode
        self.width = max(spellings, default=0) + 1
        spelled = [spellings.get(i, b"") for i in range(self.width)]
        self.sizes = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(spelled), np.uint8)

    def spelled(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.data[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))].tobytes()


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> Tokens:
    """A byte-level BPE tokenizer from its JSON file; special tokens' strings are plain text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["id"] for token in model["added_tokens"]}
    # a byte that prints in Latin-1 is written as itself, the others as the characters from 256 on
    printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = model["model"]["vocab"]
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if i not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: the ids of merged tokens are not in merge order")
    encoder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokens(lambda text: np.array(encoder.encode_ordinary(" " + text), np.int64), {i: t for t, i in ranks.items()})


@lru_cache(maxsize=2)
def piece_tokens(path: str) -> Tokens:
    """A sentence-piece BPE tokenizer, which puts a space before each text by itself."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    spellings = {}
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            spellings[i] = bytes([int(piece[3:-1], 16)])
        elif not (pieces.is_control(i) or pieces.is_unknown(i)):
            spellings[i] = piece.replace("▁", " ").encode()
    return Tokens(lambda text: np.array(pieces.encode(text, num_threads=1), np.int64), spellings)


class Alignment:
    """The aligned tokens of several texts.

    ``a`` and ``b`` are the ids of all texts in a row.  Group ``g`` holds ``a[cut_a[g]:cut_a[g + 1]]`` and the same
    of ``b``; link ``k`` joins ``a[link_a[k]]`` and ``b[link_b[k]]``.  ``counts`` has the measures of each text.
    """

    def __init__(self, texts: Sequence[str | None], first: Tokens, second: Tokens):
        ids = []
        for text in texts:
            pair = (first.encode(text), second.encode(text)) if text else None
            whole = (" " + text).encode() if text else b""
            same = pair and first.spelled(pair[0]) == whole == second.spelled(pair[1])
            ids.append(pair if same else (np.zeros(0, np.int64),) * 2)
        self.a, self.b = (np.concatenate([pair[side] for pair in ids] or [np.zeros(0, np.int64)]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(first.sizes[self.a]), np.cumsum(second.sizes[self.b])
        size = int(ends_a[-1]) + 1 if len(ends_a) else 1
        token_a, token_b = np.zeros(size, np.int32), np.zeros(size, np.int32)  # from an end to its token, from 1
        token_a[ends_a] = np.arange(1, len(ends_a) + 1)
        token_b[ends_b] = np.arange(1, len(ends_b) + 1)
        common = np.flatnonzero((token_a > 0) & (token_b > 0))
        self.cut_a, self.cut_b = np.r_[0, token_a[common]], np.r_[0, token_b[common]]
        # between two neighbouring ends of either kind lies exactly one pair of tokens that share bytes
        ends = np.flatnonzero((token_a > 0) | (token_b > 0))
        self.link_a, self.link_b = (np.cumsum(t[ends] > 0) - (t[ends] > 0) for t in (token_a, token_b))
        n_a, n_b = (np.array([len(pair[side]) for pair in ids], np.int64) for side in (0, 1))
        last = np.searchsorted(self.cut_a, np.cumsum(n_a))  # an end of a text ends a group
        n_groups = np.diff(np.r_[0, last])
        self.counts = dict(zip(MEASURES, (n_a, n_b, n_groups, n_a + n_b - n_groups), strict=True))

    def written(self) -> list[bytes]:
        """For each text its groups as ``a1,a2|b1;a3|b2,b3``, in decimal ids."""
        sizes_a, sizes_b = np.diff(self.cut_a), np.diff(self.cut_b)
        place_a = np.arange(len(self.a)) + np.repeat(self.cut_b[:-1], sizes_a)
        place_b = np.arange(len(self.b)) + np.repeat(self.cut_a[1:], sizes_b)
        ids = np.zeros(len(self.a) + len(self.b), np.int64)
        ids[place_a], ids[place_b] = self.a, self.b
        marks = np.full(len(ids), ord(","), np.uint8)
        marks[place_a[self.cut_a[1:] - 1]], marks[place_b[self.cut_b[1:] - 1]] = ord("|"), ord(";")
        digits = len(str(ids.max(initial=0)))
        text = np.zeros((len(ids), digits + 1), np.uint8)
        text[:, digits] = marks
        for k in range(digits):  # leading zeros stay empty
            power = 10 ** (digits - 1 - k)
            text[:, k] = np.where((ids >= power) | (power == 1), ids // power % 10 + ord("0"), 0)
        used = text != 0
        ends = np.r_[0, np.cumsum(used.sum(axis=1))][np.r_[0, np.cumsum(self.counts["n_a"] + self.counts["n_b"])]]
        flat = text[used].tobytes()
        return [flat[start:max(start, end - 1)] for start, end in zip(ends[:-1], ends[1:], strict=True)]


def token_paths(folder: str | None = None) -> tuple[str, str]:
    """The files of the two tokenizers in ``folder``, which the variable TOKENIZER_DIR names by default."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_BPE), os.path.join(folder, PIECE_BPE)


def aligned_groups(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``groups``: per group the ids of the byte-level and of the sentence-piece tokens."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                found = Alignment(batch.column(1).slice(first, texts.count).to_pylist(), byte_tokens(byte_path),
                                  piece_tokens(piece_path))
                sides = [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(ids, pa.int32()))
                         for cut, ids in ((found.cut_a, found.a), (found.cut_b, found.b))]
                ends = pa.array(np.r_[0, np.cumsum(found.counts["n_groups"])], pa.int32())
                groups = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["a", "b"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, texts.count), groups], ["doc_id", "groups"])

    return docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, groups array<struct<a: array<int>, b: array<int>>>")


def _packed(values: np.ndarray) -> bytes:
    """Small whole numbers, compressed."""
    return pa.compress(np.ascontiguousarray(values, np.uint32), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * count, "zstd", asbytes=True), np.uint32).astype(np.int64)


def aligned_slices(docs: DataFrame, byte_path: str, piece_path: str, id_col: str, text_col: str) -> DataFrame:
    """A row per slice of documents: their ids, measures and digests, the slice's distinct id pairs with the
    number of its documents that link them, and packed lists of the pairs of each document."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        first_tokens, second_tokens = byte_tokens(byte_path), piece_tokens(piece_path)
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                ids = batch.column(0).slice(first, texts.count)
                found = Alignment(batch.column(1).slice(first, texts.count).to_pylist(), first_tokens, second_tokens)
                digests = [hashlib.sha256(text).hexdigest() if text else "" for text in found.written()]
                pairs, place = np.unique(found.a[found.link_a] * second_tokens.width + found.b[found.link_b],
                                         return_inverse=True)
                of = np.repeat(np.arange(texts.count), found.counts["n_links"])
                held, times = np.unique(of * max(len(pairs), 1) + place, return_counts=True)
                of, place = np.divmod(held, max(len(pairs), 1))
                row = {
                    "slice": number, "ids": ids, "digests": digests,
                    **{name: pa.array(values) for name, values in found.counts.items()},
                    "pair_a": pa.array(pairs // second_tokens.width), "pair_b": pa.array(pairs % second_tokens.width),
                    "linked": pa.array(np.bincount(place, minlength=len(pairs))),
                    "held": len(held), "distinct": _packed(np.bincount(of, minlength=texts.count)),
                    "place": _packed(place), "times": _packed(times),
                }
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) if isinstance(v, pa.Array)
                     else pa.array([v]) for v in row.values()], names=list(row))

    return docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
        run, f"slice long, ids array<{kind}>, digests array<string>, "
             + "".join(f"{name} array<long>, " for name in MEASURES)
             + "pair_a array<long>, pair_b array<long>, linked array<long>, held long, distinct binary, place binary, times binary")


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: numbers of tokens ``n_a``, ``n_b``, of groups and links, and how typical its links are.

    A pair of ids counts as many documents as link it.  ``n_best`` is the number of links whose count is the highest
    that their byte-level id has with any partner, and ``count_sum`` adds up the counts of all links.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    sliced = stored(aligned_slices(docs, byte_path, piece_path, id_col, text_col))
    pairs = sliced.select("slice", F.posexplode(F.arrays_zip("pair_a", "pair_b", "linked")).alias("place", "pair")).select(
        "slice", "place", "pair.*")
    counts = pairs.groupBy("pair_a", "pair_b").agg(F.sum("linked").alias("documents"))
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("pair_a")))
    known = pairs.drop("linked").join(stored(counts), ["pair_a", "pair_b"]).groupBy("slice").agg(
        F.sort_array(F.collect_list(F.struct("place", "documents", "best"))).alias("known"))
    lean = sliced.drop("pair_a", "pair_b", "linked").join(
        known.select("slice", F.col("known.documents").alias("documents"), F.col("known.best").alias("best")), "slice", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                held = row["held"].as_py()
                distinct = _unpacked(row["distinct"].as_py(), len(row["ids"]))
                totals = []
                if held:
                    place, times = _unpacked(row["place"].as_py(), held), _unpacked(row["times"].as_py(), held)
                    documents = row["documents"].values.to_numpy(zero_copy_only=False)
                    best = row["best"].values.to_numpy(zero_copy_only=False)
                    ends = np.r_[0, np.cumsum(distinct)]
                    for value in (times * best[place], times * documents[place]):
                        sums = np.r_[0, np.cumsum(value)]
                        totals.append(pa.array(sums[ends[1:]] - sums[ends[:-1]]))
                else:
                    totals = [pa.array(np.zeros(len(row["ids"]), np.int64))] * 2
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values, *[row[name].values for name in MEASURES], *totals, row["digests"].values],
                    names=["doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256"])

    return stored(lean.mapInArrow(run, f"doc_id {kind}, " + "".join(f"{name} long, " for name in MEASURES)
                                  + "n_best long, count_sum long, groups_sha256 string"), BATCH_SLICES)


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer align in every document."""
    return align_tokens(table(spark, data_dir, "documents"), *token_paths(tokenizer_dir))
