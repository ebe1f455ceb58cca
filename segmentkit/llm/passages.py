"""Remove passages that other documents hold too, byte by byte.

A byte goes when it lies in a string of ``length`` bytes that also starts in a document of smaller id.

1. Texts are stored in slices of two megabytes.  Each string of ``length`` bytes has an anchor: the short gram of
   lowest hash within it.  Equal strings have equal anchors, so only strings whose anchor occurs in another document
   can be repeated.  Slices learn which of their anchors do through packed lists of hashes, one bit per anchor back.
2. Neighbouring strings with the same anchor form a piece of text.  A slice sends each of its distinct pieces once,
   with the smallest id that holds it, so that a text with very many copies stays small.
3. Pieces are dealt out by anchor, so that equal strings meet.  There their suffixes are sorted by difference cover:
   those at two of three positions by triples, whose names form the letters of the next, three times longer triples,
   and the remaining suffixes by their first letter and the name after it, merged into the others.  Neighbours in this
   order that agree in ``length`` bytes are the same string, and its smallest id decides.
   A phrase that very many texts hold in different surroundings brings more pieces into one task than it can sort at
   once.  Such a task takes its strings in turns, by longer anchors, which equal strings share as well.
4. Whether it is smaller than the slice's own returns to the slice, which writes out what is left of each text.

Defined results: a null text is empty.  Texts shorter than ``length`` keep everything.  Rows that repeat a doc_id
don't count as each other's earlier documents, and a row without doc_id is never earlier and loses nothing.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted, stored, table
from segmentkit.llm.words import BASE, Texts, mix, slices

LENGTH = 50
GRAM = 24
SLICE_BYTES = 1 << 21
BATCH_SLICES = 8  # that a Python worker holds at once
#: Parquet holds pages and row groups in memory, and by default first looks at their size after a hundred rows.
SLICE_FILES = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1,
               "parquet.block.size": 4 * SLICE_BYTES, "parquet.block.row.count.limit": BATCH_SLICES}
BLOCK = 1 << 16  # positions hashed at a time
#: Bytes of hashes or pieces that one task sorts.
TASK_BYTES = 1 << 20
#: Packed results up to this size are sent to every executor; larger ones are joined by a shuffle of the slices.
BROADCAST_BYTES = 1 << 26
#: What an answer takes in memory besides its packed bytes.
ENTRY_BYTES = 64


def sliced(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All texts in slices: ``ids``, the ``ends`` of the texts and their bytes as ``data``."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                ids = batch.column(0).slice(first, texts.count)
                whole = pa.array([0, texts.count], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(whole, ids),
                     pa.ListArray.from_arrays(whole, pa.array(texts.offsets[1:])), pa.array([texts.data.tobytes()])],
                    names=["slice", "ids", "ends", "data"])
                number += 1

    return stored(docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
        run, f"slice long, ids array<{kind}>, ends array<long>, data binary"), options=SLICE_FILES)


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, put together from runs of doubled lengths."""
    run, size, power = mix(data.astype(np.uint64) + np.uint64(BASE)), 1, BASE
    out, done = None, 0
    while True:
        if length & size:
            tail = run[done:]
            out = tail if out is None else out[:len(tail)] * np.uint64(power) + tail
            done += size
        if done == length:
            return mix(out[:len(data) - length + 1])
        run = run[:-size] * np.uint64(power) + run[size:]
        size, power = 2 * size, power * power % (1 << 64)


def anchored(texts: Texts, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: first start, end of the starts, and the anchor's hash."""
    size = len(texts.data)
    open_starts = np.zeros(size + 1, np.int32)
    np.add.at(open_starts, texts.offsets[:-1], 1)
    np.add.at(open_starts, np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1]), -1)
    fits = np.cumsum(open_starts, out=open_starts)[:size] > 0
    reach = length - gram + 1
    place = np.uint64(2 * BLOCK - 1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for begin in range(0, size - length + 1, BLOCK):
        hashes = _grams(texts.data[begin:begin + BLOCK + length - 1], gram)
        low, span = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * span <= reach:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        if span < reach:
            low = np.minimum(low[:span - reach], low[reach - span:])
        anchor = (low & place).astype(np.int64)
        usable = fits[begin:begin + len(anchor)]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (usable[1:] != usable[:-1])
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], len(anchor)]
        starts, ends = starts[usable[starts]], ends[usable[starts]]
        found.append((begin + starts, begin + ends, hashes[anchor[starts]]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Per slice and ``bucket`` of its distinct anchors: their number ``held``, how many of them another slice has
    too (``shared``), and a bit for each that says so."""
    size = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    bits = max(1, (size * 2 // (length - GRAM) * 4 // TASK_BYTES).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part, _ in _rows(batches):
            anchors = np.unique(anchored(part, length)[2])
            bucket = (anchors >> np.uint64(64 - bits)).astype(np.int64)
            rest = (anchors >> np.uint64(32 - bits)).astype(np.uint32)
            names, firsts = np.unique(bucket, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(names), number)), pa.array(names), _binaries(np.split(rest, firsts[1:]), len(names))],
                names=["slice", "bucket", "anchors"])

    def answer(sent: pa.Table) -> pa.Table:
        lists = [np.frombuffer(part.as_buffer(), np.uint32) for part in sent["anchors"]]
        anchors = np.concatenate(lists)
        order = np.argsort(anchors)
        same = np.flatnonzero(anchors[order][1:] == anchors[order][:-1])
        shared = np.zeros(len(anchors), bool)
        shared[order[same]] = shared[order[same + 1]] = True
        parts = np.split(shared, np.cumsum([len(part) for part in lists])[:-1])
        return pa.table({"slice": sent["slice"], "bucket": sent["bucket"], "held": [len(part) for part in parts],
                         "shared": [int(part.sum()) for part in parts],
                         "bits": _binaries([np.packbits(part) for part in parts], len(parts))})

    sent = texts.mapInArrow(send, "slice long, bucket long, anchors binary")
    return stored(sent.groupBy("bucket").applyInArrow(answer, "slice long, bucket long, held long, shared long, bits binary"), BATCH_SLICES)


def _binaries(parts: list[np.ndarray], count: int) -> pa.Array:
    return pa.array([part.tobytes() for part in parts[:count]], pa.binary())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Texts, dict]]:
    """The number of each slice, its texts and its other columns."""
    for batch in batches:
        for row in range(batch.num_rows):
            other = {name: batch.column(name)[row] for name in batch.schema.names}
            offsets = np.r_[0, other["ends"].values.to_numpy()]
            yield other["slice"].as_py(), Texts(np.frombuffer(other["data"].as_buffer(), np.uint8), offsets), other


def _answered(texts: DataFrame, answers: DataFrame, packed: str, name: str) -> DataFrame:
    """Slices with their answers as an array ``name``, by bucket; the slices stay in place while all answers are small."""
    size = answers.agg(F.sum(F.length(packed) + ENTRY_BYTES)).first()[0] or 0
    columns = ["bucket", *[c for c in answers.columns if c not in ("slice", "bucket")]]
    grouped = answers.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))
    return texts.join(F.broadcast(grouped) if size <= BROADCAST_BYTES else grouped, "slice", "left")


class Pieces:
    """The pieces of one slice whose anchor several texts have, here or in another slice.

    ``start``, ``end`` (of the starts) and ``text`` describe each place; ``piece`` is its number among the distinct
    pieces, which lie in ``order`` of their buckets from ``firsts`` on.
    """

    def __init__(self, texts: Texts, answers, length: int, buckets: int):
        start, end, anchor = anchored(texts, length)
        text = np.searchsorted(texts.offsets, start, "right") - 1
        anchors, of = np.unique(anchor, return_inverse=True)
        low, high = np.full(len(anchors), texts.count), np.full(len(anchors), -1)
        np.minimum.at(low, of, text)
        np.maximum.at(high, of, text)
        shared = low < high
        if answers.is_valid:
            held = answers.values.field("held").to_numpy()
            bits = [np.unpackbits(np.frombuffer(part.as_buffer(), np.uint8), count=count)
                    for part, count in zip(answers.values.field("bits"), held, strict=True)]
            shared |= np.concatenate(bits).astype(bool)
        keep = shared[of]
        self.start, self.end, self.text = start[keep], end[keep], text[keep]
        hashes = texts.hashes(self.start, self.end + length - 1)
        bucket = (anchor[keep] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((hashes, bucket))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])
        self.piece = np.empty(len(order), np.int64)
        self.piece[order] = np.cumsum(new) - 1
        self.first = order[new]  # a place of each distinct piece
        self.buckets, self.firsts = np.unique(bucket[self.first], return_index=True)


def _letters(data: np.ndarray, more: int) -> np.ndarray:
    """The eight bytes from each position on as one number; ``more`` positions beyond the end hold zeros."""
    padded = np.zeros(len(data) + more + 7, np.uint64)
    padded[:len(data)] = data
    letters = padded[:-7] << np.uint64(56)
    for k in range(1, 8):
        letters |= padded[k:len(padded) - 7 + k] << np.uint64(56 - 8 * k)
    return letters


def _numbered(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of tuples, given as one array per place, and their numbers from 1 on in this order."""
    if len(parts) > 1:  # several numbers in one word sort many times faster than word by word
        width = max(int(part.max(initial=0)) for part in parts).bit_length()
        if width * len(parts) > 64:
            head = _numbered(parts[:-1])[1]
            width = max(int(head.max(initial=0)), int(parts[-1].max(initial=0))).bit_length()
            parts = [head, parts[-1]]
        word = parts[0]
        for part in parts[1:]:
            word = word << np.uint64(width) | part
    else:
        word = parts[0]
    order = np.argsort(word)
    ordered = word[order]
    new = np.ones(len(order), np.uint64)
    new[1:] = ordered[1:] != ordered[:-1]
    names = np.empty(len(order), np.uint64)
    names[order] = np.cumsum(new)
    return order, names


def suffix_order(data: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` positions (flags) in the order of the text from there on, right for at least ``depth`` bytes."""
    size = len(data)
    named = wanted.copy()  # the last names are asked for at wanted positions and at the two after each
    named[1:] |= wanted[:-1]
    named[2:] |= wanted[:-2]
    letters = _letters(data, 2 * depth)
    single = letters >> np.uint64(56)
    names, span = _numbered([letters])[1], 8  # the first letters are eight bytes wide
    sample = np.flatnonzero(np.arange(size) % 3)
    while span < depth:
        last = -(-(depth - span) // 3) * 3  # no triple needs to reach beyond the depth
        if 2 * span >= last:
            sample = sample[named[sample]]
        order, triples = _numbered([names[sample + min(k * span, last)] for k in range(3)])
        names = np.zeros(len(names), np.uint64)
        names[sample] = triples
        span = min(3 * span, span + last)
    ranked = sample[order]
    ranked = ranked[wanted[ranked]]
    # one letter and the name after it compare the others with each other and with positions 1, 4, ...; two letters
    # and the name after them with positions 2, 5, ...
    top = np.uint64(size + 2)

    def one(at: np.ndarray) -> np.ndarray:
        return single[at] * top + names[at + 1]

    def two(at: np.ndarray) -> np.ndarray:
        return (single[at] * np.uint64(256) + single[at + 1]) * top + names[at + 2]

    rest = np.flatnonzero(wanted[::3]) * 3
    rest = rest[np.argsort(one(rest))]
    before = (np.searchsorted(np.sort(one(ranked[ranked % 3 == 1])), one(rest))
              + np.searchsorted(np.sort(two(ranked[ranked % 3 == 2])), two(rest)))
    return np.insert(ranked, before, rest)


def first_holders(data: np.ndarray, sizes: np.ndarray, holder: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest ``holder`` of each string of ``length`` bytes in pieces of the given ``sizes``.

    The result goes over the starts of all pieces in turn; their number per piece comes second.
    """
    counts = sizes - length + 1
    ends = np.cumsum(sizes)
    wanted = np.zeros(len(data), bool)
    wanted[_ranges(ends - sizes, counts)] = True
    order = suffix_order(data, length, wanted)
    letters = _letters(data, 0)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for step in {*range(0, length - 7, 8), length - 8}:  # neighbours agree where all their letters do
        there = letters[order + step]
        new[1:] |= there[1:] != there[:-1]
    of = np.repeat(np.arange(len(sizes)), sizes)
    smallest = np.minimum.reduceat(holder[of[order]], np.flatnonzero(new))
    out = np.zeros(len(data), np.int64)
    out[order] = smallest[np.cumsum(new) - 1]
    return out[wanted], counts


def holders_in_turns(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray, holder: np.ndarray, length: int,
                     most: int = 3 * TASK_BYTES // 2) -> tuple[np.ndarray, np.ndarray]:
    """``first_holders`` of the pieces of ``data`` that start at ``begin``, with about ``most`` bytes sorted at a time."""
    counts = sizes - length + 1
    ends = np.cumsum(sizes)
    if not len(ends) or ends[-1] <= most:
        return first_holders(data[_ranges(begin, sizes)], sizes, holder, length)
    found = []
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(most, ends[-1], most)), len(ends)])
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        offsets = np.r_[0, np.cumsum(sizes[low:high])]
        start, end, anchor = anchored(Texts(data[_ranges(begin[low:high], sizes[low:high])], offsets), length, length - 8)
        of = np.searchsorted(offsets, start, "right") - 1
        found.append((low + of, start - offsets[of], end - start, anchor))
    of, start, starts, anchor = (np.concatenate(part) for part in zip(*found, strict=True))
    turns = np.uint64((starts + length - 1).sum() // most + 1)
    turn = (anchor % turns).astype(np.int64)
    before = np.cumsum(counts) - counts
    out = np.empty(counts.sum(), np.int64)
    for number in range(int(turns)):
        at = np.flatnonzero(turn == number)
        if len(at):
            part = starts[at] + length - 1
            smallest, _ = first_holders(data[_ranges(begin[of[at]] + start[at], part)], part, holder[of[at]], length)
            out[_ranges(before[of[at]] + start[at], starts[at])] = smallest
    return out, counts


def _ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1``, ... for each of ``firsts``, as many as its count says."""
    return np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _ranks(*ids: pa.Array) -> list[np.ndarray]:
    """Numbers in the order of the ids, equal for equal ids; null comes last."""
    ranks = pc.rank(pa.concat_arrays(ids), tiebreaker="dense", null_placement="at_end").to_numpy().astype(np.int64)
    return np.split(ranks, np.cumsum([len(part) for part in ids])[:-1])


def _flat(column) -> pa.Array:
    """All entries of a column of lists."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten()


def _joined(column, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(part.as_buffer() for part in column), kind).astype(np.int64)


def earlier_documents(asked: DataFrame, kind: str, length: int, buckets: int) -> DataFrame:
    """Which strings of each piece a document holds that comes before the slice's first one with this piece.

    Per slice and bucket, for its distinct pieces in turn: the number of ``turns`` and their places ``at`` in the piece.
    From the first turn on strings are held earlier, from the next on not, and so forth.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, texts, other in _rows(batches):
            found = Pieces(texts, other["answers"], length, buckets)
            ids = other["ids"].values
            places = np.lexsort((_ranks(ids)[0][found.text], found.piece))
            heads = places[np.r_[True, np.diff(found.piece[places]) > 0]] if len(places) else places
            begin, end = found.start[found.first], found.end[found.first] + length - 1
            whole = texts.data[_ranges(begin, end - begin)]
            sizes = (end - begin).astype(np.uint16)
            ends = np.r_[found.firsts[1:], len(sizes)]
            bytes_before = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), number)), pa.array(found.buckets),
                 _binaries(np.split(sizes, ends[:-1]), len(ends)), _binaries(np.split(whole, bytes_before[ends[:-1]]), len(ends)),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, ends][:len(ends) + 1], pa.int32()), ids.take(pa.array(found.text[heads])))],
                names=["slice", "bucket", "sizes", "data", "ids"])

    def answer(sent: pa.Table) -> pa.Table:
        sizes, ids = _joined(sent["sizes"], np.uint16), _flat(sent["ids"])
        data = np.frombuffer(b"".join(part.as_buffer() for part in sent["data"]), np.uint8)
        ends = np.cumsum(sizes)
        _, place, piece = np.unique(Texts(data, np.r_[0, ends]).hashes(ends - sizes, ends), return_index=True, return_inverse=True)
        rank = _ranks(ids)[0]
        holder = np.full(len(place), len(ids) + 1)
        np.minimum.at(holder, piece, rank)
        first, counts = holders_in_turns(data, (ends - sizes)[place], sizes[place], holder, length)
        starts, counts = (np.cumsum(counts) - counts)[piece], counts[piece]
        earlier = first[_ranges(starts, counts)] < np.repeat(rank, counts)
        heads = np.cumsum(counts) - counts
        turn = earlier.copy()
        turn[1:] ^= earlier[:-1]
        turn[heads] = earlier[heads]
        at = np.flatnonzero(turn)
        of = np.searchsorted(heads, at, "right") - 1
        turns = np.bincount(of, minlength=len(heads))
        cuts = np.cumsum([len(part) for part in sent["ids"]])[:-1]
        return pa.table({
            "slice": sent["slice"], "bucket": sent["bucket"],
            "turns": _binaries(np.split(turns.astype(np.uint8), cuts), len(cuts) + 1),
            "at": _binaries(np.split((at - heads[of]).astype(np.uint8), np.r_[0, np.cumsum(turns)][cuts]), len(cuts) + 1)})

    sent = asked.mapInArrow(send, f"slice long, bucket long, sizes binary, data binary, ids array<{kind}>")
    return stored(sent.groupBy("bucket").applyInArrow(
        answer, "slice long, bucket long, turns binary, at binary"), BATCH_SLICES)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, the removed ``spans`` (byte offsets, end exclusive) and the bytes ``kept``."""
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = sliced(docs, id_col, text_col)
    shared = shared_anchors(texts, length)
    buckets = max(1, (shared.agg(F.sum("shared")).first()[0] or 0) * (length + 12) // TASK_BYTES)
    asked = _answered(texts, shared, "bits", "answers")
    earlier = earlier_documents(asked, kind, length, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, other in _rows(batches):
            ids, size = other["ids"].values, len(texts.data)
            cover = np.zeros(size + 1, np.int32)
            if other["earlier"].is_valid:
                found, given = Pieces(texts, other["answers"], length, buckets), other["earlier"].values
                turns, at = _joined(given.field("turns"), np.uint8), _joined(given.field("at"), np.uint8)
                rank = _ranks(ids)[0][found.text]
                first = np.full(len(turns), len(ids) + 1)
                np.minimum.at(first, found.piece, rank)
                later = rank > first[found.piece]  # the slice itself holds the piece in an earlier document
                known = ids.is_valid().to_numpy(zero_copy_only=False)[found.text]
                np.add.at(cover, found.start[later & known], 1)
                np.add.at(cover, found.end[later & known] + length - 1, -1)
                before = np.cumsum(turns) - turns
                asked_of = np.flatnonzero(~later & known)
                counts = turns[found.piece[asked_of]]
                each, place = _ranges(before[found.piece[asked_of]], counts), np.repeat(asked_of, counts)
                closes = (each - before[found.piece[place]]) % 2 == 1
                np.add.at(cover, (found.start[place] + at[each])[~closes], 1)
                np.add.at(cover, (found.start[place] + at[each])[closes] + length - 1, -1)
                odd = asked_of[counts % 2 == 1]  # held earlier up to the end
                np.add.at(cover, found.end[odd] + length - 1, -1)
            removed = np.cumsum(cover)[:size] > 0
            edge = np.zeros(size + 1, bool)
            edge[texts.offsets] = True
            starts = np.flatnonzero(removed & (np.r_[True, ~removed[:-1]] | edge[:-1]))
            ends = np.flatnonzero(removed & (np.r_[~removed[1:], True] | edge[1:])) + 1
            cuts = np.searchsorted(starts, texts.offsets)
            shift = np.repeat(texts.offsets[:-1], np.diff(cuts))
            spans = pa.StructArray.from_arrays([pa.array(starts - shift), pa.array(ends - shift)], ["start", "end"])
            left = np.r_[0, np.cumsum(~removed)][texts.offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), texts.count, [None, pa.py_buffer(left), pa.py_buffer(texts.data[~removed])])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(texts.offsets)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans), kept],
                names=["doc_id", "n_bytes", "spans", "kept"])

    return _answered(asked, earlier, "at", "earlier").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of 50 bytes that documents of smaller id hold."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    left = F.col("n_bytes") - F.length("kept")
    return stored(found.select(
        "doc_id", "n_bytes", left.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256")), BATCH_SLICES)
