"""Find passages of evaluation items inside documents, also when edited.

Texts are compared in lower case with each run of blanks as one.  A window of ``WORDS`` words, but of at
least ``MIN_ITEM`` and at most ``WINDOW`` bytes, starts at every word of an item, so an excerpt is found
wherever it begins.

By the q-gram lemma, ``e`` edits leave at least ``length - Q + 1 - Q * e`` of a window's q-grams, near one
diagonal (text position minus item position).  The search asks for as many as one edit in ``SPREAD``
bytes leaves in the worst case, so

- every window with at most that many edits is found, wherever they are, and
- one with up to ``EDIT_SHARE`` of its bytes edited is found if the edits lie close together, as those of
  exchanged words do; with more edits, none is.

The search

1. looks up every q-gram of every whole document in the items' index,
2. counts the places of each item found in overlapping diagonal bands, then those of each window,
3. confirms each window that has enough by banded alignment, many windows at once.

The items are a query set: they are sent to the executors in blocks of bounded size, each compared
with all documents.

**Prompts.** Items of one benchmark often begin with the same instruction.  Runs of ``PROMPT_WORDS`` words that
stand in ``prompt_items`` or more different items are such prompts, and a document that holds only them
holds no item.  So an item is searched by its own parts.  An own part too short for a window is
searched with words around it, unedited, and so is the whole of an item that has no part of its own.

Items shorter than ``MIN_ITEM`` bytes are found where they stand unedited as whole words.  Ordinary text may
hold them by chance, so ``short_items=False`` leaves them out.

Defined results: null and empty texts and items match nothing, nor do short items without a letter or
digit.  Repeated documents are all reported.  Without documents or without items, the result is empty.
Ids may be numbers or text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentkit.llm.common import drop_ids, quoted, stored, table
from segmentkit.llm.words import BLANKS, LOWER, Texts, byte_set, owner, slices
from segmentkit.llm.words import windows as word_runs

Q, WORDS, WINDOW = 8, 13, 80  # a q-gram has at most 8 bytes
MIN_ITEM = 40
STEP = 8  # windows start at least this often, also in scripts without blanks
SPREAD = 11  # one edit in so many bytes is found wherever the edits are
EDIT_SHARE = 1 / 5
PROMPT_WORDS, PROMPT_ITEMS = 8, 10
BAND = 16  # a band is two of these wide: exchanged words of other lengths shift the diagonal
SLACK = 8  # bytes around a band, for edits at the ends of a window
ALIGNED = 1 << 11
NOT_WORDS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
BLOCK_BYTES = 4 << 20
TABLE_BITS = 20


def plain(texts: Texts) -> Texts:
    """The texts in lower case (A-Z) with each run of blanks as one blank."""
    data = LOWER[texts.data]
    blank = BLANKS[data]
    data[blank] = 32
    keep = np.ones(len(data), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    keep[texts.offsets[texts.offsets < len(data)]] = True
    places = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=places[1:])
    return Texts(data[keep], places[texts.offsets])


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for the ``Q`` bytes from each position."""
    count = len(data) - Q + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    eight = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(8 - Q, np.uint8)], 8)
    code = np.ascontiguousarray(eight).view("<u8").ravel() & np.uint64((1 << 8 * Q) - 1)
    code *= np.uint64(0x9E3779B97F4A7C15)
    code ^= code >> np.uint64(32)
    code *= np.uint64(0xBF58476D1CE4E5B9)
    return code


def cut(data: np.ndarray) -> list[tuple[int, int]]:
    """Start and length of each window of an item."""
    size = len(data)
    blank = data == 32
    words = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    ends = np.r_[np.flatnonzero(~blank & np.r_[blank[1:], True]) + 1, np.full(WORDS, size + WINDOW)]
    found = []
    for i, (word, after) in enumerate(zip(words, [*words[1:], size], strict=True)):
        length = int(np.clip(ends[i + WORDS - 1] - word, MIN_ITEM, WINDOW))
        found += [(start, length) for start in range(int(word), int(after), STEP) if start + length <= size]
    last = min(WINDOW, size)
    return sorted({*found, (size - last, last)})


def own_parts(data: np.ndarray, prompts: list[int]) -> list[tuple[int, int, bool]]:
    """Start and end of each part of an item to search, and whether it may be edited.

    ``prompts`` lists the words that begin a run shared with many other items.
    """
    size = len(data)
    if not prompts:
        return [(0, size, size >= MIN_ITEM)]
    starts, ends, _ = Texts(data, np.array([0, size])).spans(NOT_WORDS)
    shared = np.zeros(len(starts) + 1, bool)  # from the second entry on, one for each word
    shared[1 + np.asarray(prompts)[:, None] + np.arange(PROMPT_WORDS)] = True
    firsts = [word for word in range(len(starts)) if not shared[word + 1] and (word == 0 or shared[word])]
    found = []
    for first in firsts:
        last = first
        while last + 1 < len(starts) and not shared[last + 2]:
            last += 1
        free = ends[last] - starts[first] >= MIN_ITEM
        while ends[last] - starts[first] < MIN_ITEM and (first > 0 or last + 1 < len(starts)):
            first, last = (first - 1, last) if first > 0 else (first, last + 1)
        found.append((int(starts[first]), int(ends[last]), bool(free)))
    return found or [(0, size, False)]


class Items:
    """An index over one block of evaluation items: id, text and the words that begin shared runs."""

    def __init__(self, rows: list[tuple[object, str, list[int] | None]], short_items: bool = True):
        self.ids = [row[0] for row in rows]
        self.texts, owners = [], []  # parts that may be edited, and the item of each
        self.windows: list[tuple[int, int, int]] = []  # part, start, length
        self.exact: dict[int, dict[int, list[tuple[int, int, np.ndarray]]]] = {}  # by words and their code: item, lead, text
        self.sizes = np.zeros(len(rows), np.int64)  # windows of each item
        codes, items, places = [], [], []
        for item, (_, text, prompts) in enumerate(rows):
            for _, one in slices(pa.array([text])):
                whole = plain(one).data
                for start, end, free in own_parts(whole, prompts or []):
                    data = whole[start:end]
                    if not free:
                        if short_items or len(whole) >= MIN_ITEM:
                            self.add_exact(item, np.frombuffer(data.tobytes().strip(b" "), np.uint8))
                        continue
                    part = len(self.texts)
                    self.texts.append(data)
                    owners.append(item)
                    found = cut(data)
                    self.sizes[item] += len(found)
                    self.windows += [(part, start, length) for start, length in found]
                    code = grams(data)
                    codes.append(code)
                    items.append(np.full(len(code), part))
                    places.append(np.arange(len(code)))
        self.owners = np.array(owners, np.int64)
        self.window_items, self.starts, self.lengths = np.array(self.windows, np.int64).reshape(-1, 3).T
        self.first_windows = np.searchsorted(self.window_items, np.arange(len(self.texts) + 1))
        self.shift = (max(map(len, self.texts), default=0) // BAND + 2) * BAND  # keeps diagonals positive
        self.offsets = np.cumsum([0, *map(len, self.texts)])
        self.data = np.concatenate([*self.texts, np.zeros(0, np.uint8)])
        codes = np.concatenate([*codes, np.zeros(0, np.uint64)])
        items, places = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (items, places))
        order = np.argsort(codes, kind="stable")
        self.items, self.places = items[order], places[order]
        self.codes, self.firsts, self.counts = np.unique(codes[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.codes >> np.uint64(64 - TABLE_BITS)] = True

    def add_exact(self, item: int, data: np.ndarray) -> None:
        text = Texts(data, np.array([0, len(data)]))
        starts, ends, firsts = text.spans(NOT_WORDS)
        if len(starts):
            code = int(word_runs(text.hashes(starts, ends), firsts, len(starts))[0][0])
            self.exact.setdefault(len(starts), {}).setdefault(code, []).append((item, int(starts[0]), data))
            self.sizes[item] += 1

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text positions with a q-gram of an item, and the index entries, one pair for each match."""
        code = grams(data if len(self.codes) else data[:0])
        at = np.flatnonzero(self.known[code >> np.uint64(64 - TABLE_BITS)])
        slot = np.minimum(np.searchsorted(self.codes, code[at]), len(self.codes) - 1)
        same = self.codes[slot] == code[at]
        at, slot = at[same], slot[same]
        times = self.counts[slot]
        entry = np.repeat(self.firsts[slot] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        return np.repeat(at, times), entry.astype(np.int64)


def shared_needed(lengths: np.ndarray) -> np.ndarray:
    """Q-grams that a window keeps at least, wherever one edit in ``SPREAD`` bytes stands."""
    return lengths - Q + 1 - Q * (lengths // SPREAD)


def align(patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Per row, the fewest edits that turn the pattern into some part of its region.

    Patterns are padded to one width, and ``lengths`` has their own; regions are padded with -1.
    """
    step = np.arange(regions.shape[1] + 1, dtype=np.int16)
    row = np.zeros((len(patterns), len(step)), np.int16)
    fewest = np.zeros(len(patterns), np.int64)
    for i in range(patterns.shape[1]):
        new = row + np.int16(1)
        np.minimum(new[:, 1:], row[:, :-1] + (regions != patterns[:, i, None]), out=new[:, 1:])
        new -= step
        np.minimum.accumulate(new, axis=1, out=new)
        new += step
        row = new
        done = lengths == i + 1
        if done.any():
            fewest[done] = row[done].min(axis=1)
    return fewest


def edits_of(items: Items, texts: Texts, window: np.ndarray, text: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Fewest edits of each window within its diagonal band of its text."""
    fewest = np.zeros(len(window), np.int64)
    for first in range(0, len(window), ALIGNED):
        part = slice(first, first + ALIGNED)
        of, start, length = (x[window[part]] for x in (items.window_items, items.starts, items.lengths))
        places = (items.offsets[of] + start)[:, None] + np.arange(length.max())
        patterns = items.data[np.minimum(places, len(items.data) - 1)].astype(np.int16)
        places = (level[part] * BAND - items.shift - SLACK + start)[:, None] + np.arange(length.max() + 2 * (BAND + SLACK))
        inside = (places >= texts.offsets[text[part], None]) & (places < texts.offsets[text[part] + 1, None])
        inside &= places < (places[:, 0] + length + 2 * (BAND + SLACK))[:, None]
        regions = np.where(inside, texts.data[np.clip(places, 0, len(texts.data) - 1)], np.int16(-1))
        fewest[part] = align(patterns, length, regions)
    return fewest


def find(items: Items, texts: Texts) -> dict[tuple[int, int], list[int]]:
    """For each text and item found, by their indexes: the edits of each window found."""
    texts = plain(texts)
    at, entry = items.hits(texts.data)
    of = np.searchsorted(texts.offsets, at, "right") - 1
    inside = at + Q <= texts.offsets[of + 1]
    at, entry, of = at[inside], entry[inside], of[inside]
    if not len(at):
        return {}
    item, place = items.items[entry], items.places[entry]

    # a level is a band of diagonals; each hit lies in two of them
    level = (at - place + items.shift) // BAND
    levels = len(texts.data) // BAND + 2 * items.shift // BAND
    pair = of * len(items.texts) + item
    least = int(shared_needed(items.lengths.min()))
    key = pair * levels + level
    order = np.argsort(key, kind="stable")
    values, firsts, times = np.unique(key[order], return_index=True, return_counts=True)
    next_to = np.diff(values) == 1
    both = times + np.maximum(np.r_[np.where(next_to, times[1:], 0), 0], np.r_[0, np.where(next_to, times[:-1], 0)])
    dense = order[np.repeat(both >= least, times)]
    key, place = np.r_[key[dense], key[dense] - 1], np.r_[place[dense], place[dense]]
    groups, back = np.unique(key, return_inverse=True)
    if not len(groups):
        return {}
    width = int(items.places.max()) + WINDOW + 1
    spots = np.unique(back * width + place)  # an item's place counts once for each level

    # places found of every window of the item, for each level
    text, one = np.divmod(groups // levels, len(items.texts))
    many = np.bincount(spots // width, minlength=len(groups)) >= least
    group = np.flatnonzero(many)
    counts = items.first_windows[one[group] + 1] - items.first_windows[one[group]]
    window = np.repeat(items.first_windows[one[group]] - np.r_[0, np.cumsum(counts)[:-1]][:len(group)], counts) + np.arange(counts.sum())
    group = np.repeat(group, counts)
    begin = group * width + items.starts[window]
    shared = np.searchsorted(spots, begin + items.lengths[window] - Q, "right") - np.searchsorted(spots, begin)
    enough = shared >= shared_needed(items.lengths[window])
    group, window, shared = group[enough], window[enough], shared[enough]

    # the level with most places first; the next ones only for windows not found yet
    asked = text[group] * len(items.windows) + window
    order = np.lexsort((-shared, asked))
    group, window, asked = group[order], window[order], asked[order]
    edits: dict[tuple[int, int], list[int]] = {}
    while len(asked):
        head = np.r_[True, asked[1:] != asked[:-1]]
        fewest = edits_of(items, texts, window[head], text[group[head]], groups[group[head]] % levels)
        good = fewest <= items.lengths[window[head]] * EDIT_SHARE
        for t, i, e in zip(text[group[head]][good].tolist(), items.owners[one[group[head]][good]].tolist(), fewest[good].tolist(), strict=True):
            edits.setdefault((t, i), []).append(e)
        rest = ~head & ~np.isin(asked, asked[head][good])
        group, window, asked = group[rest], window[rest], asked[rest]
    return edits


def find_exact(items: Items, texts: Texts) -> list[tuple[int, int]]:
    """Text and item index for each unedited part that stands in a text as whole words."""
    if not items.exact:
        return []
    texts = plain(texts)
    starts, ends, firsts = texts.spans(NOT_WORDS)
    hashes = texts.hashes(starts, ends)
    found = []
    for count, known in items.exact.items():
        codes, at = word_runs(hashes, firsts, count)
        same = np.isin(codes, np.array(list(known), np.uint64))
        codes, at = codes[same], at[same]
        order = np.argsort(codes, kind="stable")
        values, cuts = np.unique(codes[order], return_index=True)
        for code, places in zip(values.tolist(), np.split(at[order], cuts[1:]), strict=False):
            of = owner(firsts, places)
            for item, lead, data in known[code]:
                begin = starts[places] - lead
                inside = (begin >= texts.offsets[of]) & (begin + len(data) <= texts.offsets[of + 1])
                equal = (texts.data[begin[inside, None] + np.arange(len(data))] == data).all(axis=1)
                found += [(text, item) for text in np.unique(of[inside][equal]).tolist()]
    return found


def with_prompts(items: DataFrame, prompt_items: int) -> DataFrame:
    """``items`` (id, text) with the words of each text that begin a run shared by ``prompt_items`` different texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(2)):
                texts = plain(texts)
                starts, ends, firsts = texts.spans(NOT_WORDS)
                codes, at = word_runs(texts.hashes(starts, ends), firsts, PROMPT_WORDS)
                of = owner(firsts, at)
                rows = pa.array(of + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(codes.view(np.int64)),
                     pa.array(at - firsts[of], pa.int64())], names=["text_key", "words_key", "run", "word"])

    words = F.regexp_replace(F.lower("text"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    keyed = items.withColumn("text_key", F.xxhash64("text"))
    runs = keyed.select("text_key", F.xxhash64(F.trim(words)).alias("words_key"), "text").distinct().mapInArrow(
        run, "text_key long, words_key long, run long, word long")
    shared = runs.groupBy("run").agg(F.count_distinct("words_key").alias("texts")).filter(F.col("texts") >= prompt_items)
    prompts = runs.join(shared, "run", "left_semi").groupBy("text_key").agg(F.collect_set("word").alias("prompts"))
    return keyed.join(prompts, "text_key", "left").select("id", "text", "prompts")


def _id_type(df: DataFrame, name: str) -> str:
    kind = df.schema[name].dataType
    return "long" if isinstance(kind, T.IntegralType) else kind.simpleString()


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", short_items: bool = True,
          prompt_items: int = PROMPT_ITEMS) -> DataFrame:
    """One row per document and evaluation item found in it.

    ``windows_found`` of the item's ``windows`` occur in the document, the best with ``edits`` edits.
    A part that is searched unedited is one window.
    """
    doc_type, item_type = _id_type(docs, id_col), _id_type(benchmark, item_col)
    asked = benchmark.select(quoted(item_col).cast(item_type).alias("id"), quoted(item_text_col).alias("text"))
    asked = stored(with_prompts(asked.filter("text IS NOT NULL"), prompt_items))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = [tuple(r) for r in asked.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]

        def run(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            items = Items(rows, short_items)
            ids = pa.array(items.ids)
            for batch in batches if rows else ():
                for first, texts in slices(batch.column(1)):
                    hits = find(items, texts)
                    for text, item in find_exact(items, texts):
                        hits.setdefault((text, item), []).append(0)
                    if hits:
                        text, item = (np.array(x) for x in zip(*hits, strict=True))
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(first + text)), ids.take(pa.array(item)),
                            pa.array([len(edits) for edits in hits.values()], pa.int64()), pa.array(items.sizes[item]),
                            pa.array([min(edits) for edits in hits.values()], pa.int64())],
                            names=["doc_id", "item_id", "windows_found", "windows", "edits"])

        part = docs.select(quoted(id_col).cast(doc_type).alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
            run, f"doc_id {doc_type}, item_id {item_type}, windows_found long, windows long, edits long")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, short_items: bool = True) -> DataFrame:
    """``docs`` without those that hold a passage of an evaluation item."""
    return drop_ids(docs, stored(leaks(docs, benchmark, short_items=short_items).select("doc_id").distinct()))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return stored(leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")))
