"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Certain kinds (e-mail and IP addresses, card and phone numbers) have exact rules and are always kept.
Further kinds start from a pattern's own score.  A passed checksum raises it and a fitting word nearby
raises it again; the span counts from ``MIN_SCORE`` on.  Spans are in code points, the end exclusive.
Spans of different kinds may overlap.

Defined results: a null or empty text has no spans.  The scan is linear in the length of a text,
whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted, table

CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "iban", "national_id", "secret")
MIN_SCORE = 0.6
NEARBY = 40

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
SECRET = re.compile(r"\bAKIA[0-9A-Z]{16}\b|(?<![A-Za-z0-9])[0-9a-f]{32,64}(?![A-Za-z0-9])")

#: Per further kind: pattern, score of a bare match, and words nearby that speak for it.
FURTHER = {
    "iban": (IBAN, 0.3, re.compile(r"iban|bank|account|konto|compte|cuenta", re.I)),
    "national_id": (NATIONAL_ID, 0.4, re.compile(r"ssn|social|security|tax|passport|identity", re.I)),
    "secret": (SECRET, 0.5, re.compile(r"token|secret|passw|key|AKIA", re.I)),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others by the Luhn rule."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number's two check digits are right."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, found from each ``@`` outwards."""
    after = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            yield start, found.end()
            after = found.end()


def certain_spans(text: str) -> Iterator[Span]:
    """Spans of the kinds with exact rules."""
    if "@" in text:
        yield from (Span("email", *place, 1.0) for place in emails(text))
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            yield Span("ip", *found.span(), 1.0)
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 14:
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield Span("card", *found.span(), 1.0)
    if "+" in text:
        for found in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in found[0]) <= 15:
                yield Span("phone", *found.span(), 1.0)


def further_spans(text: str) -> Iterator[Span]:
    """Spans of the kinds that a checksum or a word nearby has to support."""
    for kind, (pattern, score, words) in FURTHER.items():
        for found in pattern.finditer(text):
            start, end = found.span()
            value = score + 0.5 * (kind == "iban" and mod97(found[0].replace(" ", "")))
            if words.search(text[max(0, start - NEARBY):end + NEARBY]):
                value += 0.25
            if value >= MIN_SCORE:
                yield Span(kind, start, end, min(value, 1.0))


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``found``, its spans (kind, start, end, score, text) by start."""
    place = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()),
                       ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = in_order([*certain_spans(text), *further_spans(text)])
                out.append([{**s._asdict(), "text": text[s.start:s.end]} for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(place))], names=["doc_id", "found"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, found array<struct<kind:string,start:bigint,end:bigint,score:double,text:string>>")


def masked(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``text`` with each span replaced by its kind in angle brackets (overlaps by the first)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                text, parts, at = value.as_py(), [], 0
                for span in in_order([*certain_spans(text or ""), *further_spans(text or "")]):
                    if span.start >= at:
                        parts += [text[at:span.start], f"<{span.kind}>"]
                    at = max(at, span.end)
                out.append(None if text is None else "".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], names=["doc_id", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, text string")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(table(spark, data_dir, "documents"))

    def listed(*kinds: str) -> Column:
        places = F.filter("found", lambda span: span.kind.isin(*kinds))
        return F.concat_ws(",", F.transform(places, lambda span: F.concat_ws(
            ":", span.kind, span.start.cast("string"), span.end.cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, CERTAIN), F.sha2(listed(*CERTAIN), 256).alias("base_sha256"),
                        listed(*KINDS).alias("spans"))
