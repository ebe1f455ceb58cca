"""Write web pages to WARC archives and read such archives in parallel, within files too.

Each record is a gzip member of its own.  Pages with the same payload are written once, as the response
of the largest page id; the others are revisit records that refer to it and keep only its HTTP header.
Each task writes one file under a name of its own and reports it, so the file of a failed attempt is
never read.

Reading splits files into byte ranges.  A task looks for gzip's magic bytes in its range, takes a place
for a record once its decoded header is a WARC header whose length fits the block, and from there
follows the records one by one.  It owns those that start inside the range and reads the last one to
its end, so every record is read exactly once, wherever the cuts fall.  (UTF-8 text holds no gzip magic.
An archive stored inside an archive's uncompressed payload could be taken for records of its own.)

Defined results: a null html or url is empty.  Pages that repeat an id and a payload are all responses.
An empty table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.common import quoted, stored, table
from segmentkit.session import work_dir

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
STEP = 1 << 16
ID = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{ID}{page_id}>",
              f"WARC-Target-URI: {url.replace('\r', '%0D').replace('\n', '%0A')}", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        fields += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{ID}{refers_to}>"]
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"]).encode()
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write ``pages`` below ``folder``, which all executors share, and return the files' ``path`` and ``size``.

    Payloads of fewer than ``least_bytes`` are always written as responses.
    """
    filled = pages.select(quoted(id_col).cast("long").alias("page_id"), F.coalesce(quoted(url_col), F.lit("")).alias("url"),
                          F.coalesce(quoted(html_col), F.lit("")).alias("html"))
    digest = F.when(F.octet_length("html") >= least_bytes, F.sha1("html"))
    keyed = filled.withColumn("digest", digest)
    many = keyed.select("page_id", "digest").filter("digest IS NOT NULL").groupBy("digest").agg(
        F.count("*").alias("times"), F.max("page_id").alias("first")).filter("times > 1").select("digest", "first")
    marked = keyed.join(stored(many), "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                    data = record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                    out.write(data)
                    size += len(data)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], names=["path", "size"])

    return stored(marked.mapInArrow(run, "path string, size long"))


def parse(data: bytes) -> dict | None:
    """The fields of a decoded record with its ``payload``, or None where it is none."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    if not mark or not head.startswith(b"WARC/"):
        return None
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    length = fields.get("Content-Length", "")
    if not length.isdigit() or len(rest) < int(length):
        return None
    http, _, payload = rest[:int(length)].partition(b"\r\n\r\n")
    return fields | {"http": http, "payload": payload}


def records(file, start: int, end: int) -> Iterator[dict]:
    """The records of an open file that start in a byte range."""
    data = file.read_at(end - start + len(MAGIC) - 1, start)
    at = data.find(MAGIC)
    while 0 <= at < end - start:
        unpack, parts, read = zlib.decompressobj(31), [], at
        try:
            while not unpack.eof:
                more = data[read:read + STEP] or file.read_at(STEP, start + read)
                if not more:
                    break
                parts.append(unpack.decompress(more))
                read += len(more)
                if not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                    break
            found = parse(b"".join(parts)) if unpack.eof else None
        except zlib.error:
            found = None
        if found is not None:
            yield found
            at = read - len(unpack.unused_data)
        else:
            at += 1
        at = data.find(MAGIC, at)


def stated_length(http: bytes) -> int | None:
    """The payload length that an HTTP header states, wherever the field stands in it; None without one."""
    for line in http.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return int(value)
    return None


def _page(name: str | None) -> int | None:
    name = (name or "").strip("<>").removeprefix(ID)
    return int(name) if name.lstrip("-").isdigit() else None


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """One row per record of ``files`` (``path``, ``size``), with the ``payload`` text if wanted.

    A response's digest and length are those of the payload read; a revisit has those in its headers,
    and no length if its writer left it out.
    """
    ranges = files.filter("size > 0").select("path", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "size").alias("end"))
    tasks = max(1, min(100_000, ranges.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=[x.split()[0] for x in fields.split(", ")])

        for part in batches:
            for path, start, end in zip(*part.columns, strict=True):
                system, place = fs.FileSystem.from_uri(path.as_py())
                with system.open_input_file(place) as file:
                    rows, held = [], 0
                    for found in records(file, start.as_py(), end.as_py()):
                        payload, kind = found["payload"], found.get("WARC-Type")
                        digest, size = payload_digest(payload), len(payload)
                        if kind == "revisit":
                            digest = found.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                            size = stated_length(found["http"])
                        row = (_page(found.get("WARC-Record-ID")), found.get("WARC-Target-URI"), kind,
                               _page(found.get("WARC-Refers-To")), digest, size)
                        rows.append((*row, payload.decode("utf-8", "replace")) if with_payload else row)
                        held += len(payload) if with_payload else 200
                        if held > 1 << 22:
                            yield batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch(rows)

    fields = RECORD + ", payload string" * with_payload
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, fields)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records as read back from them."""
    folder = f"{work_dir(spark)}/archives/{uuid.uuid4().hex}"
    written = write_archives(table(spark, data_dir, "pages"), folder)
    return read_archives(written, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
