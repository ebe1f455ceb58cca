"""Archives of other writers: made-up revisit records whose headers are ordered and spelled differently."""

import zlib

from segmentkit.llm import warc


def packed(http: str) -> bytes:
    block = http.encode()
    head = f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def test_revisits_of_other_writers(spark, tmp_path):
    made = ["HTTP/1.1 200 OK\r\nContent-Length: 12\r\nServer: x\r\n\r\n", "HTTP/1.1 200 OK\r\ncontent-length:7\r\n\r\n",
            "HTTP/1.1 304 Not Modified\r\nServer: x\r\n\r\n", ""]
    path = tmp_path / "other.warc.gz"
    path.write_bytes(b"".join(map(packed, made)))
    files = spark.createDataFrame([(str(path), path.stat().st_size)], "path string, size long")
    for with_payload in (True, False):
        found = warc.read_archives(files, range_bytes=50, with_payload=with_payload).collect()
        assert sorted(r.payload_bytes or 0 for r in found) == [0, 0, 7, 12]
        assert {(r.record_type, r.payload_digest) for r in found} == {("revisit", "ABC")}
