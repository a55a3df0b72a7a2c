"""ARC files of both versions, made up here, converted to WARC and read back."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from martkit.llm import archives

PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
LONG = b"<p>" + b"hay " * 400


def _arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    block = b"%d 0 example\nURL IP-address Archive-date Content-type %sArchive-length\n" % (
        version, b"" if version == 1 else b"Result-code Checksum Location Offset Filename ")
    out = [b"filedesc://made-up.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(block), block)]
    more = b"" if version == 1 else b" 200 - - 0 made-up.arc"
    out += [b"%s 192.0.2.1 %s text/html%s %d\n%s\n" % (u.encode(), d.encode(), more, len(b), b) for u, d, b in records]
    return b"".join(out)


def test_convert(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/a.arc").write_bytes(_arc(1, [
        ("http://a.example/one page", "20010101000000", PAGE + LONG),
        ("http://a.example/bytes", "200101020304", PAGE + b"\xff\x00\r\n\r\nWARC/1.1\r\n"),
        ("dns:a.example", "20010101000000", b"a.example. 192.0.2.1")]))
    (tmp_path / "arc/b.arc").write_bytes(_arc(2, [
        ("http://b.example/", "20020101000000", PAGE + LONG), ("http://b.example/empty", "20020101000000", PAGE),
    ]) + b"not a header\nhttp://b.example/cut 192.0.2.1 20020101000000 text/html 200 - - 0 x 999\n" + PAGE + b"cut")
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = {r.uri: r for r in archives.read_index(spark, str(tmp_path / "warc")).collect() if r.uri}
    assert len(found) == 6
    first, later = found["http://a.example/one page"], found["http://b.example/"]
    assert (first.record_type, first.refers_to, later.record_type) == ("revisit", later.record_id, "response")
    assert first.payload_digest == later.payload_digest == hashlib.sha1(LONG).hexdigest()
    assert later.payload_bytes == len(LONG)
    assert found["http://a.example/bytes"].payload_bytes == 16
    assert found["http://a.example/bytes"].date == "2001-01-02T03:04:00Z"
    assert found["dns:a.example"].record_type == "resource"
    assert found["http://b.example/empty"].payload_bytes == 0
    assert found["http://b.example/cut"].payload_bytes == 3


def test_rank_decides_which_record_keeps_the_payload(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/a.arc").write_bytes(_arc(1, [(f"http://a.example/{i}", "20010101000000", PAGE + LONG) for i in range(5)]))
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), rank=-F.substring("uri", -1, 1).cast("int"))
    found = archives.read_index(spark, str(tmp_path / "warc")).filter("record_type = 'response'").collect()
    assert [r.uri for r in found] == ["http://a.example/0"]
