"""Web archives: round trips of made-up pages, and files in other forms than this library writes."""

import gzip
import hashlib
import zlib

import pytest

from riskframe.llm import archives

SCHEMA = "page_id long, url string, html string, payload string, digest string, of string"


def test_pages_survive_the_round_trip(spark, scratch):
    large, long = "é" * 500, "long text\r\n\r\nWARC/1.1\r\n" * 100_000
    rows = [
        (1, "http://a.example/", large), (5, "http://b.example/", large), (3, None, large), (5, "http://c.example/", large),
        (None, "http://d.example/", large), (6, "http://e.example/a b\nWARC-Type: revisit", "x" * 999), (7, "u", "x" * 999),
        (8, "u", None), (9, "u", ""), (10, "u", long), (11, "u", long),
    ]
    pages = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)
    index = archives.write_archives(pages, scratch)
    found = archives.read_archives(index, f"{scratch}/archives").collect()
    refers = {1: 5, 3: 5, None: 5, 10: 11}
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    wanted = []
    for page, url, html in rows:
        payload = (html or "").encode()
        digest = hashlib.sha1(payload).hexdigest()
        later = name(refers[page]) if page in refers else None
        url = url and url.replace(" ", "%20").replace("\n", "%20")
        wanted.append((name(page), "revisit" if later else "response", url, later, digest, len(payload), None if later else payload))
    plain = [(*row[:6], row.payload and bytes(row.payload) if row.payload != b"" else b"") for row in found]
    assert sorted(plain, key=str) == sorted(wanted, key=str)

    one = archives.read_archives(index.where("record_id = '<urn:page:6>'"), f"{scratch}/archives").collect()
    assert [row.payload_bytes for row in one] == [999]
    row = index.where("record_id = '<urn:page:6>'").first()
    with open(f"{scratch}/archives/{row.file}", "rb") as file:
        assert zlib.decompress(file.read()[row.offset : row.offset + row.length], 31).startswith(b"WARC/1.1\r\nWARC-Type: response")


def test_no_pages_make_an_empty_archive(spark, scratch):
    index = archives.write_archives(spark.createDataFrame([], SCHEMA), scratch)
    assert index.count() == archives.read_archives(index, f"{scratch}/archives").count() == 0


@pytest.mark.parametrize("end", [b"", b"cut"])
def test_records_of_other_writers(spark, tmp_path, end):
    record = b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
    (tmp_path / "in").mkdir()
    last = record.replace(b"5", b"9")[:-6] if end else b""
    (tmp_path / "in" / "a.warc.gz").write_bytes(gzip.compress(record * 2) + gzip.compress(record + last))
    if end:
        with pytest.raises(Exception, match="is cut off"):
            archives.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        return
    index = archives.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out").orderBy("offset").collect()
    assert [(row.record_type, row.record_id, row.target_uri) for row in index] == [("metadata", "<urn:x>", None)] * 3
    packed = (tmp_path / "out" / index[0].file).read_bytes()
    assert [zlib.decompress(packed[row.offset : row.offset + row.length], 31) for row in index] == [record] * 3
