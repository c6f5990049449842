import base64
import hashlib
import json
import zipfile

import pytest

from vigilant.llm import archives

SCHEMA = "page_id long, url string, html string, size int"


def read(spark, pages, folder, **options):
    archives.write_archives(pages, folder, **options)
    return archives.read_archives(spark, folder)


def test_round_trip_with_equal_empty_and_null_payloads(spark, scratch):
    # Made-up pages; the extra column "size" is ignored.
    pages = spark.createDataFrame([
        (1, "http://a/ b\n", "<p>é</p>", 0), (2, "http://b", "<p>é</p>", 0), (3, None, "", 0),
        (4, "http://d", None, 0), (5, "http://e", "x" * 300_000 + "\r\n\r\n", 0), (5, "http://f", "other", 0)], SCHEMA)
    rows = {(r.page_id, r.payload_bytes): r for r in archives.page_records(read(spark, pages, scratch)).collect()}
    assert len(rows) == 6
    payload = "<p>é</p>".encode()
    for page_id, kind, refers_to in ((1, "revisit", 2), (2, "response", None)):
        row = rows[page_id, len(payload)]
        assert (row.record_type, row.refers_to) == (kind, refers_to)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert rows[1, len(payload)].target_uri == "http://a/%20b%0A"
    assert (rows[3, 0].refers_to, rows[4, 0].refers_to) == (4, None)
    assert rows[5, 300_004].record_type == "response"


def test_small_payloads_can_be_left_alone(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab", 0), (2, "u", "ab", 0)], SCHEMA)
    assert {r.record_type for r in read(spark, pages, scratch, min_bytes=3).collect()} == {"response"}


def test_null_page_id_and_empty_table(spark, scratch):
    pages = spark.createDataFrame([(None, "u", "ab", 0), (2, "u", "ab", 0)], SCHEMA)
    rows = archives.page_records(read(spark, pages, scratch + "/a")).collect()
    assert {(r.page_id, r.refers_to) for r in rows} == {(None, 2), (2, None)}
    assert read(spark, pages.limit(0), scratch + "/b").count() == 0


def test_records_of_all_indexes_are_read(spark, scratch):
    # Made-up records, the second of which both indexes list.
    records = [archives.encode_record(f"urn:page:{i}", "http://a", b"x", archives.payload_digest(b"x"), None)
               for i in range(3)]
    lines = [f'"http://a" 1 {json.dumps({"offset": sum(map(len, records[:i])), "length": len(r), "filename": archives.WARC})}\n'
             for i, r in enumerate(records)]
    with zipfile.ZipFile(f"{scratch}/a.wacz", "w") as z:
        z.writestr(archives.WARC, b"".join(records))
        z.writestr("indexes/first.cdxj", "".join(lines[:2]))
        z.writestr("indexes/second.cdxj", "".join(lines[1:]))
    rows = archives.page_records(archives.read_archives(spark, scratch)).collect()
    assert sorted(r.page_id for r in rows) == [0, 1, 2]


def test_unreadable_indexes_raise(scratch):
    with pytest.raises(ValueError, match=r"more\.cdx\.gz"):
        archives.index_members({archives.INDEX: (0, 1), "indexes/more.cdx.gz": (1, 1)})
    with pytest.raises(ValueError, match="without an index"):
        archives.index_members({archives.WARC: (0, 1)})
    path = f"{scratch}/c.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(archives.INDEX, "x" * 100, zipfile.ZIP_DEFLATED)
    data = open(path, "rb").read()
    with pytest.raises(ValueError, match="compressed"):
        archives.directory(Bytes(data), len(data))


class Bytes:
    def __init__(self, data):
        self.data = data

    def read_at(self, size, at):
        return self.data[at:at + size]


def test_directory_agrees_with_the_standard_library(scratch):
    path = f"{scratch}/a.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.comment = b"PK\5\6 in a comment"
        z.writestr("deflated", "x" * 100, zipfile.ZIP_DEFLATED)
        with z.open("stored", "w", force_zip64=True) as member:
            member.write(b"hello")
    data = open(path, "rb").read()
    found = archives.directory(Bytes(data), len(data))
    assert list(found) == ["stored"]
    start, size = found["stored"]
    assert data[start:start + size] == b"hello"


def test_zip64_end_record(scratch, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)  # the true limit is 65,535 members
    path = f"{scratch}/b.zip"
    with zipfile.ZipFile(path, "w") as z:
        for i in range(5):
            z.writestr(str(i), str(i) * 3)
    data = open(path, "rb").read()
    assert b"PK\6\7" in data
    found = archives.directory(Bytes(data), len(data))
    assert {name: data[a:a + n] for name, (a, n) in found.items()} == {str(i): str(i).encode() * 3 for i in range(5)}
