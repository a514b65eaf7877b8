import gzip
import hashlib
import io

import pytest

from mailpulse.llm import warc

PAGES = [
    (1, "http://a.example/1", "<p>page</p>" * 20),
    (2, "http://a.example/2", "<p>page</p>" * 20),
    (3, None, "<p>page</p>" * 20),
    (4, "http://a.example/ü\r\nWARC-Type: no", "short"),
    (5, "http://a.example/5", "short"),
    (6, "http://a.example/6", None),
    (7, "http://a.example/7", ""),
    (8, "http://a.example/8", "é\r\n\r\n" * 40_000),
    (9, "http://a.example/9", "é" * 50),
    (10, "http://a.example/10", "é" * 50),
]


@pytest.fixture
def archive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    warc.register(spark)
    folder = str(tmp_path / "archive")
    warc.archive_records(pages).write.format("warc").mode("append").save(folder)
    return folder


def test_pages_come_back(spark, archive):
    first, expected = {}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        response = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        revisit = response != page_id
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), digest, "revisit" if revisit else "response", response if revisit else None))
    assert sorted(map(tuple, warc.archived_pages(spark, archive).collect())) == expected


def test_files_are_gzip_members_of_warc_records(archive, tmp_path):
    texts = [gzip.decompress(f.read_bytes()) for f in (tmp_path / "archive").glob("*.warc.gz")]
    assert sum(t.count(b"WARC/1.1\r\n") for t in texts) == len(PAGES)


def test_header_filters_and_skipped_payloads(spark, archive):
    rows = spark.read.format("warc").load(archive).where("record_type = 'revisit'").select("record_id", "payload_length")
    assert sorted(map(tuple, rows.collect())) == [("<urn:page:10>", 100), ("<urn:page:2>", 220), ("<urn:page:3>", 220)]
    one = spark.read.format("warc").load(archive).where("record_id in ('<urn:page:4>', 'none')").collect()
    assert [bytes(r.payload) for r in one] == [b"short"]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.register(spark)
    warc.archive_records(pages).write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert warc.archived_pages(spark, str(tmp_path / "none")).count() == 0


def test_appends_keep_earlier_archives(spark, tmp_path):
    warc.register(spark)
    folder = tmp_path / "appended"
    for i in range(3):
        pages = spark.createDataFrame([(i, f"http://made.example/{i}", f"page {i}")], "page_id long, url string, html string")
        warc.archive_records(pages).write.format("warc").mode("append").save(str(folder))
        if i == 0:
            (tmp_path / "other").mkdir()
            for file in folder.glob("*.warc.gz"):
                (tmp_path / "other" / "theirs.warc.gz").write_bytes(file.read_bytes())
    warc.archive_records(pages).write.format("warc").mode("append").save(str(tmp_path / "other"))
    assert sorted(r.page_id for r in warc.archived_pages(spark, str(folder)).collect()) == [0, 1, 2]
    assert sorted(r.page_id for r in warc.archived_pages(spark, str(tmp_path / "other")).collect()) == [0, 2]


def test_archives_of_other_programs(spark, tmp_path):
    """Made-up records of several kinds, in plain gzip members."""
    http = "application/http; msgtype=response"
    records = [
        ("warcinfo", "application/warc-fields", b"software: made up\r\n\r\nmore", b"software: made up\r\n\r\nmore"),
        ("resource", "text/plain", b"a text\r\n\r\nof two parts", b"a text\r\n\r\nof two parts"),
        ("metadata", "application/json", b"{}", b"{}"),
        ("response", http, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\nwithout size", b"without size"),
        ("response", http, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\nWiki\r\n5;x=1\r\npedia\r\n0\r\n\r\n", b"Wikipedia"),
        ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: made.example\r\n\r\n", None),
        ("resource", "text/plain", b"", None),
    ]
    (tmp_path / "other").mkdir()
    with open(tmp_path / "other" / "theirs.warc.gz", "wb") as f:
        for i, (kind, content_type, block, _) in enumerate(records):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{i}>\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}"
            f.write(gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"))
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path / "other"))
    found = sorted((r.record_id, r.record_type, r.payload and bytes(r.payload), r.payload_length) for r in rows.collect())
    assert found == [(f"<{i}>", kind, payload, len(payload or b"")) for i, (kind, _, _, payload) in enumerate(records)]
    lengths = sorted((r.record_id, r.payload_length) for r in rows.drop("payload").collect())
    assert lengths == [(r[0], r[3]) for r in found]


def test_payloads_are_skipped_unread(archive, tmp_path):
    for path in (tmp_path / "archive").glob("*.warc.gz"):
        with open(path, "rb") as f:
            whole = [*warc.read_records(f, lambda fields: True, True)]
        damaged = bytearray(path.read_bytes())
        at = 0
        while at < len(damaged):
            size = warc.MEMBER.unpack_from(damaged, at)[-1]
            if size > 2 * warc.CHUNK:
                damaged[at + warc.CHUNK + 1_000 : at + size - 8] = b"?" * (size - warc.CHUNK - 1_008)
            at += size
        read = [*warc.read_records(io.BufferedReader(io.BytesIO(bytes(damaged))), lambda fields: True, False)]
        assert read == [{k: v for k, v in row.items() if k != "payload"} for row in whole]
