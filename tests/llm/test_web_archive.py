"""Web archives in ZIP packages: round trips, and directories as other writers lay them out."""

import gzip
import io
import zipfile

import pytest

from telemetra.llm.web_archive import payload_digest, read_archives, write_archives
from telemetra.llm.zip_packages import members, read_at

SCHEMA = "page_id long, url string, html string"


def archived(spark, folder, rows, **options):
    packages = write_archives(spark.createDataFrame(rows, SCHEMA), f"file://{folder}/archives", **options)
    return {row.record_id: row for row in read_archives(packages).collect()}, packages


def test_pages_come_back_as_written(spark, scratch):
    rows = [(1, "http://a.example/x y?q=1", "<p>é 猫</p>"), (2, None, None), (3, "http://b.example/\r\nX: 1", "a\r\n\r\nb\0"),
            (4, "", "long " * 500_000), (None, "no scheme", "nobody's")]
    found, packages = archived(spark, scratch, rows)
    assert packages.agg({"records": "sum"}).first()[0] == len(rows) == len(found)
    for page_id, _, html in rows:
        record = found[f"urn:x-page:{'' if page_id is None else page_id}"]
        payload = (html or "").encode()
        assert bytes(record.payload) == payload and record.intact and record.record_type == "response"
        assert (record.payload_bytes, record.payload_digest) == (len(payload), payload_digest(payload))
    assert found["urn:x-page:1"].url == rows[0][1] and found["urn:x-page:2"].url is None
    assert found["urn:x-page:3"].url == "http://b.example/%0D%0AX: 1"


def test_equal_payloads_refer_to_the_largest_id(spark, scratch):
    rows = [(i, f"http://a.example/{i}", "the same page") for i in range(50)] + [(60, "u", "xy"), (61, "u", "xy"), (62, "u", "z")]
    found, _ = archived(spark, scratch, rows, least_bytes=3)
    revisits = {row.refers_to for row in found.values() if row.record_type == "revisit"}
    assert revisits == {"urn:x-page:49"} and sum(row.record_type == "response" for row in found.values()) == 4
    first = found["urn:x-page:0"]
    assert (first.payload_bytes, first.payload_digest, first.payload) == (13, payload_digest(b"the same page"), None)


def test_small_packages_and_ranges_change_nothing(spark, scratch):
    rows = [(i, f"http://a.example/{i}", f"page {i} " * i) for i in range(200)]
    found, packages = archived(spark, scratch, rows, package_bytes=2000)
    assert packages.count() > 8
    small = {row.record_id: row for row in read_archives(packages, range_bytes=1).collect()}
    assert small == found and len(found) == len(rows)


def test_repeated_rows_empty_table_and_other_columns(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x", 5, "y"), (1, "u", "x", 5, "y")], SCHEMA + ", content int, payload string")
    records = read_archives(write_archives(pages, f"{scratch}/a"), payloads=False).collect()
    assert [row.record_type for row in records] == ["response"] * 2
    assert read_archives(write_archives(pages.limit(0), f"{scratch}/b")).count() == 0


def record(name, payload):
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip.compress(head.encode() + payload + b"\r\n\r\n")


def test_archive_without_index_is_scanned(spark, scratch):
    payloads = {f"urn:{i}": bytes([i]) * i * 5000 for i in range(40)}
    with zipfile.ZipFile(f"{scratch}/p.wacz", "w") as package:
        package.comment = b"a comment with PK\5\6 in it"
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/one.warc.gz", b"".join(record(*item) for item in payloads.items()))
    found = read_archives(spark.createDataFrame([(f"{scratch}/p.wacz",)], "package string")).collect()
    assert {row.record_id: bytes(row.payload) for row in found} == payloads


def test_compressed_archive_is_refused(spark, scratch):
    with zipfile.ZipFile(f"{scratch}/p.wacz", "w") as package:
        package.writestr("archive/one.warc.gz", record("urn:1", b"x"), zipfile.ZIP_DEFLATED)
    with pytest.raises(Exception, match="only stored archives"):
        read_archives(spark.createDataFrame([(f"{scratch}/p.wacz",)], "package string")).collect()


@pytest.mark.parametrize("large", [False, True])
def test_directories_with_and_without_zip64(monkeypatch, large):
    if large:  # packages of this size already get the records meant for over 4 GB or 65535 members
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 3)
    contents = {f"d/{i}é.bin": bytes([i]) * 60 * i for i in range(9)}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for name, data in contents.items():
            with package.open(name, "w", force_zip64=large) as member:
                member.write(data)
    found = members(out, out.tell())
    assert {member.name: read_at(out, member.start, member.size) for member in found} == contents
    with pytest.raises(ValueError, match="not a ZIP package"):
        members(io.BytesIO(b"x" * 50), 50)
