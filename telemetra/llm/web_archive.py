"""Web archives in ZIP packages: written by the tasks that hold the pages, read in ranges.

A package stores, without compressing them again, an archive of gzipped WARC
records and an index of where each one lies. The reader takes members and indexes
from the package's directories, and hands ranges of neighbouring records to all
tasks; nothing is unpacked, and a large package is read by many tasks at once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.llm.lookup import look_up
from telemetra.llm.zip_packages import DEFLATED, STORED, Member, file_at, members, read_at
from telemetra.sources.tables import read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:x-page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    """Header lines; null values are left out, line breaks and other control characters percent-encoded."""
    def line(value: object) -> str:
        return "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in str(value))
    return "\r\n".join([first, *(f"{k}: {line(v)}" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> tuple[bytes, str]:
    """WARC record of a page, and its payload's digest; a revisit of `original` holds the headers alone."""
    digest, revisit = payload_digest(payload), original is not None
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    return _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{PAGE}{original}>" if revisit else None, "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }) + block + b"\r\n\r\n", digest


def _sort_key(url: str | None) -> str:
    """URL with its host reversed, by which indexes are ordered."""
    host, _, path = (url or "").partition("://")[2].partition("/")
    return f"{','.join(reversed(host.lower().split('.')))})/{path}".replace(" ", "%20")


def _write_packages(folder: str, package_bytes: int, date: str):
    """Writer of rows (page_id, url, payload, refers_to) that yields the packages it wrote."""
    stamp = "".join(filter(str.isdigit, date))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, str]]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                yield row[1], *_record(*row, date)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = records(batches)
        row = next(rows, None)
        while row is not None:
            # a repeated task writes files of its own; only those it reports count
            path, index, offset = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
            store, place = file_at(path)
            store.create_dir(place.rpartition("/")[0])
            with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and offset < package_bytes:
                        url, record, digest = row
                        packed = gzip.compress(record, mtime=0)
                        archive.write(packed)
                        index.append(f"{_sort_key(url)} {stamp} " + json.dumps(
                            {"url": url, "digest": f"sha1:{digest}", "offset": offset, "length": len(packed),
                             "filename": ARCHIVE.rpartition("/")[2]}))
                        offset += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(sorted(index)))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)])], names=["package", "records"])

    return write


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, package_bytes: int = 1 << 28) -> DataFrame:
    """Archive `pages` (page_id, url, html) in packages under `folder`; returns package and records, one row each.

    Of pages with equal html of at least `least_bytes` bytes, the one with the
    largest page_id is stored (all of them, if that id repeats); the others refer to
    it. Null html counts as empty, a null url is left out, a null page_id is smaller
    than any other. Every row is a record of its own; an empty table gives no
    package. Other columns are ignored. `folder` must be one that all executors
    reach; a package is closed once it holds `package_bytes`.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "content", F.sha2("payload", 256))
    repeated = (pages.filter(F.length("payload") >= least_bytes).groupBy("content")
                .agg(F.count("*").alias("n"), F.max("page_id").alias("original")).filter("n > 1"))
    marked = look_up(pages, repeated, "content", F.struct("page_id", "url"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    listed = f"{folder}/packages"
    (marked.select("page_id", "url", "payload", refers_to.alias("refers_to"))
     .mapInArrow(_write_packages(folder, package_bytes, date), "package string, records long").write.parquet(listed))
    return spark.read.parquet(listed)


def _indexed(file: BinaryIO, files: list[Member]) -> dict[str, list[tuple[int, int]]]:
    """Offset and length of the records that the package's indexes list, by archive."""
    found: dict[str, list[tuple[int, int]]] = {}
    for member in files:
        if member.name.startswith("indexes/") and member.name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            data = read_at(file, member.start, member.size)
            if member.method == DEFLATED:
                data = zlib.decompress(data, -zlib.MAX_WBITS)
            if member.name.endswith(".gz"):
                data = gzip.decompress(data)
            for line in data.decode().split("\n"):
                if "{" in line:
                    entry = json.loads(line[line.index("{"):])
                    found.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
    return found


def _scanned(file: BinaryIO, archive: Member, step: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Offset and length of the records of an archive without an index: each is one gzip stream."""
    at, start, data, stream = 0, 0, b"", zlib.decompressobj(zlib.MAX_WBITS | 16)
    while at < archive.size or data:
        if not data:
            data = read_at(file, archive.start + at, min(step, archive.size - at))
            at += len(data)
        stream.decompress(data)
        data = stream.unused_data
        if stream.eof:
            yield start, at - len(data) - start
            start, stream = at - len(data), zlib.decompressobj(zlib.MAX_WBITS | 16)


def _ranges(range_bytes: int):
    """From package paths to ranges of neighbouring records: package, start and the records' lengths."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, place = file_at(path)
            ranges: list[tuple[int, list[int]]] = []
            with store.open_input_file(place) as file:
                files = members(file, file.size())
                indexed = _indexed(file, files)
                for archive in files:
                    if not archive.name.startswith("archive/"):
                        continue
                    if archive.method != STORED:
                        raise ValueError(f"{archive.name} in {path} is compressed; only stored archives can be read in ranges")
                    end = None
                    for offset, length in sorted(set(indexed.get(archive.name.rpartition("/")[2]) or _scanned(file, archive))):
                        if end != offset or sum(ranges[-1][1]) + length > range_bytes:
                            ranges.append((archive.start + offset, []))
                        ranges[-1][1].append(length)
                        end = offset + length
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(ranges)), pa.array([start for start, _ in ranges], pa.int64()),
                 pa.array([lengths for _, lengths in ranges], pa.list_(pa.int64()))], names=["package", "start", "lengths"])

    return find


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def _parsed(record: bytes, with_payload: bool) -> tuple:
    """Row of one WARC record."""
    head, _, block = (gzip.decompress(record) if record[:2] == b"\x1f\x8b" else record).partition(b"\r\n\r\n")
    warc = _fields(head)
    block = block[:int(warc["content-length"])]
    http = {}
    if warc.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _fields(head)
    digest = warc.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if warc["warc-type"] == "revisit":
        size, payload, intact = http.get("content-length"), None, None
    else:
        own = payload_digest(block)
        size, payload, intact, digest = len(block), block, digest in (None, own), own
    names = [warc.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to")]
    row = (names[0], warc["warc-type"], warc.get("warc-target-uri"), warc.get("warc-date"), names[1],
           None if size is None else int(size), digest, intact)
    return (*row, payload) if with_payload else row


def read_archives(packages: DataFrame, payloads: bool = True, range_bytes: int = 1 << 23) -> DataFrame:
    """The records in `packages` (package: path or URI), one row each.

    Columns: record_id, record_type, url, date, refers_to, payload_bytes,
    payload_digest (SHA-1 in base32), intact (whether the payload has the digest that
    its record names) and, with `payloads`, payload. Size and digest of a revisit,
    which holds no payload, are those it names. An archive that no index of its
    package lists is scanned for its records.
    """
    schema = ("record_id string, record_type string, url string, date string, refers_to string, payload_bytes long, "
              "payload_digest string, intact boolean" + (", payload binary" if payloads else ""))
    types = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, lengths in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            store, place = file_at(path)
            with store.open_input_file(place) as file:
                data, at, rows = memoryview(read_at(file, start, sum(lengths))), 0, []
            for length in lengths:
                rows.append(_parsed(bytes(data[at:at + length]), payloads))
                at += length
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), types)], names=names)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = packages.select("package").mapInArrow(_ranges(range_bytes), "package string, start long, lengths array<long>")
    return ranges.repartition(tasks, "package", "start").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and list what the archives then hold."""
    packages = write_archives(read_table(spark, folder, "pages"), sess.scratch_path(spark, "web-archives"))
    page = {c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long") for c in ("record_id", "refers_to")}
    return read_archives(packages, payloads=False).select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page["refers_to"].alias("refers_to"), "intact")
