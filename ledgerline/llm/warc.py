"""WARC records in ZIP packages: a sink that stores equal payloads once, and a reader.

A package is a ZIP file with stored (not compressed) members: ``archive/data.warc.gz``,
in which every record is a gzip member of its own, and ``indexes/index.cdxj``,
which says where each record starts.  The reader finds both by the ZIP's
central directory, also a ZIP64 one, and cuts the archive at record starts into ranges.
Tasks read and parse these ranges in place, so nothing is unpacked and many
tasks share a large package.

Packages are opened in the tasks through Arrow's file systems, so their folder
has to be one that all executors reach (a shared mount, HDFS, an object store).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import written
from ledgerline.operators.lookups import broadcast_if_small

# Bytes after which a task starts a new package, that one range covers at least, and of payloads in one batch.
PACKAGE_BYTES = 512 << 20
RANGE_BYTES = 8 << 20
BATCH_BYTES = 16 << 20
RANGES_PER_TASK = 16

ARCHIVE_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "package string, record_id string, record_type string, uri string, record_date string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a location as Spark writes it (``file:/a``, ``hdfs://host/a``, ``/a``)."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


# Writing


def mark_copies(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``payload_digest`` (SHA-1) and ``refers_to``: the ``id`` of the record that holds the same payload.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id keeps it, so its ``refers_to`` is null.
    """
    digest = F.sha1(F.col("payload"))
    copies = written(
        records.where(F.octet_length("payload") >= least_bytes)
        .groupBy(digest.alias("payload_digest"))
        .agg(F.max("id").alias("_holder"), F.count("*").alias("_n"))
        .where("_n > 1")
        .drop("_n"),
        "copies",
    )
    marked = records.withColumn("payload_digest", digest).join(broadcast_if_small(copies), "payload_digest", "left")
    return marked.withColumn("refers_to", F.when(F.col("id") != F.col("_holder"), F.col("_holder"))).drop("_holder")


def _record(row: dict, date: str) -> tuple[bytes, dict]:
    """One WARC record and its index entry."""
    revisit = row["refers_to"] is not None
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    # A line break or a space would end the header or the index field.
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["uri"] or "")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{row['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:record:{row['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    head = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n", {"url": uri, "digest": digest, "mime": "text/html", "status": "200"}


def _write_package(out: BinaryIO, rows: Iterator[dict], date: str) -> int:
    """Fill one package from ``rows`` until it is full; returns the number of records."""
    index, offset = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE_MEMBER, "w", force_zip64=True) as archive:
            for row in rows:
                record, entry = _record(row, date)
                packed = gzip.compress(record, compresslevel=6, mtime=0)
                archive.write(packed)
                entry |= {"offset": str(offset), "length": str(len(packed)), "filename": ARCHIVE_MEMBER.rpartition("/")[2]}
                index.append(f"{entry['url'] or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n")
                offset += len(packed)
                if offset >= PACKAGE_BYTES:
                    break
        package.writestr(INDEX_MEMBER, "".join(sorted(index)))
    return len(index)


def write_packages(records: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Store records as packages in ``folder`` and return their paths (``path``, ``n_records``).

    ``records`` has ``id`` (a number or a string without white space), ``uri``
    and ``payload`` (binary); null payloads are stored as empty ones, and null
    ids count as 0.  Equal payloads are stored once (see :func:`mark_copies`);
    the others become revisit records.  Only packages in the returned table
    are whole: a task that was lost may leave a part of one behind under
    another name.  An empty table writes no package.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    no_id = F.lit(0).cast(records.schema["id"].dataType)
    records = records.select(
        F.coalesce("id", no_id).alias("id"), "uri", F.coalesce("payload", F.lit(b"")).alias("payload")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in _rows(batch))
        for first in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            with files.open_output_stream(f"{base}/{name}") as out:
                n = _write_package(out, chain([first], rows), stamp)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [n]})

    marked = mark_copies(records).select("id", "uri", "payload", "payload_digest", "refers_to")
    return written(marked.mapInArrow(write, "path string, n_records long"), "packages")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    names = batch.schema.names
    return (dict(zip(names, (value.as_py() for value in row))) for row in zip(*batch.columns))


# Reading


class Member(NamedTuple):
    """A file inside a ZIP package: where its local header is and how its data are stored."""

    name: str
    stored: bool
    size: int
    header: int


def _at(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def members(file: BinaryIO, size: int) -> list[Member]:
    """The central directory of a ZIP file of ``size`` bytes; reads the directory and the end only."""
    # The end record is 22 bytes and a comment of up to 65,535; a ZIP64 locator may stand before it.
    tail_start = max(0, size - 22 - 65_535 - 20)
    tail = _at(file, tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and (len(tail) < end + 22 or end + 22 + struct.unpack_from("<H", tail, end + 20)[0] > len(tail)):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    end_at = tail_start + end
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (large_end,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", _at(file, large_end, 56), 40)
        end_at = large_end
    # Bytes put before the package shift all its offsets.
    shift = end_at - length - start
    directory, found, at = _at(file, start + shift, length), [], 0
    while at < len(directory):
        method, packed, full, n_name, n_extra, n_comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # ZIP64: only the values that didn't fit in 32 bits, in this order.
                large = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(large) if full == 0xFFFFFFFF else full
                packed = next(large) if packed == 0xFFFFFFFF else packed
                header = next(large) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        found.append(Member(name, method == 0, packed, header + shift))
        at += 46 + n_name + n_extra + n_comment
    return found


def _data_start(file: BinaryIO, member: Member) -> int:
    n_name, n_extra = struct.unpack("<HH", _at(file, member.header + 26, 4))
    return member.header + 30 + n_name + n_extra


def _index_lines(file: BinaryIO, member: Member) -> list[bytes]:
    data = _at(file, _data_start(file, member), member.size)
    if not member.stored:
        data = zlib.decompress(data, wbits=-15)
    return (gzip.decompress(data) if member.name.endswith(".gz") else data).splitlines()


def record_ranges(file: BinaryIO, size: int) -> Iterator[tuple[int, int, bool]]:
    """Start, end and compression of ranges that begin and end at records and together hold all of them.

    An archive that no index covers is one range.
    """
    listed = members(file, size)
    starts: dict[str, set[int]] = {}
    for member in listed:
        if re.search(r"\.cdxj?(\.gz)?$", member.name):
            for line in _index_lines(file, member):
                if b"{" in line:
                    entry = json.loads(line[line.index(b"{") :])
                    starts.setdefault(entry.get("filename", ""), set()).add(int(entry["offset"]))
    for member in listed:
        if not re.search(r"\.warc(\.gz)?$", member.name):
            continue
        if not member.stored:
            raise ValueError(f"{member.name} is compressed by the ZIP package, so its records can't be read in place")
        base, begin = _data_start(file, member), 0
        for cut in [*sorted(starts.get(member.name.rpartition("/")[2], ())), member.size]:
            if begin < cut <= member.size and (cut - begin >= RANGE_BYTES or cut == member.size):
                yield base + begin, base + cut, member.name.endswith(".gz")
                begin = cut


class _Range(io.RawIOBase):
    """Part of a file as a stream."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file, self._at, self._end = file, start, end

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = _at(self._file, self._at, min(len(buffer), self._end - self._at))
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)


def _headers(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one; names in lower case."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _hex_digest(declared: str | None) -> str | None:
    """A declared SHA-1 in hexadecimal digits, whether it was written so or in base 32."""
    kind, _, digest = (declared or "").partition(":")
    if kind.lower() != "sha1" or not digest:
        return None
    return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """All WARC records of a stream.

    The payload is the body of an HTTP message, or else the whole block.
    A revisit has no payload; its digest and length are those it declares.
    """
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _headers(stream)
        block = stream.read(int(head.get("content-length", 0)))
        http, payload = {}, block
        if head.get("content-type", "").startswith("application/http"):
            message = io.BytesIO(block)
            message.readline()
            http = _headers(message)
            payload = message.read()
        revisit = head.get("warc-type") == "revisit"
        declared = http.get("content-length", "")
        yield {
            "record_id": head.get("warc-record-id", "").strip("<>"),
            "record_type": head.get("warc-type"),
            "uri": head.get("warc-target-uri"),
            "record_date": head.get("warc-date"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload_bytes": (int(declared) if declared.isdigit() else None) if revisit else len(payload),
            "payload_digest": _hex_digest(head.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest(),
            "payload": None if revisit else payload,
        }


def find_packages(spark, folder: str) -> DataFrame:
    """``path`` of every file in ``folder``; contents are not read."""
    return spark.read.format("binaryFile").load(folder).select("path")


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages whose ``path`` is given, one row each.

    Returns ``package``, ``record_id``, ``record_type``, ``uri``,
    ``record_date``, ``refers_to`` (the record id that a revisit names),
    ``payload_bytes``, ``payload_digest`` (SHA-1 in lower-case hexadecimal
    digits) and ``payload`` (null for revisits).
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist() if p):
            files, place = _open(path)
            with files.open_input_file(place) as file:
                ranges = list(record_ranges(file, file.size()))
            if ranges:
                start, end, packed = zip(*ranges)
                yield pa.RecordBatch.from_pydict(
                    {"path": [path] * len(ranges), "start": start, "end": end, "packed": packed}
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (c.split() for c in RECORD.split(", "))])
        held, size = [], 0
        for row in (row for batch in batches for row in _rows(batch)):
            files, place = _open(row["path"])
            with files.open_input_file(place) as file:
                stream = io.BufferedReader(_Range(file, row["start"], row["end"]), 1 << 20)
                for record in parse_records(gzip.GzipFile(fileobj=stream) if row["packed"] else stream):
                    held.append({"package": row["path"], **record})
                    size += len(record["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    ranges = written(
        packages.select("path").mapInArrow(locate, "path string, start long, end long, packed boolean"), "ranges"
    )
    # Ranges are a few numbers each; spread them, as one package may hold most of the records.
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, ranges.count() // RANGES_PER_TASK)
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD)


def plain_id(record_id: Column) -> Column:
    """The ``id`` that :func:`write_packages` was given, as a string."""
    return F.regexp_replace(record_id, "^urn:record:", "")
