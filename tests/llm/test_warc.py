"""WARC packages: read back what was written, and ZIP directories of other writers."""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import random
import zipfile

import pytest

from ledgerline.llm import queries, warc


def _page_rows():
    rng = random.Random(1)
    long = ["<p>é" + "".join(rng.choices("abc \n", k=1500)) for _ in range(4)]
    rows = [(i, f"https://x.org/{i}", rng.choice([*long, "", "short", "é" * 499, "é" * 500]), "x") for i in range(300)]
    return rows + [(300, None, None, "x"), (301, "a b\nWARC-Type: revisit", long[0], "y"), (302, "u", "z" * 200_000, "y")]


def test_pages_come_back_with_copies_stored_once(spark, scratch):
    rows = _page_rows()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_id string")
    pages.repartition(2).write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r for r in queries.archived_pages(spark, scratch).collect()}
    assert len(got) == len(rows)
    holder = {}
    for i, _, html, _ in rows:
        if len((html or "").encode()) >= 1000:
            holder[html] = max(i, holder.get(html, i))
    for i, _, html, _ in rows:
        payload = (html or "").encode()
        first = holder.get(html, i)
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == hashlib.sha1(payload).hexdigest()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_packages_in_a_folder_are_found_and_whole(spark, scratch):
    rows = [(f"r{i}", f"u{i}", bytes([i]) * i) for i in range(50)]
    df = spark.createDataFrame(rows, "id string, uri string, payload binary")
    listed = warc.write_packages(df, scratch + "/packages")
    found = warc.find_packages(spark, scratch + "/packages")
    assert found.count() == listed.count()
    records = warc.read_packages(found).collect()
    assert sorted((r.record_id, r.uri, bytes(r.payload)) for r in records) == sorted((f"urn:record:{i}", u, p) for i, u, p in rows)
    empty = warc.write_packages(df.limit(0), scratch + "/none")
    assert warc.read_packages(empty).count() == 0


def test_ranges_of_an_indexed_package_hold_every_record(monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 3000)
    monkeypatch.setattr(warc, "PACKAGE_BYTES", 20_000)
    rows = ({"id": i, "uri": "u", "payload": random.Random(i).randbytes(i), "payload_digest": "00" * 20, "refers_to": None}
            for i in range(400))
    ids, ranges = [], 0
    for first in rows:
        out = io.BytesIO()
        warc._write_package(out, itertools.chain([first], rows), "2020-01-01T00:00:00Z")
        for start, end, _ in warc.record_ranges(out, len(out.getvalue())):
            ranges += 1
            part = gzip.GzipFile(fileobj=io.BytesIO(out.getvalue()[start:end]))
            ids += [(r["record_id"], r["payload_bytes"]) for r in warc.parse_records(part)]
    assert ids == [(f"urn:record:{i}", i) for i in range(400)] and ranges > 20


def _warc(n, packed):
    records = [f"WARC/1.0\r\nWARC-Record-ID: <r:{i}>\r\nContent-Length: {i}\r\n\r\n{'x' * i}\r\n\r\n".encode() for i in range(n)]
    return b"".join(map(gzip.compress, records) if packed else records)


@pytest.mark.parametrize("limit", [100, None])
@pytest.mark.parametrize("before", [b"", b"#!/bin/sh\n"])
def test_directories_of_another_writer(monkeypatch, limit, before):
    if limit:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)  # forces the large form
    out = io.BytesIO()
    out.write(before)
    with zipfile.ZipFile(out, "a") as package:
        package.comment = b"made for a test PK\x05\x06"
        package.writestr("archive/a.warc", _warc(20, False))
        package.writestr("archive/b.warc.gz", _warc(30, True))
        package.writestr("notes.txt", "n" * 500, compress_type=zipfile.ZIP_DEFLATED)
    size = len(out.getvalue())
    assert [(m.name, m.stored) for m in warc.members(out, size)] == [
        ("archive/a.warc", True), ("archive/b.warc.gz", True), ("notes.txt", False)]
    ids = []
    for start, end, packed in warc.record_ranges(out, size):
        part = io.BytesIO(out.getvalue()[start:end])
        ids.append([r["record_id"] for r in warc.parse_records(gzip.GzipFile(fileobj=part) if packed else part)])
    assert ids == [[f"r:{i}" for i in range(20)], [f"r:{i}" for i in range(30)]]


def test_more_members_than_the_short_form_counts():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(66_000):
            package.writestr(str(i), b"")
    listed = warc.members(out, len(out.getvalue()))
    assert [m.name for m in listed] == [str(i) for i in range(66_000)]


def test_what_is_no_package_is_an_error():
    with pytest.raises(ValueError):
        warc.members(io.BytesIO(b"x" * 100), 100)
