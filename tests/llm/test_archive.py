"""Web archives: what is written is read back, whole and by address."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest

from tickwise.llm import archive


@pytest.fixture(scope="module")
def pages(spark):
    long = "<p>Ünïcode\r\n\r\nbody</p>" * 50
    rows = [(k, f"http://www.Site{k % 9}.example.com/p/{k}?q=1", f"{long}{k}") for k in range(200)]
    rows += [(200, "http://a.example/same", long), (201, "http://a.example/same", long), (202, None, long), (203, "http://a.example/x", None), (204, "no address", ""), (205, "http://h:port/", "tiny"), (206, "http://h/", "tiny"), (200, "http://a.example/same", long), (None, "http://a.example/n", long)]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string").repartition(4)


@pytest.fixture(scope="module")
def made(pages, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc") / "pages")
    archive.write(pages, folder, block_lines=7)
    return folder


def test_round_trip(spark, pages, made):
    want = []
    for r in pages.collect():
        data = (r.html or "").encode()
        revisit = len(data) > 1000 and r.page_id in (201, 202)
        want.append((r.page_id or -1, r.url or "", "revisit" if revisit else "response", 200 if revisit else -1, len(data), hashlib.sha256(data).hexdigest(), b"" if revisit else data))
    found = [(r.page_id or -1, r.url, r.record_type, r.refers_to or -1, r.payload_bytes, r.payload_digest, bytes(r.payload or b"")) for r in archive.read(spark, made).collect()]
    assert sorted(found) == sorted(want)


def test_many_tasks_read_the_archives(spark, made):
    blocks = spark.read.parquet(f"{made}/directory").count()
    assert archive.read(spark, made).rdd.getNumPartitions() == blocks > 20


def test_lookup_reads_records_by_address(spark, made):
    assert sorted(x["page_id"] for x in archive.lookup(spark, made, "https://a.example/same#part")) == [200, 200, 201]
    for k in (0, 57, 199):
        (found,) = archive.lookup(spark, made, f"http://site{k % 9}.example.com/p/{k}?q=1")
        assert (found["page_id"], found["payload"][-len(str(k)) :]) == (k, str(k).encode())
    assert archive.lookup(spark, made, "http://nowhere.example/") == []


def test_archives_are_members_of_valid_records(made):
    data = b"".join(gzip.decompress(x.read_bytes()) for x in Path(f"{made}/archives").glob("*.warc.gz"))
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: ") and data.endswith(b"\r\n\r\n")


def test_no_pages(spark, scratch):
    archive.write(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/none")
    assert archive.read(spark, f"{scratch}/none").count() == 0
    assert archive.lookup(spark, f"{scratch}/none", "http://a/") == []
