"""Web pages as WARC archives with a capture index on two levels.

Archives hold one gzip member for each record, so a record can be read alone. The
index lists captures by their URL key, host reversed (``com,example)/path``), in
gzip blocks of many lines. A sparse directory lists the first key and place of each
block. A lookup finds the block by binary search, reads it alone, and then reads the
records it lists, each by its range of bytes.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.text import slices

#: Payloads below this size are stored again instead of pointing at an earlier record.
REVISIT_BYTES = 100
#: Tasks that read archives, at most; a block of the index is one task's least work.
MOST_TASKS = 10_000
#: The WARC 1.1 profile of a record whose payload equals an earlier one's.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "page_id bigint, url string, url_key string, record_type string, file string, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """The URL with its host's labels reversed, in lower case, without scheme, ``www.`` and fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:  # such as a port that is no number
        return (url or "").strip()
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "") + ")" + (parts.path or "/")
    return (key + (f"?{parts.query}" if parts.query else "")).replace("\n", "%0A").replace("\t", "%09")


def _clean(value: str) -> str:
    return " ".join(value.split())


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record of an HTTP answer; with ``refers_to`` a revisit, which has headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
        f"WARC-Target-URI: {_clean(url or '')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """A record's columns as in ``RECORDS``; digest and size of a response are those of the bytes read."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8").split("\r\n")[1:] if ": " in x)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    number = lambda name: int(fields[name]) if name in fields else None
    if kind == "response":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    else:
        size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
        digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
    return number("Page-ID"), fields.get("WARC-Target-URI"), kind, number("Refers-To-Page-ID"), size, digest, payload


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """One archive for each task attempt; only attempts that succeed have their captures listed."""
    where, path = fs.FileSystem.from_uri(folder)
    context = TaskContext.get()
    where.create_dir(path, recursive=True)
    name, out, offset = f"pages-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz", None, 0
    for batch in slices(batches, "html"):
        rows = []
        for page in batch.to_pylist():
            out = out or where.open_output_stream(f"{path}/{name}", compression=None)
            payload = (page["html"] or "").encode("utf-8")
            data = gzip.compress(record(page["page_id"], page["url"], payload, page["digest"], page["refers_to"], date), 3, mtime=0)
            out.write(data)
            rows.append((page["page_id"], page["url"], url_key(page["url"]), "response" if page["refers_to"] is None else "revisit", name, offset, len(data)))
            offset += len(data)
        yield _batch(rows, _CAPTURES)
    if out:
        out.close()


_CAPTURES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("url_key", pa.string()), ("record_type", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
_BLOCKS = pa.schema([("first_key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def _index(batches: Iterator[pa.RecordBatch], folder: str, lines: int) -> Iterator[pa.RecordBatch]:
    where, path = fs.FileSystem.from_uri(folder)
    context = TaskContext.get()
    where.create_dir(path, recursive=True)
    name, out, offset, held, blocks = f"captures-{context.partitionId():05d}-{context.taskAttemptId()}.gz", None, 0, [], []

    def close() -> None:
        nonlocal out, offset, held
        out = out or where.open_output_stream(f"{path}/{name}", compression=None)
        data = gzip.compress("".join(f"{x['url_key']}\t{json.dumps(x, ensure_ascii=False)}\n" for x in held).encode(), 6, mtime=0)
        out.write(data)
        blocks.append((held[0]["url_key"], name, offset, len(data)))
        offset, held = offset + len(data), []

    for batch in batches:
        for row in batch.to_pylist():
            held.append(row)
            if len(held) == lines:
                close()
    if held:
        close()
    if out:
        out.close()
    yield _batch(blocks, _BLOCKS)


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", block_lines: int = 3000) -> None:
    """Writes archives, capture index and directory of ``pages`` below ``folder``, a URI or path that all tasks share.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    ``date`` is the time of capture. Of equal payloads from ``REVISIT_BYTES`` bytes on,
    the one with the smallest ``page_id`` is kept and the others become revisits of it.

    A null ``html`` is an empty payload, a null ``url`` an empty address. Pages
    without an id are always responses. Rows that repeat the smallest id and its payload
    are responses too, as they'd else refer to themselves. Without rows only the empty
    list of captures is written.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html", F.sha2(F.encode(html, "utf-8"), 256).alias("digest"), (F.octet_length(html) >= REVISIT_BYTES).alias("shared"))
    first = rows.where("shared").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
    uri = _uri(folder)
    rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(lambda b: _write(b, f"{uri}/archives", date), CAPTURES).write.parquet(f"{folder}/captures")
    captures = pages.sparkSession.read.schema(CAPTURES).parquet(f"{folder}/captures")
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    blocks = ordered.mapInArrow(lambda b: _index(b, f"{uri}/index", block_lines), "first_key string, file string, offset bigint, length bigint")
    blocks.write.parquet(f"{folder}/directory")
    parts = pages.sparkSession.read.schema(blocks.schema).parquet(f"{folder}/directory").groupBy("file").agg(F.min("first_key").alias("first_key"))
    parts.coalesce(1).write.parquet(f"{folder}/parts")  # a row for each index file


def _uri(folder: str) -> str:
    return folder if "://" in folder else f"file://{folder.removeprefix('file:')}"


def _holding(ranges: list, key: str) -> list:
    """Of ranges that start at ``first_key``, those that can hold ``key``, by binary search."""
    ranges = sorted(ranges, key=lambda x: (x["first_key"], x["file"]))
    starts = [x["first_key"] for x in ranges]
    return ranges[max(0, bisect.bisect_left(starts, key) - 1) : bisect.bisect_right(starts, key)]


def _span(where: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with where.open_input_file(path) as file:
        return gzip.decompress(file.read_at(length, offset))


def lookup(spark: SparkSession, folder: str, url: str) -> list[dict]:
    """Captures of ``url``, each with its record, by directory, blocks and ranges of archives."""
    where, path = fs.FileSystem.from_uri(_uri(folder))
    key = url_key(url)
    directory = spark.read.parquet(f"{folder}/directory")
    blocks = []
    for part in _holding(spark.read.parquet(f"{folder}/parts").collect(), key):
        blocks += directory.where(F.col("file") == part["file"]).orderBy("first_key", "offset").collect()
    found = []
    for block in _holding(blocks, key):
        lines = _span(where, f"{path}/index/{block['file']}", block["offset"], block["length"]).decode().split("\n")[:-1]
        keys = [x.partition("\t")[0] for x in lines]
        for line in lines[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]:
            capture = json.loads(line.partition("\t")[2])
            data = _span(where, f"{path}/archives/{capture['file']}", capture["offset"], capture["length"])
            found.append(capture | dict(zip(_RECORDS.names, parse(data), strict=True)))
    return found


def _read(batches: Iterator[pa.RecordBatch], folder: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    where, path = fs.FileSystem.from_uri(folder)
    for block in (b for batch in batches for b in batch.to_pylist()):
        lines = _span(where, f"{path}/index/{block['file']}", block["offset"], block["length"]).decode().split("\n")[:-1]
        captures = sorted((x["file"], x["offset"], x["length"]) for x in (json.loads(line.partition("\t")[2]) for line in lines))
        rows, held = [], 0
        for name, records in groupby(captures, key=itemgetter(0)):
            with where.open_input_file(f"{path}/archives/{name}") as file:
                for _, offset, length in records:
                    data = gzip.decompress(file.read_at(length, offset))
                    row = parse(data)
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(data)
                    if held > 8 << 20:
                        yield _batch(rows, _RECORDS)
                        rows, held = [], 0
        yield _batch(rows, _RECORDS)


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives below ``folder``, found through the index.

    Blocks of the index are dealt out to tasks, up to ``MOST_TASKS``; each reads the
    records that its blocks list, by their ranges of bytes. A revisit has no payload; its
    size and digest are those of the payload it refers to. Without ``payloads`` that
    column is null, which spares sending them on.
    """
    uri = _uri(folder)
    blocks = spark.read.parquet(f"{folder}/directory").select("file", "offset", "length")
    tasks = min(MOST_TASKS, max(1, blocks.count()))
    return blocks.repartition(tasks).mapInArrow(lambda b: _read(b, uri, payloads), RECORDS)
