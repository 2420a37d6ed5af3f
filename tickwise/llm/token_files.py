"""Token ids of a corpus as Parquet files that can be read in part.

Files hold documents in ascending order of ``doc_id``. Ids are a list column with
dictionary encoding, the metadata columns are delta-encoded, row groups and pages are
small. A reader that wants lengths never touches ids, and one that wants some
documents reads only the pages whose indexes match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.text import mapped, slices
from tickwise.llm.token_ids import TEXT_BYTES, encoder

SCHEMA = "part int, doc_id bigint, part_start bigint, n_tokens bigint, ids array<int>"
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
}


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    tokens, end, part, start = encoder(path), np.array([end_id], dtype="<u4"), TaskContext.get().partitionId(), 0
    for batch in slices(batches, "text", TEXT_BYTES):
        found = tokens.encode(batch.column("text"))
        sizes = np.array([len(x) + 1 for x in found], dtype=np.int64)
        ends = np.cumsum(sizes)
        values = pa.array(np.concatenate([part for x in found for part in (x, end)]).view("<i4"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(sizes), part, dtype=np.int32)), batch.column("doc_id"), pa.array(start + ends - sizes), pa.array(sizes), pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values)],
            names=["part", "doc_id", "part_start", "n_tokens", "ids"],
        )
        start += int(ends[-1])


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Encodes whole texts and writes them below ``folder``, which must not exist yet.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer``
    is a file of the tokenizers library. Each document is its ids, then ``end_id``.
    ``parts``, beside the files of ids, says how many ids come before each file.

    A null or empty text is the end id alone. Documents without an id come first.
    Repeated ids and rows are all kept, next to each other, in an order fixed by
    their texts. Without rows the files are empty.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    mapped(ordered, lambda batches: _encode(batches, tokenizer, end_id), SCHEMA).write.options(**LAYOUT).parquet(f"{folder}/ids")
    sizes = docs.sparkSession.read.schema(SCHEMA).parquet(f"{folder}/ids").groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes.select("part", before.alias("before")).coalesce(1).write.parquet(f"{folder}/parts")  # a row for each file


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Columns that the caller drops are not read, and filters on ``doc_id`` skip row
    groups and pages.
    """
    parts = spark.read.schema("part int, before bigint").parquet(f"{folder}/parts")
    rows = spark.read.schema(SCHEMA).parquet(f"{folder}/ids")
    return rows.join(parts, "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")
