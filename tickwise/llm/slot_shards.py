"""Documents in shards of near equal size, through a fixed number of virtual slots.

A document's id decides its slot, for good. A small map says which shard holds a slot.
Each write sums up bytes by slot and edits the last version of the map: only slots whose
move makes shards more equal change theirs. So later writes find most documents where
they were, and a reader finds a document by its id and the map alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.plans.warehouse import BatchTables

#: Columns that a write adds; columns of documents with such a name are left out.
ADDED = ["shard", "slot", "place", "size", "batch_id"]


def slot_of(slots: int) -> Column:
    """The slot of a row by its ``doc_id``; of a row without one, by its text."""
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return F.pmod(key, F.lit(slots)).cast("int")


def balanced(shard_of: np.ndarray, sizes: np.ndarray, shards: int, slack: float = 0.001) -> np.ndarray:
    """An edited map from slots to shards: ``shard_of`` has the old shard of each slot, or -1.

    Slots without a shard that still exists go to the emptiest one, the largest first. Then
    slots move from the fullest to the emptiest shard, until those differ by no more
    than ``slack`` of an average shard or no move makes them more equal.
    """
    shard_of = np.where(shard_of < shards, shard_of, -1)
    placed = shard_of >= 0
    loads = np.bincount(shard_of[placed], sizes[placed], shards).astype(np.int64)
    for slot in sorted(np.flatnonzero(~placed), key=lambda k: -sizes[k]):
        shard_of[slot] = np.argmin(loads)
        loads[shard_of[slot]] += sizes[slot]
    while (gap := loads.max() - loads.min()) > slack * loads.mean():
        full, empty = np.argmax(loads), np.argmin(loads)
        able = np.flatnonzero((shard_of == full) & (sizes > 0) & (sizes < gap))
        if not len(able):
            break
        slot = able[np.argmin(np.abs(2 * sizes[able] - gap))]
        shard_of[slot] = empty
        loads[[full, empty]] += [-sizes[slot], sizes[slot]]
    return shard_of


def write(docs: DataFrame, folder: str, shards: int = 16, slots: int = 4096) -> str:
    """Writes ``docs`` into ``shards`` shards under ``folder`` and returns the version written.

    ``docs`` needs ``doc_id`` and ``text``. A row's ``size`` is its text's bytes in UTF-8
    plus 1. All columns are kept, except those named as the ones added: ``shard``,
    ``slot``, ``size`` and ``place``, the row's number within its shard from 0. ``slots``
    bounds the map and what the driver gets; a folder keeps the number it began with.

    Null texts have a size of 1. Rows that share an id share a slot; rows without an id
    go by their text. Without rows, all shards are empty.
    """
    spark, tables = docs.sparkSession, BatchTables(docs.sparkSession, folder)
    before = tables.latest("slots")
    old = np.full(slots, -1)
    if before is not None:
        known = before.select("slot", "shard").collect()
        old = np.full(slots := len(known), -1)
        old[[r.slot for r in known]] = [r.shard for r in known]
    version = f"v{len(tables.committed()) + 1}"
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ADDED]
    sized = docs.select(*own, slot_of(slots).alias("slot"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"))
    sizes, rows = np.zeros(slots, dtype=np.int64), np.zeros(slots, dtype=np.int64)
    for r in sized.groupBy("slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        sizes[r.slot], rows[r.slot] = r["size"], r.n
    shard_of = balanced(old, sizes, shards)
    first = np.zeros(slots, dtype=np.int64)  # rows in the slots before it in its shard
    for shard in range(shards):
        of_shard = np.flatnonzero(shard_of == shard)
        first[of_shard] = np.cumsum(rows[of_shard]) - rows[of_shard]
    made = spark.createDataFrame([*zip(range(slots), *(x.tolist() for x in (shard_of, sizes, first)), strict=True)], "slot int, shard int, bytes bigint, first bigint")
    tables.write(made.coalesce(1), "slots", version)
    # The map has a row for each slot, however many documents there are.
    within = Window.partitionBy("shard", "slot").orderBy("doc_id", "size")
    placed = (sized.join(F.broadcast(made.select("slot", "shard", "first")), "slot").repartitionByRange("shard", "slot")
              .withColumn("place", F.col("first") + F.row_number().over(within) - 1).drop("first"))
    out = placed.write.mode("overwrite").option("compression", "zstd")
    (out.partitionBy("shard") if rows.any() else out).parquet(f"{folder}/documents/{version}")
    tables.commit(version)
    return version


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the last version written, each with its ``shard``, ``slot``, ``place`` and ``size``."""
    return spark.read.parquet(f"{folder}/documents/{BatchTables(spark, folder).committed()[-1]}")
