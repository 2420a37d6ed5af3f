"""Near-duplicate vectors by cosine, within the cells of a spherical k-means.

Centroids are fitted on a bounded sample, and every vector is then assigned to its
nearest one. A vector is compared with all residents of its own cell and of each
other cell where a neighbour can live, in blocks, in double precision.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.near_duplicates import spanning
from tickwise.llm.storage import small_batches, staged

#: Vectors that centroids are fitted on, at most, and vectors in a block.
SAMPLE, BLOCK = 20_000, 1024


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units, digests = [], []
        for values in batch.column("embedding").to_pylist():
            x = np.array(values or [0.0], dtype=np.float64)  # a null component becomes NaN
            scale = np.abs(x).max()
            if np.isfinite(scale) and scale > 0:
                x = x / scale  # so that squares neither overflow nor vanish
                x /= np.sqrt((x * x).sum())
                units.append((x + 0.0).tobytes())
                digests.append(hashlib.blake2b(units[-1], digest_size=16).digest())
            else:
                units.append(None)
                digests.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary()), pa.array(digests, pa.binary())], names=["vec_id", "unit", "digest"])


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Unit centroids of a spherical k-means."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:cells]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
    return centres


def visits(units: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and as a matrix the cells where vectors with a cosine of ``least`` can live.

    Such a neighbour is at least ``least`` times ``x`` plus a part across ``x`` of length
    ``sqrt(1 - least ** 2)`` at most. It prefers another cell only if that part, pointing
    straight along the difference of the two centroids, makes up for the gap between them
    as seen from ``x``. All other cells are left out, and no neighbour with them.
    """
    near = units @ centres.T
    own = near.argmax(axis=1)
    gap = near[np.arange(len(units)), own][:, None] - near
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[own]
    return own, gap <= math.sqrt(max(0.0, 1 - max(0.0, least) ** 2)) * apart + 1e-7


def _place(batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        digests, units, copies = (batch.column(c).to_pylist() for c in ("digest", "unit", "copies"))
        sizes = np.array([len(x) // 8 for x in units])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for start in range(0, len(at), 2048):
                part = at[start : start + 2048]
                x = np.array([np.frombuffer(units[k]) for k in part])
                own, seen = visits(x, centres[size], least) if size in centres else (np.zeros(len(part), dtype=int), np.ones((len(part), 1), dtype=bool))
                rows += [(digests[k], units[k], copies[k], int(size), int(o), np.flatnonzero(s).tolist()) for k, o, s in zip(part, own, seen, strict=True)]
        types = (pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], t) for k, t in enumerate(types)], names=["digest", "unit", "copies", "size", "cell", "visits"])


def _sides(blocks: pa.ListArray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Digests, unit vectors as a matrix, and numbers of copies of each block, read where Arrow has them."""
    digests, units, copies = (blocks.values.field(k) for k in range(3))
    copies, units = copies.to_numpy(), units.cast(pa.large_binary())
    ends = np.frombuffer(units.buffers()[1], dtype=np.int64)[units.offset :]
    for start, end in zip(blocks.offsets.to_pylist()[:-1], blocks.offsets.to_pylist()[1:], strict=True):
        x = np.frombuffer(units.buffers()[2], offset=ends[start], count=(ends[end] - ends[start]) // 8)
        yield digests[start:end], x.reshape(end - start, -1), copies[start:end]


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (ours, a, _), (theirs, b, copies) in zip(_sides(batch.column("visitors")), _sides(batch.column("residents")), strict=True):
            linked = a @ b.T >= least
            i, j = np.nonzero(linked)
            if not len(i):
                continue
            numbers = np.bincount(i, weights=copies[j]).astype(np.int64)
            found = [(ours[int(k)].as_py(), None, int(numbers[k])) for k in np.flatnonzero(numbers)]
            found += [(ours[int(k)].as_py(), theirs[int(m)].as_py(), 0) for k, m in spanning(linked)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate((pa.binary(), pa.binary(), pa.int64()))], names=["a", "b", "n"])


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """For each row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows with a cosine of ``least`` or more, ``component_id``
    is the smallest ``vec_id`` that links lead to, and the row that has it is ``kept``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Null, empty
    and zero vectors and those with null or non-finite components link with nothing.
    Vectors of different lengths are never linked. Copies are compared as one. A row
    without ``vec_id`` counts as a link and is kept only where no linked row has an id. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = staged(vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).mapInArrow(_units, "vec_id bigint, unit binary, digest binary"), "units")
    classes = staged(rows.where("digest is not null").groupBy("digest").agg(F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("first")), "classes")

    centres = {}
    for size, n in [tuple(x) for x in classes.groupBy((F.octet_length("unit") / 8).cast("int")).count().orderBy(F.desc("count")).limit(8).collect()]:
        sample = classes.where(F.octet_length("unit") == 8 * size).orderBy(F.xxhash64("digest")).limit(SAMPLE).select("unit").collect()
        sample = np.array([np.frombuffer(x[0]) for x in sample])
        centres[size] = fit_cells(sample, max(1, min(len(sample) // 8, round(math.sqrt(n) / 4))))

    placed = staged(classes.select("digest", "unit", "copies").mapInArrow(lambda b: _place(b, centres, least), "digest binary, unit binary, copies bigint, size int, cell int, visits array<int>"), "cells")

    def blocks(members: DataFrame, name: str) -> DataFrame:
        """Members of a cell in blocks of about ``BLOCK``, however many it has."""
        counted = members.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        dealt = members.join(counted, ["size", "cell"]).withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")))
        return dealt.groupBy("size", "cell", "block").agg(F.collect_list(F.struct("digest", "unit", "copies")).alias(name)).select("size", "cell", name)

    residents = blocks(placed.drop("visits"), "residents")
    visitors = blocks(placed.select("digest", "unit", "copies", "size", F.explode("visits").alias("cell")), "visitors")
    with small_batches(spark):
        found = staged(visitors.join(residents, ["size", "cell"]).select("visitors", "residents").mapInArrow(lambda b: _compare(b, least), "a binary, b binary, n bigint"), "links")
    numbers = found.groupBy(F.col("a").alias("digest")).agg(F.sum("n").alias("near"))
    linked = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "digest").join(classes.select("digest", "first"), "digest")
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
    answer = classes.select("digest", "first", "copies").join(linked.join(lowest, "root").select("digest", "lowest"), "digest", "left").join(numbers, "digest", "left")
    answer = answer.select("digest", F.coalesce("lowest", "first").alias("lowest"), (F.greatest("near", "copies") - 1).alias("near"))
    return rows.select("vec_id", "digest").join(answer, "digest", "left").select(
        "vec_id", F.coalesce("near", F.lit(0)).alias("n_links"), F.when(F.col("digest").isNull(), F.col("vec_id")).otherwise(F.col("lowest")).alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
