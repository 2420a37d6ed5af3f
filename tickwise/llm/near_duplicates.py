"""Documents whose sets of word shingles overlap, by MinHash with tensored banding.

A plain banded MinHash needs fresh hashes for every table. Here two small
collections of bands are made, and each pair of a band from either gives the key of
one table: r + r bands make r * r tables. Documents that share a key become
candidates, gathered into groups. Within a group the full sets are compared block by
block, so the similarity that decides is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.storage import staged
from tickwise.llm.text import WordHashes, lower_words, mapped, mixed, slices, texts, windows

#: Bands in each of the two collections, and hashes in a band. At a similarity of 0.8,
#: a pair shares no key with a probability of about 1 in 48,000, at 0.85 of 1 in 2,000,000.
BANDS, ROWS = 16, 3
#: Documents in a block of the exact comparison, and shingles in one, about.
BLOCK, BLOCK_SHINGLES = 256, 1_000_000
_SEEDS = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))


def shingles(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run; none without words."""
    words = hashes.of(lower_words(text))
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words


def bands(found: np.ndarray) -> np.ndarray:
    """``2 * BANDS`` hashes, each of ``ROWS`` minimum hashes of the set."""
    low = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(found), 4096):  # very long texts in parts
        part = (found[start : start + 4096, None] ^ _SEEDS) * np.uint64(0x9E3779B97F4A7C15)
        low = np.minimum(low, (part ^ (part >> np.uint64(32))).min(axis=0))
    return windows_of_rows(low.reshape(-1, ROWS))


def windows_of_rows(rows: np.ndarray) -> np.ndarray:
    out = rows[:, 0]
    for k in range(1, rows.shape[1]):
        out = mixed(out) + rows[:, k]
    return mixed(out).view(np.int64)


def digest(found: np.ndarray) -> bytes | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in slices(batches, "text"):
        found = [shingles(x, size, hashes) for x in texts(batch)]
        signs = np.array([bands(x) if len(x) else np.zeros(2 * BANDS, dtype=np.int64) for x in found]).reshape(-1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(x) for x in found], pa.int64()), pa.array(map(digest, found), pa.binary()), pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * 2 * BANDS), pa.array(signs))],
            names=["doc_id", "text_hash", "n_shingles", "digest", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The set of each wanted text, once a task however often its row repeats."""
    hashes, seen = WordHashes(), set()
    for batch in slices(batches, "text"):
        rows = []
        for text, wanted, root, block in zip(texts(batch), *(batch.column(c).to_pylist() for c in ("digest", "root", "block")), strict=True):
            if wanted not in seen:
                seen.add(wanted)
                rows.append((wanted, root, block, shingles(text, size, hashes).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], t) for k, t in enumerate((pa.binary(), pa.binary(), pa.int32(), pa.binary()))], names=["digest", "root", "block", "shingles"])


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have 100 * intersection >= percent * union."""
    sizes = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    values = np.concatenate([*left, *right])
    order = np.argsort(values, kind="stable")
    new = np.diff(values[order], prepend=~values[order[:1]]) != 0
    terms = np.empty(len(values), dtype=np.int32)
    terms[order] = np.cumsum(new, dtype=np.int32) - 1
    del values, order, new
    a, b = terms[: sizes[0].sum()], terms[sizes[0].sum() :]
    n = int(terms.max()) + 1
    both = (np.bincount(a, minlength=n) > 0) & (np.bincount(b, minlength=n) > 0)
    column = np.cumsum(both) - 1
    owners = np.repeat(np.arange(len(left)), sizes[0])[both[a]], np.repeat(np.arange(len(right)), sizes[1])[both[b]]
    a, b = column[a[both[a]]], column[b[both[b]]]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    step = 8192
    order_a, order_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    a, b, owners = a[order_a], b[order_b], (owners[0][order_a], owners[1][order_b])
    for start in range(0, int(both.sum()), step):
        parts = []
        for terms_of, owner, rows in ((a, owners[0], len(left)), (b, owners[1], len(right))):
            run = slice(*np.searchsorted(terms_of, (start, start + step)))
            part = np.zeros((rows, step), dtype=np.float32)
            part[owner[run], terms_of[run] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    shared = shared.astype(np.int64)
    return 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared)


def spanning(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Few links of a matrix (row, column) that join all that its links join."""
    rows = np.full(linked.shape[0], False)
    columns = np.full(linked.shape[1], False)
    for start in np.flatnonzero(linked.any(axis=1)):
        if rows[start]:
            continue
        rows[start], edge = True, [start]
        while edge:
            row = edge.pop()
            for column in np.flatnonzero(linked[row] & ~columns):
                columns[column] = True
                yield int(row), int(column)
                for other in np.flatnonzero(linked[:, column] & ~rows):
                    rows[other] = True
                    edge.append(other)
                    yield int(other), int(column)


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            left, right = row["left"], row["right"]
            sets = [[np.frombuffer(x["shingles"], dtype=np.uint64) for x in side] for side in (left, right)]
            found = [(left[i]["digest"], right[j]["digest"]) for i, j in spanning(similar(*sets, percent))]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.binary())], names=["a", "b"])


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    A document's set holds its distinct runs of ``size`` words, in lower case. Two
    documents are linked when their sets share ``percent`` % of their union or more.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and the document
    that has it is ``kept``.

    Other columns are ignored. With fewer words than ``size`` the whole text is one
    run. Null texts and those without words link with nothing. A row without ``doc_id``
    has no ``component_id`` of its own: it takes that of its group, or null, and is kept only
    in a group where no row has an id. Rows that repeat a ``doc_id`` are compared like
    others. Groups of equal sets are compared as one. An empty table gives an empty result.
    """
    return _judged(docs.select(F.col("doc_id").cast("bigint"), "text"), size, percent).drop("text_hash")


def deduplicated(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Of rows that repeat both ``doc_id`` and ``text`` one stays.
    """
    same = lambda other: docs["doc_id"].eqNullSafe(other["id"]) & (F.xxhash64(docs["text"]) == other["text_hash"])
    found = _judged(docs.select(F.col("doc_id").cast("bigint"), "text"), size, percent)
    found = staged(found.groupBy(F.col("doc_id").alias("id"), "text_hash").agg(F.first("kept").alias("kept"), (F.count("*") > 1).alias("repeated")).where("repeated or not kept"), "removed")
    once = docs.join(found, same(found), "left_anti")
    again = found.where("repeated and kept")
    return once.unionByName(docs.join(again, same(again), "left_semi").dropDuplicates(["doc_id", "text"]))


def _judged(docs: DataFrame, size: int, percent: int) -> DataFrame:
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    signed = staged(mapped(docs, lambda b: _sign(b, size), "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, bands array<bigint>"), "signatures")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))

    half = lambda start: F.slice("bands", start + 1, BANDS)
    keys = F.flatten(F.transform(half(0), lambda x, i: F.transform(half(BANDS), lambda y, j: F.xxhash64(x, y, i, j))))
    tables = classes.select("digest", F.explode(keys).alias("key"))
    candidates = tables.select("digest", F.min("digest").over(Window.partitionBy("key")).alias("low")).where("digest <> low").distinct()
    groups = staged(components(candidates.select(F.col("digest").alias("a"), F.col("low").alias("b"))), "candidates")

    links = staged(_verified(docs, signed, groups, size, percent), "confirmed")
    linked = components(links).withColumnRenamed("node", "digest").join(classes.select("digest", "first"), "digest")
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
    answer = classes.select("digest", "first").join(linked.join(lowest, "root").select("digest", "lowest"), "digest", "left")
    answer = answer.select("digest", F.coalesce("lowest", "first").alias("component_id"))
    return signed.join(answer, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _verified(docs: DataFrame, signed: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different sets of one candidate group, confirmed on the full sets."""
    # One document stands for all that have the same set.
    one = signed.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))).alias("one"), F.first("n_shingles").alias("n"))
    members = staged(groups.withColumnRenamed("node", "digest").join(one, "digest").select("digest", "root", "n", "one.id", "one.hash"), "members")
    sizes = members.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    chosen = members.join(sizes, "root").select("digest", "root", block.alias("block"), "id", "hash")
    found = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select("text", "digest", "root", "block")
    found = mapped(found, lambda b: _sets(b, size), "digest binary, root binary, block int, shingles binary")
    blocks = staged(found.groupBy("root", "block").agg(F.collect_list(F.struct("digest", "shingles")).alias("members")), "blocks")
    pairs = sizes.select("root", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), "blocks").select("root", "i", F.explode(F.sequence("i", F.col("blocks") - 1)).alias("j"))
    side = lambda name, at: blocks.select("root", F.col("block").alias(at), F.col("members").alias(name))
    pairs = pairs.join(side("left", "i"), ["root", "i"]).join(side("right", "j"), ["root", "j"])
    return mapped(pairs.select("left", "right"), lambda b: _compare(b, percent), "a binary, b binary")
