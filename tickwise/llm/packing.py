"""Packs documents into training sequences, related documents together.

Each task tokenizes its documents and gathers them into shards of bounded size.
A shard has a BM25 inverted index over token ids. A window starts with a seed
document; the index returns the unused documents closest to the seed, which fill
the window greedily. The last one is cut to fit, and its rest seeds the next window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import mapped, slices
from tickwise.llm.token_ids import TEXT_BYTES, encoder

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

#: BM25's usual saturation and length weights.
K1, B = 1.2, 0.75
#: Documents that a shard holds for each of its windows, at most: a bound where nearly all are tiny.
SHORT = 64
#: Pieces handed on at a time, about; a shard's are handed on together.
ROWS = 500


class LexicalIndex:
    """BM25 over one shard: postings of token ids, searched with a seed's most telling ids."""

    def __init__(self, rests: list[np.ndarray], query_terms: int = 32):
        self.n, self.query_terms = len(rests), query_terms
        found = [np.unique(x, return_counts=True) for x in rests]
        sizes = np.array([len(x) for x, _ in found])
        terms = np.concatenate([x for x, _ in found]).astype(np.int32)
        counts = np.concatenate([x for _, x in found]).astype(np.float32)
        docs = np.repeat(np.arange(self.n, dtype=np.int32), sizes)
        lengths = np.array([len(x) for x in rests], dtype=np.float32)
        order = np.argsort(terms, kind="stable")
        frequency = np.bincount(terms)
        idf = np.log1p((self.n - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
        weight = idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[docs] / max(1.0, lengths.mean())))
        self.ends = np.cumsum(frequency)
        self.starts = self.ends - frequency
        self.docs, self.weights = docs[order], weight[order]
        first = np.cumsum(sizes) - sizes
        self.queries = []
        for a, size in zip(first, sizes, strict=True):
            own, value = terms[a : a + size], weight[a : a + size]
            shared = frequency[own] > 1
            own, value = own[shared], value[shared]
            self.queries.append(own[np.argsort(-value, kind="stable")[:query_terms]])

    def closest(self, doc: int, used: np.ndarray) -> Iterator[int]:
        """Unused documents that share telling ids with ``doc``, the closest first and of equal ones the earlier."""
        spans = [slice(self.starts[t], self.ends[t]) for t in self.queries[doc]]
        if spans:
            scores = np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), self.n)
            found = np.flatnonzero((scores > 0) & ~used)
            yield from found[np.argsort(-scores[found], kind="stable")].tolist()


def fill_windows(rests: list[np.ndarray], size: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (document, from, to); every window but the last is full."""
    index = LexicalIndex(rests)
    used = np.full(len(rests), False)
    unused = (k for k in range(len(rests)) if not used[k])
    window: list[tuple[int, int, int]] = []
    room, near = size, iter(())
    while (doc := next(near, None)) is not None or (doc := next(unused, None)) is not None:
        used[doc] = True
        length, start = len(rests[doc]), 0
        while length - start >= room:
            window.append((doc, start, start + room))
            yield window
            start, window, room = start + room, [], size
        if start < length:
            if not window:  # the first of a window is its seed
                near = index.closest(doc, used)
            window.append((doc, start, length))
            room -= length - start
        elif not window:
            near = iter(())
    if window:
        yield window


def _pack(batches: Iterator[pa.RecordBatch], path: str, size: int, end_id: int, shard: int) -> Iterator[pa.RecordBatch]:
    tokens = encoder(path)
    end = np.array([end_id], dtype="<u4")
    sequence = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []
    held: list[tuple[int | None, int, int, np.ndarray]] = []  # document, ids before its rest, its ids in all, its rest
    held_tokens = 0

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ARROW.types, strict=True)] if rows else [pa.array([], t) for t in _ARROW.types], schema=_ARROW)
        rows.clear()
        return out

    def close(last: bool) -> None:
        nonlocal held, held_tokens, sequence
        left: list[tuple[int | None, int, int, np.ndarray]] = []
        for window in fill_windows([x[3] for x in held], size) if held else ():
            if not last and sum(b - a for _, a, b in window) < size:
                left = [(held[d][0], held[d][1] + a, held[d][2], held[d][3][a:b]) for d, a, b in window]
                break
            offset = 0
            for d, a, b in window:
                doc_id, before, total, ids = held[d]
                rows.append((doc_id, before + a, b - a, ids[a:b].tobytes(), total, sequence, offset))
                offset += b - a
            sequence += 1
        held, held_tokens = left, sum(len(x[3]) for x in left)

    for batch in slices(batches, "text", TEXT_BYTES):
        for doc_id, found in zip(batch.column("doc_id").to_pylist(), tokens.encode(batch.column("text")), strict=True):
            ids = np.append(found, end)
            whole = len(ids) // size * size
            for start in range(0, whole, size):
                rows.append((doc_id, start, size, ids[start : start + size].tobytes(), len(ids), sequence, 0))
                sequence += 1
                if len(rows) >= ROWS:
                    yield flush()
            if whole < len(ids):
                held.append((doc_id, whole, len(ids), ids[whole:].copy()))
                held_tokens += len(ids) - whole
            if held_tokens >= shard * size or len(held) >= shard * SHORT:
                close(False)
            if len(rows) >= ROWS:
                yield flush()
    close(True)
    yield flush()


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, shard: int = 1024) -> DataFrame:
    """Pieces of documents, laid out in sequences of ``size`` token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer``
    is a file of the tokenizers library. Each document is its ids, then ``end_id``.
    ``shard`` is the size of a shard in windows, which bounds a task's memory; of tiny
    documents a shard takes ``SHORT`` for each window, so it has fewer windows.

    A row is one piece: ``length`` ids of a document from ``start``, at ``offset``
    of sequence ``sequence_id``. ``ids`` holds them as little-endian unsigned
    32-bit integers. Each id is in exactly one piece. Windows that a document
    fills by itself hold only it. One sequence of each task may be shorter.

    Null and empty texts are documents of one id. Null ids, repeated ids and
    repeated rows are documents of their own. Equal scores go to the earlier
    document. Without rows there are no pieces.
    """
    return mapped(docs.select(F.col("doc_id").cast("bigint"), "text"), lambda batches: _pack(batches, tokenizer, size, end_id, shard), SCHEMA)
