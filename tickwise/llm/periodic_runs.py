"""Stretches of text that repeat a period of words at least three times, and texts without the repeats.

A dictionary of basic factors names every run of 1, 2, 4, 8 ... words, so that equal
factors have equal names. Two names make the name of a factor twice as long, and
factors that occur only once are left out from then on. For each factor its next
occurrence is looked up. In a stretch with smallest period q, take the factors of the
least power of two that is q or more: each of them occurs next exactly q words later,
so occurrences are arithmetic progressions with difference q. As the stretch has
three periods or more, at least one such factor fits. A row of neighbouring factors
that share this distance is one whole stretch: it can't be extended, or the next
factor would belong to the row. Each period belongs to one factor length, so no stretch
is found twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickwise.llm.text import mapped, slices

#: Periods that a run has at least; with fewer, the factors above need not fit into it.
PERIODS = 3
#: Text whose words are named together, about.
TEXT_BYTES = 2 << 20

SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs of at least ``least`` words, by start, then period.

    ``words`` are whole numbers, equal for equal words.
    """
    n, size = len(words), 1
    found = [np.zeros((3, 0), dtype=np.int64)]
    at, names = np.arange(n), words.astype(np.int64)
    while len(at) and PERIODS * (size // 2 + 1) <= n:
        order = np.argsort(names, kind="stable")  # equal factors in the order of the text
        sorted_at, sorted_names = at[order], names[order]
        again = sorted_names[1:] == sorted_names[:-1]
        distance = np.diff(sorted_at)
        near = again & (distance <= size) & (2 * distance > size)
        first, period = sorted_at[:-1][near], distance[near]
        by_place = np.argsort(first)
        first, period = first[by_place], period[by_place]
        new = np.flatnonzero((np.diff(first, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        end = np.append(new[1:], len(first))[: len(new)] - 1
        length = first[end] - first[new] + size + period[new]
        long = length >= np.maximum(least, PERIODS * period[new])
        found.append(np.stack([first[new][long], length[long], period[new][long]]))
        # Twice as long: a factor that occurs again, followed by another.
        repeated = np.append(again, False) | np.insert(again, 0, False) if len(at) else again
        rank = np.full(n + size, -1)
        rank[sorted_at[repeated]] = np.cumsum(np.append(True, ~again))[repeated]
        at = np.flatnonzero((rank[:n] >= 0) & (rank[size:] >= 0))
        names = rank[at] * (n + 1) + rank[at + size]
        size *= 2
    runs = np.concatenate(found, axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _collapse(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", TEXT_BYTES):
        texts = [x.split() for x in pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist()]
        # Each document has names of its own, so no factor occurs in two of them.
        new = count()
        names = [np.fromiter(map(defaultdict(new.__next__).__getitem__, words), np.int64, len(words)) for words in texts]
        starts = np.cumsum([0, *map(len, texts)])
        first, length, period = find_runs(np.concatenate(names), least)
        dropped = np.zeros(starts[-1] + 1, dtype=np.int64)
        np.add.at(dropped, first + period, 1)
        np.add.at(dropped, first + length, -1)
        kept = np.cumsum(dropped[:-1]) == 0
        upto = np.searchsorted(first, starts)
        for k in np.flatnonzero(np.diff(upto)):
            texts[k] = [texts[k][i] for i in np.flatnonzero(kept[starts[k] : starts[k + 1]])]
        inside = first - np.repeat(starts[:-1], np.diff(upto))
        runs = pa.StructArray.from_arrays([pa.array(inside), pa.array(length), pa.array(period)], fields=list(_RUN))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(upto, pa.int32()), runs), pa.array([b" ".join(x) for x in texts], pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "runs", "text"],
        )


def collapsed(docs: DataFrame, least: int = 24) -> DataFrame:
    """Each document's runs, and its text with one period left of each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words lie between
    ASCII white space and count from 0. A run is a stretch of at least ``least`` words
    and three periods, ``period`` being its smallest, that no neighbouring word extends.
    Runs come by start, then period, and may overlap. ``text`` has all words that no run
    holds after its first period, joined by single spaces.

    Null and empty texts have no words, no runs and an empty text. Repeated rows and ids
    are rows of their own. Without rows there are none.
    """
    return mapped(docs.selectExpr("cast(doc_id as bigint) doc_id", "text"), lambda batches: _collapse(batches, least), SCHEMA)
