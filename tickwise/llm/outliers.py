"""Documents whose text statistics are far from those of their language and source.

Each text becomes a vector of transformed statistics. For every language and source a
minimum-covariance-determinant estimate is made on a bounded subset: the half of it that
lies closest together, found by repeated concentration. As is usual for large groups, one
reweighting step over all documents of the group then gives the final centre and spread.
Documents beyond a Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import staged
from tickwise.llm.text import WordHashes, mapped, slices, texts, windows

SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, stats array<double>, n_lines bigint"
SYMBOLS = b"#*$%&|<>"
#: Fewer words than this, or a larger share of repeated ones, fail outright.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Documents of a group that the first estimate is made on, about, and the fewest that a group needs for one.
SUBSET, LEAST_GROUP = 1500, 40
#: Statistics in a text's vector, and for symbols, copied lines and repeated words: the factor of their logarithm, and how many come at once.
SIZE, FACTORS, CLUMPS = 5, np.array([20.0, 20.0, 5.0]), np.array([2.0, 1.0, 6.0])
#: Squared distances: those within NEAR weigh in the final estimate (97.5 % of a normal group), those beyond FAR are rejected.
#: At FAR, over 99.9 % of clean texts stay, and 95 % and more of those with a fifth of lines copied, a symbol at each fifth word, two sevenths of words repeated or a third in capitals go.
NEAR, FAR = 12.83, 25.0
MIDDLE = 4.35  # the median squared distance of five normal statistics


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a run of three found twice or more."""
    runs = windows(hashes, 3)
    if not len(runs):
        return 0
    _, at, n = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[k : k + len(runs)] |= n[at] > 1
    return int(covered.sum())


def statistics(text: str, hashes: WordHashes) -> tuple:
    """Counts of one text, its vector of transformed statistics, and its number of lines that aren't blank."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    chars = sum(map(len, words)) - (len(data) - len(text))  # bytes beyond the first of each character are in words
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = Counter(x for x in data.split(b"\n") if x.strip())
    copied = sum(lines.values()) - len(lines)
    again = repeated_words(hashes.of(words))
    upper = len(data) - len(data.translate(None, bytes(range(65, 91))))
    each = max(1, n)
    return n, chars, symbols, copied, again, [float(np.log(max(1, chars) / each)), float(np.log1p(20 * symbols / each)), float(np.log1p(20 * copied / max(1, sum(lines.values())))), float(np.log1p(5 * again / each)), upper / max(1, chars)], sum(lines.values())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    types = [pa.int64()] * 5 + [pa.list_(pa.float64()), pa.int64()]
    for batch in slices(batches, "text"):
        rows = [statistics(x, hashes) for x in texts(batch)]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array([x[k] for x in rows], t) for k, t in enumerate(types))], names=[*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "stats", "n_lines"])


def noise(centre: np.ndarray, words: np.ndarray, lines: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Variance that chance alone gives each statistic of texts of these sizes; a row for each text.

    The shorter a text, the more a single symbol or copied line moves its share. Counts vary
    like those of rare events, around the share that is usual at ``centre``.
    """
    words, lines, chars = (np.maximum(1.0, x) for x in (words, lines, chars))
    units = np.stack([words, lines, words], axis=1)
    share = np.maximum(0, np.expm1(centre[..., 1:4])) / FACTORS + CLUMPS / units
    rare = (FACTORS / (1 + FACTORS * share)) ** 2 * CLUMPS * share / units
    capitals = 5 * (np.clip(centre[..., 4], 0, 1) + 5 / chars) / chars  # they come as whole words
    return np.column_stack([0.3 / words, rare, capitals])


def concentrate(x: np.ndarray, extra: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the half of ``x`` with a small covariance determinant, from two starts; scaled for normal rows.

    ``extra`` is a variance added to each statistic while distances are taken.
    """
    half, best = (len(x) + x.shape[1] + 1) // 2, None
    middle = np.median(x, axis=0)
    spread = 1.4826 * np.median(np.abs(x - middle), axis=0) + np.sqrt(extra)
    for distance in ((((x - middle) / spread) ** 2).sum(axis=1), (np.abs(x - middle) / spread).max(axis=1)):
        before = None
        for _ in range(rounds):
            chosen = np.sort(np.argsort(distance, kind="stable")[:half])
            if before is not None and np.array_equal(chosen, before):
                break
            before = chosen
            centre, cover = x[chosen].mean(axis=0), np.cov(x[chosen].T, bias=True)
            distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(cover + np.diag(extra)), x - centre)
        size = np.linalg.slogdet(cover + np.diag(extra))[1]
        if best is None or size < best[0]:
            best = size, centre, cover, distance
    _, centre, cover, distance = best
    return centre, cover * max(1.0, float(np.median(distance)) / MIDDLE)


def _first_estimate(table: pa.Table) -> pa.Table:
    x = np.array(table.column("stats").to_pylist())
    found = []
    if len(x) >= LEAST_GROUP // 2:
        extra = noise(np.median(x, axis=0), *(table.column(c).to_numpy() for c in ("n_words", "n_lines", "word_chars")))
        found = [np.concatenate([np.ravel(part) for part in concentrate(x, np.median(extra, axis=0))]).tolist()]
    return pa.table({"group": table.column("group").slice(0, len(found)), "shape": pa.array(found, pa.list_(pa.float64()))})


def _final_estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = []
        for n, sums, products, first in zip(*(batch.column(c).to_pylist() for c in ("n", "sums", "products", "shape")), strict=True):
            centre = np.array(sums) / n
            cover = np.array(products).reshape(SIZE, SIZE) / n - np.outer(centre, centre)
            shapes.append([*centre.tolist(), *cover.ravel().tolist()] if n >= LEAST_GROUP // 2 else first)
        yield pa.RecordBatch.from_arrays([batch.column("group"), pa.array(shapes, pa.list_(pa.float64()))], names=["group", "shape"])


def _distance() -> Column:
    """Squared Mahalanobis distance from a group's centre, by its covariance and the text's own noise."""

    @F.arrow_udf("double")
    def distance(stats: pa.Array, shape: pa.Array, words: pa.Array, lines: pa.Array, chars: pa.Array) -> pa.Array:
        out = np.full(len(stats), np.nan)
        at = np.flatnonzero(np.asarray(shape.is_valid()))
        if len(at):
            shapes = np.asarray(shape.flatten()).reshape(len(at), -1)
            centre, cover = shapes[:, :SIZE], shapes[:, SIZE:].reshape(-1, SIZE, SIZE)
            off = np.asarray(stats.flatten()).reshape(-1, SIZE)[at] - centre
            extra = noise(centre, *(np.asarray(x)[at] for x in (words, lines, chars)))
            out[at] = (off * np.linalg.solve(cover + extra[:, :, None] * np.eye(SIZE), off[:, :, None])[:, :, 0]).sum(axis=1)
        return pa.array(out, pa.float64(), from_pandas=True)

    return distance("stats", "shape", "n_words", "n_lines", "word_chars")


def _measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` under names of their own, the groups and the statistics of each row."""
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    group = lambda *names: F.concat_ws("\u0001", *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in names])
    renamed = docs.select(*[F.col(c).alias(f"keep_{k}") for k, c in enumerate(keep)], group("lang", "source").alias("narrow"), group("lang").alias("wide"), "text")
    schema = ", ".join([*(f"keep_{k} {kinds[c]}" for k, c in enumerate(keep)), "narrow string, wide string", SCHEMA])
    return mapped(renamed, _measure, schema)


def judged(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of each row of ``docs``, its counts, ``base_failed``, ``distance`` (squared) and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; others are ignored unless in ``keep``.
    Null languages and sources are groups like others. Null, empty and short texts fail the base rules.
    Documents of a group with fewer than ``LEAST_GROUP`` sound ones are held against all
    sources of their language, and failing that pass with a null distance. Repeated rows count each time.
    An empty table gives an empty result.
    """
    measured = lambda names: _measured(docs, names)
    light = [c for c in keep if c != "text"]
    rows = staged(measured(light), "statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    sound = rows.where(~failed)
    if light != keep:
        rows = measured(keep)  # measuring again spares storing texts
    for name in ("narrow", "wide"):
        rows = rows.join(_shapes(sound.select(F.col(name).alias("group"), "stats", "n_words", "n_lines", "word_chars")).select(F.col("group").alias(name), F.col("shape").alias(f"{name}_shape")), name, "left")
    rows = rows.withColumn("shape", F.coalesce("narrow_shape", "wide_shape")).withColumn("base_failed", failed).withColumn("distance", _distance())
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    return rows.select(*[F.col(f"keep_{k}").alias(c) for k, c in enumerate(keep)], *counts, (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FAR)).alias("kept"))


def _shapes(sound: DataFrame) -> DataFrame:
    """Centre and spread of each group that is large enough."""
    sizes = sound.groupBy("group").count().where(F.col("count") >= LEAST_GROUP)
    # By chance, not by content, so that copies of one text can't all be chosen.
    subset = sound.withColumn("chance", F.rand(7)).join(sizes, "group").where(F.col("chance") < SUBSET / F.col("count")).select("group", "stats", "n_words", "n_lines", "word_chars")
    first = staged(subset.groupBy("group").applyInArrow(_first_estimate, "group string, shape array<double>"), "first-shapes")
    near = sound.join(first, "group").where(_distance() <= NEAR)
    total = near.groupBy("group").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(F.col("stats")[i]) for i in range(SIZE)]).alias("sums"),
        F.array(*[F.sum(F.col("stats")[i] * F.col("stats")[j]) for i in range(SIZE) for j in range(SIZE)]).alias("products"),
    )
    return staged(total.join(first, "group").mapInArrow(_final_estimate, "group string, shape array<double>"), "shapes")
