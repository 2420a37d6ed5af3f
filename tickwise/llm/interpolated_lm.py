"""Log probability of texts under an interpolated word n-gram model.

A word's probability after the two words before it mixes the maximum-likelihood estimates
from runs of three and two words with its smoothed share of all words. The mixture weights
depend on how often the context was seen. Expectation-maximisation learns them on texts
held out from the estimates.

Texts are gathered into slices of a few megabytes. A slice asks for the counts of its distinct
n-grams, known by hashes, and gets them back in the same order: n-grams are dealt
into parts by hash, and a part adds up what all slices have counted. A frequent n-gram thus
comes once from a slice, and a task holds one slice or one part at a time, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import staged
from tickwise.llm.text import WordHashes, mapped, slices, texts, windows

#: Stands for the end of a text, and twice for what comes before it; no word holds a space.
END = b" "
#: Added to each word's count.
ADDED = 0.1
#: Bytes of text in a slice, about, and the number of parts that even small inputs are dealt into.
SLICE_BYTES, LEAST_PARTS = 8 << 20, 48
#: Keys from here on are single words.
WORDS = np.uint64(1 << 63)
#: Context buckets: 1 to 63 for runs of two words, from 64 for single words, the last for unseen ones.
BUCKETS = 128
#: Steps in which a doubling of probability is told apart when weights are learned.
STEPS = 8


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte: all lowest bytes first, so that the empty upper ones take no room."""
    return len(values).to_bytes(8, "little") + pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd"), np.uint8).reshape(8, n).T.copy().view("<u8").reshape(-1)


def _gathered(batches: Iterator[pa.RecordBatch], last: int) -> Iterator[pa.RecordBatch]:
    """Slices of texts, those of the last fold apart."""
    number = TaskContext.get().partitionId() << 32
    schema = pa.schema([("slice", pa.int64()), ("held", pa.bool_()), ("doc_ids", pa.list_(pa.int64())), ("folds", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int64())), ("text", pa.binary())])
    waiting: dict[bool, list] = {False: [], True: []}
    size = {False: 0, True: 0}

    def row(held: bool) -> pa.RecordBatch:
        ids, folds, own = zip(*waiting[held], strict=True)
        values = [number, held, ids, folds, [len(x) for x in own], pa.compress(b"".join(own), "zstd", asbytes=True)]
        waiting[held], size[held] = [], 0
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(values, schema.types, strict=True)], schema=schema)

    for batch in slices(batches, "text"):
        for doc_id, fold, text in zip(batch.column("doc_id").to_pylist(), batch.column("fold").to_pylist(), texts(batch), strict=True):
            own = text.encode("utf-8", "surrogatepass")
            held = fold == last
            if waiting[held] and size[held] + len(own) > SLICE_BYTES:
                yield row(held)
                number += 1
            waiting[held].append((doc_id, fold, own))
            size[held] += len(own) + 64
    for held in waiting:
        if waiting[held]:
            yield row(held)
            number += 1


class Tokens:
    """The tokens of a slice, each with the keys of the runs of one, two and three words that end in it.

    Runs of several words keep ``bits`` bits of their hashes.
    """

    def __init__(self, part: dict, bits: int):
        hashes = WordHashes()
        end = np.array([hashes[END]], dtype=np.uint64)
        ends = np.cumsum(part["sizes"])
        text = pa.decompress(part["text"], int(ends[-1]), "zstd", asbytes=True)
        words = [hashes.of(text[b - n : b].lower().split()) for n, b in zip(part["sizes"], ends, strict=True)]
        padded = np.concatenate([x for own in words for x in (end, end, own, end)])
        self.sizes = np.array([len(own) + 1 for own in words])
        self.starts = np.cumsum(self.sizes) - self.sizes
        at = np.arange(self.sizes.sum()) + 2 * (np.repeat(np.arange(len(words)), self.sizes) + 1)
        one, kept = np.uint64(1), np.uint64((1 << 63) - (1 << (63 - bits)))
        runs = np.concatenate([padded[at] >> one | WORDS, windows(padded, 2)[at - 1] >> one & kept, windows(padded, 3)[at - 2] >> one & kept])
        self.keys, places = np.unique(runs, return_inverse=True)
        self.places = places.reshape(3, -1)
        self.end = np.searchsorted(self.keys, end[0] >> one | WORDS)

    def counts(self, of_keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each token, counts of the runs of one, two and three words, and of the one and two words before it."""
        one, two, three = of_keys[self.places].astype(float)
        before = [np.concatenate([[0.0], x[:-1]]) for x in (one, two)]
        for x in before:
            x[self.starts] = of_keys[self.end]  # every text starts after the same two ends
        return one, two, three, *before


def _asked(batches: Iterator[pa.RecordBatch], parts: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each slice by part, with their numbers in training texts; single words come last."""
    edges = np.array([(k << 63) // parts for k in range(2 * parts)], dtype=np.uint64)
    for batch in batches:
        for k in range(len(batch)):
            own = batch.slice(k, 1).to_pylist()[0]
            tokens = Tokens(own, bits)
            training = np.repeat(np.array(own["folds"]) != 0, tokens.sizes)
            n = np.bincount(tokens.places.reshape(-1), np.tile(training, 3), len(tokens.keys))
            cuts = [*np.searchsorted(tokens.keys, edges), len(tokens.keys)]
            rows = [(k, packed(np.diff(tokens.keys[a:b], prepend=np.uint64(0))), packed(n[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            part, keys, numbers = zip(*rows, strict=True)
            columns = [pa.array([own["slice"]] * len(rows), pa.int64()), pa.array([own["held"]] * len(rows)), pa.array(part, pa.int64()), pa.array(keys, pa.binary()), pa.array(numbers, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["slice", "held", "part", "keys", "n"])


def _answered(key: tuple, asked: pa.Table) -> pa.Table:
    """For each slice, the counts of its n-grams in all training texts, and in those that are not held out."""
    of_held = asked.column("held").to_pylist()
    keys = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in asked.column("keys")]
    n = np.concatenate([unpacked(x.as_py()) for x in asked.column("n")]).astype(float)
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    held = np.repeat(of_held, [len(x) for x in keys])
    total = np.bincount(places, n, len(distinct))
    rest = total - np.bincount(places, n * held, len(distinct))
    words = distinct >= WORDS
    own = np.split(places, np.cumsum([len(x) for x in keys])[:-1])
    once = lambda value: pa.array([int(value)] + [0] * (len(own) - 1), pa.int64())
    return pa.table({
        "slice": asked.column("slice"),
        "held": asked.column("held"),
        "part": asked.column("part"),
        "total": pa.array([packed(total[x]) for x in own], pa.binary()),
        "rest": pa.array([packed(rest[x]) if h else None for h, x in zip(of_held, own, strict=True)], pa.binary()),
        "words": once((words & (total > 0)).sum()),
        "tokens": once(total[words].sum()),
        "rest_tokens": once(rest[words].sum()),
    })


def _estimates(part: dict, answers: pa.Table, column: str, bits: int, size: float) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, their own counts, their context buckets, and their probabilities by one, two and three words."""
    tokens = Tokens(part, bits)
    answers = answers.sort_by("part")
    one, two, three, before_one, before_two = tokens.counts(np.concatenate([unpacked(x.as_py()) for x in answers.column(column)]))
    with np.errstate(divide="ignore"):
        bucket = np.where(before_two > 0, 1 + np.log2(before_two), np.where(before_one > 0, 64 + np.log2(before_one), BUCKETS - 1)).astype(int)
    shares = [(one + ADDED) / size, two / np.maximum(before_one, 1), three / np.maximum(before_two, 1)]
    return tokens, one, bucket, np.stack(shares)


def _held_out(bits: int, size: float) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Held-out tokens by context bucket and by how much likelier two and three words make them than one."""

    def held_out(key: tuple, part: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, bucket, (one, two, three) = _estimates(part.to_pylist()[0], answers, "rest", bits, size)
        with np.errstate(divide="ignore"):
            gains = [np.where(x > 0, np.clip(np.rint(np.log2(x / one) * STEPS), -2000, 2000), -2001).astype(np.int64) + 2001 for x in (two, three)]
        cells, n = np.unique((bucket * 4096 + gains[0]) * 4096 + gains[1], return_counts=True)
        return pa.table({"cell": cells, "n": n.astype(np.int64)})

    return held_out


def mixture(cells: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of one, two and three words for each context bucket, by expectation-maximisation."""
    bucket, gains = cells >> 24, np.stack([(cells >> 12) & 4095, cells & 4095])
    parts = np.stack([np.ones(len(cells)), *np.where(gains > 0, 2.0 ** ((gains - 2001) / STEPS), 0)])
    seen = np.ones((3, BUCKETS), dtype=bool)  # a context never seen has no estimate
    seen[2, 64:] = seen[1, BUCKETS - 1] = seen[2, 0] = False
    weights = seen / seen.sum(axis=0)
    known = np.bincount(bucket, n, BUCKETS) > 0
    for _ in range(rounds):
        mixed = parts * weights[:, bucket]
        mixed *= n / mixed.sum(axis=0)
        new = np.stack([np.bincount(bucket, x, BUCKETS) for x in mixed]).astype(float)
        new[0] += 1e-3  # unseen words stay possible
        weights = np.where(known, new / new.sum(axis=0), weights)
    for k in range(1, BUCKETS - 1):  # more frequent contexts than any held-out one take the weights of the most frequent
        if not known[k] and known[k - 1] and k != 64:
            weights[:, k], known[k] = weights[:, k - 1], True
    return weights


def _scored(bits: int, size: float, weights: np.ndarray) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def scored(key: tuple, part: pa.Table, answers: pa.Table) -> pa.Table:
        own = part.to_pylist()[0]
        tokens, counts, bucket, shares = _estimates(own, answers, "total", bits, size)
        by_text = lambda x: np.add.reduceat(x, tokens.starts)
        return pa.table({
            "doc_id": pa.array(own["doc_ids"], pa.int64()),
            "held_out": np.array(own["folds"]) == 0,
            "n_tokens": tokens.sizes.astype(np.int64),
            "n_known": by_text((counts > 0).astype(np.int64)),
            "base_score": by_text(np.log10(shares[0])),
            "score": by_text(np.log10((shares * weights[:, bucket]).sum(axis=0))),
        })

    return scored


def score(docs: DataFrame, folds: int = 10) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Tokens are the words between ASCII white space with A-Z in lower case, then one end.
    Texts are dealt into ``folds`` by the CRC-32 of their ``doc_id``; fold 0 is held out, and
    the model learns from the rest. The last fold only teaches the mixture weights, then joins the counts.
    ``base_score`` is the log10 probability by smoothed word counts alone,
    ``score`` that of the model. ``n_known`` counts the tokens seen in training.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text is an
    empty one, which is a single end. Rows without an id are held out. Repeated rows count each time.
    Without rows for training every count is 0; without rows the result is empty.
    """
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("bigint").cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", fold.alias("fold"))
    columns = "slice bigint, held boolean, doc_ids array<bigint>, folds array<int>, sizes array<bigint>, text binary"
    gathered = staged(mapped(docs, lambda b: _gathered(b, folds - 1), columns), "slices")
    size = gathered.agg(F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x)), F.lit(0))).first()[0]
    # There are fewer n-grams than bytes, so one in 65,000 at most shares its count with another. Words keep 63 bits.
    parts, bits = LEAST_PARTS + size // SLICE_BYTES, min(63, int(size).bit_length() + 16)

    asked = mapped(gathered, lambda b: _asked(b, parts, bits), "slice bigint, held boolean, part bigint, keys binary, n binary")
    answers = staged(asked.groupBy(F.pmod("part", F.lit(parts)).alias("group")).applyInArrow(
        _answered, "slice bigint, held boolean, part bigint, total binary, rest binary, words bigint, tokens bigint, rest_tokens bigint"), "counts")
    words, total, rest = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "tokens", "rest_tokens")]).first()

    unseen = ADDED * (words + 1)
    held_out = gathered.where("held").groupBy("slice").cogroup(answers.where("held").select("slice", "part", "rest").groupBy("slice"))
    # One row for each cell of a fixed grid, at most.
    cells = held_out.applyInArrow(_held_out(bits, rest + unseen), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = mixture(cells.column("cell").to_numpy(), cells.column("n").to_numpy())

    scored = gathered.groupBy("slice").cogroup(answers.select("slice", "part", "total").groupBy("slice")).applyInArrow(
        _scored(bits, total + unseen, weights), "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
