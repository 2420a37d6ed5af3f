"""Quality of documents, learned from simple rules instead of labels.

Several rules vote on each document: good, bad or no vote. Expectation-maximisation
over the counts of all vote patterns estimates how often each rule votes for either
kind, and from that how likely a pattern is good. These likelihoods then train a linear
scorer on hashed byte trigrams, which also judges texts on which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import mapped, slices, texts

#: Documents that the scorer is trained on, about, half of them likely good and half likely bad; its number of features.
SAMPLE, FEATURES = 5000, 2048
#: Rules call a good document bad at most this often; without that bound, a fault that one rule alone sees would pass for its error.
MOST_FALSE = 0.002
#: Trigrams of no kind added to each text, so that a few of them don't decide.
PADDING = 100
_SYMBOLS, _UPPER, _LOWER, _MARKS = b"#*$%&|<>^~=+_{}[]\\", bytes(range(65, 91)), bytes(range(97, 123)), b"!?"

#: Each rule's measure, the most that it calls good and the least that it calls bad.
RULES = {
    "symbols for each word": (0.05, 0.3),
    "share of capitals among letters": (0.15, 0.4),
    "exclamation and question marks for each word": (0.05, 0.3),
    "share of words equal to the one before": (0.05, 0.3),
    "share of lines without a letter or number": (0.1, 0.5),
    "characters for each word, beyond 12": (1.0, 8.0),
}


def measures(text: str) -> tuple[float, ...]:
    """The values that the rules of ``RULES`` judge, in their order."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    without = lambda dropped: len(data) - len(data.translate(None, dropped))
    upper, lower = without(_UPPER), without(_LOWER)
    lines = [x for x in text.split("\n") if x]
    n = max(1, len(words))
    return (
        without(_SYMBOLS) / n,
        upper / max(1, upper + lower),
        without(_MARKS) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(not any(map(str.isalnum, x)) for x in lines) / max(1, len(lines)),
        max(0.0, len(text) / n - 12),
    )


def votes(text: str) -> int:
    """A digit to base 3 for each rule: 0 no vote, 1 good, 2 bad. Texts without a word get no votes."""
    if not text.strip():
        return 0
    return sum(3**k * (1 if x <= good else 2 if x >= bad else 0) for k, (x, (good, bad)) in enumerate(zip(measures(text), RULES.values(), strict=True)))


def trigrams(text: str) -> np.ndarray:
    """A feature number for each run of three bytes; short texts are padded with spaces."""
    x = np.frombuffer(text.encode("utf-8", "surrogatepass").ljust(3), dtype=np.uint8).astype(np.uint32)
    return ((x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(21)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        patterns, n = np.unique([votes(x) for x in texts(batch)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.int32()), pa.array(n, pa.int64())], names=["pattern", "n"])


def _features(batches: Iterator[pa.RecordBatch], shares: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Patterns and features of texts whose ``chance`` is below the share of their pattern."""
    for batch in slices(batches, "text"):
        found = [(pattern, x) for x, chance in zip(texts(batch), batch.column("chance").to_pylist(), strict=True) if chance < shares[pattern := votes(x)]]
        rows = [(np.bincount(codes := trigrams(x), minlength=FEATURES) / (len(codes) + PADDING)).astype(np.float32).tobytes() for _, x in found]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int32()), pa.array(rows, pa.binary())], names=["pattern", "features"])


def good_patterns(counts: dict[int, int], rounds: int = 50) -> np.ndarray:
    """How likely each vote pattern is good, as rules that err independently explain the counts."""
    patterns = np.arange(3 ** len(RULES))
    digits = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    n = np.zeros(len(patterns))
    for pattern, number in counts.items():
        n[pattern] = number
    bad = (digits == 2).sum(axis=1)
    good = np.where(bad > 0, 0.1**bad, 0.9)  # a start: one bad vote outweighs good ones
    hit = digits[:, :, None] == np.arange(3)
    for _ in range(rounds):
        share = (n @ good + 1) / (n.sum() + 2)
        rates = [(np.einsum("p,prv->rv", n * side, hit) + prior) for side, prior in ((good, (0.5, 2.0, 0.1)), (1 - good, (0.5, 0.5, 0.5)))]
        rates = [r / r.sum(axis=1, keepdims=True) for r in rates]
        rates[0][:, 2] = np.minimum(rates[0][:, 2], MOST_FALSE)
        logs = [np.einsum("prv,rv->p", hit, np.log(r)) for r in rates]
        good = 1 / (1 + np.exp(np.clip(np.log((1 - share) / share) + logs[1] - logs[0], -50, 50)))
    return good


def train(x: np.ndarray, target: np.ndarray, weight: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft targets; each row counts ``weight`` times."""
    weight = (weight / weight.sum()).astype(np.float32)
    middle = weight @ x
    scale = 1 / (np.sqrt(weight @ (x - middle) ** 2) + 1e-4)
    x = (x - middle) * scale
    w, step, speed, bias = np.zeros(x.shape[1], dtype=np.float32), np.float32(0.02), np.zeros(x.shape[1], dtype=np.float32), 0.0
    for _ in range(rounds):
        off = ((1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - target) * weight).astype(np.float32)
        speed = 0.9 * speed + off @ x + np.float32(decay) * w
        w, bias = w - step * speed, bias - float(off.sum())
    return (w * scale).astype(np.float64), float(bias - (w * scale) @ middle)


def fit(docs: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """A scorer for texts like those of ``docs``: votes are counted over all of them, weights trained on about ``sample``.

    Likely good and likely bad documents are drawn apart and weighted back to their true
    shares, so that rare bad ones are learned from too.
    """
    docs = docs.select("text")
    counts = {r["pattern"]: r["n"] for r in mapped(docs, _vote, "pattern int, n bigint").groupBy("pattern").agg(F.sum("n").alias("n")).collect()}
    good = good_patterns(counts)
    n = np.zeros(len(good))
    n[[*counts]] = [*counts.values()]
    kinds = good > 0.5, good <= 0.5
    sizes = [n[kind].sum() for kind in kinds]
    if not all(sizes):  # nothing to tell apart
        return np.zeros(FEATURES), 1.0
    shares = np.zeros(len(good))
    for kind, size in zip(kinds, sizes, strict=True):
        shares[kind] = min(1.0, sample / 2 / size)
    some = mapped(docs.withColumn("chance", F.rand(7)), lambda b: _features(b, shares), "pattern int, features binary").toArrow()
    patterns = some.column("pattern").to_numpy()
    x = np.frombuffer(b"".join(some.column("features").to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
    return train(x, good[patterns], 1 / shares[patterns])


def quality(scorer: tuple[np.ndarray, float]):
    """A function of a text column: how likely the text is good, from 0 to 1.

    Null, empty and blank texts hold nothing to learn from and score 0.
    """
    weights, bias = scorer

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = []
        for text in column:
            text = text.as_py() or ""
            out.append(1 / (1 + np.exp(-np.clip(weights[codes := trigrams(text)].sum() / (len(codes) + PADDING) + bias, -50, 50))) if text.strip() else 0.0)
        return pa.array(out, pa.float64())

    return score


def with_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``quality``, of which 0.5 and more is good; every text is scored whole.

    Only ``text`` is looked at. Repeated rows count each time and score the same. Where the
    rules find no bad document, or no good one, all texts with a word are good. A table that
    has a column ``quality`` gets it replaced. An empty table stays empty.
    """
    return docs.withColumn("quality", quality(fit(docs, sample))("text"))
