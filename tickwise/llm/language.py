"""Language of a text, from word frequencies with backoff to character n-grams.

A known word is scored by its log frequency in each language. An unseen word is read
from its start: the longest known n-gram is taken, then shorter ones, each at its own
log frequency. The text gets the language with the highest sum.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import staged
from tickwise.llm.text import slices, texts

#: Documents of each language that a model is fitted on, about, and the longest n-grams.
SAMPLE, LONGEST = 1500, 5
#: Words and n-grams found less than once in so many words of their own language are left out; a language with fewer words keeps all.
RAREST = 150_000
UNKNOWN = "und"


def core(word: str) -> str:
    """The word's letters, with marks such as apostrophes between them."""
    if word.isalpha():
        return word
    at = [k for k, c in enumerate(word) if c.isalpha()]
    return word[at[0] : at[-1] + 1] if at else ""


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words: Counter = Counter()
        for text, lang in zip(texts(batch), batch.column("lang").to_pylist(), strict=True):
            words.update((lang, w) for w in map(core, text.lower().split()) if w)
        found: Counter = Counter()
        for (lang, word), n in words.items():
            if len(word) <= 40:
                found[lang, f" {word} "] += n  # a whole word, apart from n-grams
            for size in range(1, LONGEST + 1):
                for k in range(len(word) - size + 1):
                    found[lang, word[k : k + size]] += n
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()), pa.array(found.values(), pa.int64())], names=["lang", "gram", "n"])


class Model:
    """Log frequencies of words and n-grams, a row for each and a column for each language."""

    def __init__(self, counts: list[tuple[str, str, int]], languages: list[str]):
        self.languages = languages
        column = {lang: k for k, lang in enumerate(languages)}
        self.rows = {gram: k for k, gram in enumerate(dict.fromkeys(gram for _, gram, _ in counts))}
        table = np.zeros((len(self.rows), len(languages)))
        for lang, gram, n in counts:
            table[self.rows[gram], column[lang]] = n
        kind = np.array([0 if gram[0] == " " else len(gram) for gram in self.rows], dtype=int)
        for k in range(LONGEST + 1):  # words, and n-grams of each length, are distributions of their own
            if (kind == k).any():
                part = table[kind == k] + 0.5
                table[kind == k] = np.log(part / part.sum(axis=0))
        self.table = table.astype(np.float32)

    def score(self, word: str) -> np.ndarray:
        row = self.rows.get(f" {word} ")
        if row is not None:
            return self.table[row]
        total, at = np.zeros(len(self.languages), dtype=np.float32), 0
        while at < len(word):
            for size in range(LONGEST, 0, -1):
                row = self.rows.get(word[at : at + size])
                if row is not None:
                    total = total + self.table[row]
                    at += size
                    break
            else:
                at += 1
        return total


class _Seen(dict):
    """Row numbers of words in a growing table of their scores; bounded."""

    def __init__(self, model: Model, limit: int = 300_000):
        super().__init__()
        self.model, self.limit = model, limit
        self.scores = np.zeros((limit, len(model.languages)), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        letters = core(word)
        row = len(self)
        self.scores[row] = self.model.score(letters) if letters else 0
        self[word] = row
        return row

    def sum(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), 50_000):
            part = words[start : start + 50_000]
            if len(self) + len(part) > self.limit:
                self.clear()
            total += self.scores[np.fromiter(map(self.__getitem__, part), dtype=np.int64, count=len(part))].sum(axis=0, dtype=np.float64)
        return total


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    seen = _Seen(model)
    for batch in slices(batches, "text"):
        names, scores = [], []
        for text in texts(batch):
            name, score = UNKNOWN, 0.0
            if model.languages and any(map(str.isalpha, text)):
                total = seen.sum(text.lower().split())
                weights = np.exp(total - total.max())
                name, score = model.languages[int(total.argmax())], float(weights.max() / weights.sum())
            names.append(name)
            scores.append(score)
        kept = [batch.column(c) for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from ``text`` and ``lang``, on about ``sample`` documents of each language, picked by chance."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = labelled.where(F.rand(7) < F.element_at(share, F.col("lang")))
    counts = chosen.mapInArrow(_count, "lang string, gram string, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = staged(counts, "grams")
    words = counts.where(F.col("gram").startswith(" ")).groupBy("lang").agg(F.sum("n").alias("words"))
    found = counts.join(F.broadcast(words), "lang", "left").where(F.col("n") * RAREST >= F.coalesce("words", F.lit(0))).select("lang", "gram", "n").toArrow()
    return Model(list(zip(*(found.column(c).to_pylist() for c in ("lang", "gram", "n")), strict=True)), sorted(sizes))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of ``text``, which alone decides.

    Null texts and those without a letter are ``und`` with a score of 0, and so are all
    texts under a model without languages. Of equal scores the first language in
    alphabetical order wins. ``docs`` may not have columns named like the new ones.
    """
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(lambda b: _predict(b, model), f"{kept}, lang_pred string, score double")
