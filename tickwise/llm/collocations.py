"""Phrases whose words occur together more often than their parts would by chance.

Counting goes through prefix-free parsing. Pieces of text are cut into chunks wherever
the content asks for it, so equal passages are cut alike wherever they stand, and
the dictionary of distinct chunks with their frequencies is smaller than the text.
Neighbouring chunks overlap by one word less than the longest phrase. Phrases are then
counted inside distinct chunks only, weighted by frequency; one that starts in an
overlap belongs to the later chunk, so each occurrence counts once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import staged
from tickwise.llm.text import mapped, mixed, slices, windows

#: One word run in so many starts a new chunk.
TRIGGER = 64
#: Text to parse at once, about.
TEXT_BYTES = 2 << 20

_BREAK = b"."
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 9 * _BREAK)


#: 64-bit numbers for bytes, and a multiplier with its inverse, which together make up a word's hash.
_BYTES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
#: Bits of a phrase's hash that tell frequent ones apart, and those of the largest filter made of them (64 MB).
_KEY_BITS, _FILTER_BITS = 40, 29


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(n, _STEP, np.uint64)), np.cumprod(np.full(n, _BACK, np.uint64))


class _Words:
    """Where the words of a text without upper case start and end, in which piece each is, and 64-bit hashes of them."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        is_break, blank = codes == ord(_BREAK), (codes == ord(" ")) | (codes == ord("\t"))
        edges = np.flatnonzero(np.diff(is_break | blank, prepend=True, append=True))
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(is_break)[self.start]
        up, down = _powers(1 << len(data).bit_length())
        sums = np.append(np.uint64(0), np.cumsum(_BYTES[codes] * up[: len(data)]))
        self.hashes = mixed((sums[self.end] - sums[self.start]) * down[self.start])


def _joined(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts of a column as pieces of one, and where each text ends."""
    texts = pc.fill_null(column.cast(pa.binary()), b"")
    whole = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    return pc.binary_join(whole, _BREAK)[0].as_py().translate(_LOWER), np.cumsum(pc.binary_length(texts).to_numpy() + 1)


def _chunks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """The chunks of each text; ``cut`` says that the piece goes on in the next one, which overlaps."""
    overlap = longest - 1
    for batch in slices(batches, "text", TEXT_BYTES):
        data, text_ends = _joined(batch.column("text"))
        words = _Words(data)
        if not len(words.start):
            continue
        # A run of words whose hash asks for it ends one chunk and starts the next, unless it starts the piece.
        asks = windows(words.hashes, overlap) % np.uint64(TRIGGER) == 0
        n, piece = len(words.start), words.piece
        first = np.diff(piece, prepend=-1) != 0
        asks = np.flatnonzero(asks & ~first[: len(asks)] & (piece[: len(asks)] == piece[overlap - 1 :]))
        begin = np.union1d(np.flatnonzero(first), asks)
        cut = np.append(piece[begin[1:]] == piece[begin[:-1]], False)
        last = np.append(begin[1:], n) - 1 + overlap * cut
        # Words lie one space apart in the dictionary.
        apart = (words.start[1:] - words.end[:-1] != 1) | (np.frombuffer(data, np.uint8)[words.end[:-1]] != ord(" "))
        wide = np.append(0, np.cumsum(apart))
        odd = wide[last] != wide[begin]
        chunks = [b" ".join(data[a:b].split()) if o else data[a:b] for a, b, o in zip(words.start[begin].tolist(), words.end[last].tolist(), odd.tolist(), strict=True)]
        langs = batch.column("lang").take(pa.array(np.searchsorted(text_ends, words.start[begin], side="right")))
        yield pa.RecordBatch.from_arrays([langs, pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(cut)], names=["lang", "chunk", "cut"])


class _Phrases:
    """The phrases that chunks own, by size: those that start before the overlap with the next chunk."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        self.data, ends = _joined(batch.column("chunk"))
        self.words = _Words(self.data)
        chunk = self.words.piece
        after = np.cumsum(np.bincount(chunk, minlength=len(ends)))  # the first word after each chunk
        cut = batch.column("cut").to_numpy(zero_copy_only=False)
        self.own = np.arange(len(chunk)) < (after - (longest - 1) * cut)[chunk]
        self.room = after[chunk] - np.arange(len(chunk))
        self.weight = batch.column("n").to_numpy()[chunk]
        langs = batch.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[chunk]
        self.salt = np.array([crc32(x.encode()) for x in self.langs.to_pylist()], np.uint64)[self.lang] << np.uint64(32)

    def hashes(self, size: int, own: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """First words of the phrases of ``size`` words, and the phrases' hashes, which depend on the language."""
        at = np.flatnonzero(self.own & (self.room >= size) if own else self.room >= size)
        return at, mixed(windows(self.words.hashes, size)[at] ^ self.salt[at])


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))[: len(keys)]
    return order[new], np.add.reduceat(weights[order], new) if len(new) else weights[:0]


def _keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _KEY_BITS)).astype(np.int64)


class _Frequent:
    """Tells by their hashes which phrases may be frequent; it forgets none that are."""

    def __init__(self, bits: Broadcast | None):
        self.bits = np.frombuffer(bits.value, np.uint8) if bits else None

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.ones(len(hashes), dtype=bool)
        bit = _keys(hashes) % (8 * len(self.bits))
        return (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _likely_keys(batches: Iterator[pa.RecordBatch], longest: int, size: int, shorter: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Hashes of phrases of ``size`` words with their weighted counts in each batch of chunks, if both phrases one word shorter may be frequent."""
    frequent = _Frequent(shorter)
    for batch in slices(batches, "chunk", TEXT_BYTES):
        phrases = _Phrases(batch, longest)
        at, hashes = phrases.hashes(size)
        if size > 1:
            likely = np.zeros(len(phrases.room), dtype=bool)
            inner, found = phrases.hashes(size - 1, own=False)
            likely[inner] = frequent(found)
            both = likely[at] & likely[at + 1]
            at, hashes = at[both], hashes[both]
        keys = _keys(hashes)
        first, total = _summed(keys, phrases.weight[at])
        yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(total)], names=["key", "n"])


def _likely_phrases(batches: Iterator[pa.RecordBatch], longest: int, bits: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    """Phrases that may be frequent with their weighted counts in each batch of chunks; the empty one counts all words."""
    frequent = [_Frequent(x) for x in bits]
    for batch in slices(batches, "chunk", TEXT_BYTES):
        phrases = _Phrases(batch, longest)
        words = phrases.words
        total = np.bincount(phrases.lang[phrases.own], phrases.weight[phrases.own], len(phrases.langs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([phrases.langs, pa.array([""] * len(total), pa.string()), pa.array(total)], names=["lang", "phrase", "n"])
        for size in range(1, longest + 1):
            at, hashes = phrases.hashes(size)
            likely = frequent[size - 1](hashes)
            at, hashes = at[likely], hashes[likely]
            first, total = _summed(hashes, phrases.weight[at])
            at = at[first]
            texts = [phrases.data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at + size - 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([phrases.langs.take(pa.array(phrases.lang[at])), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total)], names=["lang", "phrase", "n"])


def _filter_of(keys: DataFrame) -> Broadcast:
    """A bit for each key, for all tasks; at most 64 MB, however many keys there are."""
    bits = min(_FILTER_BITS, max(15, (16 * keys.count()).bit_length()))
    bit = F.col("key") % F.lit(1 << bits)
    parts = keys.groupBy((bit / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits")).collect()
    found = np.zeros((1 << bits) // 8, np.uint8)
    for r in parts:
        found[4096 * r.part : 4096 * (r.part + 1)] = np.frombuffer(r.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(found.tobytes())


def phrase_counts(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and each language's number of words.

    Phrases come as ``lang``, ``phrase``, their number of ``words`` and their count ``n``.
    A phrase is no more frequent than any phrase in it. So hashes are counted first, from
    single words up, each time only those of phrases made of frequent ones. Phrases are
    written out and counted at last, if their hashes are frequent.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = mapped(docs, lambda batches: _chunks(batches, longest), "lang string, chunk string, cut boolean")
    dictionary = staged(chunks.groupBy("lang", "chunk", "cut").agg(F.count("*").alias("n")), "chunks")
    bits: list[Broadcast] = []
    for size in range(1, longest + 1):
        shorter = bits[-1] if bits else None
        keys = mapped(dictionary, lambda batches, size=size, shorter=shorter: _likely_keys(batches, longest, size, shorter), "key bigint, n bigint")
        bits.append(_filter_of(staged(keys.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"), "keys")))
    phrases = mapped(dictionary, lambda batches: _likely_phrases(batches, longest, bits), "lang string, phrase string, n bigint")
    counts = phrases.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))
    counts = staged(counts.withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))), "phrases")
    return counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("n").alias("total"))


def _part(phrase: str | Column, words: Column) -> Column:
    """The first ``words`` words of a phrase, or its last ones if negative."""
    return F.call_function("substring_index", phrase if isinstance(phrase, Column) else F.col(phrase), F.lit(" "), words)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A-Z count as lower
    case. Punctuation (``.,;:!?``) and line breaks end a piece of text; words lie between
    spaces and tabs. Phrases have 2 to ``longest`` words of one piece and occur at least
    ``least`` times. Cut in two, a phrase that occurs a times, its parts l and r times,
    has a score of a * a / (l * r) in whole millionths, at its weakest cut (the first one on
    ties). A phrase inside a longer one that occurs at least half as often is left out.

    Rows: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, ``l`` and ``r`` at the cut,
    the language's number of words ``n``, and ``score``. Ties go to the more frequent
    phrase, then by bytes. A null language is ``und``. Null and empty texts have no words,
    and repeated rows count each time. Without phrases there are no rows.
    """
    if not 2 <= longest:
        raise ValueError("longest must be 2 or more")
    counts, totals = phrase_counts(docs, longest, least)
    known = counts.select("lang", "phrase", "n")
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = (counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("*", _part("phrase", F.col("k")).alias("left"), _part("phrase", F.col("k") - F.col("words")).alias("right")))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumns({"_over": wide("a") * wide("a") * F.lit(1_000_000), "_under": wide("l") * wide("r")})
              .withColumn("score", F.expr("_over div _under"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # The most frequent longer phrase around each phrase.
    inner = [(start, size) for size in range(2, longest) for start in range(longest - size + 1)]
    inside = F.array(*(F.when(F.col("words") >= start + size, F.when(F.col("words") > size, _part(_part("phrase", F.lit(start + size)), F.lit(-size)))) for start, size in inner)).cast("array<string>")
    around = counts.where("words > 2").select("lang", F.explode(inside).alias("phrase"), "n").dropna(subset=["phrase"]).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < 50 * F.col("a"), F.lit(True)))
    order = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    # First the best of many parts of each language, then the best of those.
    some = left.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
