"""SentencePiece vocabularies: whole texts to piece ids and back.

Encoding finds the pieces with the highest sum of scores by a Viterbi search that
streams. It looks back no further than the longest piece. Whenever all paths that can
still win pass through one boundary, the ids before it are settled and given out, so
memory doesn't grow with the text. In a vocabulary without pieces across words, word
boundaries are such points; words met before are then taken from a bounded memo.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import slices, texts

#: SentencePiece's mark for a space.
SPACE = "▁"
#: How far below the worst piece a character without a piece of its own scores.
UNKNOWN_BELOW = 10.0
_UNKNOWN, _CONTROL, _USER, _BYTE = 2, 3, 4, 6  # kinds of pieces in a model file


class Pieces:
    """The pieces of a model file, with their scores."""

    def __init__(self, path: str, memo: int = 800_000):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if model.normalizer_spec.name != "identity" or model.normalizer_spec.remove_extra_whitespaces or not model.normalizer_spec.add_dummy_prefix:
            raise ValueError("only vocabularies that keep texts as they are and start them with a space are supported")
        self.bytes = {int(x.piece[3:5], 16): k for k, x in enumerate(model.pieces) if x.type == _BYTE}
        self.unknown = next(k for k, x in enumerate(model.pieces) if x.type == _UNKNOWN)
        self.ids = {x.piece: k for k, x in enumerate(model.pieces) if x.type not in (_UNKNOWN, _CONTROL, _BYTE)}
        self.scores = [x.score for x in model.pieces]
        self.found = {x: (self.scores[k], k) for x, k in self.ids.items()}
        self.starts = {x[:k]: None for x in self.ids for k in range(1, len(x))} | self.found  # None: only longer pieces start so
        self.lowest = min(self.scores[k] for k in self.ids.values()) - UNKNOWN_BELOW
        self.longest = max(map(len, self.ids))
        self.content = [bytes([int(x.piece[3:5], 16)]) if x.type == _BYTE else b"" if x.type == _CONTROL else "⁇".encode() if x.type == _UNKNOWN else x.piece.replace(SPACE, " ").encode() for x in model.pieces]
        self.by_word = not any(SPACE in x.lstrip(SPACE) or "\n" in x for x in self.ids)
        self.memo: dict[str, bytes] = {}
        self.limit = memo

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text in which spaces are already marked, each as soon as it is settled."""
        found, longest = self.found, self.longest
        best, back = {0: 0.0}, {}  # by position: score of the best path, and its last piece's start and id
        settled, check = 0, 4 * longest
        for end in range(1, len(text) + 1):
            top = None
            for start in range(max(settled, end - longest), end):
                piece = found.get(text[start:end])
                if piece is not None and (top is None or best[start] + piece[0] > top[0]):
                    top = (best[start] + piece[0], start, piece[1])
            if top is None or text[end - 1] not in found and top[0] < best[end - 1] + self.lowest:
                top = (best[end - 1] + self.lowest, end - 1, -1)
            best[end], back[end] = top[0], top[1:]
            if end - settled >= check or end == len(text):
                # Paths that can still win end within the longest piece from here; follow them back to where they meet.
                live = {end} if end == len(text) else set(range(max(settled, end - longest + 1), end + 1))
                while len(live) > 1:
                    last = max(live)
                    live.remove(last)
                    live.add(back[last][0] if last > settled else settled)
                (meet,) = live
                yield from self._between(text, settled, meet, back)
                for k in range(settled, meet):
                    best.pop(k, None)
                    back.pop(k, None)
                low = best[meet]
                best = {k: v - low for k, v in best.items()}
                check = 4 * longest if meet > settled else 2 * check
                settled = meet

    def word(self, text: str) -> list[int]:
        """The same ids as from ``stream``, for a text short enough to search at once."""
        size, starts = len(text), self.starts
        best, back = [float("-inf")] * (size + 1), [(0, -1)] * (size + 1)
        best[0] = 0.0
        for start in range(size):
            so_far = best[start]
            if text[start] not in self.found and so_far + self.lowest > best[start + 1]:
                best[start + 1], back[start + 1] = so_far + self.lowest, (start, -1)
            for end in range(start + 1, size + 1):
                piece = starts.get(text[start:end], False)
                if piece is False:
                    break
                if piece is not None and so_far + piece[0] > best[end]:
                    best[end], back[end] = so_far + piece[0], (start, piece[1])
        return list(self._between(text, 0, size, back))

    def _between(self, text: str, start: int, end: int, back: dict[int, tuple[int, int]] | list[tuple[int, int]]) -> Iterator[int]:
        path = []
        while end > start:
            before, piece = back[end]
            path.append((before, end, piece))
            end = before
        for before, end, piece in reversed(path):
            if piece >= 0:
                yield piece
            elif self.bytes:
                yield from (self.bytes[b] for b in text[before:end].encode("utf-8", "surrogatepass"))
            else:
                yield self.unknown

    def encode(self, text: str) -> bytes:
        """Ids of a text, as 32-bit integers."""
        if not text:
            return b""
        if not self.by_word or "  " in text or SPACE in text or text[0] == " " or "\0" in text:
            return array("i", self.stream(SPACE + text.replace(" ", SPACE))).tobytes()
        words = (SPACE + text.replace("\n", "\0\n\0").replace(" ", "\0" + SPACE)).split("\0")
        memo = self.memo
        for word in [x for x in set(words) if x not in memo]:
            if len(memo) >= self.limit:
                self.memo = memo = {}
                return self.encode(text)
            memo[word] = array("i", self.word(word) if len(word) <= 64 else self.stream(word)).tobytes()
        return b"".join(map(memo.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; marks of spaces become spaces."""
        return b"".join(map(self.content.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """The vocabulary that all tasks of a Python worker share."""
    return Pieces(path)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    vocabulary = pieces(path)
    for batch in slices(batches, "text"):
        found = [vocabulary.encode(x) for x in texts(batch)]
        ends = array("i", [0])
        for x in found:
            ends.append(ends[-1] + len(x) // 4)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(found))])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    vocabulary = pieces(path)
    for batch in batches:
        lists = batch.column("ids")
        values, ends = np.asarray(lists.values), np.asarray(lists.offsets)
        found = [vocabulary.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(found, pa.string())], names=["doc_id", "ids", "text"])


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` for each row of ``docs``, whose other columns are ignored.

    ``model`` is a SentencePiece file. A null or empty text has no ids. Characters
    without a piece become their bytes, or the unknown id in a vocabulary without bytes. Of equal
    paths the one whose last piece starts first wins.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(lambda b: _encode(b, model), "doc_id bigint, ids array<int>")


def decode(ids: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text`` for each row of ``doc_id`` and ``ids``; null ids are an empty text.

    Decoding what ``encode`` gave returns the text as it was, but for a U+2581, which
    stands for a space in SentencePiece and comes back as one.
    """
    return ids.select("doc_id", "ids").mapInArrow(lambda b: _decode(b, model), "doc_id bigint, ids array<int>, text string")
