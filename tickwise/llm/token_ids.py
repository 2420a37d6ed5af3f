"""Token ids of whole texts, by the tokenizers library."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text to encode at once, about; its columns of words and ids take some ten times as much.
TEXT_BYTES = 2 << 20
#: Words that go through the library at once; it keeps about a hundred bytes for each token of a text.
LINES = 4_096
#: A space or line break alone between other characters: a token boundary comes before it, and one after a line break.
_SPACE, _LINE_BREAK = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"(?<=\S)\n(?=\S)")
_WHITE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
#: Marks never join a letter before them; an apostrophe may.
_MARK = r"([A-Za-z])([.,;:!?#*$%&])"


class TokenIds:
    """Encodes texts; words seen before are taken from a bounded memo.

    A byte-level tokenizer splits a text before each single space and around
    each single line break before it merges bytes, so the ids of a text are
    those of its words in turn. Texts are split and words looked up by column,
    without a Python object for each word. Runs of white space stay inside the word
    they are in. Texts with special tokens and other kinds of tokenizer are encoded whole.
    """

    def __init__(self, path: str, memo: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        # Asked of the tokenizer: parsing its file here would leave some 30 MB with the process.
        self.tokenizer = made = Tokenizer.from_file(path)
        before = made.pre_tokenizer
        self.by_word = (
            isinstance(before, pre_tokenizers.ByteLevel)
            and before.use_regex
            and not before.add_prefix_space
            and made.normalizer is None
            and made.truncation is None
            and made.padding is None
        )
        self.unsplit = ["\0", *(x.content for x in made.get_added_tokens_decoder().values())]
        line_break = self._library("\n")
        self.line_break = line_break[0] if len(line_break) == 1 else None
        self.limit = memo
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def _library(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learned(self, words: pa.Array) -> pa.Array:
        """Most words go through the library as lines of one text: a line break is a token of its own as well."""
        # The space that most words begin with stays with its word after a line break; other white space may not.
        alone = np.asarray(pc.match_substring_regex(words, rf"^$|^ {_WHITE}|{_WHITE}$|\n"))
        alone = alone | np.asarray(pc.match_substring_regex(words, f"^{_WHITE}")) & ~np.asarray(pc.starts_with(words, " "))
        if self.line_break is None:
            alone = np.full(len(words), True)
        found, order = [], []
        lines = np.flatnonzero(~alone)
        for start in range(0, len(lines), LINES):
            rows = lines[start : start + LINES]
            ids = self._library("\n".join([*words.take(pa.array(rows)).to_pylist(), ""]))
            breaks = ids == self.line_break
            if breaks.sum() != len(rows):
                alone[rows] = True
                continue
            ends = np.flatnonzero(breaks) - np.arange(len(rows))
            found.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids[~breaks])))
            order.append(rows)
        rows = np.flatnonzero(alone)
        found.append(pa.array([self._library(x) for x in words.take(pa.array(rows)).to_pylist()], pa.list_(pa.uint32())))
        order.append(rows)
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate(order))))

    def _known(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. When the memo is full, words other than these are forgotten."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        if len(new):
            if len(self.words) + len(new) > self.limit:
                kept = at.drop_null()
                self.words, self.ids = self.words.take(kept), self.ids.take(kept)
                at = pc.index_in(words, value_set=self.words)
            places = pa.array(np.arange(len(self.words), len(self.words) + len(new), dtype=np.int32))
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self._learned(new)])
            at = pc.replace_with_mask(at, at.is_null(), places)
        return self.ids.take(at)

    def _joined(self, lists: pa.Array, ids_of) -> pa.Array:
        """For each list of strings the ids of all its strings; ``ids_of`` gives those of distinct ones."""
        coded = lists.flatten().dictionary_encode()
        ids = ids_of(coded.dictionary).take(coded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text its ids; a null has none."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        whole = np.full(len(texts), not self.by_word)
        for x in self.unsplit:
            whole |= np.asarray(pc.match_substring(texts, x))
        runs = np.asarray(pc.match_substring_regex(texts, _WHITE + _WHITE)) & ~whole
        parts = pc.replace_substring(pc.replace_substring(pc.if_else(pa.array(whole | runs), "", texts), "\n", "\0\n\0"), " ", "\0 ")
        if runs.any():
            marked = [_LINE_BREAK.sub("\0\n\0", _SPACE.sub("\0 ", x)) for x in texts.filter(pa.array(runs)).to_pylist()]
            parts = pc.replace_with_mask(parts, pa.array(runs), pa.array(marked, pa.string()))
        bare = lambda words: self._joined(pc.split_pattern(pc.replace_substring_regex(words, _MARK, "\\1\0\\2"), "\0"), self._known)
        found = self._joined(pc.split_pattern(parts, "\0"), bare)
        values, ends = np.asarray(found.values), found.offsets.to_pylist()
        out = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for k in np.flatnonzero(whole).tolist():
            out[k] = self._library(texts[k].as_py())
        return out


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TokenIds:
    """The encoder that all tasks of a Python worker share."""
    return TokenIds(path)
