"""Small tables with odd rows, made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, block string, key int"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(("ka", "to", "mi", "ren", "su", "lo")) for _ in range(r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, a very long text, nulls in each column, repeated rows and ids, clashing extra columns."""
    texts = [(k, prose(k, 60 + k)) for k in range(30)]
    base = prose(1, 200)
    for k in range(30, 45):  # each near copy differs from the first text, and more so from the others
        words = base.split()
        words[5 * (k - 30)] = f"changed{k}"
        texts.append((k, " ".join(words)))
    texts += [(45, base), (46, base.upper()), (46, base.upper()), (47, None), (48, ""), (49, " \n\t "), (50, "one"), (51, "one"), (52, "two words"), (None, base), (None, None), (53, prose(9, 20_000)), (54, "a  b\n\nc é x y 日本 <|endoftext|>"), (3, "another text under a used id")]
    rows = [(i, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else "web", k, "x", k) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
