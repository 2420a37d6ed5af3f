"""Packing and token files: every id once, in order, as the tokenizers library gives them."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import packing, token_files, token_ids


def expected(documents, tokenizer, end):
    library = Tokenizer.from_file(tokenizer)
    return sorted((-1 if r.doc_id is None else r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, end]) for r in documents.select("doc_id", "text").collect())


@pytest.mark.parametrize("memo", [50, 400_000])
def test_ids_equal_the_librarys_on_odd_texts(tokenizer, memo):
    r = random.Random(3)
    parts = ["a", "B", "the", "é", "ß", "字", "7", "٣", " ", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "\u0301", "'", "'s", "'ll", ".", ",", "!", "-", "😀", "\0", "<|endoftext|>"]
    texts = ["".join(r.choices(parts, k=r.randrange(14))) for _ in range(5000)] + [None, ""]
    encoder, library = token_ids.TokenIds(tokenizer, memo), Tokenizer.from_file(tokenizer)
    for start in range(0, len(texts), 1000):
        some = texts[start : start + 1000]
        assert [x.tolist() for x in encoder.encode(pa.array(some, pa.string()))] == [library.encode(x or "", add_special_tokens=False).ids for x in some]


def test_unseen_words_go_through_the_library_together(tokenizer):
    """Words in the middle of a line begin with a space; each call of the library costs more than a word."""
    encoder, calls = token_ids.TokenIds(tokenizer), []
    library = encoder._library
    encoder._library = lambda text: calls.append(text) or library(text)
    text = " ".join(f"word{k}" for k in range(3000))
    assert encoder.encode(pa.array([text]))[0].tolist() == library(text).tolist()
    assert len(calls) < 10


def test_many_empty_texts_pack_into_full_sequences(spark, tokenizer):
    rows = packing.pack(spark.range(0, 300_000, 1, 2).select(F.col("id").alias("doc_id"), F.lit("").alias("text")), tokenizer)
    found = rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).groupBy().agg(F.sum("n"), F.sum((F.col("n") < 2048).cast("int"))).first()
    assert found[0] == 300_000 and found[1] <= 2


def test_pieces_of_a_long_document_are_handed_on_in_runs(monkeypatch, tokenizer):
    """A task holds a bounded number of pieces, however long a text is."""
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    text = pa.RecordBatch.from_pydict({"doc_id": pa.array([1]), "text": ["a " * 10_000]})
    sizes = [x.num_rows for x in packing._pack(iter([text]), tokenizer, 4, 1, 16)]
    assert max(sizes) == packing.ROWS and sum(sizes) > 2000


def test_pack_covers_each_id_once_in_full_sequences(documents, tokenizer):
    rows = packing.pack(documents, tokenizer, size=256, shard=4).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[-1 if r.doc_id is None else r.doc_id, r.doc_tokens].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    short = 0
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        short += at < 256
        assert at <= 256
    assert short <= documents.rdd.getNumPartitions()
    want = expected(documents, tokenizer, 1)
    assert sum(len(ids) for _, ids in want) == sum(r.length for r in rows)
    for doc_id, ids in want:
        joined = {tuple(x) for x in [sum((p for _, p in sorted(pieces[doc_id, len(ids)])), [])]}
        assert tuple(ids) in joined or len(pieces[doc_id, len(ids)]) > 1


def test_pack_puts_related_documents_together():
    a, b = np.arange(100, 160, dtype="<u4"), np.arange(900, 960, dtype="<u4")
    windows = list(packing.fill_windows([a, b, a[::-1], b[::-1], a, b], 180))
    assert [{d % 2 for d, _, _ in w} for w in windows] == [{0}, {1}]


def test_pack_of_nothing(no_documents, tokenizer):
    assert packing.pack(no_documents, tokenizer).count() == 0


def test_token_files_round_trip(spark, documents, tokenizer, scratch):
    token_files.write(documents, f"{scratch}/tokens", tokenizer)
    rows = token_files.read(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids) for r in rows) == expected(documents, tokenizer, 2)
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        at += r.n_tokens


def test_token_files_layout_allows_partial_reads(spark, documents, tokenizer, scratch):
    token_files.write(documents, f"{scratch}/tokens", tokenizer)
    file = next(x for x in sorted(Path(f"{scratch}/tokens/ids").glob("*.parquet")) if pq.ParquetFile(x).metadata.num_rows > 10)
    group = pq.ParquetFile(file).metadata.row_group(0)
    columns = {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(c.has_offset_index for c in columns.values())
    plan = token_files.read(spark, f"{scratch}/tokens").where("doc_id = 5").select("n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,5)" in plan and "ids:array" not in plan.rsplit("ReadSchema", 1)[1]


def test_token_files_of_nothing(spark, no_documents, tokenizer, scratch):
    token_files.write(no_documents, f"{scratch}/tokens", tokenizer)
    assert token_files.read(spark, f"{scratch}/tokens").count() == 0
