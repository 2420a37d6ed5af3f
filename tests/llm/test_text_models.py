"""Models of texts: language, probability, quality, outliers and SentencePiece ids."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tickwise.llm import interpolated_lm, language, outliers, pieces, queries, weak_quality

from .conftest import DOCS, prose


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_round_trip(documents, model_file):
    encoded = pieces.encode(documents, model_file)
    found = [(r.doc_id or -1, r.text) for r in pieces.decode(encoded, model_file).collect()]
    assert sorted(found) == sorted((r.doc_id or -1, r.text or "") for r in documents.collect())


def test_pieces_have_the_best_score(model_file):
    """The library in its Viterbi mode, on the same pieces and scores."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    ours = pieces.Pieces(model_file)
    for text in [prose(k, 40) for k in range(20)] + ["Hello, World. 12 é 日本", "x" * 3000, "The\nquick brown fox's"]:
        want = [k for k in library.encode(text)]
        found = np.frombuffer(ours.encode(text), dtype=np.int32).tolist()
        worth = lambda ids: sum(ours.lowest if k in ours.bytes.values() else ours.scores[k] for k in ids)
        assert found == want or worth(found) >= worth(want) - 1e-3 * abs(worth(want))


def test_words_have_the_ids_of_the_stream(model_file):
    ours = pieces.Pieces(model_file)
    for word in prose(3, 500).split() + ["日本é", "x\tÿ", "▁▁▁a", "Éreté,", "ñ"]:
        assert ours.word("▁" + word) == list(ours.stream("▁" + word))


def test_stream_settles_ids_early(model_file):
    ours = pieces.Pieces(model_file)
    text = "▁" + "ab" * 20_000
    stream = ours.stream(text)
    first = [next(stream) for _ in range(10)]
    assert first == list(ours.stream(text))[:10]


def test_language(spark):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "xyzvw"}
    r = random.Random(1)
    make = lambda lang: " ".join("".join(r.choices(letters[lang], k=r.randint(2, 6))) for _ in range(30))
    rows = [(k, make(lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 60)]
    model = language.fit(spark.createDataFrame([*rows, (900, None, "aa"), (901, "zzz", None)], "doc_id bigint, text string, lang string"))
    fresh = [(k, make(lang).upper(), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 20)]
    odd = [(-1, None, "aa"), (-2, "", "aa"), (-3, "12 + 3 _!", "aa"), (None, "éè", None)]
    found = language.predict(spark.createDataFrame(fresh + odd, "doc_id bigint, text string, lang string"), model).collect()
    assert all(0 <= x.score <= 1 for x in found)
    assert np.mean([x.lang == x.lang_pred for x in found if (x.doc_id or -1) >= 0]) > 0.95
    assert {(x.lang_pred, x.score) for x in found if x.doc_id in (-1, -2, -3)} == {("und", 0.0)}


def test_a_rare_language_in_a_large_table(spark):
    """Made-up languages of the same letters, so that only their words tell them apart."""
    r = random.Random(2)
    words = {lang: ["".join(r.choices("abcdefgh", k=7)) for _ in range(n)] for lang, n in (("aa", 300), ("bb", 300), ("rare", 150))}
    make = lambda lang: " ".join(r.choices(words[lang], k=30))
    rows = [(make(lang), lang) for lang in ["aa", "bb"] * 2000 + ["rare"] * 12]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert sum(f" {w} " in model.rows for w in words["rare"]) > 120
    fresh = [(k, make(lang), lang) for k, lang in enumerate(["aa", "bb", "rare"] * 40)]
    found = language.predict(spark.createDataFrame(fresh, "doc_id bigint, text string, lang string"), model)
    right = dict(map(tuple, found.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).collect()))
    assert min(right.values()) > 0.95


def test_language_on_documents_left_out_of_training(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id").where("lang is not null")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_without_training(spark, no_documents):
    model = language.fit(no_documents)
    assert language.predict(spark.createDataFrame([(1, "text")], "doc_id bigint, text string"), model).first().lang_pred == "und"


def test_language_model(documents):
    rows = documents.select("doc_id", "text").collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    held = lambda k: crc32(str(k).encode()) % 10 == 0 if k is not None else True
    counts = Counter(t for r in rows if not held(r.doc_id) for t in tokens(r.text))
    total = sum(counts.values())
    want = []
    for r in rows:
        own = tokens(r.text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        want.append((r.doc_id or -1, held(r.doc_id), len(own), sum(t in counts for t in own), total, round(base, 6)))
    found = interpolated_lm.score(documents).collect()
    assert sorted((r.doc_id or -1, *r[1:5], round(r.base_score, 6)) for r in found) == sorted(want)
    assert all(r.score < 0 for r in found)


def plain_model(rows):
    """Scores by a plain n-gram model: counts in dictionaries, weights learned token by token."""
    fold = lambda k: crc32(str(k).encode()) % 10 if k is not None else 0
    padded = [(fold(r.doc_id), [None, None, *(r.text or "").encode().lower().split(), None]) for r in rows]

    def counted(folds):
        n = Counter()
        for f, own in padded:
            if f in folds:
                for k in range(2, len(own)):
                    n.update([(own[k],), tuple(own[k - 1 : k + 1]), tuple(own[k - 2 : k + 1])])
        return n

    every, some = counted(range(1, 10)), counted(range(1, 9))
    different = sum(len(k) == 1 for k in every)

    def parts(n, total, own, k):
        a, b, c = own[k - 2 : k + 1]
        before_two, before_one = n[a, b] if k > 2 else n[None,], n[b,]
        bucket = ("two", int(math.log2(before_two))) if before_two else ("one", int(math.log2(before_one))) if before_one else None
        return bucket, ((n[c,] + 0.1) / (total + 0.1 * (different + 1)), n[b, c] / max(before_one, 1), n[a, b, c] / max(before_two, 1))

    total, total_some = (sum(v for k, v in n.items() if len(k) == 1) for n in (every, some))
    seen = defaultdict(list)
    for f, own in padded:
        if f == 9:
            for k in range(2, len(own)):
                bucket, p = parts(some, total_some, own, k)
                seen[bucket].append(p)
    weights = {}
    for bucket, p in seen.items():
        p, w = np.array(p), np.full(3, 1 / 3)
        for _ in range(50):
            w = (p * w / (p * w).sum(axis=1, keepdims=True)).sum(axis=0) + [1e-3, 0, 0]
            w /= w.sum()
        weights[bucket] = w

    def scored(own):
        out = 0
        for k in range(2, len(own)):
            bucket, p = parts(every, total, own, k)
            while bucket and bucket not in weights and bucket[1]:
                bucket = (bucket[0], bucket[1] - 1)
            if bucket not in weights:
                return None  # no held-out text has such a context
            out += math.log10(np.dot(weights[bucket], p))
        return out

    return [scored(own) for _, own in padded]


def test_language_model_equals_a_plain_one(spark):
    """Made-up sentences in which words depend on the two before them; some texts are empty."""
    r, follow = random.Random(5), {}
    rows = []
    for doc in range(300):
        own = ["a", "b"]
        for _ in range(r.randint(10, 80)):
            choices = follow.setdefault((own[-2], own[-1]), [f"w{int(r.paretovariate(0.7)) % 300}" for _ in range(4)])
            own.append(r.choice(choices) if r.random() < 0.8 else f"w{r.randint(0, 400)}")
        rows.append((doc, " ".join(own) if doc % 50 else None))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {x.doc_id: x for x in interpolated_lm.score(docs).collect()}
    want = dict(zip(range(300), plain_model(docs.collect()), strict=True))
    known = [k for k, x in want.items() if x is not None]
    assert len(known) > 200
    for k in known:
        assert found[k].score == pytest.approx(want[k], rel=5e-3)
    held = [x for x in found.values() if x.held_out]
    assert sum(x.score for x in held) > sum(x.base_score for x in held)


def test_language_model_does_not_depend_on_slices(documents, monkeypatch):
    order = lambda rows: sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 4)) for r in rows)
    whole = order(interpolated_lm.score(documents).collect())
    monkeypatch.setattr(interpolated_lm, "LEAST_PARTS", 3)
    assert order(interpolated_lm.score(documents.coalesce(1)).collect()) == whole


def test_language_model_beats_word_counts_on_held_out_text(spark, data_dir):
    found = queries.language_model_scores(spark, f"{data_dir}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]


def test_language_model_of_nothing(no_documents):
    assert interpolated_lm.score(no_documents).count() == 0


def test_quality_finds_labelled_junk(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").withColumnRenamed("quality", "label")
    found = queries.document_quality(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, found))
    assert kept[1] > 0.995 and kept[0] < 0.2


def test_rare_junk_is_learned_from(spark):
    """Made-up junk, 8 texts among 12,000; a plain sample of 200 would hardly hold one."""
    clean = [prose(k, 40) for k in range(400)]
    junk = [" ".join(w + "$#|" for w in prose(5000 + k, 40).split()) for k in range(8)]
    rows = [(k, clean[k % 400]) for k in range(12_000)] + [(-1 - k, x) for k, x in enumerate(junk)]
    found = weak_quality.with_quality(spark.createDataFrame(rows, "doc_id bigint, text string"), sample=200).groupBy(F.col("doc_id") < 0).agg(F.avg((F.col("quality") >= 0.5).cast("int")))
    kept = dict(map(tuple, found.collect()))
    assert kept[False] > 0.995 and kept[True] == 0


def test_quality_of_odd_rows(documents, no_documents):
    found = weak_quality.with_quality(documents).collect()
    assert {r.quality for r in found if not (r.text or "").strip()} == {0.0}
    assert all(0 <= r.quality <= 1 for r in found)
    assert weak_quality.with_quality(no_documents).count() == 0


def brute_statistics(text: str) -> tuple:
    words = text.encode().split()
    runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = text.split("\n")
    copies = sum(bool(x.encode().split()) and x in lines[:k] for k, x in enumerate(lines))
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), copies, len(covered)


def test_statistics(documents):
    texts = [r.text or "" for r in documents.where("doc_id is null or doc_id <> 53").collect()] + ["a b c a b c a\na b\n a b\na b\n\n\n", "x x x x", "## é$ |\n日本 語\n日本 語"]
    for text in texts:
        assert outliers.statistics(text, outliers.WordHashes())[:5] == brute_statistics(text)


def test_outliers(spark):
    r = random.Random(5)
    clean = [prose(k, r.randint(60, 400)) for k in range(300)]
    odd = [" ".join(w + "$$$" for w in prose(900 + k, 100).split()) for k in range(12)]
    rows = [(k, t, "en", f"s{k % 2}", 0, "x", 1) for k, t in enumerate(clean + odd)]
    rows += [(1000, None, None, None, None, None, None), (1001, "too short", "en", "s0", 1, "x", 1), (1002, clean[0], "xx", None, 1, "x", 1), (1003, "again and again " * 40, "en", "s0", 1, "x", 1), (1004, clean[1], "en", "rare", 1, "x", 1), (1005, odd[0], "en", "rare", 1, "x", 1)]
    found = {r.doc_id: r for r in outliers.judged(spark.createDataFrame(rows, DOCS), ["doc_id", "text", "key"]).collect()}
    assert np.mean([found[k].kept for k in range(300)]) > 0.99
    assert not any(found[k].kept for k in range(300, 312))
    assert {k: (found[k].base_failed, found[k].kept) for k in range(1000, 1006)} == {1000: (True, False), 1001: (True, False), 1002: (False, True), 1003: (True, False), 1004: (False, True), 1005: (False, False)}
    assert found[5].text == clean[5]


def test_each_statistic_can_reject_a_text(spark):
    """Made-up faults of moderate size, one in each text, among texts that have none."""
    lines = lambda words: "\n".join(" ".join(words[k : k + 8]) for k in range(0, len(words), 8))
    words = [[f"{w}{j}x" for j, w in enumerate(prose(k, 160 + k % 90).split())] for k in range(300)]
    faulty = {
        "symbols": lambda w: lines([x + "#" * (j % 5 == 0) for j, x in enumerate(w)]),
        "copied lines": lambda w: lines(w) + "\n" + "\n".join(lines(w).split("\n")[:6]),
        "repeated words": lambda w: lines(w + w[3:50]),
        "capitals": lambda w: lines([x.upper() if j % 3 == 0 else x for j, x in enumerate(w)]),
    }
    rows = [(k, lines(w), "en", "web", 0, "x", 1) for k, w in enumerate(words)]
    rows += [(1000 + k, change(words[k]), "en", "web", 0, "x", 1) for k, change in enumerate(faulty.values())]
    found = {r.doc_id: r for r in outliers.judged(spark.createDataFrame(rows, DOCS), ["doc_id"]).collect()}
    assert np.mean([found[k].kept for k in range(300)]) > 0.99
    assert {name: (found[1000 + k].base_failed, found[1000 + k].kept) for k, name in enumerate(faulty)} == dict.fromkeys(faulty, (False, False))


def test_outliers_of_nothing(no_documents):
    assert outliers.judged(no_documents, ["doc_id"]).count() == 0
