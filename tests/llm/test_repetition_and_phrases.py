"""Periodic runs, shards and collocations against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tickwise.llm import collocations, periodic_runs, queries, slot_shards


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            part = words[start : i + q]
            if len(part) >= max(least, 3 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((start, len(part), q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_short_sequences():
    r = np.random.default_rng(0)
    for k in range(1500):
        words = r.integers(0, r.integers(1, 4), r.integers(0, 70))
        if k % 3 == 0 and len(words):
            at = r.integers(0, len(words))
            words = np.concatenate([words[:at], np.resize(words[at : at + r.integers(1, 9)], len(words) - at)])
        least = int(r.integers(3, 12))
        assert [*zip(*(x.tolist() for x in periodic_runs.find_runs(words, least)), strict=True)] == plain_runs(words.tolist(), least)


@pytest.fixture(scope="module")
def repeating(spark, documents):
    """Made-up texts that repeat themselves, two of them in runs that overlap, besides the odd documents."""
    texts = ["go " * 30, "x " + "a b c " * 9 + "a b y", "a a b " * 10 + "b " * 30, " ".join(str(k % 700) for k in range(2500)), "la " * 23]
    more = spark.createDataFrame([(1000 + k, x, "en", "web", 1, "y", 1) for k, x in enumerate(texts)], documents.schema)
    return documents.unionByName(more)


def test_digests_of_runs(repeating):
    want = []
    for r in repeating.collect():
        words = (r.text or "").encode().split()
        runs = plain_runs(words, 24) if len(words) < 3000 else []
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None, None, None))
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        text = b" ".join(w for i, w in enumerate(words) if i not in gone)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        want.append((r.doc_id, len(runs), *best, runs and 1000 * best[1] // best[2] or None, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(text).hexdigest()))
    assert sorted(map(tuple, queries.run_digests(repeating).collect()), key=repr) == sorted(want, key=repr)
    assert sum(x[1] > 0 for x in want) == 4


def test_shards_hold_every_document_once(spark, documents, scratch):
    odd = documents.withColumnsRenamed({"block": "Shard", "key": "place"})
    slot_shards.write(odd, scratch, shards=4, slots=64)
    rows = slot_shards.read(spark, scratch).collect()
    order = lambda found: sorted(((r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in found), key=repr)
    assert order(rows) == order(documents.collect())
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.place)
        assert r["size"] == len((r.text or "").encode()) + 1
    assert all(sorted(x) == [*range(len(x))] for x in places.values())


def test_later_writes_move_few_slots(spark, scratch):
    """One more shard and some more documents; the map goes on from its last version."""
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('x', cast(id % 90 as int)) text")
    place = lambda: {r.doc_id: r.shard for r in slot_shards.read(spark, scratch).collect()}
    slot_shards.write(docs.where("doc_id < 3900"), scratch, shards=7, slots=512)
    before = place()
    slot_shards.write(docs, scratch, shards=8)
    after, sizes = place(), Counter()
    for r in slot_shards.read(spark, scratch).collect():
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values()) / 8
    moved = [(before[k], after[k]) for k in before if before[k] != after[k]]
    assert len(moved) < 1.3 * len(before) / 8
    assert sum(new == 7 for _, new in moved) > 0.9 * len(moved)


def test_shards_of_nothing(spark, no_documents, scratch):
    slot_shards.write(no_documents, scratch)
    assert slot_shards.read(spark, scratch).count() == 0


def plain_collocations(rows, longest: int, least: int, top: int) -> list[tuple]:
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, n in counts.items():
        able = {p: a for p, a in n.items() if a >= least and len(p) > 1}
        inside = defaultdict(int)
        for p, a in able.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[inner] = max(inside[inner], a)
        ranked = []
        for p, a in able.items():
            if 100 * inside[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, totals[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 4, 2000), (2, 3, 50), (5, 3, 100)])
def test_collocations(spark, documents, monkeypatch, longest, least, top):
    monkeypatch.setattr(collocations, "TRIGGER", 3)
    r = np.random.default_rng(2)
    made = [(k, " ".join(np.array(["New", "york", "of", "the", "É", "b c", "end.", "x,y", "\n", "\t"])[r.integers(0, 10, r.integers(0, 40)) ** 2 // 10]), (None, "en", "de")[k % 3]) for k in range(150)]
    docs = documents.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    want = plain_collocations([(x.text, x.lang) for x in docs.collect()], longest, least, top)
    assert want and sorted(map(tuple, collocations.collocations(docs, longest, least, top).collect())) == want


def test_scores_stay_exact_for_large_counts(spark, monkeypatch):
    """Counts whose squares pass 64 bits."""
    big = 9_000_000_019
    counts = spark.createDataFrame([("en", "a", big + 1, 1), ("en", "b", big, 1), ("en", "a b", big - 1, 2)], "lang string, phrase string, n bigint, words int")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: (counts, spark.createDataFrame([("en", 3 * big)], "lang string, total bigint")))
    assert collocations.collocations(counts).first().score == 10**6 * (big - 1) ** 2 // (big * (big + 1))


def test_collocations_of_nothing(no_documents):
    assert collocations.collocations(no_documents).count() == 0
    assert periodic_runs.collapsed(no_documents).count() == 0
