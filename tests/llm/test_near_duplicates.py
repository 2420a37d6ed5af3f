"""Groups of near-duplicate documents and vectors against comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import near_duplicates, vectors
from tickwise.llm.components import components


def roots(keys: list, linked) -> list:
    """For each row the smallest key that links lead to; null keys count last."""
    group = list(range(len(keys)))
    for i in range(len(keys)):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((k for k, g in zip(keys, group, strict=True) if g == own and k is not None), default=None) for own in group]


def shingle_set(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_documents(documents, size, percent):
    rows = [(r.doc_id, shingle_set(r.text, size)) for r in documents.collect()]
    near = lambda i, j: bool(rows[i][1]) and 100 * len(rows[i][1] & rows[j][1]) >= percent * len(rows[i][1] | rows[j][1]) > 0
    want = [(k, len(s), root, k == root) for (k, s), root in zip(rows, roots([k for k, _ in rows], near), strict=True)]
    found = near_duplicates.near_duplicates(documents, size, percent).collect()
    order = lambda x: tuple((v is None, v or 0) for v in x)
    assert sorted(map(tuple, found), key=order) == sorted(want, key=order)
    assert sum(not x[3] for x in want) > 15


def test_pairs_at_the_threshold_share_a_key():
    r = np.random.default_rng(5)
    half, missed = near_duplicates.BANDS, 0
    for _ in range(3000):  # 80 of 100 values are shared
        x = r.integers(0, 2**63, 100).astype(np.uint64)
        same = near_duplicates.bands(x[:90]) == near_duplicates.bands(x[10:])
        missed += not (same[:half].any() and same[half:].any())
    assert missed <= 1


def test_blocks_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = [f"w{k}" for k in range(120)]
    texts = [" ".join([*base[:k], "odd", *base[k + 1 :]]) for k in range(60)]
    docs = spark.createDataFrame([(k + 1, t) for k, t in enumerate(texts)] + [(100, " ".join(base))], "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {1}


def test_similar_counts_exactly():
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(0, 60, r.integers(1, 50)).astype(np.uint64)) for _ in range(40)]
    want = [[100 * len(np.intersect1d(a, b)) >= 50 * len(np.union1d(a, b)) for b in sets[20:]] for a in sets[:20]]
    assert near_duplicates.similar(sets[:20], sets[20:], 50).tolist() == want


def test_vectors(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 16))
    rows = [(k, (centres[k % 40] + r.normal(size=16) * (0.1 + 0.3 * (k % 3))).tolist()) for k in range(600)]
    rows += [(600, rows[0][1]), (601, rows[0][1]), (601, rows[0][1]), (602, None), (603, []), (604, [0.0] * 16), (605, [1.0, None] * 8), (606, [float("nan")] * 16), (607, [float("inf")] + [0.0] * 15), (608, [2.0, 1.0]), (609, [4.0, 2.0]), (None, rows[1][1]), (610, [x * 1e200 for x in rows[2][1]])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id bigint, embedding array<double>, cell int, digest string")
    units = []
    for _, v in rows:
        x = np.array(v or [0.0], dtype=float)
        top = np.abs(x).max()
        units.append(x / top / np.linalg.norm(x / top) if np.isfinite(top) and top else None)
    near = lambda i, j: units[i] is not None and units[j] is not None and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.9
    want = [(k, sum(near(i, j) for j in range(len(rows)) if j != i), root, k == root) for i, ((k, _), root) in enumerate(zip(rows, roots([k for k, _ in rows], near), strict=True))]
    order = lambda x: tuple((v is None, v or 0) for v in x)
    found = vectors.near_vectors(table).collect()
    assert sorted(map(tuple, found), key=order) == sorted(want, key=order)


def test_vectors_that_vary_in_few_directions(spark):
    """No link across the borders of many cells is missed."""
    r = np.random.default_rng(4)
    x = r.normal(size=(6000, 64)) * np.where(np.arange(64) < 3, 1, 0.02)
    x /= np.linalg.norm(x, axis=1)[:, None]
    found = vectors.near_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id bigint, embedding array<double>"), 0.97)
    assert [n for _, n in sorted((v.vec_id, v.n_links) for v in found.collect())] == ((x @ x.T >= 0.97).sum(axis=1) - 1).tolist()


def test_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3), (200, 150)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a int, b int")).collect()))
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 150)} | {150: 150, 200: 150}


def test_empty_tables(spark, no_documents):
    assert near_duplicates.near_duplicates(no_documents).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_blocks_of_vectors_are_compared_where_they_lie():
    """Also in a slice of a batch."""
    vector = lambda name, *x: {"digest": name, "unit": np.array(x, dtype=float).tobytes(), "copies": 2}
    kind = pa.list_(pa.struct([("digest", pa.binary()), ("unit", pa.binary()), ("copies", pa.int64())]))
    first, second = [vector(b"x", 1, 0, 0)], [vector(b"a", 1, 0), vector(b"b", 0, 1)]
    batch = pa.record_batch([pa.array([first, second], kind), pa.array([first, second[1:]], kind)], names=["visitors", "residents"])
    found = [tuple(r.values()) for part in vectors._compare(iter([batch.slice(1)]), 0.9) for r in part.to_pylist()]
    assert found == [(b"b", None, 2), (b"b", b"b", 0)]
