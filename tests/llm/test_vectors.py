"""Searches over vectors, compared with looking at every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.hard_negatives import CoverTree, hard_negatives
from crashlens.llm.nearest_vectors import nearest_vectors, pseudo_rotation, run_nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, cell string, score int, tag int"


def _rows():
    """Invented vectors: groups, copies, unequal norms, and every kind that has to stay out."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 10))
    rows = [(i, (centres[i % 12] * draw.uniform(0.3, 2) + 0.3 * draw.normal(size=10)).tolist(), i % 3) for i in range(400)]
    rows += [(i, rows[5][1], i % 2) for i in range(400, 440)]      # one vector many times
    rows += [(440, None, 1), (441, [0.0] * 10, 1), (442, [math.nan] * 10, 1), (443, [math.inf] + [1.0] * 9, 0),
             (444, [None] + [1.0] * 9, 0), (445, [], 0), (446, [1.0, 2.0], 0), (447, rows[7][1], None), (None, rows[8][1], 1)]
    return [(*row, "x", "y", 1, 2) for row in rows]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5).cache()


def _clean(keep_zero):
    out = {}
    for i, vector, label, *_ in _rows():
        if i is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        if keep_zero and label is not None or not keep_zero and any(vector):
            out[i] = (np.pad(np.array(vector, np.float32).astype(float), (0, 10 - len(vector))), label)
    return out


def test_nearest_vectors_with_all_buckets_probed_are_exact(vectors):
    rows, k = _clean(keep_zero=False), 7
    expected = {}
    for i in (i for i in rows if i % 20 == 0):
        near = sorted((-float((rows[i][0] * x).sum()), j) for j, (x, _) in rows.items() if j != i)[:k]
        expected |= {(i, place + 1): (j, -score) for place, (score, j) in enumerate(near)}
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
             for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k, probes=10_000).collect()}
    assert {key: i for key, (i, _) in found.items()} == {key: i for key, (i, _) in expected.items()}
    assert all(abs(found[key][1] - score) < 1e-12 for key, (_, score) in expected.items())


def test_nearest_vectors_finds_most_of_the_nearest(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()
    ids, matrix = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found = {(r["query_id"], r["vec_id"]) for r in run_nearest_vectors(spark, mid_dir).collect()}
    wanted = set()
    for i in np.flatnonzero(ids % 20 == 0):
        order = [j for j in np.argsort(-matrix @ matrix[i]) if j != i][:20]
        wanted |= {(int(ids[i]), int(ids[j])) for j in order}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


def test_pseudo_rotation_keeps_lengths_and_angles():
    rows = np.random.default_rng(1).normal(size=(20, 32))
    turned = pseudo_rotation(rows, 4)
    assert np.allclose(turned @ turned.T, rows @ rows.T) and not np.allclose(turned, rows)


@pytest.mark.parametrize("least,most", [(50, 95), (80, 100)])
def test_hard_negatives(vectors, least, most):
    rows = {i: (np.floor(x * 256).astype(int), label) for i, (x, label) in _clean(keep_zero=True).items()}
    expected = set()
    for i in (i for i in rows if i % 10 == 0):
        near = sorted((-int(rows[i][0] @ x), j) for j, (x, _) in rows.items() if j != i)
        for positive, p in [pair for pair in near if rows[pair[1]][1] == rows[i][1]][:5]:
            hard = [(s, j) for s, j in near if rows[j][1] != rows[i][1] and least * -positive <= 100 * -s <= most * -positive]
            expected |= {(i, p, place + 1, j, -positive, -s) for place, (s, j) in enumerate(hard[:3])}
    found = [tuple(row) for row in hard_negatives(vectors, "vec_id % 10 = 0", least=least, most=most).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_cover_tree_covers_and_skips():
    draw = np.random.default_rng(2)
    vectors = np.repeat(np.eye(8) * 100, 1000, axis=0) + draw.normal(size=(8000, 8))
    norm = float(np.sqrt((vectors ** 2).sum(axis=1)).max())
    tree = CoverTree(vectors, norm)
    assert sorted(tree.order.tolist()) == list(range(8000))
    for node, below in enumerate(tree.children):
        assert not below or (tree.first[below[0]], tree.last[below[-1]]) == (tree.first[node], tree.last[node])
    asked, compared = vectors[[0, 1, 5000]], []

    def allowed(query, row):
        compared.append(len(row))
        return np.ones(len(row), bool)

    every, low, high = np.arange(3), np.full(3, -np.inf), np.full(3, np.inf)
    window, row, _ = tree.best(asked, every, low, high, allowed, tree.order, 5)
    for i in every:
        assert set(tree.order[row[window == i]].tolist()) == set(np.argsort(-vectors @ asked[i])[:5].tolist())
    assert sum(compared) <= 3 * 2000      # most leaves are left out


def test_no_vectors(vectors):
    assert nearest_vectors(vectors.where("false"), F.col("vec_id") > 0).isEmpty()
    assert hard_negatives(vectors.where("false"), "vec_id > 0").isEmpty()
    assert hard_negatives(vectors.where("vec_id = 3"), "vec_id > 0").isEmpty()
