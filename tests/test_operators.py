"""Operators checked against brute force on small generated inputs with skew and NULLs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from crashlens.operators.graph import bipartite_components
from crashlens.operators.pairs import count_pairs, count_triples
from crashlens.operators.ranking import by_measure, consecutive_positions, leaders_per_group
from crashlens.operators.sampling import stratified_sample


def _rows(n, seed, keys=5, hot=0):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = 0 if i < hot else rnd.randrange(keys)
        out.append((k if rnd.random() > 0.05 else None, rnd.choice("abc"), rnd.random() < 0.3))
    return out


def test_count_pairs_equals_counting_the_join(spark):
    left = spark.createDataFrame(_rows(300, 1, hot=100), "k int, a string, flag boolean")
    right = spark.createDataFrame(_rows(200, 2, hot=50), "k int, b string, flag2 boolean")
    got = {(r["a"], r["b"]): (r["pairs"], r["hits"]) for r in count_pairs(
        left, right, ["k"], ["a"], ["b"], {"hits": F.col("flag").cast("int")}).collect()}
    brute = (left.join(right, "k").groupBy("a", "b")
                 .agg(F.count(F.lit(1)).alias("pairs"), F.sum(F.col("flag").cast("int")).alias("hits")))
    assert got == {(r["a"], r["b"]): (r["pairs"], r["hits"]) for r in brute.collect()}


def test_count_triples_equals_counting_the_join(spark):
    mid = spark.createDataFrame(_rows(120, 3), "k int, a string, f boolean")
    one = spark.createDataFrame(_rows(150, 4), "k int, b string, g boolean")
    two = spark.createDataFrame(_rows(90, 5), "k int, c string, h boolean")
    got = {r["a"]: r["triples"] for r in count_triples(mid, one, two, ["k"], ["a"]).collect()}
    brute = mid.join(one, "k").join(two, "k").groupBy("a").count()
    assert got == {r["a"]: r["count"] for r in brute.collect()}


def test_consecutive_positions_follow_the_global_order(spark):
    rnd = random.Random(7)
    data = [(f"k{i:04d}", rnd.choice([None, 1, 2, 3, 5, 8])) for i in range(500)]
    df = spark.createDataFrame(data, "key string, v int").repartition(7)
    got = consecutive_positions(df, by_measure("v", "key"), partitions=5).collect()
    expected = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    by_pos = sorted((r["position"], r["key"]) for r in got)
    assert [p for p, _ in by_pos] == list(range(1, 501))
    assert [k for _, k in by_pos] == [k for k, _ in expected]


def test_leaders_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 2)],
                               "g string, v string, n int")
    got = sorted(tuple(r) for r in leaders_per_group(df, "g", "n").collect())
    assert got == [("a", "x", 3), ("a", "y", 3), ("b", "x", 2)]


def test_stratified_sample_sizes_and_reproducibility(spark):
    rnd = random.Random(11)
    groups = ["big"] * 6000 + ["mid"] * 700 + ["small"] * 40 + [None] * 300 + ["one"]
    data = [(i, g, rnd.random()) for i, g in enumerate(groups)]
    df = spark.createDataFrame(data, "id int, g string, x double")
    first = stratified_sample(df, "g", 0.1, seed=3)
    again = stratified_sample(df.repartition(13), "g", 0.1, seed=3)
    assert sorted(r["id"] for r in first.collect()) == sorted(r["id"] for r in again.collect())
    sizes = {r["g"]: r["count"] for r in first.groupBy("g").count().collect()}
    for g in set(groups):
        n = groups.count(g)
        band = 3 * math.sqrt(0.09 * n) + 1
        assert 0.1 * n - band <= sizes.get(g, 0) <= 0.1 * n + band, (g, sizes.get(g), n)
    other_seed = stratified_sample(df, "g", 0.1, seed=4)
    assert sorted(r["id"] for r in other_seed.collect()) != sorted(r["id"] for r in first.collect())


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_shared = {}
    for m, s in edges:
        by_shared.setdefault(s, []).append(m)
        find(m)
    for members in by_shared.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for m in parent:
        comps.setdefault(find(m), []).append(m)
    return {m: min(c) for c in comps.values() for m in c}


def test_bipartite_components_match_union_find(spark):
    # A long chain, a hub shared by many members, and isolated pairs.
    edges = [(i, f"chain{i}") for i in range(30)] + [(i + 1, f"chain{i}") for i in range(30)]
    edges += [(100 + i, "hub") for i in range(40)]
    edges += [(500 + i, f"pair{i // 2}") for i in range(10)]
    df = spark.createDataFrame(edges, "member long, shared string")
    got = {r["member"]: r["component_id"] for r in
           bipartite_components(df, "member", "shared").collect()}
    assert got == _brute_components(edges)


def test_positions_agree_without_exchange_reuse(spark):
    # Both branches of the plan then evaluate the range partitioning on their own.
    rnd = random.Random(5)
    data = [(f"m{i:05d}", rnd.choice([None, 1, 2, 3])) for i in range(3000)]
    df = (spark.createDataFrame(data, "key string, v int").repartition(9)
               .groupBy("key").agg(F.max("v").alias("v")))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = consecutive_positions(df, by_measure("v", "key"), partitions=6).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    expected = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert sorted((r["position"], r["key"]) for r in got) == \
        [(i + 1, k) for i, (k, _) in enumerate(expected)]
