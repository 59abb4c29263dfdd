"""Sampling towards a target collection, compared with counting every n-gram in plain Python."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

from made_up import words_of
from pyspark.sql import functions as F

from crashlens.llm.target_sampling import draw_like_target, run_draw_like_target

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _expected(texts, target, percent, buckets=10_000):
    def features(text):
        words = words_of(text, WORDS)
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    own = {i: features(text) for i, text in texts.items()}
    present, wanted = (Counter(b for _, some in group for b in some) for group in (own.values(), map(features, target)))
    s, t = present.total(), wanted.total()
    rows = {}
    for i, (n_words, found) in own.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((present[b] + 1) * (t + buckets)))) for b in found)
        draw = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), n_words
    order = sorted((i for i in rows if rows[i][3] >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: place + 1 for place, i in enumerate(order[:len(order) * percent // 100])}
    return {(i, n, weight, score, rank.get(i), n_words) for i, (n, weight, score, n_words) in rows.items()}


def test_draw_like_target(spark, documents, texts):
    target = [texts[3], texts[8], None, "", "the of"]
    table = spark.createDataFrame([(text, "x") for text in target], "text string, rank string")
    for percent in (5, 50, 100):
        assert {tuple(row) for row in draw_like_target(documents, table, percent).collect()} == _expected(texts, target, percent)


def test_odd_tables(spark, documents):
    nothing = documents.where("false")
    assert draw_like_target(nothing, documents).isEmpty()
    assert draw_like_target(documents.where("doc_id > 89 AND doc_id < 97"), nothing).where("rank IS NOT NULL").isEmpty()
    twice = documents.unionByName(documents).withColumn("doc_id", F.when(F.col("doc_id") != 1, F.col("doc_id")))
    rows = draw_like_target(twice, documents, 100).collect()
    assert len(rows) == 2 * documents.count()
    drawn = [row for row in sorted(rows, key=lambda row: row["rank"] or 0) if row["rank"]]
    assert [row["rank"] for row in drawn] == list(range(1, len(drawn) + 1)) and drawn
    assert all(first["doc_id"] == second["doc_id"] for first, second in zip(drawn[::2], drawn[1::2]))
    assert all(row["score"] is None and row["rank"] is None for row in rows if row["doc_id"] is None)


def test_like_texts_are_preferred(spark, small_dir):
    """Documents that share whole passages with the benchmark come first."""
    rows = run_draw_like_target(spark, small_dir)
    assert rows.where("rank IS NOT NULL").agg(F.avg("weight")).first()[0] > rows.agg(F.avg("weight")).first()[0]
