"""Operators that look at one text at a time, against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from made_up import words_of
from pyspark.sql import functions as F

from crashlens.llm import ngram_model
from crashlens.llm.decontamination import benchmark_matches
from crashlens.llm.language import UNKNOWN, identify_language, train_language_model
from crashlens.llm.ngram_model import score_texts
from crashlens.llm.repetition import repetition_rules


def test_repetition_measures(documents, texts):
    rows = {row["doc_id"]: row for row in repetition_rules(documents).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = words_of(text, lower=False)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        inside = {j + k for j, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if words_of(line))
        row = rows[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), len(inside))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words))
        assert not (row["base_failed"] and row["kept"])


def test_repeated_passages_fail(spark):
    passage, rest = " ".join(f"p{i}" for i in range(30)), " ".join(f"r{i}" for i in range(80))
    docs = spark.createDataFrame([(1, f"{passage} {rest}"), (2, f"{passage} {rest} {passage}")], "doc_id long, text string")
    assert {row["doc_id"]: row["kept"] for row in repetition_rules(docs).collect()} == {1: True, 2: False}


@pytest.mark.parametrize("block_bytes", [1 << 24, 400])
def test_benchmark_windows(spark, documents, texts, block_bytes):
    items = [(1, " ".join(texts[2].split(" ")[1:25])), (2, "Changed"), (3, None), (4, "..."), (1, texts[5]), (5, "a b"), (6, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = words_of(text, pattern)
        length = min(10, len(words))
        for j in range(len(words) - length + 1 if words else 0):
            windows.setdefault(tuple(words[j:j + length]), set()).add(str(item))
    found = {row["doc_id"]: row for row in benchmark_matches(documents, benchmark, block_bytes=block_bytes).collect()}
    for i, text in texts.items():
        words, hits, ids = words_of(text, pattern), set(), set()
        for length in {len(window) for window in windows}:
            for j in range(len(words) - length + 1):
                if own := windows.get(tuple(words[j:j + length])):
                    ids |= own
                    hits |= set(range(j, j + length))
        assert (found[i]["n_words"], found[i]["hits"], sorted(found[i]["items"])) == (len(words), sorted(hits), sorted(ids))


def test_no_benchmark(spark, documents):
    empty = spark.createDataFrame([], "item_id int, text string")
    assert benchmark_matches(documents, empty).where(F.size("hits") > 0).isEmpty()


@pytest.mark.parametrize("table_words", [10_000, 40])
def test_unigram_scores(documents, texts, table_words):
    """Exact scores, whether or not all words fit into the broadcast table."""
    training = documents.where("doc_id % 5 <> 1")
    counts = Counter(word for i, text in texts.items() if i % 5 != 1 for word in [*words_of(text), None])
    scale = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for row in score_texts(documents, training, table_words=table_words).collect():
        tokens = [*words_of(texts[row["doc_id"]]), None]
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert row["train_tokens"] == sum(counts.values())
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 0.5) / scale) for t in tokens), rel_tol=1e-9)


def test_word_pairs_raise_the_score(spark):
    docs = spark.createDataFrame([(i, "alpha beta gamma delta") for i in range(40)] + [(99, "delta gamma beta alpha")],
                                 "doc_id long, text string")
    scores = {row["doc_id"]: row["score"] for row in score_texts(docs, docs.where("doc_id < 40"), prior=10).collect()}
    assert scores[0] > scores[99] + 1


def test_filters_too_large_to_send_give_the_same_scores(documents, monkeypatch):
    training = documents.where("doc_id % 5 <> 1")
    sent = {row["doc_id"]: row for row in score_texts(documents, training).collect()}
    monkeypatch.setattr(ngram_model, "BLOCK_TEXT", 1 << 15)
    asked = {row["doc_id"]: row for row in score_texts(documents, training, filter_bytes=2000, table_words=40).collect()}
    assert sent.keys() == asked.keys()
    for i, row in sent.items():
        assert row["n_known"] == asked[i]["n_known"]
        assert math.isclose(row["score"], asked[i]["score"], rel_tol=1e-9)


def test_levels_end_with_the_largest_count():
    """In a filter with all bits set, every n-gram has the highest level."""
    full = ngram_model.CountFilter(1, np.array([0, 8, 16]), np.full(16, 255, np.uint8))
    assert full.levels(np.arange(3, dtype=np.uint64), 2).tolist() == [len(ngram_model.LEVELS)] * 3


def test_languages_held_out(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = train_language_model(documents.where("doc_id % 4 <> 2"))
    found = identify_language(documents.where("doc_id % 4 = 2"), model).join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_training_does_not_depend_on_row_order(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    one, other = (train_language_model(rows, steps=50) for rows in (documents, documents.repartition(7, "text")))
    assert (one.scores == other.scores).all() and one.reject_below == other.reject_below


def test_odd_texts_have_no_language(spark, documents):
    model = train_language_model(documents)
    found = {row["doc_id"]: row for row in identify_language(documents, model).collect()}
    assert len(found) == 100 and all(0 <= row["score"] <= 1 for row in found.values())
    for i in (90, 91, 92, 98):
        assert (found[i]["lang_pred"], found[i]["score"], found[i]["rejected"]) == (UNKNOWN, 0.0, True)
    nothing = train_language_model(documents.where("false"))
    assert identify_language(documents, nothing).where("lang_pred <> 'und' OR NOT rejected").isEmpty()


def test_empty_tables(documents):
    none = documents.where("false")
    assert repetition_rules(none).isEmpty()
    assert benchmark_matches(none, none.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert score_texts(none, documents).isEmpty() and score_texts(documents, none).count() == 100
    assert identify_language(none, train_language_model(documents)).isEmpty()
