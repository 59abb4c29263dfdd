"""The stages of the corpus pipeline, one after another, on odd rows."""

from __future__ import annotations

import os
import random
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from corpus_pipeline import decontaminated, distinct_texts, mixed, sharded

CLASHES = ["topic", "tokens", "rate", "sampled", "own", "label", "cell"]


def test_stages(spark, documents, small_dir):
    docs = documents.unionByName(documents.where("doc_id < 5"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, small_dir).cache()
        assert docs.columns == (before if name != "sharding" else [*before, "corpus_shard"])
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    assert docs.select("doc_id").distinct().count() == docs.count()


def test_stages_on_nothing(spark, documents, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.where("false"), small_dir).isEmpty()


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Invented documents whose ids are missing, shared or repeated, with columns named like those of results."""
    draw = random.Random(4)
    text = lambda: " ".join(f"w{draw.randrange(900)}" for _ in range(40))
    one, two, three = text(), text(), text()
    passage = "the quick brown fox jumps over the lazy dog and then it sleeps"
    rows = [("first", None, one), ("copy", None, one), ("other id", 7, two), ("same id", 7, three), ("leak", None, f"{text()} {passage} {text()}"),
            ("leak too", 7, f"{passage} {text()}"), ("short", 8, f"yes {text()}"), ("null", None, None), ("row", 9, "said once"), ("row", 9, "said once")]
    docs = spark.createDataFrame([(*row, "s", "en") for row in rows], "name string, doc_id long, text string, source string, lang string")
    return docs.withColumns({name: F.concat(F.lit("own "), F.lit(name)) for name in CLASHES}), passage


def _names(docs):
    rows = docs.collect()
    assert all(row[name] == f"own {name}" for row in rows for name in CLASHES)
    return sorted(row["name"] for row in rows)


def test_copies_go_by_text_whatever_their_ids(spark, odd_documents, small_dir):
    names = _names(distinct_texts(spark, odd_documents[0], small_dir))
    assert names in (sorted([first, "leak", "leak too", "null", "other id", "row", "same id", "short"]) for first in ("first", "copy"))


def test_leaks_go_and_short_items_remove_nothing(spark, odd_documents, scratch_dir):
    docs, passage = odd_documents
    spark.createDataFrame([(1, passage), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert _names(decontaminated(spark, docs, scratch_dir)) == ["copy", "first", "null", "other id", "row", "row", "same id", "short"]


def test_mixing_and_sharding_keep_columns(spark, odd_documents, small_dir):
    docs = odd_documents[0]
    assert mixed(spark, docs, small_dir).columns == docs.columns
    _names(mixed(spark, docs, small_dir))
    assert _names(sharded(spark, docs, small_dir)) == _names(docs)
