"""Operators that compare, count or deal out documents."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from made_up import words_of
from pyspark.sql import functions as F

from crashlens.llm import mixing
from crashlens.llm.importance import kth_highest, resample
from crashlens.llm.mixing import mix_documents, rake
from crashlens.llm.near_copies import near_copy_groups
from crashlens.llm.shards import assign_shards
from crashlens.llm.token_rollup import Tokenizer, TokenRollup
from crashlens.llm.tool_calls import canonical_json, link_tool_calls


def _groups(texts, length, percent):
    sets = {}
    for i, text in texts.items():
        words = words_of(text)
        sets[i] = {tuple(words[j:j + length]) for j in range(max(len(words) - length + 1, 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if label[a] < label[b] and common and common * 100 >= percent * (len(sets[a]) + len(sets[b]) - common):
                    label[b], changed = label[a], True
    return {(i, len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("length,percent", [(4, 85), (5, 80), (1, 50)])
def test_near_copies(documents, texts, length, percent):
    found = {tuple(row) for row in near_copy_groups(documents, length, percent).collect()}
    assert found == _groups(texts, length, percent)


def test_near_copies_of_repeated_rows_and_nothing(documents):
    twice = documents.unionByName(documents)
    once = Counter(tuple(row) for row in near_copy_groups(documents).collect())
    assert Counter(tuple(row) for row in near_copy_groups(twice).collect()) == once + once
    assert near_copy_groups(documents.where("false")).isEmpty()


def test_shards(documents, texts):
    rows = assign_shards(documents.unionByName(documents.limit(10)), [1.0, 2.0, 0.0, 1.0]).collect()
    slots: dict[int, list] = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 4)
        assert row["size"] == len((texts[row["doc_id"]] or "").encode()) + 8
    assert len(rows) == 110 and set(slots) == {0, 1, 3}
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert assign_shards(documents.where("false"), [1.0]).isEmpty()


def test_raking_meets_all_shares():
    weights = np.random.default_rng(1).uniform(1, 9, (3, 4, 2))
    shares = [np.array([0.2, 0.3, 0.5]), np.full(4, 0.25), np.array([0.9, 0.1])]
    mixed = weights * rake(weights, shares)
    for axis, share in enumerate(shares):
        assert np.allclose(mixed.sum(axis=tuple({0, 1, 2} - {axis})) / mixed.sum(), share)


def test_mixing_keeps_every_row(documents):
    mixed = mix_documents(documents)
    rows = mixed.collect()
    assert len(rows) == 100 and all(0 <= row["rate"] <= 1 for row in rows) and max(row["rate"] for row in rows) == 1
    assert {*documents.columns} < {*mixed.columns}
    assert mix_documents(documents.where("false")).isEmpty()


def _mixed(spark, sizes):
    """Invented documents of 200 words: so many for each source, in the standard languages."""
    rows = [(source, lang) for source, size in enumerate(sizes) for lang in (["en", "de", "fr", "es"] * size)[:size]]
    docs = spark.createDataFrame([(i, f"s{source}", lang) for i, (source, lang) in enumerate(rows)],
                                 "doc_id long, source string, lang string")
    return mixing.mix_documents(docs.withColumn("text", F.repeat(F.lit("word "), 200))).cache()


def test_a_tiny_source_does_not_shrink_the_mix(spark):
    mixed = _mixed(spark, [400] * 5 + [1])
    assert mixed.agg(F.avg("rate")).first()[0] > 0.45
    assert mixed.where("source = 's5'").first()["rate"] == 1
    reached = {row["lang"]: row["share"] for row in mixing.shares_reached(mixed, "lang").collect()}
    assert np.isclose(sum(reached.values()), 1) and reached["en"] > reached["de"] > reached["es"]


@pytest.mark.parametrize("here", [100_000, 10])
def test_every_source_has_a_target(spark, monkeypatch, here):
    """Rates follow the size of a source without a jump, also beyond a thousand sources."""
    monkeypatch.setattr(mixing, "SOURCES_HERE", here)
    mixed = _mixed(spark, [16] * 600 + [8] * 600 + [4] * 600)
    kept = {row["size"]: row["kept"] for row in
            mixed.groupBy("source").agg(F.count("*").alias("size"), F.sum("rate").alias("kept"))
                 .groupBy("size").agg(F.avg("kept").alias("kept")).collect()}
    assert np.isclose(kept[16] / kept[8], 2 ** 0.5, rtol=0.01) and np.isclose(kept[8] / kept[4], 2 ** 0.5, rtol=0.01)


def test_passed_targets_are_met(spark):
    """Against raking all cells one by one in plain Python, with a topic column and clashing names."""
    draw = random.Random(8)
    rows = [(i, draw.choice("aabbbcd"), draw.choice(["en", "de"]), draw.choice(["law", "art", "art"]), "word " * draw.randint(50, 250), "x", "y")
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, text string, own string, rate string")
    aims = [{"a": 0.5, "b": 0.3, "c": 0.2}, {"en": 0.7, "de": 0.3}, {"law": 0.6, "art": 0.4}]
    mix = mix_documents(docs, mixing.Targets(aims[1], aims[2], aims[0], "topic", least=0)).collect()

    weight = Counter()
    for _, *cell, text, _, _ in rows:
        weight[tuple(cell)] += len(text.split()) * (cell[0] != "d")
    factor = dict.fromkeys(weight, 1.0)
    for _ in range(300):
        for axis, shares in enumerate(aims):
            for value, share in shares.items():
                own = sum(weight[c] * factor[c] for c in weight if c[axis] == value)
                total = sum(weight[c] for c in weight)
                for c in weight:
                    factor[c] *= share * total / own if c[axis] == value else 1
    most = max(factor[c] for c in weight if weight[c])
    assert all(row["own"] == "x" for row in mix)
    for row in mix:
        cell = row["source"], row["lang"], row["topic"]
        assert row["rate"] == pytest.approx(factor[cell] / most if cell[0] != "d" else 0, rel=1e-3, abs=1e-9)
    sampled = Counter()
    for row in mix:
        sampled[row["source"]] += row["tokens"] * row["sampled"]
    assert sampled["a"] / sampled.total() == pytest.approx(0.5, abs=0.05)


def test_kth_highest(spark):
    values = [float(v) for v in np.random.default_rng(2).normal(size=500)] + [0.25] * 20
    scores = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 77, 250, 520):
        assert kth_highest(scores, "v", k) == sorted(values, reverse=True)[k - 1]


def test_resampling_prefers_wanted_texts(spark):
    good = [(i, f"good words about topic {i % 7} " * 9) for i in range(60)]
    docs = spark.createDataFrame(good + [(100 + i, f"junk spam offer {i % 5} " * 9) for i in range(40)], "doc_id long, text string")
    kept = resample(docs, docs.where("doc_id < 30"), 0.6).where("kept").collect()
    assert len(kept) == 60 and sum(row["doc_id"] < 60 for row in kept) >= 57
    assert resample(docs.where("false"), docs, 0.5).isEmpty()


def test_resampling_sees_few_telling_words_among_many_rare_ones(spark):
    # Made-up texts of rare words; every eleventh also holds three insults.
    draw = random.Random(3)
    texts = [(i, " ".join([f"w{draw.randrange(30_000)}" for _ in range(80)] + ["nitwit"] * 3 * (i % 11 == 0))) for i in range(660)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = {row["doc_id"] for row in resample(docs, docs.where("doc_id % 11 > 0 AND doc_id % 2 = 0"), 10 / 11).where("kept").collect()}
    unseen = [i for i in range(660) if i % 11 and i % 2]
    assert sum(i in kept for i in unseen) >= 0.95 * len(unseen)
    assert sum(i in kept for i in range(0, 660, 11)) <= 6


def test_token_rollup(spark, documents, scratch_dir):
    tokenizer = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rollup = TokenRollup(spark, f"{scratch_dir}/rollup")
    short = documents.where("doc_id <> 97")
    assert rollup.commit("first", short.withColumn("sign", F.lit(1)), tokenizer)
    assert not rollup.commit("first", short.withColumn("sign", F.lit(1)), tokenizer)
    rollup.commit("removed", short.where("doc_id % 2 = 0").withColumn("sign", F.lit(-1)), tokenizer)
    rollup.commit("nothing", short.where("false").withColumn("sign", F.lit(1)), tokenizer)
    encode = tokenizer.encoding().encode_ordinary
    expected = Counter()
    for row in short.where("doc_id % 2 = 1").collect():
        expected[row["source"], row["lang"]] += len(encode(row["text"] or ""))
    found = {(row["source"], row["lang"]): row["tokens"] for row in rollup.totals().collect()}
    assert found == dict(expected)


def test_tool_calls(spark):
    # Made-up calls: a good one that uses another, a wrong type, a circle, broken JSON, a repeat.
    calls = spark.createDataFrame(
        [(1, 1, "a", "find", '{"q": 5}', []), (1, 2, "b", "find", '{ "n":1.5, "q":"x"}', ["a"]), (1, 2, "b", "find", '{ "n":1.5, "q":"x"}', ["a"]),
         (1, 3, "c", "find", '{"q":"y"}', ["d"]), (1, 4, "d", "find", "{", ["c"]), (1, 5, None, "find", "{}", []), (2, 1, "a", "fly", "{}", None)],
        "conv_id long, turn int, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, "a", "r1"), (1, "b", "r2"), (1, "z", None), (None, "a", "r")],
                                    "conv_id long, call_id string, content string")
    linked = link_tool_calls(calls, results, {"find": {"q": ("string", True), "n": ("number", False)}})
    found = {(row["conv_id"], row["call_id"]): (row["step"], row["problems"]) for row in linked.collect()}
    assert found == {(1, "a"): (0, ["q is not string"]), (1, "b"): (1, []), (1, "c"): (None, ["no result", "no order"]),
                     (1, "d"): (None, ["arguments are no JSON object", "no result", "no order"]),
                     (1, "z"): (None, ["result without a call"]), (2, "a"): (0, ["unknown tool", "no result"])}
    record = linked.where("call_id = 'b'").first()["record"]
    assert record == '{"arguments":{"n":1.5,"q":"x"},"id":"b","name":"find","result":"r2"}'
    assert link_tool_calls(calls.where("false"), results.where("false"), {}).isEmpty()


def test_strict_arguments(spark):
    """Made-up arguments: repeated keys and trailing text are no JSON; nested types and allowed values count."""
    given = {'{"q":"x","q":"y"}': ["arguments are no JSON object"], '{"q":"x"} and more': ["arguments are no JSON object"],
             '{"q":"x"}] [': ["arguments are no JSON object"], '{"q":"x"},{"q":"y"}': ["arguments are no JSON object"],
             '[1]': ["arguments are no JSON object"], '{"q":"x","tags":["a","b"],"unit":"km"}': [], '{"q":"x","tags":[]}': [],
             '{"q":"x","tags":["a",1],"unit":"mile"}': ["tags is not array of string", "unit is not km or m"]}
    calls = spark.createDataFrame([(1, i, f"c{i}", "find", text, []) for i, text in enumerate(given)],
                                  "conv_id long, turn int, call_id string, name string, arguments string, uses array<string>")
    results = calls.select("conv_id", "call_id", F.lit("done").alias("content"))
    schema = {"find": {"q": ("string", True), "tags": ("array of string", False), "unit": (("km", "m"), False)}}
    found = {row["turn"]: row["problems"] for row in link_tool_calls(calls, results, schema).collect()}
    assert found == dict(enumerate(given.values()))


def test_equal_numbers_are_written_alike(spark):
    same = [["100", "1e2", "100.0", "1.0E+2"], ["1.5", "1.50", "15e-1"], ["123456789012", "1.23456789012e11"], ["-0.25", "-25e-2"],
            ['{"a 1.0":"1e2 \\" 2.0 \\\\"}'], ["9007199254740993"], ["1e300", "1.0e300"]]
    for texts in same:
        found = [r[0] for r in spark.createDataFrame([(text,) for text in texts], "j string").coalesce(1).select(canonical_json(F.col("j"))).collect()]
        assert found == [texts[0]] * len(texts) or texts[0] == "1e300" and len(set(found)) == 1, found


def test_canonical_json(spark):
    same = spark.createDataFrame([('{"b":[1, 2],"a":{"d":null,"c":"x"}}',), ('{ "a":{"c":"x","d":null}, "b":[1,2] }',), ("{",)], "j string")
    assert [row[0] for row in same.select(canonical_json(F.col("j"))).collect()] == ['{"a":{"c":"x","d":null},"b":[1,2]}'] * 2 + [None]
