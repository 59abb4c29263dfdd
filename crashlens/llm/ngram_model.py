"""Language-model scores from a log-frequency Bloom filter of word and word-pair counts.

Counts are rounded down to powers of the square root of two. An n-gram whose count is on level
q is put into a Bloom filter q times, as (n-gram, 1) to (n-gram, q); its count is read back by
probing level after level until one is missing. A filter takes ten bits per entry
instead of the n-gram itself.

The filter is built in segments by n-gram hash, each from the counts of its segment. Filter and
number of segments grow with the corpus, so errors stay equally rare. Up to ``FILTER_BYTES`` the
filter is sent to every worker. A larger one stays where it is: blocks of documents send their
different n-grams to the segments, and the levels found there come back to the block.

Probabilities of a word after another are smoothed towards the word's own (Dirichlet prior).
Beside them stands an exact unigram score. It needs exact counts: those of the commonest words
are broadcast, up to ``TABLE_WORDS``; those of rarer words, if any remain, are joined by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.words import WHITE_SPACE, join_keys, mix, slices, split_words

FILTER_BYTES = 96 << 20
TABLE_WORDS = 1 << 20
BITS_PER_ENTRY = 10
PROBES = 4
#: Bytes of text for each segment of the filter, and for each block of documents that asks a large filter.
SEGMENT_TEXT = 32 << 20
BLOCK_TEXT = 8 << 20
#: Weight of a word's own probability against what followed the word before it.
PRIOR = 2000.0

LEVELS = np.unique(np.floor(2.0 ** (np.arange(126) / 2))).astype(np.float64)
_VALUES = np.concatenate(([0.0], np.sqrt(LEVELS[:-1] * np.maximum(LEVELS[1:] - 1, LEVELS[:-1])), LEVELS[-1:]))
_END = mix(np.array([0x656E64], np.uint64))[0]
_BATCH_TOKENS = 2_000_000


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _place(keys: np.ndarray, level: int, probe: int, bits: int | np.ndarray) -> np.ndarray:
    """The bit for a probe of (n-gram, level) in a filter of so many bits."""
    salt = (PROBES * level + probe) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
    return (((mix(keys + np.uint64(salt)) >> np.uint64(32)) * np.asarray(bits, np.uint64)) >> np.uint64(32)).astype(np.int64)


def _filter_bits(keys: np.ndarray, counts: np.ndarray) -> bytes:
    level = np.searchsorted(LEVELS, counts, side="right")
    size = int(max(BITS_PER_ENTRY * level.sum(), 64)) // 8 * 8
    flags = np.zeros(size, bool)
    for number in range(1, int(level.max(initial=0)) + 1):
        for probe in range(PROBES):
            flags[_place(keys[level >= number], number, probe, size)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def _probe(data: np.ndarray, keys: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The count level of each n-gram in its segment: ``size`` bits from byte ``start``. 0 if it was never seen."""
    found, left = np.zeros(len(keys), np.int64), np.flatnonzero(size)
    for level in range(1, len(LEVELS) + 1):
        for probe in range(PROBES):
            at = _place(keys[left], level, probe, size[left])
            left = left[(data[start[left] + (at >> 3)] >> (at & 7).astype(np.uint8)) & 1 == 1]
        if not len(left):
            break
        found[left] = level
    return found


@dataclass
class CountFilter:
    """Segments of the filter in one array, words before word pairs."""

    segments: int
    first_byte: np.ndarray
    data: np.ndarray

    def levels(self, keys: np.ndarray, order: int) -> np.ndarray:
        """The count level of each n-gram; 0 if it was never seen."""
        part = _segment(keys, self.segments).astype(np.int64) + (order - 1) * self.segments
        start = self.first_byte[part]
        return _probe(self.data, keys, start, ((self.first_byte[part + 1] - start) * 8).astype(np.uint64))


def _collected(counted: DataFrame, segments: int) -> CountFilter:
    """All segments of a filter that is small enough to be sent to every worker."""
    parts = counted.select("ngram", "segment", "bits").orderBy("ngram", "segment").toArrow()
    place = (parts.column("ngram").to_numpy() - 1) * segments + parts.column("segment").to_numpy()
    size = np.zeros(2 * segments, np.int64)
    size[place] = pc.binary_length(parts.column("bits")).to_numpy()
    data = [np.frombuffer(blob.as_buffer(), np.uint8) for blob in parts.column("bits")]
    return CountFilter(segments, np.concatenate(([0], np.cumsum(size))),
                       np.concatenate(data) if data else np.zeros(0, np.uint8))


def _tokens(part) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice with an end mark after each text, and where each text starts."""
    words = split_words(part, WHITE_SPACE)
    return np.insert(words.key, words.first[1:], _END), words.first + np.arange(part.rows + 1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token joined to the one before it; the first word of a text follows an end mark."""
    return join_keys(np.concatenate(([_END], tokens)), 2)


def _by_segment(keys: np.ndarray, segments: int) -> list[slice]:
    """Where the n-grams of each segment stand among ascending keys."""
    borders = np.array([-(-(number << 64) // segments) for number in range(1, segments)], np.uint64)
    at = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
    return [slice(first, last) for first, last in zip(at, at[1:])]


def _counted(texts: DataFrame, segments: int) -> DataFrame:
    """One row per n-gram order and segment: its part of the filter, and exact word counts."""
    schema = "ngram int, segment int, once binary, keys binary, counts binary"
    names = ["ngram", "segment", "once", "keys", "counts"]

    def summed(ngram: int, keys: np.ndarray) -> pa.RecordBatch:
        keys, counts = np.unique(keys, return_counts=True)
        rows = []
        for segment, place in enumerate(_by_segment(keys, segments)):
            own, number = keys[place], counts[place]
            if len(own):
                more = number > 1
                rows.append((ngram, segment, own[~more].tobytes(), own[more].tobytes(), number[more].astype(np.int64).tobytes()))
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                held.append(_tokens(part)[0])
                size += len(held[-1])
                if size >= _BATCH_TOKENS:
                    yield summed(1, np.concatenate(held))
                    yield summed(2, np.concatenate([_pairs(tokens) for tokens in held]))
                    held, size = [], 0
        if held:
            yield summed(1, np.concatenate(held))
            yield summed(2, np.concatenate([_pairs(tokens) for tokens in held]))

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(blob, kind) for blob in table.column(name).to_pylist()]
        once = np.concatenate(read("once", np.uint64))
        keys = np.concatenate([once, *read("keys", np.uint64)])
        counts = np.concatenate([np.ones(len(once), np.int64), *read("counts", np.int64)])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        exact = key[0].as_py() == 1
        return pa.table({"ngram": pa.array([key[0].as_py()], pa.int32()), "segment": pa.array([key[1].as_py()], pa.int32()),
                         "bits": pa.array([_filter_bits(keys, counts)], pa.binary()),
                         "keys": pa.array([keys.tobytes() if exact else b""], pa.binary()),
                         "counts": pa.array([counts.tobytes() if exact else b""], pa.binary())})

    return (texts.mapInArrow(count, schema).groupBy("ngram", "segment")
                 .applyInArrow(merge, "ngram int, segment int, bits binary, keys binary, counts binary"))


def _word_rows(counted: DataFrame) -> DataFrame:
    """(word, n) from the blobs of exact word counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, np.int64)),
                                                  pa.array(np.frombuffer(counts, np.int64))], ["word", "n"])

    return counted.where("ngram = 1").select("keys", "counts").mapInArrow(run, "word long, n long")


def _text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _different(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The different words and word pairs of a block, ascending."""
    tokens = [_tokens(part)[0] for part in slices(table.column("text").combine_chunks())]
    return np.unique(np.concatenate(tokens)), np.unique(np.concatenate([_pairs(own) for own in tokens]))


def _scored_by_blocks(documents: DataFrame, counted: DataFrame, segments: int, blocks: int, score: Callable,
                      schema: str) -> DataFrame:
    """Score documents by a filter of any size. Each block's n-grams are looked up where their segments are."""
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).alias("block")
    dealt = stored(documents.select(block, "doc_id", "text"), "text-blocks")

    def ask(table: pa.Table) -> pa.Table:
        rows = [(ngram, segment, table.column("block")[0].as_py(), keys[place].tobytes())
                for ngram, keys in enumerate(_different(table), 1)
                for segment, place in enumerate(_by_segment(keys, segments)) if place.start < place.stop]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                        ["ngram", "segment", "block", "asked"])

    def answer(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        blobs = asked.column("asked").to_pylist()
        keys = np.frombuffer(b"".join(blobs), np.uint64)
        data = np.frombuffer(held.column("bits")[0].as_py() if held.num_rows else b"", np.uint8)
        levels = _probe(data, keys, np.zeros(len(keys), np.int64), np.full(len(keys), 8 * len(data), np.uint64))
        ends = np.cumsum([len(blob) // 8 for blob in blobs], dtype=np.int64)
        own = [part.tobytes() for part in np.split(levels.astype(np.uint8), ends)[:len(blobs)]]
        return asked.select(["block", "ngram", "segment"]).append_column("levels", pa.array(own, pa.binary()))

    def finish(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        different = _different(texts)
        answers = answers.sort_by([("ngram", "ascending"), ("segment", "ascending")])
        found = np.frombuffer(b"".join(answers.column("levels").to_pylist()), np.uint8)
        found = np.split(found, [len(different[0])])
        levels = lambda keys, order: found[order - 1][np.searchsorted(different[order - 1], keys)]
        return pa.Table.from_batches(score(texts.column("doc_id").combine_chunks(), texts.column("text").combine_chunks(), levels))

    answers = (dealt.groupBy("block").applyInArrow(ask, "ngram int, segment int, block long, asked binary")
                    .groupBy("ngram", "segment").cogroup(counted.select("ngram", "segment", "bits").groupBy("ngram", "segment"))
                    .applyInArrow(answer, "block long, ngram int, segment int, levels binary"))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)


def score_texts(documents: DataFrame, training: DataFrame, table_words: int = TABLE_WORDS,
                filter_bytes: int = FILTER_BYTES, prior: float = PRIOR) -> DataFrame:
    """Score every text of ``documents`` by a model of the texts of ``training``.

    Both have ``text``, ``documents`` also ``doc_id``; other columns are ignored. Words stand
    between white space, in ASCII lower case; each text ends with one end token. One row per
    input row: ``doc_id``; ``n_tokens``; ``n_known`` (tokens seen in training); ``train_tokens``;
    ``base_score``, the exact unigram log10 probability with half a count added to each word;
    ``score``, the log10 probability by the filtered counts. NULL and empty texts are the end
    token alone. Without training texts all tokens are unknown and equally likely.
    """
    spark = documents.sparkSession
    size = _text_bytes(documents)
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-max(size, _text_bytes(training)) // SEGMENT_TEXT), 1)
    counted = stored(_counted(training.select("text"), segments), "ngram-counts")
    words = stored(_word_rows(counted), "word-counts")
    by_level = (words.groupBy(F.floor(F.log2("n")).alias("level"))
                     .agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens"))
                     .orderBy(F.desc("level")).collect())
    total, different = sum(row["tokens"] for row in by_level), sum(row["words"] for row in by_level)
    least, room = 0, table_words
    for row in by_level:
        room -= row["words"]
        if room < 0:
            least = 2 ** (int(row["level"]) + 1)
            break
    common = words.where(F.col("n") >= least).orderBy("word").toArrow()
    table = spark.sparkContext.broadcast((common.column("word").to_numpy(), common.column("n").to_numpy()))
    scale = total + 0.5 * (different + 1)
    complete = least == 0

    def score(ids: pa.Array, texts: pa.Array, levels: Callable) -> Iterator[pa.RecordBatch]:
        known, number = table.value
        for part in slices(texts):
            tokens, first = _tokens(part)
            word, which = np.unique(tokens, return_inverse=True)
            at = np.searchsorted(known, word.view(np.int64))
            at[at == len(known)] = 0
            seen = known[at] == word.view(np.int64) if len(known) else np.zeros(len(word), bool)
            exact = np.where(seen, number[at] if len(known) else 0, 0)
            missing = np.zeros(len(word), bool) if complete else ~seen
            rough = _VALUES[levels(word, 1)][which]
            before = np.concatenate(([_VALUES[levels(np.array([_END]), 1)][0]], rough[:-1]))
            follows = np.minimum(_VALUES[levels(_pairs(tokens), 2)], np.minimum(rough, before))
            chance = (follows + prior * (rough + 0.5) / scale) / (before + prior)
            own = lambda values: np.add.reduceat(values, first[:-1])
            rest = tokens[missing[which]].view(np.int64)
            ends = np.concatenate(([0], np.cumsum(own(missing[which].astype(np.int64)))))
            yield pa.RecordBatch.from_arrays([
                ids.slice(part.first_row, part.rows), pa.array(np.diff(first)),
                pa.array(own((exact > 0)[which].astype(np.int64))),
                pa.array(own(np.where(missing, 0.0, np.log10(exact + 0.5))[which])), pa.array(own(np.log10(chance))),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(rest))],
                ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])

    schema = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>"
    if (counted.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) <= filter_bytes:
        counts = spark.sparkContext.broadcast(_collected(counted, segments))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from score(batch.column(0), batch.column(1), counts.value.levels)

        scored = documents.select("doc_id", "text").mapInArrow(run, schema)
    else:
        scored = _scored_by_blocks(documents, counted, segments, size // BLOCK_TEXT + 1, score, schema)
    if not complete:
        scored = _with_rare_words(scored, words.where(F.col("n") < least))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * float(np.log10(scale))).alias("base_score"), "score")


def _with_rare_words(scored: DataFrame, words: DataFrame) -> DataFrame:
    """Complete the exact sums with the words that the broadcast table lacks."""
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    sums = (rare.join(words, "word", "left").groupBy("row")
                .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                     F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more")))
    return (scored.join(sums, "row", "left")
                  .withColumn("n_known", F.col("n_known") + F.coalesce("more_known", F.lit(0)))
                  .withColumn("base", F.col("base") + F.coalesce("more", F.lit(0.0))))


def run_score_texts(spark, data_dir: str) -> DataFrame:
    """All documents scored by a model that has not seen every fifth of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
