"""Drawing documents that resemble a target collection, by hashed n-gram importance weights.

Every run of one to three words is a feature and falls into one of a fixed number of buckets. A
bucket's gain is the log of how much more often the target texts use it than the documents do; a
document's weight is the sum of the gains of all its features. Gumbel noise on the weights and a
cut at the k-th highest score draw k documents in proportion to their likeness to the target.

The words stay in Arrow columns: they are split and encoded as indices into a dictionary, shifted
indices form the longer runs, and a checksum is computed once for each distinct run of a slice.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.importance import kth_highest
from crashlens.llm.storage import stored
from crashlens.llm.words import slices
from crashlens.operators.ranking import consecutive_positions

#: What separates words: every ASCII character that is neither a letter nor a digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 1 << 20


class Features:
    """The n-grams of some texts: for each length the checksum of every distinct one and where they stand."""

    def __init__(self, texts: pa.Array, longest: int):
        lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), SEPARATORS)
        words, text_of = pc.list_flatten(lists), pc.list_parent_indices(lists)
        real = pc.not_equal(words, "")     # a separator at either end of a text leaves an empty piece
        encoded = words.filter(real).dictionary_encode()
        text_of = text_of.filter(real).to_numpy()
        follow = [b" " + word for word in encoded.dictionary.cast(pa.binary()).to_pylist()]
        word = encoded.indices.to_numpy().astype(np.int64)
        self.rows = len(texts)
        self.n_words = np.bincount(text_of, minlength=self.rows)
        #: One entry per length: checksums of the distinct n-grams, the index of each n-gram, and its text.
        self.lengths = [(np.array([zlib.crc32(w[1:]) for w in follow], np.int64), word, text_of)]
        for length in range(2, longest + 1):
            checksums, run, _ = self.lengths[-1]
            last = word[length - 1:]
            inside = text_of[length - 1:] == text_of[:len(last)]
            # Only runs that stay inside their text count, but the next length needs all positions.
            pairs = pa.array(run[:len(last)] * len(follow) + last).dictionary_encode()
            before, after = np.divmod(pairs.dictionary.to_numpy(), max(len(follow), 1))
            joined = map(zlib.crc32, map(follow.__getitem__, after.tolist()), checksums[before].tolist())
            self.lengths.append((np.fromiter(joined, np.int64, len(after)), pairs.indices.to_numpy().astype(np.int64),
                                 np.where(inside, text_of[:len(last)], -1)))

    def bucket_counts(self, buckets: int) -> np.ndarray:
        total = np.zeros(buckets, np.int64)
        for checksums, run, text_of in self.lengths:
            times = np.bincount(run[text_of >= 0], minlength=len(checksums))
            np.add.at(total, checksums % buckets, times)
        return total

    def per_text(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of features and sum of their gains for each text."""
        count, weight = np.zeros(self.rows, np.int64), np.zeros(self.rows, np.int64)
        for checksums, run, text_of in self.lengths:
            inside = text_of >= 0
            first = np.searchsorted(text_of[inside], np.arange(self.rows + 1))
            total = np.concatenate(([0], np.cumsum(gains[checksums % len(gains)][run[inside]])))
            count += np.diff(first)
            weight += np.diff(total[first])
        return count, weight


def _features(column: pa.Array, longest: int) -> Iterator[tuple[int, Features]]:
    for part in slices(column, SLICE_BYTES):
        yield part.first_row, Features(column.slice(part.first_row, part.rows), longest)


def feature_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks send one number per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, features in _features(batch.column(0), longest):
                total += features.bucket_counts(buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(present: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the documents, rounded down."""
    all_present, all_target, buckets = float(present.sum()), float(target.sum()), len(present)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_present + buckets) / ((s + 1.0) * (all_target + buckets))))
                     for s, t in zip(present.tolist(), target.tolist())], np.int64)


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                     buckets: int = 10_000, longest: int = 3, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to the ``target`` texts.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored. One
    row per input row: ``doc_id``, ``n_features``, ``weight`` (thousandths of the log importance),
    ``score`` (weight with Gumbel noise, which ``seed`` and ``doc_id`` decide), ``rank`` (1, 2, 3... by
    falling score, ties to the smaller ``doc_id``; NULL if not drawn) and ``n_words``.

    NULL texts, and texts without words, have no features and weight 0. Without target texts, buckets
    that the documents use often weigh less. Rows without ``doc_id`` have no score and are never drawn.
    Repeated rows are drawn together, as far as the number allows. An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    gains = documents.sparkSession.sparkContext.broadcast(
        bucket_gains(feature_counts(documents, buckets, longest), feature_counts(target, buckets, longest)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features in _features(batch.column(1), longest):
                count, weight = features.per_text(gains.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, features.rows), pa.array(count), pa.array(weight), pa.array(features.n_words)],
                    ["doc_id", "n_features", "weight", "n_words"])

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = stored(documents.mapInArrow(run, f"doc_id {kind}, n_features long, weight long, n_words long")
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "target_sampling")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    wanted = scored.where(able).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(columns)
    high = able & (F.col("score") >= int(kth_highest(scored.where(able), "score", wanted)))
    placed = consecutive_positions(scored.where(high), [F.desc("score"), F.asc("doc_id")], "place", kind="long")
    drawn = placed.withColumn("rank", F.when(F.col("place") <= wanted, F.col("place")))
    return drawn.select(columns).unionByName(
        scored.where(F.coalesce(~high, F.lit(True))).withColumn("rank", F.lit(None).cast("long")).select(columns))


def run_draw_like_target(spark, data_dir: str) -> DataFrame:
    """Five per cent of the documents, drawn by their likeness to the benchmark's passages."""
    return draw_like_target(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
