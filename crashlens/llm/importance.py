"""Quality selection by importance resampling over hashed n-grams.

Two generative models, each a distribution over hashed words and word pairs, describe the
texts one wants and the texts one has. The ratio of their probabilities is a document's
importance weight. Adding Gumbel noise to the log weights and taking the k highest draws k
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.words import WHITE_SPACE, Slice, join_keys, run_fits, slices, split_words

BUCKET_BITS = 19
#: Texts from which the wanted distribution is learned, at most about so many.
TARGET_TEXTS = 20_000


def _buckets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every word and word pair of a slice."""
    words = split_words(part, WHITE_SPACE)
    text_of, pairs = words.text_of(), np.flatnonzero(run_fits(words, 2))
    keys = np.concatenate([words.key, join_keys(words.key, 2)[pairs]])
    return (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([text_of, text_of[pairs]])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts. Tasks send one number per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(_buckets(part)[0], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def log_ratios(wanted: np.ndarray, present: np.ndarray, chance: float = 3.0) -> np.ndarray:
    """Log of wanted over present probability per bucket, 0 where the counts differ by mere chance.

    Chance is taken to move a count by up to ``chance`` times its square root. A text holds many
    rare words, and their noise would drown the few words that tell.
    """
    expected = present / max(present.sum(), 1) * wanted.sum()
    ratios = np.log((wanted + 1) / (expected + 1))
    return np.where(np.abs(wanted - expected) > chance * np.sqrt(expected + 1), ratios, 0.0)


def kth_highest(scores: DataFrame, column: str, k: int) -> float:
    """The k-th highest value, by counting within ever narrower ranges; no row leaves its task."""
    left, now = k, scores.select(F.col(column).alias("v")).where("v IS NOT NULL")
    low, high = now.agg(F.min("v"), F.max("v")).first()
    while low < high:
        width = (high - low) / 4096
        bins = (now.where(F.col("v").between(low, high)).groupBy(F.floor((F.col("v") - low) / width).alias("bin"))
                   .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
                   .orderBy(F.desc("bin")).collect())
        for row in bins:
            if left <= row["n"]:
                break
            left -= row["n"]
        low, high = row["low"], row["high"]
    return low


def resample(documents: DataFrame, wanted: DataFrame, share: float, seed: int = 11) -> DataFrame:
    """Draw a ``share`` of the documents, in proportion to their likeness to the ``wanted`` texts.

    ``documents`` has ``doc_id`` and ``text``, ``wanted`` has ``text``; other columns are ignored.
    One row per input row: ``doc_id``, ``n_features`` (words and word pairs), ``log_weight`` (log
    importance weight), ``draw`` (with Gumbel noise) and ``kept``. Rows that tie with the last one
    drawn are kept, too. NULL and empty texts have weight 1 (log 0). Without wanted texts all
    weights are equal. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    ratios = spark.sparkContext.broadcast(log_ratios(bucket_counts(wanted), bucket_counts(documents)).astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                bucket, text = _buckets(part)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first_row, part.rows), pa.array(np.bincount(text, minlength=part.rows)),
                    pa.array(np.bincount(text, ratios.value[bucket], part.rows).astype(float))],
                    ["doc_id", "n_features", "log_weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(documents.select("doc_id", "text")
                    .mapInArrow(run, "doc_id long, n_features long, log_weight double")
                    .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    k = round(scored.count() * share)
    last = kth_highest(scored, "draw", k) if k else float("inf")
    return scored.withColumn("kept", F.col("draw") >= last)


def run_resample(spark, data_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good and not toxic.

    As large a share is kept as is good among the labelled documents.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labelled, fine = labels.agg(F.count(F.lit(1)), F.count(F.when(good, 1))).first()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("wanted")), F.lit(1 << 30)) < (1 << 30) * min(1.0, TARGET_TEXTS / max(fine, 1))
    chosen = labels.where(good & draw).select("doc_id")
    wanted = documents.join(F.broadcast(chosen), "doc_id", "left_semi")
    return resample(documents, wanted, fine / max(labelled, 1))
