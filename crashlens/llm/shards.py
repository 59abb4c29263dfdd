"""Shards by weighted rendezvous hashing, in DataFrame functions only.

Every record draws one number per shard from a hash of its key and the shard's number; the
highest draw wins. Draws do not depend on how many shards there are, so a new shard only takes
the records for which its draw is the highest, and no record moves between old shards. Weights
bend the draws so that each shard gets its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

#: Records that one slot range should hold about.
RANGE_ROWS = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key among ``len(weights)`` shards; a weight of 0 closes a shard."""
    if not any(weight > 0 for weight in weights) or any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative, and one must exceed 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 52 bits of the hash, shifted to lie strictly between 0 and 1.
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + 0.5) / float(1 << 52)
            draws.append(F.struct((F.log(uniform) / weight).alias("draw"), F.lit(shard).alias("shard")))
    return F.greatest(*draws, draws[0])["shard"]


def assign_shards(documents: DataFrame, weights: Sequence[float], new_weight: float | None = None) -> DataFrame:
    """Put every document into a shard and give it a slot there.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. One row per input row:
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard``, ``slot``
    (from 0 without gaps in each shard) and ``grown_shard``, where the record would be after one
    more shard of ``new_weight`` (default: the mean weight) is added. A NULL text counts as
    empty; a NULL doc_id is a key like any other. Rows that repeat a doc_id share its shard and
    have slots of their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights) if new_weight is None else new_weight]
    placed = stored(documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).cast("int").alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).cast("int").alias("grown_shard")), "shards")

    # Slots are counted within ranges of a shard, and each range starts where the last one ends,
    # so that no task has to number a whole shard. Repeated keys are dealt by their text, too.
    ranges = max(placed.count() // (RANGE_ROWS * len(weights)) + 1, 8)
    placed = placed.withColumn("range", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(ranges)).cast("int"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("rows"))
                    .select("shard", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    order = Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(order) - 1).join(starts, ["shard", "range"])
                  .select("doc_id", "size", "text_crc32", "shard",
                          (F.col("start") + F.col("place")).alias("slot"), "grown_shard"))


def run_assign_shards(spark, data_dir: str) -> DataFrame:
    """All documents in 24 equal shards, placed by their key alone."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), [1.0] * 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
