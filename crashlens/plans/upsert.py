"""Keyed tables merged from delivered batches: replays and restarts leave one row per key.

A :class:`KeyedTable` is an ordinary Parquet table to which batches are appended, each reduced to
one row per key first. Reading it takes the surviving row of each key: the one with the greatest
ordering value, ties going to the later batch. That choice depends neither on the order in which
batches were merged nor on how often, so a stop at any point does no harm: the next run merges
whatever the list of merged batches lacks, and rows that an interrupted run had already appended
count once. No file is ever replaced. :meth:`KeyedTable.copy_to` starts a fresh table from the
surviving rows once corrections have piled up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import open_append_table

MERGED_SCHEMA = "batch string"


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                   batch_col: str = "batch") -> DataFrame:
    """One row per key: greatest (order..., batch), then a row hash for a stable tie-break."""
    rank = F.struct(*[F.col(c) for c in order], F.col(batch_col),
                    F.xxhash64(*[F.col(c) for c in rows.columns if c != batch_col]).alias("_h"))
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), rank).alias("_row"))
    return best.select("_row.*")


class KeyedTable:
    """A table keyed by ``key`` and kept up to date from delivered batches.

    Batch ids must sort in delivery order (e.g. ISO dates). ``order`` names the columns
    whose greatest value wins for a key (e.g. a report timestamp); leave it empty to let
    the latest batch win.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.order = list(order)

    def merged(self) -> DataFrame:
        """The ids of the batches merged so far."""
        return open_append_table(self.spark, f"{self.root}/merged", MERGED_SCHEMA)

    def read(self) -> DataFrame | None:
        """The surviving row of every key, or None before the first batch."""
        if self.merged().isEmpty():
            return None
        return latest_per_key(self.spark.read.parquet(f"{self.root}/rows"), self.key, self.order).drop("batch")

    def apply(self, batches: DataFrame, batch_col: str = "batch") -> int:
        """Merge the batches not yet merged; return how many."""
        pending = (batches.withColumn("batch", F.col(batch_col).cast("string"))
                          .join(F.broadcast(self.merged()), "batch", "left_anti")   # one short id per delivery
                          .select("batch", *(c for c in batches.columns if c != batch_col)))
        found = [row["batch"] for row in pending.select("batch").distinct().collect()]
        if found:
            latest_per_key(pending, self.key, self.order).write.mode("append").parquet(f"{self.root}/rows")
            self._list(found)
        return len(found)

    def _list(self, batches: list[str]) -> None:
        (self.spark.createDataFrame([(batch,) for batch in sorted(batches)], MERGED_SCHEMA)
             .coalesce(1).write.mode("append").parquet(f"{self.root}/merged"))

    def copy_to(self, root: str) -> KeyedTable:
        """A new table at ``root`` with the surviving rows and the list of merged batches alone."""
        table = KeyedTable(self.spark, root, self.key, self.order)
        batches = [row["batch"] for row in self.merged().distinct().collect()]
        if batches:
            rows = self.spark.read.parquet(f"{self.root}/rows")
            latest_per_key(rows, self.key, self.order).write.mode("append").parquet(f"{table.root}/rows")
            table._list(batches)
        return table


def crash_table(spark: SparkSession, root: str) -> KeyedTable:
    """The crash table: one row per CRASH_ID, the latest report winning."""
    return KeyedTable(spark, root, key=["CRASH_ID"], order=["RPT_TS"])


def units_table(spark: SparkSession, root: str) -> KeyedTable:
    """The unit table: one row per (CRASH_ID, UNIT_NBR), the latest version winning, then the latest delivery."""
    return KeyedTable(spark, root, key=["CRASH_ID", "UNIT_NBR"], order=["VERSION_TS", "DELIVERY_ID"])
