"""Sinks for streaming queries, all restartable from their checkpoint.

* :func:`start_append` appends new rows to a Parquet table through Spark's file sink,
  whose commit log makes each micro-batch land exactly once, even across restarts.
* :func:`start_snapshot` keeps the complete current result of an aggregation as a table:
  every micro-batch overwrites it with the full result, so a replayed batch rewrites the
  same content.
* :func:`start_upserts` records the rows an update-mode aggregation changes, tagged with
  their batch id; :func:`latest_updates` reads the newest value per key.

* :func:`start_merge` merges each micro-batch into a keyed table; a replayed batch counts once.

Queries run with the ``availableNow`` trigger by default: they process everything present,
commit, and stop, which suits scheduled runs; pass ``processing_time`` to run continuously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.upsert import KeyedTable


def _trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)


def start_append(stream: DataFrame, table_path: str, checkpoint: str,
                 processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append the stream's rows to a Parquet table (exactly once per micro-batch)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, processing_time).start(table_path)


def start_snapshot(aggregate: DataFrame, table_path: str, checkpoint: str,
                   processing_time: str | None = None) -> StreamingQuery:
    """Keep ``table_path`` equal to the aggregation's complete result after every batch."""
    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(overwrite)
                       .option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time).start()


def start_upserts(aggregate: DataFrame, table_path: str, checkpoint: str,
                  processing_time: str | None = None) -> StreamingQuery:
    """Record each batch's changed aggregate rows with their batch id (update mode)."""
    def record(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(record)
                       .option("checkpointLocation", checkpoint))
    return _trigger(writer, processing_time).start()


def latest_updates(spark: SparkSession, table_path: str, key: Sequence[str]) -> DataFrame:
    """The newest recorded value of every key written by :func:`start_upserts`."""
    updates = spark.read.parquet(table_path)
    newest = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("batch_id").desc()))
    return updates.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n", "batch_id")


def start_merge(stream: DataFrame, table: KeyedTable, checkpoint: str,
                processing_time: str | None = None) -> StreamingQuery:
    """Merge the stream into a keyed table, each micro-batch under its number."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.withColumn("batch", F.lit(f"{batch_id:020d}")))

    return _trigger(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), processing_time).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
