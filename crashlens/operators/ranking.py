"""Ordering operators: top-k, rank slices, leaders per group and consecutive positions.

Ties are always broken by the key ascending, NULL last, so every result is deterministic.
``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its own k
best rows and only those are merged, so a top-k never sorts or moves the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_measure(measure: str, key: str | Sequence[str]) -> list[Column]:
    """Measure descending (NULL last), then key ascending (NULL last)."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by measure descending, ties by key."""
    return df.orderBy(*by_measure(measure, key)).limit(k)


def rank_slice(df: DataFrame, measure: str, key: str | Sequence[str],
               first: int, last: int) -> DataFrame:
    """Rows at 1-based positions ``first`` to ``last`` (inclusive) of the measure order."""
    if first < 1 or last < first:
        raise ValueError("positions must satisfy 1 <= first <= last")
    return df.orderBy(*by_measure(measure, key)).offset(first - 1).limit(last - first + 1)


def dense_rank_within(df: DataFrame, group: str, measure: str, name: str = "rank") -> DataFrame:
    """Dense rank of ``measure`` (highest first) inside each ``group``; equal values share a rank.

    Meant for aggregated input (one row per group and value), so a group's rows are few.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.dense_rank().over(w))


def leaders_per_group(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Rows whose measure equals the highest of their group, all ties kept.

    Computed as an aggregate of the group maximum joined back on the group, which needs no
    per-group sort and stays correct for a group of any size.
    """
    best = df.groupBy(F.col(group).alias("_group")).agg(F.max(measure).alias("_best"))
    return (df.join(best, df[group].eqNullSafe(best["_group"]), "inner")
              .where(F.col(measure) == F.col("_best"))
              .select(*df.columns))


def consecutive_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                          partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add 1-based positions, distinct and consecutive, in the global ``order``.

    A window without PARTITION BY would pull every row into one task. Instead the rows are
    range-partitioned on the order, numbered inside each range, and shifted by the sizes of
    the ranges before them; only one row per range reaches the small offset table. The
    order must be total (end it with a unique key) for positions to be reproducible. Pass
    ``kind="long"`` where there can be more than two billion rows.

    The range bounds come from sampling, which Spark may seed differently each time a plan
    is evaluated. The numbering and the offsets must see the same ranges, so the ranged
    rows are checkpointed to the session's checkpoint folder when the plan is built: both
    read that one materialisation, and the lineage behind it is cut. Building this plan
    therefore runs one job.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per range partition: bounded by the partition count, safe to broadcast.
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                 .withColumn(name, (F.col("_offset") + F.col("_local")).cast(kind))
                 .drop("_part", "_local", "_offset"))
