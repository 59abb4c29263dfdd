"""What searches over tables of vectors share: clean rows, Arrow columns as matrices, bounded groups."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers that one side of a group holds at most, about 32 MB.
GROUP_NUMBERS = 1 << 22


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """Rows with different ``vec_id``. Of rows that share one the smallest counts; NULL ids are left out."""
    others = [name for name in rows.columns if name != "vec_id"]
    return (rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct(*others)).alias("_row"))
                .select("vec_id", "_row.*"))


def extent(rows: DataFrame) -> tuple[int, int, float]:
    """(number of rows, longest vector's number of components, greatest norm) of the ``vector`` column."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, width, norm = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first()
    return count, width or 0, math.sqrt(norm or 0.0)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers; components that a vector lacks are 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out, row = np.zeros((len(sizes), width)), np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def lift(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Unit vectors with one more component, for which the angle to a query orders inner products.

    The new component brings every vector to the same ``norm``, the greatest of all.
    """
    last = np.sqrt(np.maximum(norm * norm - (vectors * vectors).sum(axis=1), 0.0)) if norm else np.ones(len(vectors))
    return np.column_stack([vectors, last]) / (norm or 1.0)


def first_k(group: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` entries of each group by falling score, then by the id of their row."""
    order = np.lexsort((ids[row], -score, group))
    group, row, score = group[order], row[order], score[order]
    place = np.arange(len(group)) - np.searchsorted(group, group)
    return group[place < k], row[place < k], score[place < k]


def meet(index: DataFrame, queries: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
         width: int) -> DataFrame:
    """Call ``run(index rows, query rows)`` for all pairs of equal ``cell``, in groups of bounded size.

    Both tables have ``cell`` (few thousand different values at most) and ``vec_id``. A cell with many
    rows or queries is cut into parts by a hash of ``vec_id``, and each part of the one side meets each
    part of the other, so a common vector fills no task.
    """
    limit = max(GROUP_NUMBERS // max(width, 1), 1000)
    parts = (index.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / limit).alias("index_parts"))
                  .join(queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / limit).alias("query_parts")), "cell"))
    # One row per cell.
    parts = F.broadcast(parts)

    key = ["cell", "index_parts", "query_parts"]

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(parts, "cell").select(*rows.columns, *key[1:])
                    .withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit("part")), F.col(own)))
                    .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                    .toDF(*rows.columns, *key[1:]))    # names of its own, as both sides can stem from one table

    return (dealt(index, "index_parts", "query_parts").groupBy(*key)
            .cogroup(dealt(queries, "query_parts", "index_parts").groupBy(*key)).applyInArrow(run, schema))
