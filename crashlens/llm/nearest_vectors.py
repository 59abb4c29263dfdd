"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns all unit vectors
alike; a vector's bucket is the signed axis nearest to it. Vectors at a small angle tend to share a
bucket. Several rotations give several tables, and a query looks into the buckets of its nearest axes
in each. The vectors found there are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored
from crashlens.llm.vectors import GROUP_NUMBERS, extent, finite, first_k, lift, matrix, meet, one_row_per_id

#: Pairs compared at a time.
BLOCK_PAIRS = 1 << 21


def pseudo_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Rows turned by random signs and Hadamard transforms; their length must be a power of two."""
    rows, size = vectors.shape
    draw = np.random.default_rng(seed)
    for _ in range(3):
        vectors = vectors * draw.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = vectors.reshape(rows, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
            half *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def _with_axes(rows: DataFrame, name: str, tables: int, nearest: int, size: int, width: int, norm: float) -> DataFrame:
    """Add the ``nearest`` signed axes of each vector in each table, as numbers from 0 to 2 * size * tables - 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                lifted = np.zeros((part.num_rows, size))
                lifted[:, :width + 1] = lift(matrix(part.column(1), width), norm)
                found = []
                for table in range(tables):
                    turned = pseudo_rotation(lifted, table)
                    axes = np.concatenate([-turned, turned], axis=1)
                    found.append(np.argpartition(axes, -nearest, axis=1)[:, -nearest:] + table * 2 * size)
                found = np.concatenate(found, axis=1).astype(np.int32)
                offsets = np.arange(0, found.size + 1, tables * nearest, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, found.ravel())],
                                                 ["vec_id", "vector", name])

    return rows.mapInArrow(run, f"vec_id long, vector array<double>, {name} array<int>")


def compare(index: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """The nearest ``k`` rows of ``index`` for each query among those in the buckets that it probes."""
    bucket = index.column("bucket").to_numpy()
    order = np.argsort(bucket, kind="stable")
    bucket, ids = bucket[order], index.column("vec_id").to_numpy()[order]
    vectors, wanted = matrix(index.column("vector"), width)[order], matrix(queries.column("vector"), width)
    own, probes = queries.column("vec_id").to_numpy(), queries.column("probes").combine_chunks()
    prober = np.repeat(np.arange(len(own)), probes.value_lengths().to_numpy())
    probes = probes.flatten().to_numpy()
    by_bucket = np.argsort(probes, kind="stable")
    probes, prober = probes[by_bucket], prober[by_bucket]
    # Products of a whole block may differ in the last digits from those of single pairs, which count.
    slack = 1e-12 * max(np.abs(vectors).max(initial=0) * np.abs(wanted).max(initial=0) * width, 1e-300)
    floor = np.full(len(own), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for value in np.unique(bucket):
        first, last = np.searchsorted(bucket, [value, value + 1])
        asking = prober[slice(*np.searchsorted(probes, [value, value + 1]))]
        for some in np.array_split(asking, len(asking) * (last - first) // BLOCK_PAIRS + 1):
            query, row = np.nonzero(wanted[some] @ vectors[first:last].T >= floor[some, None] - slack)
            query, row = some[query], row + first
            other = own[query] != ids[row]
            query, row = query[other], row[other]
            if not len(query):
                continue
            score = np.concatenate([(wanted[q] * vectors[r]).sum(axis=1) for q, r in
                                    zip(*(np.array_split(x, len(query) * width // GROUP_NUMBERS + 1) for x in (query, row)))])
            best = first_k(*(np.concatenate(pair) for pair in zip(best, (query, row, score))), ids, k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(own)) == k)
            floor[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
    return pa.table({"query_id": own[best[0]], "vec_id": ids[best[1]], "score": best[2]})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 4, probes: int = 80) -> DataFrame:
    """The ``k`` nearest rows found for each query row, by largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``, ``is_query`` tells by ``vec_id`` which rows are queries;
    other columns are ignored. Result: ``query_id``, ``rank`` (from 1; ties to the smaller ``vec_id``),
    ``vec_id`` and ``score``, the inner product in double precision. A query is not its own neighbour.

    Every row is in one bucket of each of the ``tables``, and a query looks into its ``probes`` nearest
    buckets of each. More of either find more neighbours and cost more; from twice as many axes as the
    vectors have components (rounded up to a power of two) on, all rows are found. The defaults find about 95%
    of the 20 nearest among a few hundred unrelated vectors of 64 components, and more among more.

    Vectors that are NULL, zero or hold a NULL or non-finite component take no part, nor do rows without
    ``vec_id``. Of rows that share a ``vec_id`` one counts. Equal vectors are all returned, as far as
    ``k`` allows. Vectors may differ in length: missing components count as 0. An empty table gives an
    empty result.
    """
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
                   .where(finite("vector") & F.exists("vector", lambda x: x != 0)))
    rows = stored(one_row_per_id(rows), "vectors")
    count, width, norm = extent(rows)
    size = 1 << width.bit_length()     # a power of two above width: the lifted vectors have one component more
    cells = max(count * width // GROUP_NUMBERS, rows.sparkSession.sparkContext.defaultParallelism // tables, 1)
    span = max(2 * size >> (cells.bit_length() - 1), 1)     # buckets next to each other form a cell
    index = (_with_axes(rows, "buckets", tables, 1, size, width, norm)
             .select("vec_id", "vector", F.explode("buckets").alias("bucket"))
             .withColumn("cell", F.floor(F.col("bucket") / span)))
    queries = (_with_axes(rows.where(is_query), "probes", tables, min(probes, 2 * size), size, width, norm)
               .withColumn("cell", F.explode(F.array_distinct(F.transform("probes", lambda b: F.floor(b / span)))))
               .withColumn("probes", F.filter("probes", lambda b: F.floor(b / span) == F.col("cell"))))
    found = meet(index, queries, lambda left, right: compare(left, right, width, k),
                 "query_id long, vec_id long, score double", width)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                 .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every row whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
