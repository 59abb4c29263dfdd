"""Reproducible stratified sampling.

Each row gets a pseudo-random number in [0, 1) from a seeded 64-bit hash of its own values,
so the draw does not depend on partitioning, task order or retries: the same input and seed
always give the same rows, even after an executor is lost. A row is kept if its number is
below the fraction, so rows are drawn independently. Where chance takes a stratum's sample
more than three standard deviations from its expected size, the fraction-quantile of the
stratum's numbers is the limit instead, found with Spark's mergeable quantile sketch
(``percentile_approx``). No stratum is ever sorted or gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**53: doubles represent every integer below it exactly.
_UNIT_SCALE = float(2 ** 53)


def row_uniform(columns: list[str], seed: int) -> Column:
    """A value in [0, 1) derived from a seeded hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT_SCALE)


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.1, seed: int = 7,
                      accuracy: int = 10_000) -> DataFrame:
    """About ``fraction`` of the rows of every stratum (NULL is a stratum), reproducibly.

    The sample of a stratum of n rows has ``fraction * n`` rows, give or take three standard
    deviations of independent draws. Rows should be distinct: identical rows share their
    random number.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    drawn = df.withColumn("_u", row_uniform(df.columns, seed))
    cutoffs = (drawn.groupBy(F.col(stratum).alias("_stratum"))
                    .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_u") < fraction).alias("_kept"),
                         F.percentile_approx("_u", float(fraction), accuracy).alias("_quantile")))
    usual = F.abs(F.col("_kept") - F.col("_n") * fraction) <= 3 * F.sqrt(F.col("_n") * fraction * (1 - fraction)) + 1
    cutoffs = cutoffs.select("_stratum", F.when(usual, F.lit(float(fraction))).otherwise(F.col("_quantile")).alias("_cut"))
    # One row per stratum value: joined back on the stratum, NULL matching NULL.
    joined = drawn.join(cutoffs, drawn[stratum].eqNullSafe(cutoffs["_stratum"]), "inner")
    return joined.where(F.col("_u") < F.col("_cut")).select(*df.columns)
