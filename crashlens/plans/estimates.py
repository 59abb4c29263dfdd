"""Approximate answers and samples for dashboards and exploration at scale.

Each estimate is a mergeable sketch aggregated by Spark (HyperLogLog for distinct counts,
a frequent-items sketch for heavy hitters, a quantile summary for percentiles), so every
task summarises its rows in bounded memory and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.derived import casualties
from crashlens.functions.predicates import not_in_values
from crashlens.operators.ranking import top_k
from crashlens.operators.sampling import stratified_sample
from crashlens.plans.analyses import CASUALTY_COLUMNS, alcohol_units
from crashlens.schema import NON_MAKES, NON_ZIPS, UNIT_KEY
from crashlens.sources.tables import CrashTables

KEY = list(UNIT_KEY)

# HyperLogLog register count 2**14: about 0.8% relative standard error once the sketch
# leaves its exact small-set mode, which holds far beyond 100 distinct values.
HLL_LG_K = 14


def approx_distinct_crashes_by_zip(persons: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct crashes per driver ZIP (exact text, NULL ZIP left out)."""
    return (persons.where(F.col("DRVR_ZIP").isNotNull())
                   .groupBy("DRVR_ZIP")
                   .agg(F.hll_sketch_estimate(F.hll_sketch_agg("CRASH_ID", lg_k))
                         .cast("bigint").alias("approx_crashes")))


def alcohol_pair_zips(persons: DataFrame, units_distinct: DataFrame,
                      non_zips=NON_ZIPS) -> DataFrame:
    """One row per alcohol-factor person-unit pair, holding the driver ZIP.

    The unit side is first reduced to a version count per key, and each person row is
    repeated that many times (the number of distinct rows of its unit, normally one).
    """
    versions = alcohol_units(units_distinct).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_nu"))
    drivers = persons.where(not_in_values("DRVR_ZIP", non_zips)).select(*KEY, "DRVR_ZIP")
    return (drivers.join(versions, KEY, "inner")
                   .select(F.explode(F.array_repeat("DRVR_ZIP", F.col("_nu").cast("int")))
                            .alias("DRVR_ZIP")))


def approx_top_alcohol_zips(persons: DataFrame, units_distinct: DataFrame, k: int = 5,
                            candidates: int = 10_000, max_items: int = 100_000) -> DataFrame:
    """Heavy-hitter form of the alcohol ZIP analysis: ``k`` ZIPs with their pair counts.

    A frequent-items sketch of ``max_items`` entries names the ``candidates`` likeliest ZIPs, and only
    those are counted. So no more ZIPs than that are ever grouped, ties at the cut are settled by ZIP
    text, and a ZIP can be missed only if its share of all pairs is below about 1 in ``max_items``.
    """
    pairs = alcohol_pair_zips(persons, units_distinct)
    top = pairs.agg(F.expr(f"approx_top_k(DRVR_ZIP, {int(candidates)}, {int(max_items)})").alias("_top"))
    likely = top.select(F.explode("_top.item").alias("DRVR_ZIP"))
    counts = (pairs.join(F.broadcast(likely), "DRVR_ZIP", "left_semi")
                   .groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("approx_count")))
    return top_k(counts, "approx_count", "DRVR_ZIP", k)


def approx_casualty_quantiles_by_make(units_distinct: DataFrame, accuracy: int = 10_000,
                                      non_makes=NON_MAKES) -> DataFrame:
    """Approximate median and 90th percentile of injuries plus deaths per unit, per make."""
    values = (units_distinct.where(not_in_values("VEH_MAKE_ID", non_makes))
                            .select("VEH_MAKE_ID", casualties().alias("_v"))
                            .where(F.col("_v").isNotNull()))
    q = values.groupBy("VEH_MAKE_ID").agg(
        F.percentile_approx("_v", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("VEH_MAKE_ID", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"))


def stratified_unit_sample(units_distinct: DataFrame, fraction: float = 0.1,
                           seed: int = 7) -> DataFrame:
    """A reproducible sample of about ``fraction`` of distinct unit rows per body style."""
    return stratified_sample(units_distinct, "VEH_BODY_STYL_ID", fraction, seed)


def _t(spark: SparkSession, data_dir: str) -> CrashTables:
    return CrashTables.from_folder(spark, data_dir)


def run_approx_distinct_crashes_by_zip(spark, data_dir):
    return approx_distinct_crashes_by_zip(_t(spark, data_dir).primaryperson)


def run_approx_top_alcohol_zips(spark, data_dir):
    t = _t(spark, data_dir)
    return approx_top_alcohol_zips(t.primaryperson, t.units_distinct)


def run_approx_casualty_quantiles_by_make(spark, data_dir):
    return approx_casualty_quantiles_by_make(_t(spark, data_dir).units_distinct_columns(*CASUALTY_COLUMNS))


def run_stratified_unit_sample(spark, data_dir):
    return stratified_unit_sample(_t(spark, data_dir).units_distinct)
