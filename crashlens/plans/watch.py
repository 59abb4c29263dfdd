"""Signals in the crash records: unusual weeks of a county, and factors that occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.schema import FACTOR_COLUMNS, KILLED_SEVERITY
from crashlens.sources.tables import CrashTables

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
#: The epoch began on a Thursday, three days after a Monday.
MONDAY_OFFSET = 3 * 24 * 3600 * 1_000_000


def county_weekly_crash_watch(crashes: DataFrame, weeks: int = 52) -> DataFrame:
    """Crashes per county and week beside the mean and deviation of the ``weeks`` before.

    Weeks start on Monday, UTC. Weeks without crashes count as 0 in the baseline, which
    sums over the few rows that exist. Without a full baseline period it is NULL.
    """
    week = F.floor((F.unix_micros("CRASH_TS") + MONDAY_OFFSET) / WEEK_MICROS)
    counts = crashes.groupBy("RPT_CNTY_ID", week.alias("week")).agg(F.count(F.lit(1)).alias("crashes"))
    first = counts.agg(F.min("week")).scalar()
    past = Window.partitionBy("RPT_CNTY_ID").orderBy("week").rangeBetween(-weeks, -1)
    total = F.coalesce(F.sum("crashes").over(past), F.lit(0))
    squares = F.coalesce(F.sum(F.col("crashes") * F.col("crashes")).over(past), F.lit(0))
    full = F.col("week") - first >= weeks
    return (counts.withColumns({"total": total, "squares": squares})
            .withColumn("baseline_mean", F.when(full, F.col("total") / weeks))
            .withColumn("baseline_sd", F.when(full, F.sqrt(F.col("squares") * weeks - F.col("total") * F.col("total")) / weeks))
            .select("RPT_CNTY_ID", F.date_add(F.lit("1970-01-01").cast("date"), (F.col("week") * 7 - 3).cast("int")).alias("week_start"),
                    "crashes", "baseline_mean", "baseline_sd",
                    F.when(F.col("baseline_sd") > 0, (F.col("crashes") - F.col("baseline_mean")) / F.col("baseline_sd")).alias("deviation")))


COUNTY_WEEKLY_CRASH_WATCH_SQL = """
WITH c AS (SELECT RPT_CNTY_ID, CAST(date_trunc('week', CRASH_TS) AS DATE) AS week_start, COUNT(*) AS crashes
           FROM crashes GROUP BY 1, 2),
b AS (SELECT a.RPT_CNTY_ID, a.week_start, a.crashes, COALESCE(SUM(p.crashes), 0) AS s, COALESCE(SUM(p.crashes * p.crashes), 0) AS q,
             a.week_start - (SELECT MIN(week_start) FROM c) >= 364 AS whole
      FROM c a LEFT JOIN c p ON a.RPT_CNTY_ID IS NOT DISTINCT FROM p.RPT_CNTY_ID
           AND p.week_start < a.week_start AND a.week_start - p.week_start <= 364
      GROUP BY 1, 2, 3),
m AS (SELECT *, CASE WHEN whole THEN s / 52 END AS baseline_mean, CASE WHEN whole THEN sqrt(q * 52 - s * s) / 52 END AS baseline_sd FROM b)
SELECT RPT_CNTY_ID, week_start, crashes, baseline_mean, baseline_sd,
       CASE WHEN baseline_sd > 0 THEN (crashes - baseline_mean) / baseline_sd END AS deviation
FROM m
"""


def contributing_factor_pairs(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Pairs of contributing factors of the same crash, with their lift and fatal crashes.

    Each crash is first reduced to its different factors, of which the record system has a
    short list; so pairs stay few even for a crash with very many units.
    """
    named = (units.select("CRASH_ID", F.explode(F.array(*FACTOR_COLUMNS)).alias("factor"))
                  .where("factor IS NOT NULL AND factor <> 'NA'").distinct())
    fatal = crashes.where(F.col("CRASH_SEV_ID") == KILLED_SEVERITY).select("CRASH_ID", F.lit(1).alias("fatal")).distinct()
    each = named.groupBy("factor").agg(F.count(F.lit(1)).alias("n"))
    pairs = (named.withColumnRenamed("factor", "factor_a").join(named.withColumnRenamed("factor", "factor_b"), "CRASH_ID")
                  .where("factor_a < factor_b").join(fatal, "CRASH_ID", "left").groupBy("factor_a", "factor_b")
                  .agg(F.count(F.lit(1)).alias("crashes_both"), F.count("fatal").alias("fatal_both")))
    total = units.select("CRASH_ID").distinct().agg(F.count(F.lit(1))).scalar()
    return (pairs.join(each.select(F.col("factor").alias("factor_a"), F.col("n").alias("crashes_a")), "factor_a")
                 .join(each.select(F.col("factor").alias("factor_b"), F.col("n").alias("crashes_b")), "factor_b")
                 .select("factor_a", "factor_b", "crashes_a", "crashes_b", "crashes_both", "fatal_both",
                         (F.col("crashes_both") * total / (F.col("crashes_a") * F.col("crashes_b"))).alias("lift")))


CONTRIBUTING_FACTOR_PAIRS_SQL = """
WITH f AS (SELECT DISTINCT CRASH_ID, factor FROM (
             SELECT CRASH_ID, unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS factor FROM units)
           WHERE factor <> 'NA'),
n AS (SELECT factor, COUNT(*) AS n FROM f GROUP BY 1),
p AS (SELECT a.factor AS factor_a, b.factor AS factor_b, COUNT(*) AS crashes_both,
             COUNT(*) FILTER (a.CRASH_ID IN (SELECT CRASH_ID FROM crashes WHERE CRASH_SEV_ID = 'K - KILLED')) AS fatal_both
      FROM f a JOIN f b ON a.CRASH_ID = b.CRASH_ID AND a.factor < b.factor GROUP BY 1, 2)
SELECT factor_a, factor_b, x.n AS crashes_a, y.n AS crashes_b, crashes_both, fatal_both,
       crashes_both * (SELECT COUNT(DISTINCT CRASH_ID) FROM units) / (x.n * y.n) AS lift
FROM p JOIN n x ON x.factor = factor_a JOIN n y ON y.factor = factor_b
"""


def run_county_weekly_crash_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_weekly_crash_watch(CrashTables.from_folder(spark, data_dir).crashes)


def run_contributing_factor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CrashTables.from_folder(spark, data_dir)
    return contributing_factor_pairs(t.units, t.crashes)
