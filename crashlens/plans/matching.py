"""Comparing riders with and without a helmet who are otherwise alike.

Riders who wear a helmet differ from those who don't in age and in the roads they ride on, so a plain
comparison of deaths misleads. Here riders are compared only within groups of equal age band, gender
and road speed, and every group counts by its riders with a helmet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.derived import age_band, killed
from crashlens.schema import MOTORCYCLE_TEXT, UNIT_KEY
from crashlens.sources.tables import CrashTables


def helmet_effect_matched(persons: DataFrame, units: DataFrame, crashes: DataFrame) -> DataFrame:
    """One row: matched riders of each kind, riders without a counterpart, and both killed shares.

    Repeated person rows count once. Riders whose helmet use is not recorded are left out. A crash
    without a record, or without a speed limit, forms groups of its own (NULL equals NULL).
    """
    motorcycles = units.where(F.col("VEH_BODY_STYL_ID").contains(MOTORCYCLE_TEXT)).select(*UNIT_KEY)
    worn = F.when(F.col("PRSN_HELMET_ID").startswith("WORN"), True).when(F.col("PRSN_HELMET_ID") == "NOT WORN", False)
    riders = (persons.dropDuplicates().join(motorcycles, list(UNIT_KEY), "left_semi").withColumn("worn", worn).where("worn IS NOT NULL")
                     .join(crashes.select("CRASH_ID", "CRASH_SPEED_LIMIT"), "CRASH_ID", "left"))
    with_helmet, without = F.col("worn"), ~F.col("worn")
    groups = riders.groupBy(age_band().alias("age_band"), "PRSN_GNDR_ID", "CRASH_SPEED_LIMIT").agg(
        F.count_if(with_helmet).alias("n1"), F.count_if(without).alias("n0"),
        F.count_if(with_helmet & (killed() == 1)).alias("k1"), F.count_if(without & (killed() == 1)).alias("k0"))
    both = (F.col("n1") > 0) & (F.col("n0") > 0)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(both, value)), F.lit(0))

    return groups.agg(
        total(F.col("n1")).alias("riders_helmet"), total(F.col("n0")).alias("riders_none"),
        F.coalesce(F.sum(F.when(~both, F.col("n1") + F.col("n0"))), F.lit(0)).alias("riders_unmatched"),
        (F.sum(F.when(both, F.col("k1"))) / F.sum(F.when(both, F.col("n1")))).alias("killed_share_helmet"),
        (F.sum(F.when(both, F.col("n1") * F.col("k0") / F.col("n0"))) / F.sum(F.when(both, F.col("n1")))).alias("killed_share_none"))


HELMET_EFFECT_MATCHED_SQL = """
WITH r AS (SELECT DISTINCT * FROM primaryperson p WHERE EXISTS (
             SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR AND u.VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%')),
g AS (SELECT CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE <= 0 THEN -1 ELSE LEAST(PRSN_AGE // 10, 10) END AS age, PRSN_GNDR_ID, CRASH_SPEED_LIMIT,
             COUNT(*) FILTER (PRSN_HELMET_ID LIKE 'WORN%') AS n1, COUNT(*) FILTER (PRSN_HELMET_ID = 'NOT WORN') AS n0,
             COUNT(*) FILTER (PRSN_HELMET_ID LIKE 'WORN%' AND DEATH_CNT >= 1) AS k1,
             COUNT(*) FILTER (PRSN_HELMET_ID = 'NOT WORN' AND DEATH_CNT >= 1) AS k0
      FROM r LEFT JOIN crashes USING (CRASH_ID) GROUP BY 1, 2, 3),
m AS (SELECT * FROM g WHERE n1 > 0 AND n0 > 0)
SELECT CAST(COALESCE(SUM(n1), 0) AS BIGINT) AS riders_helmet, CAST(COALESCE(SUM(n0), 0) AS BIGINT) AS riders_none,
       (SELECT CAST(COALESCE(SUM(n1 + n0), 0) AS BIGINT) FROM g WHERE n1 = 0 OR n0 = 0) AS riders_unmatched,
       SUM(k1) / SUM(n1) AS killed_share_helmet, SUM(n1 * k0 / n0) / SUM(n1) AS killed_share_none
FROM m
"""


def run_helmet_effect_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = CrashTables.from_folder(spark, data_dir)
    return helmet_effect_matched(tables.primaryperson, tables.units, tables.crashes)
