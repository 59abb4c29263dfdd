"""Analyses 1, 2, 3, 6 and 8 as their questions read, rather than as the batch job counts.

The batch analyses count rows (person rows, unit rows, person-unit pairs); the questions ask
about crashes, charged vehicles and offences. These versions answer the questions with
distinct counts. Each distinct count is planned as a ``distinct()`` of the needed columns
followed by a grouped count, so both steps use map-side partial aggregation and a crash
with very many rows collapses before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.predicates import any_contains, not_in_values
from crashlens.operators.pairs import count_pairs
from crashlens.operators.ranking import top_k
from crashlens.plans.analyses import speeding_charges_by_make, speeding_tables, top_vehicle_colors
from crashlens.schema import (ALCOHOL_TEXT, FACTOR_COLUMNS, FEMALE, MALE, MOTORCYCLE_TEXT,
                              NON_ZIPS, SPEED_TEXT, UNIT_KEY)
from crashlens.sources.tables import CrashTables

KEY = list(UNIT_KEY)
PASSENGER_CAR_PREFIX = "PASSENGER CAR"


def male_fatal_crash_count(persons: DataFrame) -> DataFrame:
    """One row: distinct crashes in which a male person was killed (one death or more)."""
    crashes = (persons.where((F.col("PRSN_GNDR_ID") == MALE) & (F.col("DEATH_CNT") >= 1))
                      .select("CRASH_ID").distinct())
    return crashes.agg(F.count(F.lit(1)).alias("crash_count"))


MALE_FATAL_CRASH_COUNT_SQL = """
SELECT COUNT(DISTINCT CRASH_ID) AS crash_count
FROM primaryperson WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT >= 1
"""


def two_wheelers_charged(units: DataFrame, charges: DataFrame) -> DataFrame:
    """One row: distinct motorcycle units (by key) with at least one charge filed."""
    bikes = units.where(F.col("VEH_BODY_STYL_ID").contains(MOTORCYCLE_TEXT)).select(*KEY).distinct()
    charged = charges.select(*KEY).distinct()
    return bikes.join(charged, KEY, "left_semi").agg(F.count(F.lit(1)).alias("unit_count"))


TWO_WHEELERS_CHARGED_SQL = """
SELECT COUNT(*) AS unit_count
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%') u
WHERE EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
"""


def top_state_female_crashes(persons: DataFrame) -> DataFrame:
    """The licence state counting the most distinct crashes involving a female person."""
    pairs = (persons.where((F.col("PRSN_GNDR_ID") == FEMALE)
                           & F.col("DRVR_LIC_STATE_ID").isNotNull())
                    .select("DRVR_LIC_STATE_ID", "CRASH_ID").distinct())
    counts = pairs.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crash_count"))
    return top_k(counts, "crash_count", "DRVR_LIC_STATE_ID", 1)


TOP_STATE_FEMALE_CRASHES_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(DISTINCT CRASH_ID) AS crash_count
FROM primaryperson WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def top_alcohol_zip_cars(persons: DataFrame, units_distinct: DataFrame, k: int = 5,
                         non_zips=NON_ZIPS) -> DataFrame:
    """The ``k`` driver ZIPs with most distinct passenger-car crashes with an alcohol factor."""
    cars = (units_distinct.where(F.col("VEH_BODY_STYL_ID").startswith(PASSENGER_CAR_PREFIX)
                                 & any_contains(FACTOR_COLUMNS, ALCOHOL_TEXT))
                          .select(*KEY).distinct())
    drivers = (persons.where(not_in_values("DRVR_ZIP", non_zips))
                      .select(*KEY, "DRVR_ZIP").distinct())
    zip_crashes = drivers.join(cars, KEY, "left_semi").select("DRVR_ZIP", "CRASH_ID").distinct()
    counts = zip_crashes.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crash_count"))
    return top_k(counts, "crash_count", "DRVR_ZIP", k)


TOP_ALCOHOL_ZIP_CARS_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT p.DRVR_ZIP, COUNT(DISTINCT p.CRASH_ID) AS crash_count
FROM primaryperson p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID LIKE 'PASSENGER CAR%'
  AND (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%'
       OR u.CONTRIB_FACTR_P1_ID LIKE '%ALCOHOL%')
  AND p.DRVR_ZIP NOT IN ('NONE', 'UNKNOWN')
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""


def states_by_speeding_offences(units_distinct: DataFrame, charges_distinct: DataFrame,
                                n: int = 25) -> DataFrame:
    """Plate states with most offences: speeding charges joined to distinct unit rows."""
    speeding = charges_distinct.where(F.col("CHARGE").contains(SPEED_TEXT))
    offences = count_pairs(speeding, units_distinct, KEY, right_by=["VEH_LIC_STATE_ID"],
                           name="offences")
    return top_k(offences, "offences", "VEH_LIC_STATE_ID", n)


def top_speeding_makes_readme(persons: DataFrame, units_distinct: DataFrame,
                              charges_distinct: DataFrame, k: int = 5, top_colors: int = 10,
                              top_states: int = 25) -> DataFrame:
    """Analysis 8 with the top ten colours and plate states ranked by speeding offences."""
    colors = top_vehicle_colors(units_distinct, top_colors)
    states = states_by_speeding_offences(units_distinct, charges_distinct, top_states)
    counts = speeding_charges_by_make(persons, units_distinct, charges_distinct,
                                      colors=colors, states=states)
    return top_k(counts, "COUNT", "VEH_MAKE_ID", k)


TOP_SPEEDING_MAKES_README_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
c AS (SELECT DISTINCT * FROM charges),
colors AS (SELECT VEH_COLOR_ID FROM u GROUP BY 1 ORDER BY COUNT(*) DESC, 1 ASC NULLS LAST LIMIT 10),
states AS (SELECT u.VEH_LIC_STATE_ID FROM c JOIN u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
           WHERE c.CHARGE LIKE '%SPEED%'
           GROUP BY 1 ORDER BY COUNT(*) DESC, 1 ASC NULLS LAST LIMIT 25)
SELECT u.VEH_MAKE_ID, COUNT(*) AS COUNT
FROM primaryperson p
JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
JOIN c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE c.CHARGE LIKE '%SPEED%'
  AND p.DRVR_LIC_TYPE_ID NOT IN ('NA', 'UNKNOWN', 'OTHER', 'UNLICENSED')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""


def run_male_fatal_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return male_fatal_crash_count(CrashTables.from_folder(spark, data_dir).primaryperson)


def run_two_wheelers_charged(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CrashTables.from_folder(spark, data_dir)
    return two_wheelers_charged(t.units, t.charges)


def run_top_state_female_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_state_female_crashes(CrashTables.from_folder(spark, data_dir).primaryperson)


def run_top_alcohol_zip_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CrashTables.from_folder(spark, data_dir)
    return top_alcohol_zip_cars(t.primaryperson, t.units_distinct)


def run_top_speeding_makes_readme(spark: SparkSession, data_dir: str) -> DataFrame:
    t = speeding_tables(spark, data_dir)
    return top_speeding_makes_readme(t.primaryperson, t.units_distinct, t.charges_distinct)
