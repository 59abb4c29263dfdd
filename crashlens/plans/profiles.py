"""Descriptive profiles of crashes, vehicles and people.

Grouped counts over one table, or over persons and units counted as pairs without building
them. Every result is one row per group value; exact text is kept, NULL forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.derived import (age_band, delay_bucket, killed, utc_hour,
                                         utc_month_start, utc_weekday, utc_year)
from crashlens.operators.pairs import count_pairs
from crashlens.operators.ranking import top_k
from crashlens.schema import KILLED_SEVERITY, MOTORCYCLE_TEXT, UNIT_KEY
from crashlens.sources.tables import CrashTables

KEY = list(UNIT_KEY)


def weather_light_fatality_rates(crashes: DataFrame) -> DataFrame:
    """Crashes and the share of fatal ones per (weather, light) condition."""
    fatal = F.when(F.col("CRASH_SEV_ID") == KILLED_SEVERITY, 1).otherwise(0)
    return (crashes.groupBy("WTHR_COND_ID", "LIGHT_COND_ID")
                   .agg(F.count(F.lit(1)).alias("crash_count"), F.sum(fatal).cast("bigint").alias("fatal_count"))
                   .withColumn("fatal_share", F.col("fatal_count").cast("double") / F.col("crash_count")))


WEATHER_LIGHT_FATALITY_RATES_SQL = """
SELECT WTHR_COND_ID, LIGHT_COND_ID, COUNT(*) AS crash_count,
       CAST(SUM(CASE WHEN CRASH_SEV_ID = 'K - KILLED' THEN 1 ELSE 0 END) AS BIGINT) AS fatal_count,
       SUM(CASE WHEN CRASH_SEV_ID = 'K - KILLED' THEN 1 ELSE 0 END) / COUNT(*) AS fatal_share
FROM crashes GROUP BY 1, 2
"""


def helmet_use_fatality(persons: DataFrame, units_distinct: DataFrame) -> DataFrame:
    """Motorcycle person-unit pairs per recorded helmet use, and how many were killed."""
    bikes = units_distinct.where(F.col("VEH_BODY_STYL_ID").contains(MOTORCYCLE_TEXT))
    counts = count_pairs(persons, bikes, KEY, left_by=["PRSN_HELMET_ID"],
                         left_sums={"killed_rows": killed()}, name="person_rows")
    return counts.select("PRSN_HELMET_ID", "person_rows",
                         F.col("killed_rows").cast("bigint").alias("killed_rows"))


HELMET_USE_FATALITY_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT p.PRSN_HELMET_ID, COUNT(*) AS person_rows,
       CAST(SUM(CASE WHEN p.DEATH_CNT >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS killed_rows
FROM primaryperson p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
GROUP BY 1
"""


def driver_age_band_fatalities(persons: DataFrame) -> DataFrame:
    """Person rows and killed rows per ten-year age band."""
    return (persons.groupBy(age_band().alias("age_band"))
                   .agg(F.count(F.lit(1)).alias("person_rows"),
                        F.sum(killed()).cast("bigint").alias("killed_rows")))


DRIVER_AGE_BAND_FATALITIES_SQL = """
SELECT CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE <= 0 THEN 'unknown'
            WHEN PRSN_AGE >= 100 THEN '100+'
            ELSE CAST(PRSN_AGE // 10 * 10 AS VARCHAR) || '-' || CAST(PRSN_AGE // 10 * 10 + 9 AS VARCHAR)
       END AS age_band,
       COUNT(*) AS person_rows,
       CAST(SUM(CASE WHEN DEATH_CNT >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS killed_rows
FROM primaryperson GROUP BY 1
"""


def report_delay_profile(crashes: DataFrame) -> DataFrame:
    """Crashes per report-delay bucket (report time minus crash time)."""
    return (crashes.groupBy(delay_bucket().alias("delay_bucket"))
                   .agg(F.count(F.lit(1)).alias("crash_count")))


REPORT_DELAY_PROFILE_SQL = """
WITH d AS (SELECT epoch_us(RPT_TS) - epoch_us(CRASH_TS) AS us FROM crashes)
SELECT CASE WHEN us < 0 THEN 'negative'
            WHEN us < 86400000000 THEN '0-1d'
            WHEN us < 7 * 86400000000 THEN '1-7d'
            WHEN us < 30 * 86400000000 THEN '7-30d'
            WHEN us < 90 * 86400000000 THEN '30-90d'
            ELSE '90d+' END AS delay_bucket,
       COUNT(*) AS crash_count
FROM d GROUP BY 1
"""


def fatalities_by_gender(persons: DataFrame) -> DataFrame:
    """Person rows, killed rows and deaths per recorded gender value."""
    return (persons.groupBy("PRSN_GNDR_ID")
                   .agg(F.count(F.lit(1)).alias("person_rows"),
                        F.sum(killed()).cast("bigint").alias("killed_rows"),
                        F.sum("DEATH_CNT").cast("bigint").alias("deaths")))


FATALITIES_BY_GENDER_SQL = """
SELECT PRSN_GNDR_ID, COUNT(*) AS person_rows,
       CAST(SUM(CASE WHEN DEATH_CNT >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS killed_rows,
       CAST(SUM(DEATH_CNT) AS BIGINT) AS deaths
FROM primaryperson GROUP BY 1
"""


def fatality_rate_by_body_style(units_distinct: DataFrame) -> DataFrame:
    """Share of distinct unit rows with at least one death, per body style."""
    return (units_distinct.groupBy("VEH_BODY_STYL_ID")
                          .agg(F.count(F.lit(1)).alias("unit_rows"),
                               F.sum(killed()).cast("bigint").alias("fatal_rows"))
                          .withColumn("fatal_share",
                                      F.col("fatal_rows").cast("double") / F.col("unit_rows")))


FATALITY_RATE_BY_BODY_STYLE_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_BODY_STYL_ID, COUNT(*) AS unit_rows,
       CAST(SUM(CASE WHEN DEATH_CNT >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS fatal_rows,
       SUM(CASE WHEN DEATH_CNT >= 1 THEN 1 ELSE 0 END) / COUNT(*) AS fatal_share
FROM u GROUP BY 1
"""


def units_per_crash_distribution(units: DataFrame) -> DataFrame:
    """Histogram: crashes per number of distinct unit numbers in the crash."""
    per_crash = (units.select("CRASH_ID", "UNIT_NBR").distinct()
                      .groupBy("CRASH_ID").agg(F.count("UNIT_NBR").alias("units_in_crash")))
    return per_crash.groupBy("units_in_crash").agg(F.count(F.lit(1)).alias("crash_count"))


UNITS_PER_CRASH_DISTRIBUTION_SQL = """
SELECT units_in_crash, COUNT(*) AS crash_count FROM (
  SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS units_in_crash FROM units GROUP BY 1)
GROUP BY 1
"""


def valid_vins(units: DataFrame) -> DataFrame:
    """(VIN, CRASH_ID) pairs with a real VIN (not NULL, not 'UNKNOWN'), each once."""
    return (units.where(F.col("VIN").isNotNull() & (F.col("VIN") != "UNKNOWN"))
                 .select("VIN", "CRASH_ID").distinct())


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """VINs seen in two or more crashes, with the count and the first and last crash id."""
    return (valid_vins(units).groupBy("VIN")
            .agg(F.count(F.lit(1)).alias("crash_count"), F.min("CRASH_ID").alias("first_crash_id"),
                 F.max("CRASH_ID").alias("last_crash_id"))
            .where(F.col("crash_count") >= 2))


REPEAT_VEHICLES_SQL = """
SELECT VIN, COUNT(DISTINCT CRASH_ID) AS crash_count, MIN(CRASH_ID) AS first_crash_id,
       MAX(CRASH_ID) AS last_crash_id
FROM units WHERE VIN IS NOT NULL AND VIN <> 'UNKNOWN'
GROUP BY 1 HAVING COUNT(DISTINCT CRASH_ID) >= 2
"""


def code_counts(table: DataFrame, code: str) -> DataFrame:
    """Rows and distinct drivers (CRASH_ID, UNIT_NBR) per licence code."""
    per_driver = table.groupBy(code, *KEY).agg(F.count(F.lit(1)).alias("_rows"))
    return per_driver.groupBy(code).agg(F.sum("_rows").cast("bigint").alias("row_count"),
                                        F.count(F.lit(1)).alias("driver_count"))


def licence_endorsement_counts(endorses: DataFrame) -> DataFrame:
    """Licence endorsement codes with their row and driver counts."""
    return code_counts(endorses, "DRVR_LIC_ENDORS_ID")


def licence_restriction_counts(restricts: DataFrame) -> DataFrame:
    """Licence restriction codes with their row and driver counts."""
    return code_counts(restricts, "DRVR_LIC_RESTRIC_ID")


LICENCE_ENDORSEMENT_COUNTS_SQL = """
SELECT DRVR_LIC_ENDORS_ID, COUNT(*) AS row_count,
       COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS driver_count
FROM endorses GROUP BY 1
"""

LICENCE_RESTRICTION_COUNTS_SQL = """
SELECT DRVR_LIC_RESTRIC_ID, COUNT(*) AS row_count,
       COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS driver_count
FROM restricts GROUP BY 1
"""


def crash_severity_by_county(crashes: DataFrame) -> DataFrame:
    """Crashes per (reporting county, severity)."""
    return crashes.groupBy("RPT_CNTY_ID", "CRASH_SEV_ID").agg(F.count(F.lit(1)).alias("crash_count"))


CRASH_SEVERITY_BY_COUNTY_SQL = """
SELECT RPT_CNTY_ID, CRASH_SEV_ID, COUNT(*) AS crash_count FROM crashes GROUP BY 1, 2
"""


def fatal_crashes_by_month(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Fatal crashes per UTC calendar month, with the distinct persons recorded killed."""
    fatal = (crashes.where(F.col("CRASH_SEV_ID") == KILLED_SEVERITY)
                    .select("CRASH_ID", utc_month_start("CRASH_TS").alias("month")))
    killed_per_crash = (persons.where(F.col("DEATH_CNT") >= 1)
                               .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct()
                               .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_killed")))
    return (fatal.join(killed_per_crash, "CRASH_ID", "left")
                 .groupBy("month")
                 .agg(F.count(F.lit(1)).alias("crash_count"),
                      F.coalesce(F.sum("_killed"), F.lit(0)).cast("bigint").alias("persons_killed")))


FATAL_CRASHES_BY_MONTH_SQL = """
WITH f AS (SELECT CRASH_ID, CAST(date_trunc('month', CRASH_TS AT TIME ZONE 'UTC') AS DATE) AS month
           FROM crashes WHERE CRASH_SEV_ID = 'K - KILLED'),
k AS (SELECT CRASH_ID, COUNT(*) AS killed FROM
        (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primaryperson WHERE DEATH_CNT >= 1)
      GROUP BY 1)
SELECT month, COUNT(*) AS crash_count, CAST(COALESCE(SUM(k.killed), 0) AS BIGINT) AS persons_killed
FROM f LEFT JOIN k USING (CRASH_ID) GROUP BY 1
"""


def crash_row_concentration(units: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """Per table, the ``k`` crash ids holding most rows, with their share of the table.

    Each table's top k is a ``TakeOrderedAndProject`` (every task keeps its own k best
    crash ids), never a window over all crash ids of a table in one task.
    """
    parts = []
    for name, table in (("units", units), ("primaryperson", persons)):
        counts = table.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("row_count"))
        # The table's row count, as a scalar subquery evaluated once.
        total = table.agg(F.count(F.lit(1))).scalar()
        top = top_k(counts, "row_count", "CRASH_ID", k)
        parts.append(top.select(F.lit(name).alias("table_name"), "CRASH_ID", "row_count",
                                (F.col("row_count").cast("double") / total).alias("share")))
    return parts[0].unionByName(parts[1])


CRASH_ROW_CONCENTRATION_SQL = """
WITH c AS (
  SELECT 'units' AS table_name, CRASH_ID, COUNT(*) AS row_count FROM units GROUP BY 2
  UNION ALL
  SELECT 'primaryperson', CRASH_ID, COUNT(*) FROM primaryperson GROUP BY 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY row_count DESC, CRASH_ID) AS rn,
             SUM(row_count) OVER (PARTITION BY table_name) AS total FROM c)
SELECT table_name, CRASH_ID, row_count, row_count / total AS share FROM r WHERE rn <= 10
"""


# Speed-limit bands: label and exclusive upper bound in miles per hour, in increasing order.
SPEED_LIMIT_BANDS = (("1-30", 31), ("31-45", 46), ("46-60", 61), ("61-70", 71))


def speed_limit_band(limit: str = "CRASH_SPEED_LIMIT"):
    """Posted limit band of a crash; 'unknown' for NULL, 0 or negative placeholders."""
    value = F.col(limit)
    expr = F.when(value.isNull() | (value <= 0), F.lit("unknown"))
    for label, upper in SPEED_LIMIT_BANDS:
        expr = expr.when(value < upper, F.lit(label))
    return expr.otherwise(F.lit("71+"))


def speed_limit_severity(crashes: DataFrame) -> DataFrame:
    """Crashes per posted speed-limit band and severity, with the band's fatal share."""
    fatal = F.when(F.col("CRASH_SEV_ID") == KILLED_SEVERITY, 1).otherwise(0)
    return (crashes.groupBy(speed_limit_band().alias("speed_band"))
                   .agg(F.count(F.lit(1)).alias("crash_count"),
                        F.sum(fatal).cast("bigint").alias("fatal_count"))
                   .withColumn("fatal_share", F.col("fatal_count").cast("double") / F.col("crash_count")))


SPEED_LIMIT_SEVERITY_SQL = """
SELECT CASE WHEN CRASH_SPEED_LIMIT IS NULL OR CRASH_SPEED_LIMIT <= 0 THEN 'unknown'
            WHEN CRASH_SPEED_LIMIT < 31 THEN '1-30' WHEN CRASH_SPEED_LIMIT < 46 THEN '31-45'
            WHEN CRASH_SPEED_LIMIT < 61 THEN '46-60' WHEN CRASH_SPEED_LIMIT < 71 THEN '61-70'
            ELSE '71+' END AS speed_band,
       COUNT(*) AS crash_count,
       CAST(SUM(CASE WHEN CRASH_SEV_ID = 'K - KILLED' THEN 1 ELSE 0 END) AS BIGINT) AS fatal_count,
       SUM(CASE WHEN CRASH_SEV_ID = 'K - KILLED' THEN 1 ELSE 0 END) / COUNT(*) AS fatal_share
FROM crashes GROUP BY 1
"""


def restraint_use_fatality(persons: DataFrame) -> DataFrame:
    """Person rows and killed rows per recorded restraint use (exact text, NULL one group)."""
    return (persons.groupBy("PRSN_REST_ID")
                   .agg(F.count(F.lit(1)).alias("person_rows"),
                        F.sum(killed()).cast("bigint").alias("killed_rows"))
                   .withColumn("killed_share", F.col("killed_rows").cast("double") / F.col("person_rows")))


RESTRAINT_USE_FATALITY_SQL = """
SELECT PRSN_REST_ID, COUNT(*) AS person_rows,
       CAST(SUM(CASE WHEN DEATH_CNT >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS killed_rows,
       SUM(CASE WHEN DEATH_CNT >= 1 THEN 1 ELSE 0 END) / COUNT(*) AS killed_share
FROM primaryperson GROUP BY 1
"""


def crash_time_profile(crashes: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per UTC weekday (1 = Sunday) and hour of the crash."""
    fatal = F.when(F.col("CRASH_SEV_ID") == KILLED_SEVERITY, 1).otherwise(0)
    return (crashes.groupBy(utc_weekday("CRASH_TS").alias("weekday"),
                            utc_hour("CRASH_TS").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("crash_count"),
                        F.sum(fatal).cast("bigint").alias("fatal_count")))


CRASH_TIME_PROFILE_SQL = """
SELECT CAST(dayofweek(CRASH_TS) + 1 AS INTEGER) AS weekday, CAST(hour(CRASH_TS) AS INTEGER) AS hour,
       COUNT(*) AS crash_count,
       CAST(SUM(CASE WHEN CRASH_SEV_ID = 'K - KILLED' THEN 1 ELSE 0 END) AS BIGINT) AS fatal_count
FROM crashes GROUP BY 1, 2
"""

def ejection_fatality(persons: DataFrame) -> DataFrame:
    """Person rows, killed rows and killed share per recorded ejection status."""
    return (persons.groupBy("PRSN_EJCT_ID")
                   .agg(F.count(F.lit(1)).alias("person_rows"),
                        F.sum(killed()).cast("bigint").alias("killed_rows"))
                   .withColumn("killed_share", F.col("killed_rows").cast("double") / F.col("person_rows")))


EJECTION_FATALITY_SQL = """
SELECT PRSN_EJCT_ID, COUNT(*) AS person_rows,
       CAST(SUM(CASE WHEN DEATH_CNT >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS killed_rows,
       SUM(CASE WHEN DEATH_CNT >= 1 THEN 1 ELSE 0 END) / COUNT(*) AS killed_share
FROM primaryperson GROUP BY 1
"""


def county_fatal_crashes_by_year(crashes: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per reporting county and UTC year of the crash."""
    fatal = F.when(F.col("CRASH_SEV_ID") == KILLED_SEVERITY, 1).otherwise(0)
    return (crashes.groupBy("RPT_CNTY_ID", utc_year("CRASH_TS").alias("crash_year"))
                   .agg(F.count(F.lit(1)).alias("crash_count"),
                        F.sum(fatal).cast("bigint").alias("fatal_count")))


COUNTY_FATAL_CRASHES_BY_YEAR_SQL = """
SELECT RPT_CNTY_ID, CAST(year(CRASH_TS) AS INTEGER) AS crash_year, COUNT(*) AS crash_count,
       CAST(SUM(CASE WHEN CRASH_SEV_ID = 'K - KILLED' THEN 1 ELSE 0 END) AS BIGINT) AS fatal_count
FROM crashes GROUP BY 1, 2
"""

def _t(spark: SparkSession, data_dir: str) -> CrashTables:
    return CrashTables.from_folder(spark, data_dir)


def run_weather_light_fatality_rates(spark, data_dir):
    return weather_light_fatality_rates(_t(spark, data_dir).crashes)


def run_helmet_use_fatality(spark, data_dir):
    t = _t(spark, data_dir)
    return helmet_use_fatality(t.primaryperson, t.units_distinct)


def run_driver_age_band_fatalities(spark, data_dir):
    return driver_age_band_fatalities(_t(spark, data_dir).primaryperson)


def run_report_delay_profile(spark, data_dir):
    return report_delay_profile(_t(spark, data_dir).crashes)


def run_fatalities_by_gender(spark, data_dir):
    return fatalities_by_gender(_t(spark, data_dir).primaryperson)


def run_fatality_rate_by_body_style(spark, data_dir):
    return fatality_rate_by_body_style(_t(spark, data_dir).units_distinct)


def run_units_per_crash_distribution(spark, data_dir):
    return units_per_crash_distribution(_t(spark, data_dir).units)


def run_repeat_vehicles(spark, data_dir):
    return repeat_vehicles(_t(spark, data_dir).units)


def run_licence_endorsement_counts(spark, data_dir):
    return licence_endorsement_counts(_t(spark, data_dir).endorses)


def run_licence_restriction_counts(spark, data_dir):
    return licence_restriction_counts(_t(spark, data_dir).restricts)


def run_crash_severity_by_county(spark, data_dir):
    return crash_severity_by_county(_t(spark, data_dir).crashes)


def run_fatal_crashes_by_month(spark, data_dir):
    t = _t(spark, data_dir)
    return fatal_crashes_by_month(t.crashes, t.primaryperson)


def run_crash_row_concentration(spark, data_dir):
    t = _t(spark, data_dir)
    return crash_row_concentration(t.units, t.primaryperson)


def run_speed_limit_severity(spark, data_dir):
    return speed_limit_severity(_t(spark, data_dir).crashes)


def run_restraint_use_fatality(spark, data_dir):
    return restraint_use_fatality(_t(spark, data_dir).primaryperson)


def run_crash_time_profile(spark, data_dir):
    return crash_time_profile(_t(spark, data_dir).crashes)


def run_ejection_fatality(spark, data_dir):
    return ejection_fatality(_t(spark, data_dir).primaryperson)


def run_county_fatal_crashes_by_year(spark, data_dir):
    return county_fatal_crashes_by_year(_t(spark, data_dir).crashes)
