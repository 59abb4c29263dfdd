"""Row validation with quarantine: good rows to a clean table, bad rows kept aside unchanged.

Each rule is a built-in Column predicate, evaluated in one pass with the row's other rules;
a row found in no unit is detected by a left join to the distinct unit keys, which adds at
most one match per row. The jobs mark the rows once, write both tables from them, and return
counts per class or rule.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions.derived import zip_class
from crashlens.schema import NON_ZIPS, UNIT_KEY
from crashlens.sources.tables import CrashTables

KEY = list(UNIT_KEY)
VALID_ZIP_CLASSES = ("zip5", "zip9")


def classify_zips(persons: DataFrame) -> DataFrame:
    """Person rows with ``zip_class``: null, sentinel, zip5, zip9 or malformed."""
    return persons.withColumn("zip_class", zip_class("DRVR_ZIP", NON_ZIPS))


def driver_zip_validation(persons: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid-ZIP rows (with ``zip5``) and malformed rows; return rows per ZIP class."""
    classified = classify_zips(persons).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (classified.where(F.col("zip_class").isin(list(VALID_ZIP_CLASSES)))
                   .withColumn("zip5", F.substring("DRVR_ZIP", 1, 5)).drop("zip_class")
                   .write.mode("overwrite").parquet(clean_path))
        (classified.where(F.col("zip_class") == "malformed").drop("zip_class")
                   .write.mode("overwrite").parquet(quarantine_path))
        counts = classified.groupBy("zip_class").agg(F.count(F.lit(1)).alias("row_count")).collect()
    finally:
        classified.unpersist()
    return persons.sparkSession.createDataFrame(counts, "zip_class string, row_count bigint")


DRIVER_ZIP_VALIDATION_SQL = """
SELECT CASE WHEN DRVR_ZIP IS NULL THEN 'null'
            WHEN DRVR_ZIP IN ('NONE', 'UNKNOWN') THEN 'sentinel'
            WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}') THEN 'zip5'
            WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}-[0-9]{4}') THEN 'zip9'
            ELSE 'malformed' END AS zip_class,
       COUNT(*) AS row_count
FROM primaryperson GROUP BY 1
"""

# Person-row rules, in report order.
PERSON_RULES = ("unit_nbr_null", "unit_missing", "death_cnt_null", "count_negative")


def person_rule_flags(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person rows with one boolean column per rule (true = the row fails it)."""
    unit_keys = units.select(*KEY).distinct().withColumn("_unit_found", F.lit(True))
    joined = persons.join(unit_keys, KEY, "left")
    unit_nbr = F.col("UNIT_NBR")
    flags = {
        "unit_nbr_null": unit_nbr.isNull(),
        "unit_missing": unit_nbr.isNotNull() & F.col("_unit_found").isNull(),
        "death_cnt_null": F.col("DEATH_CNT").isNull(),
        "count_negative": F.coalesce((F.col("TOT_INJRY_CNT") < 0) | (F.col("DEATH_CNT") < 0),
                                     F.lit(False)),
    }
    return joined.select(*persons.columns, *[expr.alias(f"_fail_{r}") for r, expr in flags.items()])


def person_row_validation(persons: DataFrame, units: DataFrame, validated_path: str,
                          quarantine_path: str) -> DataFrame:
    """Write passing rows and failing rows (with the rules they fail); return failures per rule."""
    flagged = person_rule_flags(persons, units)
    failed = F.filter(F.array(*[F.when(F.col(f"_fail_{r}"), F.lit(r)) for r in PERSON_RULES]),
                      lambda x: x.isNotNull())
    marked = flagged.select(*persons.columns, failed.alias("failed_rules")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (marked.where(F.size("failed_rules") == 0).drop("failed_rules")
               .write.mode("overwrite").parquet(validated_path))
        quarantined = marked.where(F.size("failed_rules") > 0)
        quarantined.write.mode("overwrite").parquet(quarantine_path)
        totals = quarantined.agg(*[F.count_if(F.array_contains("failed_rules", r)).alias(r) for r in PERSON_RULES]).first()
    finally:
        marked.unpersist()
    return persons.sparkSession.createDataFrame([(r, totals[r]) for r in PERSON_RULES], "rule string, failed_rows bigint")


PERSON_ROW_VALIDATION_SQL = """
SELECT 'unit_nbr_null' AS rule, COUNT(*) FILTER (WHERE UNIT_NBR IS NULL) AS failed_rows FROM primaryperson
UNION ALL
SELECT 'unit_missing', COUNT(*) FILTER (WHERE UNIT_NBR IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)) FROM primaryperson p
UNION ALL
SELECT 'death_cnt_null', COUNT(*) FILTER (WHERE DEATH_CNT IS NULL) FROM primaryperson
UNION ALL
SELECT 'count_negative', COUNT(*) FILTER (WHERE TOT_INJRY_CNT < 0 OR DEATH_CNT < 0) FROM primaryperson
"""


def run_driver_zip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.run_folder(spark, "driver_zip_validation")
    persons = CrashTables.from_folder(spark, data_dir).primaryperson
    return driver_zip_validation(persons, f"{root}/clean", f"{root}/quarantine")


def run_person_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.run_folder(spark, "person_row_validation")
    t = CrashTables.from_folder(spark, data_dir)
    return person_row_validation(t.primaryperson, t.units, f"{root}/validated", f"{root}/quarantine")
