"""Validation jobs write the right rows to their clean and quarantine tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.plans.validation import (PERSON_RULES, driver_zip_validation,
                                        person_row_validation)
from crashlens.sources.tables import CrashTables


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_zip_validation_tables(spark, small_dir, scratch_dir):
    persons = CrashTables.from_folder(spark, small_dir).primaryperson
    clean, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    counts = {r["zip_class"]: r["row_count"] for r in
              driver_zip_validation(persons, clean, quarantine).collect()}
    assert sum(counts.values()) == persons.count()
    zip5 = F.col("DRVR_ZIP").rlike(r"^[0-9]{5}$")
    zip9 = F.col("DRVR_ZIP").rlike(r"^[0-9]{5}-[0-9]{4}$")
    valid = persons.where(zip5 | zip9).withColumn("zip5", F.substring("DRVR_ZIP", 1, 5))
    assert _same(spark.read.parquet(clean), valid)
    malformed = persons.where(F.col("DRVR_ZIP").isNotNull()
                              & ~F.col("DRVR_ZIP").isin("NONE", "UNKNOWN") & ~zip5 & ~zip9)
    assert _same(spark.read.parquet(quarantine), malformed)
    assert counts.get("malformed", 0) == malformed.count()


def test_person_row_validation_tables(spark, small_dir, scratch_dir):
    t = CrashTables.from_folder(spark, small_dir)
    validated = os.path.join(scratch_dir, "validated")
    quarantine = os.path.join(scratch_dir, "quarantine")
    counts = {r["rule"]: r["failed_rows"] for r in
              person_row_validation(t.primaryperson, t.units, validated, quarantine).collect()}
    assert list(counts) == list(PERSON_RULES)
    good = spark.read.parquet(validated)
    bad = spark.read.parquet(quarantine)
    assert good.count() + bad.count() == t.primaryperson.count()
    assert _same(good.unionByName(bad.drop("failed_rules")), t.primaryperson)
    for rule in PERSON_RULES:
        assert bad.where(F.array_contains("failed_rules", rule)).count() == counts[rule]
    assert bad.where(F.size("failed_rules") == 0).isEmpty()
    assert good.where(F.col("UNIT_NBR").isNull() | F.col("DEATH_CNT").isNull()).isEmpty()
