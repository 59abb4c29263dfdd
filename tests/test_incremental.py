"""Incremental refresh ends with the same folders as one full report run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.plans.incremental import TOTALS, IncrementalReport
from crashlens.plans.report import ANALYSIS_FOLDERS, crash_analysis_report, report_folders
from crashlens.schema import RECORD_TABLES
from crashlens.sources.csv_io import read_csv_strings
from crashlens.sources.tables import CrashTables


def _contents(spark, folders):
    return {name: sorted(map(tuple, read_csv_strings(spark, folders[name]).collect()), key=str)
            for name in ANALYSIS_FOLDERS}


def _land_all(spark, tables, root, batch_of, batches):
    report = IncrementalReport(spark, os.path.join(root, "landing"),
                               report_folders(os.path.join(root, "report")))
    result = None
    for b in list(batches) + [batches[0]]:  # the first batch is delivered twice
        frames = {n: tables.table(n).where(batch_of(n) == b) for n in RECORD_TABLES}
        out = report.land_and_refresh(str(b), frames)
        result = out if out is not None else result
    return report, result


def test_crash_complete_batches_match_a_full_run(spark, small_dir, scratch_dir):
    tables = CrashTables.from_folder(spark, small_dir)
    full = report_folders(os.path.join(scratch_dir, "full"))
    expected_counts = sorted(map(tuple, crash_analysis_report(tables, full).collect()))
    report, result = _land_all(spark, tables, os.path.join(scratch_dir, "inc"),
                               lambda name: F.col("CRASH_ID") % 4, range(4))
    assert sorted(map(tuple, result.collect())) == expected_counts
    assert _contents(spark, report.folders) == _contents(spark, full)


def test_batches_that_share_crashes_match_a_full_run(spark, small_dir, scratch_dir):
    tables = CrashTables.from_folder(spark, small_dir)
    full = report_folders(os.path.join(scratch_dir, "full"))
    crash_analysis_report(tables, full)
    # Split by unit number: every crash with two units spans two batches.
    def by_unit(name):
        if name == "damages":
            return F.col("CRASH_ID") % 2
        return F.coalesce(F.col("UNIT_NBR"), F.lit(0)) % 2

    report, _ = _land_all(spark, tables, os.path.join(scratch_dir, "inc"), by_unit, range(2))
    assert _contents(spark, report.folders) == _contents(spark, full)


def test_repeated_rows_are_cleaned_once_and_match_a_full_run(spark, small_dir, scratch_dir):
    tables = CrashTables.from_folder(spark, small_dir)
    twice = {n: tables.table(n).unionByName(tables.table(n)) for n in RECORD_TABLES}
    full = report_folders(os.path.join(scratch_dir, "full"))
    crash_analysis_report(CrashTables.from_frames(spark, **twice), full)
    root = os.path.join(scratch_dir, "inc")
    report = IncrementalReport(spark, os.path.join(root, "landing"), report_folders(os.path.join(root, "report")))
    report.land_and_refresh("0", twice)
    assert _contents(spark, report.folders) == _contents(spark, full)
    # The totals read the cleaned units from files, where each row stands once.
    cleaned = spark.read.parquet(os.path.join(root, "landing", "cleaned_units", "batch-0"))
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, tables.units.distinct().collect()))


def test_a_correction_reads_only_batches_that_hold_its_crash(spark, small_dir, scratch_dir):
    tables = CrashTables.from_folder(spark, small_dir)
    report = IncrementalReport(spark, os.path.join(scratch_dir, "landing"),
                               report_folders(os.path.join(scratch_dir, "report")))
    for b in range(3):
        report.land(str(b), {n: tables.table(n).where(F.col("CRASH_ID") % 3 == b) for n in RECORD_TABLES})
    # Made-up correction: the units of one crash again, one repeated as it was and one in another colour.
    crash = tables.units.where("CRASH_ID % 3 = 1").agg(F.min("CRASH_ID")).first()[0]
    old = tables.units.where(F.col("CRASH_ID") == crash)
    fix = {n: tables.table(n).where("false") for n in RECORD_TABLES}
    fix["units"] = old.unionByName(old.withColumn("VEH_COLOR_ID", F.lit("PLAID")))
    report.land("fix", fix)
    before = report._landed_before("fix", ["0", "1", "2"])
    assert {f.split("/")[-2] for f in before.units.inputFiles() if "/units/" in f} == {"batch-1"}
    report.refresh()

    everything = CrashTables.from_frames(spark, **{n: tables.table(n).unionByName(fix[n]) for n in RECORD_TABLES})
    full = report_folders(os.path.join(scratch_dir, "full"))
    crash_analysis_report(everything, full)
    assert _contents(spark, report.folders) == _contents(spark, full)


def test_a_refresh_adds_up_the_totals_of_all_batches_once(spark, small_dir, scratch_dir):
    tables = CrashTables.from_folder(spark, small_dir)
    report = IncrementalReport(spark, os.path.join(scratch_dir, "landing"), report_folders(os.path.join(scratch_dir, "report")))
    # The first batch is empty; in the second, some units have no make, colour or counts.
    result = report.land_and_refresh("0", {n: tables.table(n).where("false") for n in RECORD_TABLES})
    assert {row["row_count"] for row in result.collect()} == {0}
    blank = {c: F.when(F.col("CRASH_ID") % 3 > 0, F.col(c)) for c in ("VEH_MAKE_ID", "VEH_COLOR_ID", "DEATH_CNT")}
    frames = {n: tables.table(n) for n in RECORD_TABLES} | {"units": tables.units.withColumns(blank)}
    for part in (0, 1):
        report.land(str(part + 1), {n: frame.where(F.col("CRASH_ID") % 2 == part) for n, frame in frames.items()})
    report.refresh()
    full = report_folders(os.path.join(scratch_dir, "full"))
    crash_analysis_report(CrashTables.from_frames(spark, **frames), full)
    assert _contents(spark, report.folders) == _contents(spark, full)

    summed = report._summed_totals(report.batches())
    assert summed.count() == report._read("totals", report.batches()).select("total", "keys").distinct().count()
    for name in TOTALS:    # an answer opens the files of its own totals only
        read = summed.where(F.col("total") == name).select(F.input_file_name()).distinct().collect()
        assert read and all(f"/total={name}/" in file for file, in read)


def test_a_replay_completes_a_refresh_that_a_stop_prevented(spark, small_dir, scratch_dir):
    tables = CrashTables.from_folder(spark, small_dir)
    frames = {n: tables.table(n) for n in RECORD_TABLES}
    report = IncrementalReport(spark, os.path.join(scratch_dir, "landing"),
                               report_folders(os.path.join(scratch_dir, "report")))
    report.land("all", frames)  # the job stops here
    assert report.land_and_refresh("all", frames).count() == 8
    assert report.land_and_refresh("all", frames) is None
