"""CSV round trips, typed CSV loading, the batch report and its restart, and merges."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans.report import (ANALYSIS_FOLDERS, crash_analysis_report, report_analyses,
                                    report_folders)
from crashlens.plans.unit_versions import merge_unit_deliveries
from crashlens.plans.upsert import KeyedTable, crash_table, units_table
from crashlens.sources.csv_io import (WRITE_OPTIONS, read_csv, read_csv_strings, read_typed_csv,
                                      write_single_csv)
from crashlens.sources.tables import CrashTables

# Awkward text made up for the tests: delimiters, quotes, spacing, accents, empty and NULL.
AWKWARD = [("a,b", 'say "hi"'), ("  two  spaces  ", " "), ("Peñasco – é", None),
           ("OTHER  (EXPLAIN IN NARRATIVE)", "back\\slash"), (None, "x")]


def test_single_csv_round_trip_is_exact(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, "c1 string, c2 string")
    folder = os.path.join(scratch_dir, "out")
    spark.createDataFrame([("old", "old")], "c1 string, c2 string").write.csv(folder)
    write_single_csv(df, folder)
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) == 1
    back = read_csv_strings(spark, folder)
    assert back.columns == ["c1", "c2"]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
        assert '"OTHER  (EXPLAIN IN NARRATIVE)"' in fh.read()


def test_empty_text_reads_back_as_null(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "blank")
    write_single_csv(spark.createDataFrame([("", None)], "a string, b string"), folder)
    assert [tuple(r) for r in read_csv_strings(spark, folder).collect()] == [(None, None)]


def test_empty_result_writes_a_header_only_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "empty")
    write_single_csv(spark.createDataFrame([], "a string, b string"), folder)
    [name] = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, name)) as fh:
        lines = fh.read().splitlines()
    assert [line.replace('"', "") for line in lines] == ["a,b"]


def test_plain_csv_infers_types(spark, scratch_dir):
    """Whole columns of numbers become numbers; one word keeps a column, and its zeros, as text."""
    path = os.path.join(scratch_dir, "plain.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('CRASH_ID,RATE,DRVR_ZIP,CHARGE,EMPTY\n7,0.5,00123,"SPEEDING, 10 OVER",\n'
                   '8,2,UNKNOWN,"SAID ""NO""",\n')
    typed = read_csv(spark, path)
    assert dict(typed.dtypes) == {"CRASH_ID": "int", "RATE": "double", "DRVR_ZIP": "string", "CHARGE": "string", "EMPTY": "string"}
    assert sorted(map(tuple, typed.collect())) == [(7, 0.5, "00123", "SPEEDING, 10 OVER", None),
                                                   (8, 2.0, "UNKNOWN", 'SAID "NO"', None)]
    assert {kind for _, kind in read_csv(spark, path, infer_schema=False).dtypes} == {"string"}


def test_typed_csv_binds_by_name_and_nulls_bad_numbers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    raw = spark.createDataFrame(
        [("x1", "NA", "00123", "7", "2021-03-04T05:06:07.123456Z"),
         ("x2", "3", " 0042", "oops", None)],
        "EXTRA string, DEATH_CNT string, DRVR_ZIP string, CRASH_ID string, RPT_TS string")
    raw.write.options(**WRITE_OPTIONS).csv(folder)
    typed = read_typed_csv(spark, folder)
    types = dict(typed.dtypes)
    assert types == {"EXTRA": "string", "DEATH_CNT": "int", "DRVR_ZIP": "string",
                     "CRASH_ID": "bigint", "RPT_TS": "timestamp"}
    rows = {r["EXTRA"]: r for r in typed.collect()}
    assert rows["x1"]["DEATH_CNT"] is None and rows["x1"]["DRVR_ZIP"] == "00123"
    assert rows["x1"]["RPT_TS"].microsecond == 123456
    assert rows["x2"]["CRASH_ID"] is None and rows["x2"]["DRVR_ZIP"] == " 0042"


def _folder_rows(spark, folder):
    return sorted(map(tuple, read_csv_strings(spark, folder).collect()), key=str)


def test_report_writes_eight_folders_and_restarts_cleanly(spark, small_dir, scratch_dir):
    tables = CrashTables.from_folder(spark, small_dir)
    folders = report_folders(os.path.join(scratch_dir, "report"))
    counts = {r["analysis"]: r["row_count"] for r in crash_analysis_report(tables, folders).collect()}
    assert list(counts) == list(ANALYSIS_FOLDERS)
    expected = {}
    for name, frame, _ in report_analyses(CrashTables.from_folder(spark, small_dir)):
        as_text = frame.select([F.col(c).cast("string") for c in frame.columns])
        expected[name] = sorted(map(tuple, as_text.collect()), key=str)
        assert _folder_rows(spark, folders[name]) == expected[name]
        assert counts[name] == len(expected[name])
    # Leave a stale extra file and a cut-off rewrite behind, then resume.
    spark.createDataFrame([("X", 1)], "a string, b int").write.mode("append").csv(folders["Analysis3"])
    spark.createDataFrame([("Y", "Z")], "a string, b string").write.mode("overwrite").csv(folders["Analysis5"])
    again = {r["analysis"]: r["row_count"] for r in
             crash_analysis_report(CrashTables.from_folder(spark, small_dir), folders, resume=True).collect()}
    assert again == counts
    for name in ANALYSIS_FOLDERS:
        assert _folder_rows(spark, folders[name]) == expected[name]
        assert len([f for f in os.listdir(folders[name]) if f.startswith("part-")]) == 1


def test_crash_upsert_replay_and_resume(spark, small_dir, scratch_dir):
    crashes = CrashTables.from_folder(spark, small_dir).crashes
    batches = crashes.withColumn("batch", F.date_format("RPT_TS", "yyyy-MM"))
    table = crash_table(spark, os.path.join(scratch_dir, "crash_table"))
    assert table.apply(batches.where(F.col("batch") < "2021-01")) > 0
    assert table.apply(batches.where(F.col("batch") < "2021-01")) == 0
    table.apply(batches)
    result = table.read()
    assert result.exceptAll(crashes).isEmpty() and crashes.exceptAll(result).isEmpty()


def test_upsert_keeps_latest_report_and_later_batch_on_ties(spark, scratch_dir):
    t0, t1 = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 2, 1)
    rows = [(1, t0, "a", "b1"), (1, t1, "b", "b1"), (2, t1, "c", "b1"), (2, t1, "d", "b2"),
            (3, t1, "e", "b2"), (3, t0, "f", "b3")]
    df = spark.createDataFrame(rows, "CRASH_ID long, RPT_TS timestamp, v string, batch string")
    table = crash_table(spark, os.path.join(scratch_dir, "t"))
    table.apply(df.where(F.col("batch") == "b1"))
    table.apply(df)
    assert sorted((r["CRASH_ID"], r["v"]) for r in table.read().collect()) == [(1, "b"), (2, "d"), (3, "e")]


def test_a_correction_replaces_the_row_and_late_versions_do_not(spark, scratch_dir):
    columns = "CRASH_ID long, UNIT_NBR int, VERSION_TS timestamp, DELIVERY_ID long, VEH_COLOR_ID string, batch string"

    def rows(*values):
        return spark.createDataFrame(values, columns)

    early, late = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 1, 2)
    table = units_table(spark, os.path.join(scratch_dir, "units"))
    assert table.read() is None
    assert table.apply(rows((5, 1, late, 1, "RED", "a"), (6, 1, early, 2, "BLUE", "a"))) == 1
    again = rows((6, 1, late, 3, "GREEN", "b"), (6, 2, early, 4, None, "b"))
    assert table.apply(again) == 1
    assert table.apply(rows((5, 1, early, 5, "BLACK", "c"))) == 1
    assert table.apply(again) == 0
    expected = [(5, 1, "RED"), (6, 1, "GREEN"), (6, 2, None)]
    for held in (units_table(spark, os.path.join(scratch_dir, "units")), table.copy_to(os.path.join(scratch_dir, "copy"))):
        assert sorted(map(tuple, held.read().select("CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID").collect())) == expected
        assert held.apply(again) == 0


def test_unit_merge_keeps_every_delivery(spark, small_dir, scratch_dir, monkeypatch):
    """More deliveries, other batches, a replay and a stop half-way all end in the same table."""
    deliveries = spark.read.parquet(os.path.join(small_dir, "unit_deliveries.parquet"))
    newest = Window.partitionBy("CRASH_ID", "UNIT_NBR").orderBy(F.desc("VERSION_TS"), F.desc("DELIVERY_ID"))

    def check(found, given):
        expected = given.withColumn("n", F.row_number().over(newest)).where("n = 1").drop("n")
        assert found.columns == expected.columns and found.count() == expected.count()
        assert found.exceptAll(expected).isEmpty()

    last = deliveries.agg(F.max("DELIVERY_ID")).first()[0]
    root = os.path.join(scratch_dir, "units")
    for part, ids in ((0.4, last // 3), (0.9, last // 3), (1.0, last // 7), (1.0, last // 7)):
        given = deliveries.where(F.col("DELIVERY_ID") <= last * part)
        check(merge_unit_deliveries(given, root, ids), given)
    # The later half arrives first, with gaps that fill up afterwards.
    root = os.path.join(scratch_dir, "reversed")
    given = deliveries.where((F.col("DELIVERY_ID") > last / 2) & (F.col("DELIVERY_ID") % 3 != 0))
    check(merge_unit_deliveries(given, root, 500), given)
    check(merge_unit_deliveries(deliveries, root, 500), deliveries)
    # Rows are appended, then the job stops before it lists their batch.
    root = os.path.join(scratch_dir, "stopped")
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_list", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_unit_deliveries(deliveries, root)
    check(merge_unit_deliveries(deliveries, root), deliveries)
    assert merge_unit_deliveries(deliveries.where("false"), os.path.join(scratch_dir, "none")).isEmpty()


def test_top_values_broadcast_side_is_bounded(spark, small_dir):
    units = CrashTables.from_folder(spark, small_dir).units_distinct
    assert A.top_vehicle_colors(units, 5).count() <= 5


def test_report_over_raw_csv_files_matches_parquet(spark, small_dir, scratch_dir):
    from crashlens.schema import RECORD_TABLES
    from crashlens.sources.tables import load_tables
    parquet = CrashTables.from_folder(spark, small_dir)
    paths = {}
    for name in RECORD_TABLES:
        path = os.path.join(scratch_dir, "raw", name)
        frame = parquet.table(name)
        frame.select(*reversed(frame.columns)).write.options(**WRITE_OPTIONS).csv(path)
        paths[name] = path
    from_csv = load_tables(spark, paths, fmt="csv")
    a = crash_analysis_report(from_csv, report_folders(os.path.join(scratch_dir, "csv_out")))
    b = crash_analysis_report(parquet, report_folders(os.path.join(scratch_dir, "pq_out")))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert from_csv.units.columns == parquet.units.columns


def test_command_line_job_runs_from_a_config(spark, small_dir, scratch_dir, capsys):
    import json
    from crashlens.__main__ import main
    from crashlens.schema import RECORD_TABLES
    config = {"source_paths": {n: os.path.join(small_dir, f"{n}.parquet") for n in RECORD_TABLES},
              "output_paths": report_folders(os.path.join(scratch_dir, "out"))}
    path = os.path.join(scratch_dir, "job.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(config, fh)
    assert main(["--config", path, "--format", "parquet"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in printed] == list(ANALYSIS_FOLDERS)
