"""Jobs that stop, start again or meet changed input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.functions.derived import zip_class
from crashlens.operators.graph import bipartite_components
from crashlens.operators.sampling import stratified_sample
from crashlens.plans.analyses import MALE_FATALITY_COUNT_SQL
from crashlens.plans.materialize import write_partitioned_tables
from crashlens.plans.report import crash_analysis_report, report_folders, write_analysis
from crashlens.schema import ALL_TABLES
from crashlens.sources.csv_io import read_csv_strings
from crashlens.sources.tables import CrashTables
from crashlens.streaming.jobs import (run_male_fatality_stream_count, running_male_fatality_count,
                                      snapshot_of)
from crashlens.streaming.sources import stream_table
from oracle import duck


@pytest.fixture(scope="module")
def split_tables(spark, small_dir, tmp_path_factory):
    """The record tables with each saved as a folder of three files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ALL_TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _answers(spark, folders):
    return {name: sorted(map(str, read_csv_strings(spark, folder).collect())) for name, folder in folders.items()}


def test_resume_after_other_or_replaced_input(spark, small_dir, split_tables, scratch_dir):
    """Neither another input's answers nor those of files since replaced are kept."""
    half = f"{scratch_dir}/half"
    for name in ALL_TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").where("CRASH_ID % 2 = 0").write.parquet(f"{half}/{name}.parquet")
    folders = report_folders(f"{scratch_dir}/report")
    report = lambda source, **how: crash_analysis_report(CrashTables.from_folder(spark, source), folders, **how)
    report(split_tables)
    expected = _answers(spark, folders)
    report(half)
    other = _answers(spark, folders)
    assert other != expected
    report(split_tables, resume=True)
    assert _answers(spark, folders) == expected
    kept = {name: os.listdir(folder) for name, folder in folders.items()}
    report(split_tables, resume=True)
    assert {name: os.listdir(folder) for name, folder in folders.items()} == kept
    for name in ALL_TABLES:
        spark.read.parquet(f"{half}/{name}.parquet").repartition(3).write.mode("overwrite").parquet(f"{split_tables}-copy/{name}.parquet")
    report(f"{split_tables}-copy", resume=True)
    assert _answers(spark, folders) == other


def test_rows_with_line_breaks_and_empty_answers_are_counted(spark, scratch_dir):
    rows = spark.createDataFrame([("a\nb",), ("c",)], "x string")
    assert write_analysis(spark, rows, f"{scratch_dir}/A", False, "f", f"{scratch_dir}/_receipts") == 2
    assert write_analysis(spark, rows.where("false"), f"{scratch_dir}/B", False, "f", f"{scratch_dir}/_receipts") == 0


def test_streams_read_tables_of_many_files(spark, small_dir, split_tables, scratch_dir):
    expected = duck(small_dir).execute(MALE_FATALITY_COUNT_SQL).fetchall()
    assert [tuple(r) for r in run_male_fatality_stream_count(spark, split_tables).collect()] == expected
    for _ in range(2):    # the restart finds nothing new
        counted = running_male_fatality_count(stream_table(spark, split_tables, "primaryperson"))
        assert [tuple(r) for r in snapshot_of(spark, counted, f"{scratch_dir}/stream").collect()] == expected


def test_long_chain_is_one_component(spark, monkeypatch):
    """A chain of 300 with its smallest member at one end, in few rounds."""
    edges = spark.range(300).select(F.explode(F.array((F.col("id") * 7919) % 300, ((F.col("id") + 1) * 7919) % 300)).alias("m"), "id")
    frame, rounds = type(edges), []
    real = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: rounds.append(1) or real(self, *a, **k))
    found = bipartite_components(edges, "m", "id")
    assert found.select("component_id").distinct().collect() == [(0,)] and found.count() == 300
    assert len(rounds) < 2 * 20


def test_zip_with_line_break_is_malformed(spark):
    zips = spark.createDataFrame([("76543\n",), ("76543",), ("76543-0123\n",)], "DRVR_ZIP string")
    assert [r[0] for r in zips.select(zip_class()).collect()] == ["malformed", "zip5", "malformed"]


def test_small_strata_are_drawn_too(spark):
    rows = spark.range(400).select(F.col("id").alias("stratum"), F.lit("x").alias("v"))
    assert 15 <= stratified_sample(rows, "stratum").count() <= 70


def test_partitioned_write_of_an_empty_table(spark, small_dir, scratch_dir):
    tables = CrashTables.from_folder(spark, small_dir)
    empty = tables.with_frames(damages_distinct=tables.damages_distinct.where("false"))
    counts = write_partitioned_tables(empty, f"{scratch_dir}/tables", names=("damages", "crashes"))
    assert {r["table_name"] for r in counts.collect()} == {"crashes"}
