"""Answers as they stood at each month's end, and figures kept current by two streams."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans.revisions import (report_revisions, run_report_revisions, units_as_of, units_in_force, vehicle_analyses,
                                       within_span)
from crashlens.plans.unit_versions import unit_version_history
from crashlens.schema import table_schema
from crashlens.sources.tables import CrashTables
from crashlens.streaming.county import COUNTY_CASUALTIES_LIVE_SQL, DELIVERY_SCHEMA, CountyCasualties, run_county_casualties_live
from crashlens.streaming.sinks import run_to_end
from crashlens.streaming.sources import stream_files


def test_revisions(spark, small_dir):
    found = {(r["as_of"], r["analysis"]): tuple(r)[2:] for r in run_report_revisions(spark, small_dir).collect()}
    tables, deliveries = CrashTables.from_folder(spark, small_dir), spark.read.parquet(f"{small_dir}/unit_deliveries.parquet")
    ends, before, expected = sorted({end for end, _ in found}), {}, {}
    assert len(ends) >= 3
    for end in ends:
        for name, answer in vehicle_analyses(tables, units_as_of(deliveries, end).cache()).items():
            rows = set(map(tuple, answer.collect()))
            expected[end, name] = (len(rows), len(rows - before.get(name, set())), len(before.get(name, set()) - rows))
            before[name] = rows
    assert found == expected


def test_months_answers_add_up_counts_taken_once(spark, small_dir, scratch_dir):
    tables = CrashTables.from_folder(spark, small_dir)
    deliveries = spark.read.parquet(f"{small_dir}/unit_deliveries.parquet").where("VERSION_TS < '2024-04-01'")
    # Made-up corrections: versions made just at a month's end, and units without a number, make or colour.
    again = lambda n: deliveries.where(f"DELIVERY_ID % 9 = {n}").withColumn("DELIVERY_ID", F.col("DELIVERY_ID") + 10_000_000 * (n + 1))
    midnight = F.timestamp_seconds(F.lit(1_709_251_200))   # 2024-03-01 00:00 UTC
    deliveries = (deliveries.unionByName(again(0).withColumns({"VERSION_TS": midnight, "VEH_COLOR_ID": F.lit(None).cast("string")}))
                            .unionByName(again(1).withColumn("UNIT_NBR", F.lit(None).cast(dict(deliveries.dtypes)["UNIT_NBR"])))
                            .unionByName(again(2).withColumns({"VERSION_TS": midnight, "VEH_MAKE_ID": F.lit(None).cast("string")})))
    ends = {row["as_of"] for row in report_revisions(tables, deliveries, scratch_dir).collect()}
    assert datetime.date(2024, 3, 1) in ends and len(ends) >= 2
    persons, damages, charges = tables.primaryperson, tables.damages_distinct, tables.charges_distinct
    for end in ends:
        units = units_as_of(deliveries, end).cache()
        expected = {"Analysis2": A.two_wheeler_units(units), "Analysis4": A.makes_by_casualties(units),
                    "Analysis5": A.top_ethnicity_by_body_style(persons, units), "Analysis6": A.top_alcohol_zips(persons, units),
                    "Analysis7": A.insured_severe_no_property(units, damages), "Analysis8": A.top_speeding_makes(persons, units, charges)}
        for name, answer in expected.items():
            written = spark.read.parquet(f"{scratch_dir}/{name}/as_of={end}")
            assert written.dtypes == answer.dtypes
            assert Counter(map(tuple, written.collect())) == Counter(map(tuple, answer.collect())), (end, name)
    # No month reads the record tables or all units again.
    counts = {name: within_span(spark.read.parquet(f"{scratch_dir}/counts/{name}"), end) for name in os.listdir(f"{scratch_dir}/counts")}
    for answer in vehicle_analyses(tables, units, counts).values():
        assert all("/counts/" in file for file in answer.inputFiles())


def test_months_pick_units_without_a_shuffle(spark, small_dir, scratch_dir, capsys):
    deliveries = spark.read.parquet(f"{small_dir}/unit_deliveries.parquet")
    unit_version_history(deliveries).write.parquet(f"{scratch_dir}/versions")
    history = spark.read.parquet(f"{scratch_dir}/versions")
    for end in (datetime.date(2024, 2, 1), datetime.date(2024, 4, 1), datetime.date(2030, 1, 1)):
        picked = units_in_force(history, end)
        assert Counter(map(tuple, picked.collect())) == Counter(map(tuple, units_as_of(deliveries, end).collect()))
    picked.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_figures_equal_sql(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    if os.path.isdir(folder):
        assert_same(run_county_casualties_live(spark, folder), duck(folder), COUNTY_CASUALTIES_LIVE_SQL)


def test_live_figures_between_batches(spark, small_dir, scratch_dir):
    """Files arrive in turns, one of them twice, and the job restarts for each."""
    sources = {"crashes": table_schema("crashes"), "unit_deliveries": DELIVERY_SCHEMA}
    for name, schema in sources.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch_dir, name))
    read = lambda name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
    parts = {"crashes": F.col("CRASH_ID") % 2, "unit_deliveries": F.floor(F.col("DELIVERY_ID") / 700) % 2}
    root = os.path.join(scratch_dir, "live")
    assert CountyCasualties(spark, root).read().isEmpty()
    for name, part in (("unit_deliveries", 1), ("crashes", 0), ("unit_deliveries", 0), ("unit_deliveries", 1), ("crashes", 1)):
        read(name).where(parts[name] == part).write.mode("append").parquet(os.path.join(scratch_dir, name))
        live = CountyCasualties(spark, root)
        run_to_end(*live.follow(*(stream_files(spark, os.path.join(scratch_dir, n), schema) for n, schema in sources.items())))
        arrived = spark.read.parquet(os.path.join(scratch_dir, "crashes")).count()
        assert (live.read().agg(F.sum("crashes")).first()[0] or 0) == arrived
    assert_same(live.read(), duck(small_dir), COUNTY_CASUALTIES_LIVE_SQL)
