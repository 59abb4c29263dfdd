"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans import estimates as E
from crashlens.schema import FACTOR_COLUMNS
from crashlens.sources.tables import CrashTables


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    return CrashTables.from_folder(spark, mid_dir)


def test_distinct_crashes_per_zip(tables):
    p = tables.primaryperson
    got = {r["DRVR_ZIP"]: r["approx_crashes"] for r in E.approx_distinct_crashes_by_zip(p).collect()}
    exact = {r["DRVR_ZIP"]: r["n"] for r in p.where(F.col("DRVR_ZIP").isNotNull())
             .groupBy("DRVR_ZIP").agg(F.countDistinct("CRASH_ID").alias("n")).collect()}
    assert set(got) == set(exact)
    for zip_code, n in exact.items():
        if n < 100:
            assert got[zip_code] == n, zip_code
        else:
            assert abs(got[zip_code] - n) <= 0.05 * n, zip_code


def test_heavy_hitter_zips(tables):
    p, u = tables.primaryperson, tables.units_distinct
    exact = {r["DRVR_ZIP"]: r["CRASH_COUNT"] for r in A.alcohol_pairs_by_zip(p, u).collect()}
    got = E.approx_top_alcohol_zips(p, u).collect()
    fifth = sorted(exact.values(), reverse=True)[4]
    returned = {r["DRVR_ZIP"] for r in got}
    assert len(got) == 5
    for r in got:
        assert exact[r["DRVR_ZIP"]] >= 0.95 * fifth
        assert abs(r["approx_count"] - exact[r["DRVR_ZIP"]]) <= 0.02 * exact[r["DRVR_ZIP"]]
    assert {z for z, n in exact.items() if n > 1.05 * fifth} <= returned


def test_ties_at_the_cut_are_settled_by_zip(spark):
    zips = ["70001"] * 3 + [f"{60000 + i}" for i in range(60)] * 2
    persons = spark.createDataFrame([(i, 1, z) for i, z in enumerate(zips)], "CRASH_ID long, UNIT_NBR int, DRVR_ZIP string")
    factors = ", ".join(f"{name} string" for name in FACTOR_COLUMNS)
    units = spark.createDataFrame([(i, 1, "ALCOHOL", None, None) for i in range(len(zips))], f"CRASH_ID long, UNIT_NBR int, {factors}")
    got = [tuple(row) for row in E.approx_top_alcohol_zips(persons, units).collect()]
    assert got == [("70001", 3), ("60000", 2), ("60001", 2), ("60002", 2), ("60003", 2)]


def test_casualty_quantiles(tables):
    u = tables.units_distinct
    values = (u.where(~F.col("VEH_MAKE_ID").isin("NA", "REQUIRES INTERPRETATION",
                                                  "OTHER (EXPLAIN IN NARRATIVE)"))
               .select("VEH_MAKE_ID", (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("v"))
               .where(F.col("v").isNotNull())
               .groupBy("VEH_MAKE_ID").agg(F.sort_array(F.collect_list("v")).alias("vs")))
    exact = {r["VEH_MAKE_ID"]: r["vs"] for r in values.collect()}
    got = E.approx_casualty_quantiles_by_make(u).collect()
    assert {r["VEH_MAKE_ID"] for r in got} == set(exact)
    for r in got:
        vs = exact[r["VEH_MAKE_ID"]]
        n, tol = len(vs), max(1, 0.01 * len(vs))
        for p, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_stratified_unit_sample_bands(tables):
    u = tables.units_distinct
    sample = E.stratified_unit_sample(u)
    sizes = {r["VEH_BODY_STYL_ID"]: r["count"] for r in sample.groupBy("VEH_BODY_STYL_ID").count().collect()}
    totals = {r["VEH_BODY_STYL_ID"]: r["count"] for r in u.groupBy("VEH_BODY_STYL_ID").count().collect()}
    for style, n in totals.items():
        band = 3 * math.sqrt(0.09 * n) + 1
        assert 0.1 * n - band <= sizes.get(style, 0) <= 0.1 * n + band, style
    assert sample.exceptAll(u).isEmpty()
    assert sample.count() == sample.distinct().count()
