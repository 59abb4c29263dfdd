"""Laws the analyses obey, and properties of their physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans import estimates, profiles, quality, questions
from crashlens.sources.tables import CrashTables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return CrashTables.from_folder(spark, small_dir)


def _analyses(t: CrashTables, positions: bool = True):
    p, u, c, d = t.primaryperson, t.units_distinct, t.charges_distinct, t.damages_distinct
    ranked = {"casualty_rank_by_make": A.casualty_rank_by_make(u)} if positions else {}
    return {
        **ranked,
        "male_fatality_count": A.male_fatality_count(p),
        "two_wheeler_count": A.two_wheeler_count(u),
        "female_persons_by_licence_state": A.female_persons_by_licence_state(p),
        "ethnicity_counts_by_body_style": A.ethnicity_counts_by_body_style(p, u),
        "alcohol_pairs_by_zip": A.alcohol_pairs_by_zip(p, u),
        "insured_severe_no_property": A.insured_severe_no_property(t.units, d),
        "speeding_charges_by_make": A.speeding_charges_by_make(p, u, c),
    }


def test_repartitioning_changes_no_answer(spark, tables):
    shuffled = CrashTables.from_frames(
        spark, **{n: tables.table(n).repartition(5) for n in
                  ("units", "primaryperson", "charges", "damages")})
    base, other = _analyses(tables), _analyses(shuffled)
    for name in base:
        assert _rows(base[name]) == _rows(other[name]), name


def test_repeating_cleaned_tables_changes_nothing(spark, tables):
    doubled = CrashTables.from_frames(
        spark, units=tables.units.unionByName(tables.units.limit(300)),
        charges=tables.charges.unionByName(tables.charges),
        damages=tables.damages.unionByName(tables.damages),
        primaryperson=tables.primaryperson)
    base, other = _analyses(tables), _analyses(doubled)
    for name in base:
        assert _rows(base[name]) == _rows(other[name]), name


def test_repeating_persons_doubles_person_counts(spark, tables):
    doubled = CrashTables.from_frames(
        spark, units=tables.units, charges=tables.charges, damages=tables.damages,
        primaryperson=tables.primaryperson.unionByName(tables.primaryperson))
    base, other = _analyses(tables), _analyses(doubled)
    assert other["male_fatality_count"].first()[0] == 2 * base["male_fatality_count"].first()[0]
    for name, count_col in (("female_persons_by_licence_state", "person_count"),
                            ("alcohol_pairs_by_zip", "CRASH_COUNT"),
                            ("speeding_charges_by_make", "COUNT")):
        key = base[name].columns[0]
        b = {r[key]: r[count_col] for r in base[name].collect()}
        o = {r[key]: r[count_col] for r in other[name].collect()}
        assert o == {k: 2 * v for k, v in b.items()}, name


def test_laws_between_related_queries(spark, tables):
    p, u, c = tables.primaryperson, tables.units_distinct, tables.charges_distinct
    ranked = A.ethnicity_counts_by_body_style(p, u).where(F.col("style_rank") == 1)
    assert _rows(ranked.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")) == \
        _rows(A.top_ethnicity_by_body_style(p, u))
    full = A.alcohol_pairs_by_zip(p, u).orderBy(F.desc("CRASH_COUNT"), "DRVR_ZIP").limit(5)
    assert _rows(full) == _rows(A.top_alcohol_zips(p, u))
    females = p.where(F.col("PRSN_GNDR_ID") == "FEMALE").count()
    assert A.female_persons_by_licence_state(p).agg(F.sum("person_count")).first()[0] == females
    profile = {r["table_name"]: r for r in quality.duplicate_rows_report(tables).collect()}
    assert all(r["row_count"] >= r["distinct_rows"] for r in profile.values())


def _plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def _all_plans(t: CrashTables):
    p, u = t.primaryperson, t.units_distinct
    plans = _analyses(t, positions=False)
    plans.update({
        "top_speeding_makes": A.top_speeding_makes(p, u, t.charges_distinct),
        "makes_by_casualties": A.makes_by_casualties(u),
        "top_alcohol_zip_cars": questions.top_alcohol_zip_cars(p, u),
        "helmet_use_fatality": profiles.helmet_use_fatality(p, u),
        "crash_row_concentration": profiles.crash_row_concentration(t.units, p),
        "column_null_sentinel_profile": quality.column_null_sentinel_profile(t),
        "approx_distinct_crashes_by_zip": estimates.approx_distinct_crashes_by_zip(p),
        "stratified_unit_sample": estimates.stratified_unit_sample(u),
    })
    return plans


def test_plans_use_no_python_and_no_cross_product(tables):
    for name, df in _all_plans(tables).items():
        plan = _plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_filters_reach_the_scan(tables):
    plan = _plan_text(A.male_fatalities(tables.primaryperson))
    assert "PushedFilters: [IsNotNull(PRSN_GNDR_ID), IsNotNull(DEATH_CNT), EqualTo(PRSN_GNDR_ID,MALE), EqualTo(DEATH_CNT,1)]" in plan
    pruned = _plan_text(A.female_persons_by_licence_state(tables.primaryperson))
    assert "ReadSchema: struct<PRSN_GNDR_ID:string,DRVR_LIC_STATE_ID:string>" in pruned


def test_building_a_query_runs_no_job(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    t = CrashTables.from_folder(spark, small_dir)
    for name in ("crashes", "units", "primaryperson", "charges", "damages", "endorses",
                 "restricts"):
        t.table(name).schema  # reading a Parquet footer is itself a small job
    spark.sparkContext.setJobGroup("build-only", "building plans")
    try:
        plans = _all_plans(t)
        assert tracker.getJobIdsForGroup("build-only") == []
    finally:
        spark.sparkContext.setJobGroup("", "")
    # Global positions are the one exception: their ranged input is materialised once at
    # build time, so every part of the plan reads the same ranges.
    assert "casualty_rank_by_make" not in plans
    assert "Scan ExistingRDD" in _plan_text(A.casualty_rank_by_make(t.units_distinct))


def test_calendar_parts_do_not_depend_on_the_session_time_zone(spark, tables):
    from crashlens.plans.materialize import crash_years
    crashes = tables.crashes
    queries = {
        "time": lambda: profiles.crash_time_profile(crashes),
        "month": lambda: profiles.fatal_crashes_by_month(crashes, tables.primaryperson),
        "county_year": lambda: profiles.county_fatal_crashes_by_year(crashes),
        "years": lambda: crash_years(crashes),
    }
    zone = spark.conf.get("spark.sql.session.timeZone")
    base = {k: _rows(q()) for k, q in queries.items()}
    try:
        for other in ("America/Chicago", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            for k, q in queries.items():
                assert _rows(q()) == base[k], (k, other)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _dealt_out_by_unit(df) -> bool:
    """True if rows are dealt out by unit before repeats are removed, so no task compares all rows of a file."""
    plan = _plan_text(df)
    return "hashpartitioning(CRASH_ID" in plan and "REPARTITION_BY_COL" in plan


def test_makes_per_body_style_compare_rows_by_unit(spark, small_dir):
    from crashlens.plans.building_blocks import run_top_per_group
    assert _dealt_out_by_unit(run_top_per_group(spark, small_dir))


def test_casualty_quantiles_compare_rows_by_unit(tables):
    assert _dealt_out_by_unit(estimates.approx_casualty_quantiles_by_make(tables.units_distinct))


def test_casualty_ranking_compares_rows_by_unit(tables):
    assert _dealt_out_by_unit(A.casualty_totals_by_make(tables.units_distinct))    # what the ranking puts in order


def test_makes_by_casualties_compare_rows_by_unit(tables):
    assert _dealt_out_by_unit(A.makes_by_casualties(tables.units_distinct))


def test_whole_unit_rows_are_moved_once_to_be_written_by_year(spark, small_dir):
    from crashlens.plans.materialize import crash_years, dated_units
    t = CrashTables.from_folder(spark, small_dir)
    plan = _plan_text(dated_units(t.units, crash_years(t.crashes)))
    moves = [part for part in plan.split("\n\n") if ") Exchange" in part and "VIN#" in part]
    assert len(moves) == 1


def test_distinct_units_meet_the_year_of_their_crash(spark):
    from crashlens.plans.materialize import dated_units
    units = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 1, "b"), (1, None, "c"), (2, 1, "d"), (None, 1, "e")],
                                  "CRASH_ID long, UNIT_NBR int, VIN string")
    years = spark.createDataFrame([(1, 2020), (3, 2021)], "CRASH_ID long, crash_year int")
    assert _rows(dated_units(units, years)) == sorted(
        [(1, 1, "a", 2020), (1, 1, "b", 2020), (1, None, "c", 2020), (2, 1, "d", None), (None, 1, "e", None)], key=str)


def test_row_identity_tells_rows_apart_as_whole_rows_do(spark):
    from crashlens.functions.derived import row_identity
    # Made up for the test: values that would run together, marks used for NULL, and the hour that clocks repeat.
    rows = spark.sql("""
        SELECT * FROM VALUES ('a', 'bc', 1, 1.5D), ('ab', 'c', 1, 1.5D), (NULL, 'x', 1, 1.5D), ('', 'x', 1, 1.5D),
            ('-', 'x', 1, 1.5D), ('1:a', NULL, 1, 1.5D), ('a', '1:a', 1, 1.5D), ('a', 'bc', 11, 1.5D), ('a', 'bc', NULL, 1.5D),
            ('a', 'bc', 1, 2.5D), ('a', 'bc', 1, NULL), ('é', 'bc', 1, 1.5D), ('a', 'bc', 1, 1.5D), (NULL, 'x', 1, 1.5D)
        AS t(a, b, n, x)""").crossJoin(spark.sql("SELECT timestamp_seconds(s) AS ts FROM VALUES (1699164000), (1699167600) AS t(s)"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert rows.select(*row_identity(rows)).distinct().count() == rows.distinct().count() == 24
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_report_shares_only_the_unit_columns_it_needs(spark, small_dir, scratch_dir, monkeypatch):
    from crashlens.plans import report
    shared, analyses = [], report.report_analyses

    def noted(t):
        shared.append(t.units_distinct.columns)
        return analyses(t)

    monkeypatch.setattr(report, "report_analyses", noted)
    report.crash_analysis_report(CrashTables.from_folder(spark, small_dir), report.report_folders(scratch_dir))
    assert shared == [list(report.SHARED_UNIT_COLUMNS)] and "VIN" not in shared[0]


def test_counting_copies_moves_digests_not_rows(tables):
    plan = _plan_text(quality.row_repeat_profile(tables.units, "units"))
    moved = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert moved and all("hashpartitioning(_row" in line for line in moved)


def _assert_reads_few_unit_columns(spark, folder, monkeypatch, module, name):
    """The named query gets one row for each distinct unit row, with the columns it reads and no others."""
    monkeypatch.setattr(module, name, lambda units: units)
    given = getattr(module, f"run_{name}")(spark, folder)
    assert given.columns == list(A.CASUALTY_COLUMNS)
    whole = CrashTables.from_folder(spark, folder).units.distinct()
    assert _rows(given) == _rows(whole.select(*A.CASUALTY_COLUMNS))


def test_casualty_quantiles_read_few_unit_columns(spark, small_dir, monkeypatch):
    _assert_reads_few_unit_columns(spark, small_dir, monkeypatch, estimates, "approx_casualty_quantiles_by_make")


def test_casualty_ranking_reads_few_unit_columns(spark, small_dir, monkeypatch):
    _assert_reads_few_unit_columns(spark, small_dir, monkeypatch, A, "casualty_rank_by_make")


def test_makes_by_casualties_read_few_unit_columns(spark, small_dir, monkeypatch):
    _assert_reads_few_unit_columns(spark, small_dir, monkeypatch, A, "makes_by_casualties")
