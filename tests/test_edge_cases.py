"""Hand-built rows covering the exact-match rules, NULLs, repeats and ties of the analyses.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import questions as Q
from crashlens.schema import TABLE_COLUMNS, table_schema


def frame(spark, table, rows):
    """Rows given as dicts of the columns that matter; other columns are NULL."""
    names = [n for n, _ in TABLE_COLUMNS[table]]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], table_schema(table))


def unit(crash, nbr, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": nbr, **kw}


def person(crash, nbr, prsn=1, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": nbr, "PRSN_NBR": prsn, **kw}


def test_male_fatalities_exact_match_and_repeats(spark):
    p = frame(spark, "primaryperson", [
        person(1, 1, PRSN_GNDR_ID="MALE", DEATH_CNT=1),
        person(1, 1, PRSN_GNDR_ID="MALE", DEATH_CNT=1),      # exact repeat counts twice
        person(2, 1, PRSN_GNDR_ID="Male", DEATH_CNT=1),      # case variant is out
        person(3, 1, PRSN_GNDR_ID="MALE ", DEATH_CNT=1),     # trailing space is out
        person(4, 1, PRSN_GNDR_ID="MALE", DEATH_CNT=2),      # two deaths is out
        person(5, 1, PRSN_GNDR_ID="MALE", DEATH_CNT=None),
        person(6, 1, PRSN_GNDR_ID=None, DEATH_CNT=1),
    ])
    assert A.male_fatalities(p).count() == 2
    assert A.male_fatality_count(p).collect()[0]["person_count"] == 2
    assert Q.male_fatal_crash_count(p).collect()[0]["crash_count"] == 2


def test_counts_on_empty_input_are_one_zero_row(spark):
    p = frame(spark, "primaryperson", [])
    u = frame(spark, "units", [])
    d = frame(spark, "damages", [])
    assert [tuple(r) for r in A.male_fatality_count(p).collect()] == [(0,)]
    assert [tuple(r) for r in A.two_wheeler_count(u).collect()] == [(0,)]
    assert [tuple(r) for r in A.insured_severe_no_property_count(u, d).collect()] == [(0,)]
    assert A.top_state_female(p).count() == 0


def test_two_wheelers_are_case_sensitive_substrings(spark):
    u = frame(spark, "units", [
        unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE"),
        unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE"),           # repeat removed by the view
        unit(2, 1, VEH_BODY_STYL_ID="POLICE MOTORCYCLE"),
        unit(3, 1, VEH_BODY_STYL_ID="MOTORCYCLE "),
        unit(4, 1, VEH_BODY_STYL_ID="motorcycle"),
        unit(5, 1, VEH_BODY_STYL_ID=None),
    ]).dropDuplicates()
    assert A.two_wheeler_count(u).collect()[0]["unit_count"] == 3


def test_top_state_female_ties_break_on_text_and_null_last(spark):
    p = frame(spark, "primaryperson", [
        person(1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID=None),
        person(2, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID=None),
        person(3, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Texas"),
        person(4, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Texas"),
        person(5, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Ohio"),
        person(6, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Ohio"),
        person(7, 1, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID="Utah"),
    ])
    assert [tuple(r) for r in A.top_state_female(p).collect()] == [("Ohio", 2)]


def test_casualties_ignore_rows_with_a_null_count(spark):
    rows = [unit(i, 1, VEH_MAKE_ID=f"MAKE{i:02d}", TOT_INJRY_CNT=i, DEATH_CNT=0) for i in range(1, 18)]
    rows += [unit(100, 1, VEH_MAKE_ID="MAKE01", TOT_INJRY_CNT=None, DEATH_CNT=5),
             unit(101, 1, VEH_MAKE_ID="ALLNULL", TOT_INJRY_CNT=None, DEATH_CNT=1),
             unit(102, 1, VEH_MAKE_ID="NA", TOT_INJRY_CNT=99, DEATH_CNT=0),
             unit(103, 1, VEH_MAKE_ID="OTHER (EXPLAIN IN NARRATIVE)", TOT_INJRY_CNT=99, DEATH_CNT=0),
             unit(104, 1, VEH_MAKE_ID=None, TOT_INJRY_CNT=99, DEATH_CNT=0)]
    u = frame(spark, "units", rows)
    ranked = {r["VEH_MAKE_ID"]: (r["TOT_INJRY_DEATH"], r["position"])
              for r in A.casualty_rank_by_make(u).collect()}
    assert ranked["MAKE17"] == (17, 1)
    assert ranked["MAKE01"] == (1, 17)
    assert ranked["ALLNULL"] == (None, 18)
    assert "NA" not in ranked and None not in ranked
    assert sorted(p for _, p in ranked.values()) == list(range(1, 19))
    sliced = [r["VEH_MAKE_ID"] for r in A.makes_by_casualties(u).collect()]
    assert sliced == [f"MAKE{i:02d}" for i in range(13, 2, -1)]


def test_top_ethnicity_keeps_ties_and_exact_sentinels(spark):
    u = frame(spark, "units", [
        unit(1, 1, VEH_BODY_STYL_ID="VAN"), unit(2, 1, VEH_BODY_STYL_ID="VAN"),
        unit(3, 1, VEH_BODY_STYL_ID="OTHER  (EXPLAIN IN NARRATIVE)"),
        unit(4, 1, VEH_BODY_STYL_ID="OTHER (EXPLAIN IN NARRATIVE)"),
    ])
    p = frame(spark, "primaryperson", [
        person(1, 1, PRSN_ETHNICITY_ID="WHITE"), person(2, 1, PRSN_ETHNICITY_ID="BLACK"),
        person(3, 1, PRSN_ETHNICITY_ID="WHITE"), person(4, 1, PRSN_ETHNICITY_ID="ASIAN"),
        person(4, None, PRSN_ETHNICITY_ID="ASIAN"),          # NULL unit matches nothing
    ])
    got = [tuple(r) for r in A.top_ethnicity_by_body_style(p, u).collect()]
    assert got == [("OTHER (EXPLAIN IN NARRATIVE)", "ASIAN"), ("VAN", "BLACK"), ("VAN", "WHITE")]


def test_alcohol_pairs_count_every_unit_version(spark):
    u = frame(spark, "units", [
        unit(1, 1, CONTRIB_FACTR_1_ID="UNDER INFLUENCE - ALCOHOL", VEH_COLOR_ID="RED"),
        unit(1, 1, CONTRIB_FACTR_1_ID="UNDER INFLUENCE - ALCOHOL", VEH_COLOR_ID="BLU"),
        unit(2, 1, CONTRIB_FACTR_2_ID=None, CONTRIB_FACTR_P1_ID="HAD BEEN DRINKING"),
        unit(3, 1, CONTRIB_FACTR_P1_ID="alcohol"),
    ])
    p = frame(spark, "primaryperson", [
        person(1, 1, DRVR_ZIP="01234"), person(1, 1, DRVR_ZIP="01234"),
        person(1, 1, DRVR_ZIP=" 01234"), person(1, 1, DRVR_ZIP="NONE"),
        person(2, 1, DRVR_ZIP="99999"), person(3, 1, DRVR_ZIP="88888"),
    ])
    got = {r["DRVR_ZIP"]: r["CRASH_COUNT"] for r in A.alcohol_pairs_by_zip(p, u).collect()}
    assert got == {"01234": 4, " 01234": 2}


def test_insured_severe_needs_a_none_row_and_exact_levels(spark):
    u = frame(spark, "units", [
        unit(1, 1, FIN_RESP_TYPE_ID="PROOF", VEH_DMAG_SCL_1_ID="DAMAGED 5"),
        unit(2, 1, FIN_RESP_TYPE_ID="PROOF", VEH_DMAG_SCL_2_ID="DAMAGED 7 Highest"),
        unit(3, 1, FIN_RESP_TYPE_ID="PROOF", VEH_DMAG_SCL_1_ID="DAMAGED 7 HIGHEST"),
        unit(4, 1, FIN_RESP_TYPE_ID="NA", VEH_DMAG_SCL_1_ID="DAMAGED 6"),
        unit(5, 1, FIN_RESP_TYPE_ID=None, VEH_DMAG_SCL_1_ID="DAMAGED 6"),
        unit(6, 1, FIN_RESP_TYPE_ID="PROOF", VEH_DMAG_SCL_1_ID="DAMAGED 6"),
    ])
    d = frame(spark, "damages", [
        {"CRASH_ID": 1, "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": 1, "DAMAGED_PROPERTY": "FENCE"},
        {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NONE"},
        {"CRASH_ID": 3, "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": 4, "DAMAGED_PROPERTY": "NONE"},
        {"CRASH_ID": 5, "DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": 6, "DAMAGED_PROPERTY": "None"},
    ])
    assert sorted(r[0] for r in A.insured_severe_no_property(u, d).collect()) == [1, 2]


def test_speeding_counts_persons_times_charges_per_unit(spark):
    u = frame(spark, "units", [
        unit(1, 1, VEH_MAKE_ID="FORD", VEH_COLOR_ID="RED", VEH_LIC_STATE_ID="TX"),
        unit(2, 1, VEH_MAKE_ID="KIA", VEH_COLOR_ID="RED", VEH_LIC_STATE_ID="TX"),
        unit(3, 1, VEH_MAKE_ID="FIAT", VEH_COLOR_ID=None, VEH_LIC_STATE_ID="TX"),
    ])
    p = frame(spark, "primaryperson", [
        person(1, 1, 1, DRVR_LIC_TYPE_ID="DRIVER LICENSE"),
        person(1, 1, 2, DRVR_LIC_TYPE_ID="COMMERCIAL DRIVER LIC."),
        person(1, 1, 3, DRVR_LIC_TYPE_ID="UNLICENSED"),
        person(2, 1, 1, DRVR_LIC_TYPE_ID=None),
        person(3, 1, 1, DRVR_LIC_TYPE_ID="DRIVER LICENSE"),
    ])
    c = frame(spark, "charges", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "UNSAFE SPEED"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "CHARGE": "speeding"},
        {"CRASH_ID": 2, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
    ])
    got = {r["VEH_MAKE_ID"]: r["COUNT"] for r in A.speeding_charges_by_make(p, u, c).collect()}
    # Two licensed persons times two speeding charges of the unit; NULL colour never matches.
    assert got == {"FORD": 4}


def test_two_wheelers_charged_counts_units_once(spark):
    u = frame(spark, "units", [unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE"),
                               unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE", VEH_COLOR_ID="RED"),
                               unit(2, 1, VEH_BODY_STYL_ID="MOTORCYCLE")])
    c = frame(spark, "charges", [{"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": None},
                                 {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 2, "CHARGE": "X"}])
    assert Q.two_wheelers_charged(u, c).collect()[0]["unit_count"] == 1


@pytest.mark.parametrize("zip_value,expected", [
    ("12345", "zip5"), ("12345-6789", "zip9"), (" 12345", "malformed"), ("1234", "malformed"),
    ("NONE", "sentinel"), ("none", "malformed"), (None, "null"), ("１２３４５", "malformed"),
])
def test_zip_classes(spark, zip_value, expected):
    from crashlens.plans.validation import classify_zips
    p = frame(spark, "primaryperson", [person(1, 1, DRVR_ZIP=zip_value)])
    assert classify_zips(p).collect()[0]["zip_class"] == expected


def test_crash_facts_cover_every_table_and_fill_zeros(spark):
    from crashlens.plans.materialize import crash_facts
    from crashlens.sources.tables import CrashTables
    import datetime as dt
    crashes = frame(spark, "crashes", [{"CRASH_ID": 1, "CRASH_TS": dt.datetime(2020, 5, 1),
                                        "RPT_TS": dt.datetime(2020, 5, 2)}])
    units = frame(spark, "units", [unit(1, 1, CONTRIB_FACTR_2_ID="UNDER INFLUENCE - ALCOHOL"),
                                   unit(1, 1), unit(1, 2), unit(2, 1)])
    persons = frame(spark, "primaryperson", [person(1, 1, 1, DEATH_CNT=1),
                                             person(1, 1, 1, DEATH_CNT=1),
                                             person(1, None, 2, DEATH_CNT=None),
                                             person(5, 1, 1, DEATH_CNT=0)])
    charges = frame(spark, "charges", [
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"},
        {"CRASH_ID": 3, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "NO LICENSE"}])
    damages = frame(spark, "damages", [{"CRASH_ID": 4, "DAMAGED_PROPERTY": "FENCE"},
                                       {"CRASH_ID": 4, "DAMAGED_PROPERTY": "FENCE"}])
    tables = CrashTables.from_frames(spark, crashes=crashes, units=units, primaryperson=persons,
                                     charges=charges, damages=damages)
    got = {r["CRASH_ID"]: tuple(r)[1:] for r in crash_facts(tables).collect()}
    assert got == {
        1: (dt.datetime(2020, 5, 1), 2, 2, 1, True, 1, 0),
        2: (None, 1, 0, 0, False, 0, 0),
        3: (None, 0, 0, 0, False, 0, 0),   # known only from a charge
        4: (None, 0, 0, 0, False, 0, 1),   # known only from property damage
        5: (None, 0, 1, 0, False, 0, 0),   # known only from a person
    }
