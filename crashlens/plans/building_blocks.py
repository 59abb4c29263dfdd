"""The relational building blocks of the analyses, each run alone over the record tables.

Every analysis is composed of a few operators: projections, exact-match filters, the
person-unit and unit-charge joins, whole-row de-duplication, grouped counts and sums,
leaders per group, sorts and top-k. Running each one by itself over the real tables lets it
be checked against SQL and timed on its own. Joins that would pair every row of one side
with every row of the other inside a key are reported as pair counts per key (computed from
per-key reductions), which equal the joined row counts without building the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions.derived import casualties
from crashlens.functions.predicates import any_contains, any_in, not_in_values
from crashlens.operators.pairs import count_triples
from crashlens.operators.ranking import dense_rank_within, rank_slice, top_k
from crashlens.plans.analyses import restrict_to, top_vehicle_colors, two_wheeler_units
from crashlens.plans.ingest import export_result_csv
from crashlens.plans.materialize import person_unit_pairs
from crashlens.schema import (ALCOHOL_TEXT, DAMAGE_SCALE_COLUMNS, FACTOR_COLUMNS, NON_ZIPS,
                              RECORD_TABLES, SEVERE_DAMAGE_LEVELS, SPEED_TEXT, UNIT_KEY)
from crashlens.sources.tables import CrashTables, load_tables, table_paths

KEY = list(UNIT_KEY)
_U = "(SELECT DISTINCT * FROM units)"


def _t(spark: SparkSession, data_dir: str) -> CrashTables:
    return CrashTables.from_folder(spark, data_dir)


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


# Projections and derived columns ----------------------------------------------------------

def run_project_columns(spark, data_dir):
    """Distinct unit rows cut to their key, body style and make (repeats of the cut kept)."""
    return _t(spark, data_dir).units_distinct.select(*KEY, "VEH_BODY_STYL_ID", "VEH_MAKE_ID")


PROJECT_COLUMNS_SQL = f"SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, VEH_MAKE_ID FROM {_U}"


def run_derive_casualties(spark, data_dir):
    """Injuries plus deaths of every distinct unit row (NULL if either count is NULL)."""
    return _t(spark, data_dir).units_distinct.select(*KEY, casualties().alias("TOT_INJRY_DEATH"))


DERIVE_CASUALTIES_SQL = f"SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT + DEATH_CNT AS TOT_INJRY_DEATH FROM {_U}"


# Filters ----------------------------------------------------------------------------------

def run_filter_equals(spark, data_dir):
    """Damage rows whose property text is exactly 'NONE'."""
    return _t(spark, data_dir).damages.where(F.col("DAMAGED_PROPERTY") == "NONE")


FILTER_EQUALS_SQL = "SELECT * FROM damages WHERE DAMAGED_PROPERTY = 'NONE'"


def run_filter_not_equals(spark, data_dir):
    """Distinct unit rows whose insurance proof is not 'NA' (NULL dropped)."""
    return _t(spark, data_dir).units_distinct.where(F.col("FIN_RESP_TYPE_ID") != "NA")


FILTER_NOT_EQUALS_SQL = f"SELECT * FROM {_U} WHERE FIN_RESP_TYPE_ID <> 'NA'"


def run_filter_contains(spark, data_dir):
    """Distinct charge rows whose text contains 'SPEED' (case-sensitive)."""
    return _t(spark, data_dir).charges_distinct.where(F.col("CHARGE").contains(SPEED_TEXT))


FILTER_CONTAINS_SQL = "SELECT * FROM (SELECT DISTINCT * FROM charges) WHERE CHARGE LIKE '%SPEED%'"


def run_filter_any_contains(spark, data_dir):
    """Distinct unit rows with any contributing factor containing 'ALCOHOL'."""
    return _t(spark, data_dir).units_distinct.where(any_contains(FACTOR_COLUMNS, ALCOHOL_TEXT))


FILTER_ANY_CONTAINS_SQL = f"""
SELECT * FROM {_U} WHERE CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%'
  OR CONTRIB_FACTR_P1_ID LIKE '%ALCOHOL%'
"""


def run_filter_not_in(spark, data_dir):
    """Person rows whose driver ZIP is neither NULL nor a placeholder."""
    return _t(spark, data_dir).primaryperson.where(not_in_values("DRVR_ZIP", NON_ZIPS))


FILTER_NOT_IN_SQL = "SELECT * FROM primaryperson WHERE DRVR_ZIP NOT IN ('NONE', 'UNKNOWN')"


def run_filter_any_in(spark, data_dir):
    """Distinct unit rows with either damage scale at level 5 or more."""
    return _t(spark, data_dir).units_distinct.where(any_in(DAMAGE_SCALE_COLUMNS, SEVERE_DAMAGE_LEVELS))


FILTER_ANY_IN_SQL = f"""
SELECT * FROM {_U} WHERE VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 Highest')
  OR VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 Highest')
"""


# Joins --------------------------------------------------------------------------------------

def run_join_person_unit(spark, data_dir):
    """Every person row with every distinct unit row of its (CRASH_ID, UNIT_NBR)."""
    t = _t(spark, data_dir)
    return person_unit_pairs(t.primaryperson, t.units_distinct)


JOIN_PERSON_UNIT_SQL = f"""
SELECT p.*, u.* EXCLUDE (CRASH_ID, UNIT_NBR, TOT_INJRY_CNT, DEATH_CNT),
       u.TOT_INJRY_CNT AS UNIT_TOT_INJRY_CNT, u.DEATH_CNT AS UNIT_DEATH_CNT
FROM primaryperson p JOIN {_U} u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def run_join_unit_damage(spark, data_dir):
    """Unit-damage pairs of each crash (distinct rows of both), counted per crash."""
    t = _t(spark, data_dir)
    units = t.units_distinct.groupBy("CRASH_ID").agg(_count("_nu"))
    damages = t.damages_distinct.groupBy("CRASH_ID").agg(_count("_nd"))
    return units.join(damages, "CRASH_ID").select(
        "CRASH_ID", (F.col("_nu") * F.col("_nd")).alias("pairs"))


JOIN_UNIT_DAMAGE_SQL = f"""
SELECT CRASH_ID, COUNT(*) AS pairs FROM {_U} u JOIN (SELECT DISTINCT * FROM damages) d USING (CRASH_ID)
GROUP BY 1
"""


def run_join_person_unit_charge(spark, data_dir):
    """Person-unit-charge rows (charges joined per unit) counted per vehicle make."""
    t = _t(spark, data_dir)
    counts = count_triples(t.units_distinct, t.primaryperson, t.charges_distinct, KEY,
                           ["VEH_MAKE_ID"], name="rows")
    return counts.select("VEH_MAKE_ID", "rows")


JOIN_PERSON_UNIT_CHARGE_SQL = f"""
SELECT u.VEH_MAKE_ID, COUNT(*) AS rows
FROM primaryperson p JOIN {_U} u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
JOIN (SELECT DISTINCT * FROM charges) c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
GROUP BY 1
"""


def run_semi_join_top_values(spark, data_dir):
    """Distinct unit rows whose colour is among the five commonest (a broadcast semi join)."""
    units = _t(spark, data_dir).units_distinct
    return restrict_to(units, top_vehicle_colors(units, 5), "VEH_COLOR_ID")


SEMI_JOIN_TOP_VALUES_SQL = f"""
SELECT * FROM {_U} WHERE VEH_COLOR_ID IN (
  SELECT VEH_COLOR_ID FROM {_U} GROUP BY 1 ORDER BY COUNT(*) DESC, 1 ASC NULLS LAST LIMIT 5)
"""


# Aggregations -------------------------------------------------------------------------------

def run_count_rows(spark, data_dir):
    """One row: the number of unit rows as delivered."""
    return _t(spark, data_dir).units.agg(_count("row_count"))


COUNT_ROWS_SQL = "SELECT COUNT(*) AS row_count FROM units"


def run_group_count(spark, data_dir):
    """Distinct unit rows per colour (NULL a group of its own)."""
    return _t(spark, data_dir).units_distinct.groupBy("VEH_COLOR_ID").agg(_count("unit_count"))


GROUP_COUNT_SQL = f"SELECT VEH_COLOR_ID, COUNT(*) AS unit_count FROM {_U} GROUP BY 1"


def run_group_count_column(spark, data_dir):
    """Non-NULL VINs per (body style, make) over distinct unit rows."""
    return (_t(spark, data_dir).units_distinct.groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID")
            .agg(F.count("VIN").alias("vin_count")))


GROUP_COUNT_COLUMN_SQL = f"SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, COUNT(VIN) AS vin_count FROM {_U} GROUP BY 1, 2"


def run_group_sum(spark, data_dir):
    """Injuries per make over distinct unit rows, NULLs skipped."""
    return (_t(spark, data_dir).units_distinct.groupBy("VEH_MAKE_ID")
            .agg(F.sum("TOT_INJRY_CNT").cast("bigint").alias("injuries")))


GROUP_SUM_SQL = f"SELECT VEH_MAKE_ID, CAST(SUM(TOT_INJRY_CNT) AS BIGINT) AS injuries FROM {_U} GROUP BY 1"


def run_distinct_keys(spark, data_dir):
    """Each vehicle make once (NULL included)."""
    return _t(spark, data_dir).units.select("VEH_MAKE_ID").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT VEH_MAKE_ID FROM units"


# Windows, sorts and top-k -------------------------------------------------------------------

def _makes_per_style(t: CrashTables) -> DataFrame:
    return (t.units_distinct.where(F.col("VEH_BODY_STYL_ID").isNotNull())
             .groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID").agg(_count("unit_count")))


def run_top_per_group(spark, data_dir):
    """For each body style the make(s) on most distinct unit rows, ties kept."""
    ranked = dense_rank_within(_makes_per_style(_t(spark, data_dir)), "VEH_BODY_STYL_ID",
                               "unit_count", "_rank")
    return ranked.where(F.col("_rank") == 1).drop("_rank")


TOP_PER_GROUP_SQL = f"""
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, unit_count FROM (
  SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, COUNT(*) AS unit_count,
         DENSE_RANK() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY COUNT(*) DESC) AS r
  FROM {_U} WHERE VEH_BODY_STYL_ID IS NOT NULL GROUP BY 1, 2)
WHERE r = 1
"""


def run_sort_rows(spark, data_dir):
    """Distinct unit rows cut to key and body style, sorted by body style, then key."""
    return (_t(spark, data_dir).units_distinct.select("VEH_BODY_STYL_ID", *KEY)
            .orderBy(F.col("VEH_BODY_STYL_ID").asc_nulls_last(), *KEY))


SORT_ROWS_SQL = f"SELECT VEH_BODY_STYL_ID, CRASH_ID, UNIT_NBR FROM {_U} ORDER BY 1 NULLS LAST, 2, 3"


def _make_counts(t: CrashTables) -> DataFrame:
    return t.units_distinct.groupBy("VEH_MAKE_ID").agg(_count("unit_count"))


def run_top_k(spark, data_dir):
    """The fifteen makes on most distinct unit rows, ties by make, NULL last."""
    return top_k(_make_counts(_t(spark, data_dir)), "unit_count", "VEH_MAKE_ID", 15)


TOP_K_SQL = f"""
SELECT VEH_MAKE_ID, COUNT(*) AS unit_count FROM {_U} GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 15
"""


def run_rank_slice(spark, data_dir):
    """The makes in places 5 to 15 by distinct unit rows."""
    return rank_slice(_make_counts(_t(spark, data_dir)), "unit_count", "VEH_MAKE_ID", 5, 15)


RANK_SLICE_SQL = f"""
SELECT VEH_MAKE_ID, COUNT(*) AS unit_count FROM {_U} GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 11 OFFSET 4
"""


# Sources and sinks --------------------------------------------------------------------------

def run_dataset_load(spark, data_dir):
    """Rows of the six record tables loaded from a name-to-path map, and of the cleaned views."""
    t = load_tables(spark, table_paths(data_dir, RECORD_TABLES))
    frames = [(name, t.table(name)) for name in RECORD_TABLES]
    frames += [("units_distinct", t.units_distinct), ("charges_distinct", t.charges_distinct),
               ("damages_distinct", t.damages_distinct)]
    counts = [df.agg(_count("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in frames]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


DATASET_LOAD_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
     for t in ("units", "primaryperson", "charges", "damages", "endorses", "restricts")]
    + [f"SELECT '{t}_distinct', COUNT(*) FROM (SELECT DISTINCT * FROM {t})"
       for t in ("units", "charges", "damages")])


def run_csv_sink(spark, data_dir):
    """Distinct motorcycle unit rows written as one headered CSV file, read back as text."""
    folder = f"{workspace.run_folder(spark, 'csv_sink')}/two_wheelers"
    return export_result_csv(two_wheeler_units(_t(spark, data_dir).units_distinct), folder)


CSV_SINK_SQL = """
SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT DISTINCT * FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%')
"""
