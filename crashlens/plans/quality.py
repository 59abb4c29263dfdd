"""Data-quality reports: repeats, key conflicts, orphans, missing values and filter audits.

These jobs size the problems the analyses silently absorb: exact repeats removed by the
cleaned views, unit keys carried by several differing rows, persons that find no unit,
crash ids without a crash record, placeholder values, and text the case-sensitive filters
miss. Rows are compared whole (NULL equal to NULL). Spark pre-aggregates them map-side, so a row
repeated a million times costs one row per task. Where only copies are counted, a short digest
of each row is moved in its place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.derived import row_identity
from crashlens.schema import (ALL_TABLES, DAMAGE_SCALE_COLUMNS, DEDUPLICATED_TABLES,
                              PLACEHOLDER_VALUES, RECORD_TABLES, SEVERE_DAMAGE_LEVELS,
                              SPEED_TEXT, TABLE_COLUMNS, UNIT_KEY)
from crashlens.sources.tables import CrashTables

KEY = list(UNIT_KEY)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def copies_per_row(df: DataFrame) -> DataFrame:
    """Each distinct row once with ``_copies``, the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def row_repeat_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, distinct rows, rows occurring twice or more, and the largest copy count."""
    copies = copies_per_row(df.select(*row_identity(df)))
    return copies.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_copies") >= 2, F.lit(1))).alias("duplicate_groups"),
        F.coalesce(F.max("_copies"), F.lit(0)).cast("bigint").alias("max_copies"))


def duplicate_rows_report(tables: CrashTables, names=ALL_TABLES) -> DataFrame:
    """Exact-duplicate profile of every record table, one row per table."""
    return _union_all([row_repeat_profile(tables.table(n), n) for n in names])


def _all_columns(table: str) -> str:
    return ", ".join(name for name, _ in TABLE_COLUMNS[table])


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows, "
    f"COUNT(*) FILTER (WHERE n >= 2) AS duplicate_groups, CAST(MAX(n) AS BIGINT) AS max_copies "
    f"FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY {_all_columns(t)})"
    for t in ALL_TABLES)


def crash_table_profile_load(tables: CrashTables, names=RECORD_TABLES) -> DataFrame:
    """Raw rows, distinct rows and the rows each analysis view keeps, per record table."""
    profile = duplicate_rows_report(tables, names)
    deduplicated = F.col("table_name").isin(list(DEDUPLICATED_TABLES))
    return profile.select(
        "table_name", F.col("row_count").alias("raw_rows"), "distinct_rows",
        F.when(deduplicated, F.col("distinct_rows")).otherwise(F.col("row_count")).alias("view_rows"))


CRASH_TABLE_PROFILE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(SUM(n) AS BIGINT) AS raw_rows, COUNT(*) AS distinct_rows, "
    f"{'COUNT(*)' if t in DEDUPLICATED_TABLES else 'CAST(SUM(n) AS BIGINT)'} AS view_rows "
    f"FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY {_all_columns(t)})"
    for t in RECORD_TABLES)


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """Unit keys carried by two or more differing rows, with versions and raw rows."""
    copies = copies_per_row(units)
    return (copies.groupBy(*KEY)
                  .agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").cast("bigint").alias("rows"))
                  .where(F.col("versions") >= 2))


UNIT_KEY_CONFLICTS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS versions, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS n FROM units GROUP BY {_all_columns('units')})
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def orphan_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person rows with no unit row of equal CRASH_ID and UNIT_NBR, and the reason."""
    unit_keys = units.select(*KEY).distinct()
    return (persons.join(unit_keys, KEY, "left_anti")
                   .withColumn("reason", F.when(F.col("UNIT_NBR").isNull(), F.lit("null unit"))
                                          .otherwise(F.lit("no unit"))))


ORPHAN_PERSONS_SQL = """
SELECT p.*, CASE WHEN p.UNIT_NBR IS NULL THEN 'null unit' ELSE 'no unit' END AS reason
FROM primaryperson p
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
"""


def orphan_crash_ids(tables: CrashTables, names=RECORD_TABLES) -> DataFrame:
    """(table, crash id) pairs used by a record table but absent from the crash file."""
    used = _union_all([tables.table(n).select(F.lit(n).alias("table_name"), "CRASH_ID")
                       for n in names])
    counts = used.groupBy("table_name", "CRASH_ID").agg(F.count(F.lit(1)).alias("row_count"))
    known = tables.crashes.select("CRASH_ID").distinct()
    return counts.join(known, "CRASH_ID", "left_anti").select("table_name", "CRASH_ID", "row_count")


ORPHAN_CRASH_IDS_SQL = """
WITH used AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CRASH_ID FROM {t}" for t in RECORD_TABLES) + """)
SELECT table_name, CRASH_ID, COUNT(*) AS row_count FROM used
WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)
GROUP BY 1, 2
"""


# Outer white space, as the profile trims it before matching placeholders.
_OUTER_SPACE = r"^\s+|\s+$"


def _as_text(field) -> Column:
    """A cell as text that keeps distinct values distinct; timestamps go by epoch
    microseconds, since their rendering in a daylight-saving zone can repeat."""
    if field.dataType.typeName() == "timestamp":
        return F.unix_micros(F.col(field.name)).cast("string")
    return F.col(field.name).cast("string")


def _stacked_values(df: DataFrame, first: int) -> DataFrame:
    """(number of the column, value as text) for every cell of ``df``, numbered from ``first``."""
    cells = [F.struct(F.lit(i).alias("column"), _as_text(f).alias("value"))
             for i, f in enumerate(df.schema.fields, first)]
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def column_null_sentinel_profile(tables: CrashTables, names=ALL_TABLES) -> DataFrame:
    """NULLs, placeholder values and distinct values per table and column, 0 for those of empty tables."""
    columns, cells = [], []
    for name in names:
        cells.append(_stacked_values(tables.table(name), len(columns)))
        columns += [(len(columns) + i, name, f.name, f.dataType.typeName() == "string")
                    for i, f in enumerate(tables.table(name).schema.fields)]
    texts = [number for number, _, _, is_text in columns if is_text]
    cleaned = F.upper(F.regexp_replace(F.col("value"), _OUTER_SPACE, ""))
    placeholder = F.col("column").isin(texts) & cleaned.isin(list(PLACEHOLDER_VALUES))
    per_value = _union_all(cells).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    found = per_value.groupBy("column").agg(
        F.sum("_n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("null_count"),
        F.sum(F.when(placeholder, F.col("_n"))).alias("sentinel_count"), F.count("value").alias("distinct_count"))
    known = tables.spark.createDataFrame([c[:3] for c in columns], "column int, table_name string, column_name string")
    counts = ["row_count", "null_count", "sentinel_count", "distinct_count"]
    return (known.join(F.broadcast(found), "column", "left")  # one row per column
                 .select("table_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    sentinel = (f"COUNT(*) FILTER (WHERE upper(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) "
                f"IN ({', '.join(repr(v) for v in PLACEHOLDER_VALUES)}))" if is_text else "0")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count, "
            f"COUNT(*) - COUNT({column}) AS null_count, CAST({sentinel} AS BIGINT) AS sentinel_count, "
            f"COUNT(DISTINCT {column}) AS distinct_count FROM {table}")


COLUMN_NULL_SENTINEL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, c, dtype.typeName() == "string")
    for t in ALL_TABLES for c, dtype in TABLE_COLUMNS[t])


def speed_charge_text_audit(charges_distinct: DataFrame) -> DataFrame:
    """Charge texts mentioning speed in any case, and whether the case-sensitive test sees them."""
    return (charges_distinct.where(F.lower(F.col("CHARGE")).contains(SPEED_TEXT.lower()))
                            .groupBy("CHARGE").agg(F.count(F.lit(1)).alias("row_count"))
                            .withColumn("project_match", F.col("CHARGE").contains(SPEED_TEXT)))


SPEED_CHARGE_TEXT_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT * FROM charges)
SELECT CHARGE, COUNT(*) AS row_count, strpos(CHARGE, 'SPEED') > 0 AS project_match
FROM c WHERE strpos(lower(CHARGE), 'speed') > 0 GROUP BY CHARGE
"""


def damage_scale_values(units_distinct: DataFrame, levels=SEVERE_DAMAGE_LEVELS) -> DataFrame:
    """Every damage-scale value on distinct units with counts and whether Analysis 7 accepts it."""
    per_column = [units_distinct.groupBy(F.col(c).alias("value"))
                                .agg(F.count(F.lit(1)).alias("unit_rows"))
                                .select(F.lit(c).alias("scale_column"), "value", "unit_rows")
                  for c in DAMAGE_SCALE_COLUMNS]
    return (_union_all(per_column)
            .withColumn("accepted", F.coalesce(F.col("value").isin(list(levels)), F.lit(False))))


DAMAGE_SCALE_VALUES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT 'VEH_DMAG_SCL_1_ID' AS scale_column, VEH_DMAG_SCL_1_ID AS value, COUNT(*) AS unit_rows,
       COALESCE(VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 Highest'), false) AS accepted
FROM u GROUP BY 2
UNION ALL
SELECT 'VEH_DMAG_SCL_2_ID', VEH_DMAG_SCL_2_ID, COUNT(*),
       COALESCE(VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 Highest'), false)
FROM u GROUP BY 2
"""


def cleaned(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) kept once; nothing trimmed or folded."""
    return df.dropDuplicates()


CLEANED_UNITS_SQL = "SELECT DISTINCT * FROM units"
CLEANED_CHARGES_SQL = "SELECT DISTINCT * FROM charges"
CLEANED_DAMAGES_SQL = "SELECT DISTINCT * FROM damages"


def _t(spark: SparkSession, data_dir: str) -> CrashTables:
    return CrashTables.from_folder(spark, data_dir)


def run_duplicate_rows_report(spark, data_dir):
    return duplicate_rows_report(_t(spark, data_dir))


def run_crash_table_profile_load(spark, data_dir):
    return crash_table_profile_load(_t(spark, data_dir))


def run_unit_key_conflicts(spark, data_dir):
    return unit_key_conflicts(_t(spark, data_dir).units)


def run_orphan_persons(spark, data_dir):
    t = _t(spark, data_dir)
    return orphan_persons(t.primaryperson, t.units)


def run_orphan_crash_ids(spark, data_dir):
    return orphan_crash_ids(_t(spark, data_dir))


def run_column_null_sentinel_profile(spark, data_dir):
    return column_null_sentinel_profile(_t(spark, data_dir))


def run_speed_charge_text_audit(spark, data_dir):
    return speed_charge_text_audit(_t(spark, data_dir).charges_distinct)


def run_damage_scale_values(spark, data_dir):
    return damage_scale_values(_t(spark, data_dir).units_distinct)


def run_cleaned_units(spark, data_dir):
    return _t(spark, data_dir).units_distinct


def run_cleaned_charges(spark, data_dir):
    return _t(spark, data_dir).charges_distinct


def run_cleaned_damages(spark, data_dir):
    return _t(spark, data_dir).damages_distinct
