"""Reusable tables written for downstream work: the person-unit view, a per-crash fact
table, and the record tables partitioned by crash year.

Each writer takes an output location, writes Parquet with Spark's overwrite (the whole
earlier output is replaced), and returns the written table read back, so callers and
later jobs read columnar files instead of recomputing joins.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.derived import utc_year
from crashlens.functions.predicates import any_contains
from crashlens.schema import (ALCOHOL_TEXT, ALL_TABLES, DEDUPLICATED_TABLES, FACTOR_COLUMNS,
                              SPEED_TEXT, UNIT_KEY)
from crashlens.sources.tables import CrashTables
from crashlens import workspace

KEY = list(UNIT_KEY)
# Tables whose rows have so many columns that moving them costs more than the files it saves.
WIDE_TABLES = ("units", "primaryperson")


def person_unit_pairs(persons: DataFrame, units_distinct: DataFrame) -> DataFrame:
    """Every person row joined to every distinct unit row of its (CRASH_ID, UNIT_NBR).

    Person columns keep their names; the unit's own casualty counts become
    UNIT_TOT_INJRY_CNT and UNIT_DEATH_CNT, and the keys appear once.
    """
    unit_cols = [c for c in units_distinct.columns if c not in KEY]
    renamed = {"TOT_INJRY_CNT": "UNIT_TOT_INJRY_CNT", "DEATH_CNT": "UNIT_DEATH_CNT"}
    units = units_distinct.select(*KEY, *[F.col(c).alias(renamed.get(c, c)) for c in unit_cols])
    return persons.join(units, KEY, "inner").select(
        *persons.columns, *[renamed.get(c, c) for c in unit_cols])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_person_unit_view(persons: DataFrame, units_distinct: DataFrame, path: str) -> DataFrame:
    """Materialise :func:`person_unit_pairs` as a reusable Parquet table."""
    return write_table(person_unit_pairs(persons, units_distinct), path)


def _per_crash(df: DataFrame, **aggs) -> DataFrame:
    return df.groupBy("CRASH_ID").agg(*[expr.alias(name) for name, expr in aggs.items()])


def crash_facts(tables: CrashTables) -> DataFrame:
    """One row per crash id found in any of five tables, with per-crash counts.

    Each table is reduced to one row per crash on its own (distinct sub-keys first, so a
    crash with very many rows is collapsed map-side), the reductions are stacked, and one
    final grouping by crash id assembles the row. No table is joined to another row by row.
    """
    one = F.lit(1)
    units = tables.units
    unit_nbrs = units.select("CRASH_ID", "UNIT_NBR").distinct()
    parts = {
        "units": _per_crash(unit_nbrs, units=F.count("UNIT_NBR")),
        "alcohol": _per_crash(units.where(any_contains(FACTOR_COLUMNS, ALCOHOL_TEXT))
                                   .select("CRASH_ID").distinct(), alcohol=F.max(F.lit(True))),
        "persons": _per_crash(tables.primaryperson.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
                              .distinct(), persons=F.count(one)),
        "deaths": _per_crash(tables.primaryperson.dropDuplicates(),
                             deaths=F.sum("DEATH_CNT").cast("bigint")),
        "speeding_charges": _per_crash(
            tables.charges_distinct,
            speeding_charges=F.count(F.when(F.col("CHARGE").contains(SPEED_TEXT), one))),
        "property_rows": _per_crash(tables.damages_distinct, property_rows=F.count(one)),
        "crash_ts": tables.crashes.select("CRASH_ID", F.col("CRASH_TS").alias("crash_ts")),
    }
    columns = {"crash_ts": "timestamp", "units": "bigint", "persons": "bigint",
               "deaths": "bigint", "alcohol": "boolean", "speeding_charges": "bigint",
               "property_rows": "bigint"}
    # Align every part to the same columns (NULL where a part says nothing), then stack.
    aligned = []
    for part in parts.values():
        present = set(part.columns)
        aligned.append(part.select("CRASH_ID", *[
            (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
            for c, t in columns.items()]))
    stacked = reduce(lambda a, b: a.unionByName(b), aligned)
    return stacked.groupBy("CRASH_ID").agg(
        F.max("crash_ts").alias("crash_ts"),
        F.coalesce(F.max("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.max("persons"), F.lit(0)).cast("bigint").alias("persons"),
        F.coalesce(F.max("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
        F.coalesce(F.max("alcohol"), F.lit(False)).alias("alcohol"),
        F.coalesce(F.max("speeding_charges"), F.lit(0)).cast("bigint").alias("speeding_charges"),
        F.coalesce(F.max("property_rows"), F.lit(0)).cast("bigint").alias("property_rows"))


def write_crash_fact_summary(tables: CrashTables, path: str) -> DataFrame:
    return write_table(crash_facts(tables), path)


CRASH_FACT_SUMMARY_SQL = """
WITH ids AS (
  SELECT CRASH_ID FROM crashes UNION SELECT CRASH_ID FROM units UNION
  SELECT CRASH_ID FROM primaryperson UNION SELECT CRASH_ID FROM charges UNION
  SELECT CRASH_ID FROM damages),
u AS (SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS units,
             BOOL_OR(COALESCE(CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%'
                              OR CONTRIB_FACTR_P1_ID LIKE '%ALCOHOL%', false)) AS alcohol
      FROM units GROUP BY 1),
p AS (SELECT CRASH_ID, COUNT(*) AS persons FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primaryperson) GROUP BY 1),
d AS (SELECT CRASH_ID, SUM(DEATH_CNT) AS deaths FROM (SELECT DISTINCT * FROM primaryperson) GROUP BY 1),
c AS (SELECT CRASH_ID, COUNT(*) AS speeding_charges FROM (SELECT DISTINCT * FROM charges) WHERE CHARGE LIKE '%SPEED%' GROUP BY 1),
g AS (SELECT CRASH_ID, COUNT(*) AS property_rows FROM (SELECT DISTINCT * FROM damages) GROUP BY 1)
SELECT ids.CRASH_ID, crashes.CRASH_TS AS crash_ts,
       CAST(COALESCE(u.units, 0) AS BIGINT) AS units, CAST(COALESCE(p.persons, 0) AS BIGINT) AS persons,
       CAST(COALESCE(d.deaths, 0) AS BIGINT) AS deaths, COALESCE(u.alcohol, false) AS alcohol,
       CAST(COALESCE(c.speeding_charges, 0) AS BIGINT) AS speeding_charges,
       CAST(COALESCE(g.property_rows, 0) AS BIGINT) AS property_rows
FROM ids LEFT JOIN crashes USING (CRASH_ID) LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID)
LEFT JOIN d USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID) LEFT JOIN g USING (CRASH_ID)
"""


def crash_years(crashes: DataFrame) -> DataFrame:
    """(CRASH_ID, crash_year): the UTC year of each crash."""
    return crashes.select("CRASH_ID", utc_year("CRASH_TS").alias("crash_year"))


def dated_units(frame: DataFrame, years: DataFrame) -> DataFrame:
    """The distinct rows of a table keyed by unit, with the ``crash_year`` of their crash.

    The year is looked up for each unit, not each crash: whole rows are then moved only once,
    dealt out by unit, both to remove repeats and to meet their year, and a crash of very many
    units is shared by all tasks.
    """
    keyed = frame.withColumn("_unit", F.coalesce("UNIT_NBR", F.lit(-1)))  # a NULL number meets its year, too
    unit_years = keyed.select("CRASH_ID", "_unit").distinct().join(years, "CRASH_ID")
    return (keyed.repartition("CRASH_ID", "_unit").dropDuplicates()
                 .join(unit_years.hint("shuffle_hash"), ["CRASH_ID", "_unit"], "left")
                 .select(*frame.columns, "crash_year"))


def write_partitioned_tables(tables: CrashTables, root: str, names=ALL_TABLES,
                             parallel: int = 4) -> DataFrame:
    """Write every table under ``root/<name>`` partitioned by the UTC year of its crash.

    Units, charges and damages are written as their distinct rows, the others whole. Rows
    whose crash id has no crash record get a NULL year. Returns rows per (table, year) as
    written. The crash-year lookup has one row per crash; Spark broadcasts it only when its
    measured size allows and otherwise shuffles both sides on the crash id, where adaptive
    execution splits a crash holding very many rows.

    Rows of a year meet in few tasks before the write, so that a year has few files. Units and
    persons are too wide to be moved once more for that: each task writes a file per year.
    """
    years = crash_years(tables.crashes)

    def dated_rows(name: str) -> DataFrame:
        if name == "crashes":
            return tables.crashes.withColumn("crash_year", utc_year("CRASH_TS"))
        if name in ("units", "charges"):
            return dated_units(tables.table(name), years)
        frame = tables.damages_distinct if name == "damages" else tables.table(name)
        return frame.join(years.hint("shuffle_hash"), "CRASH_ID", "left")

    def write_one(name: str) -> DataFrame:
        dated = dated_rows(name)
        path = f"{root.rstrip('/')}/{name}"
        gathered = dated if name in WIDE_TABLES else dated.hint("rebalance", "crash_year")
        gathered.write.mode("overwrite").partitionBy("crash_year").parquet(path)
        written = tables.spark.read.schema(dated.schema).parquet(path)
        return (written.groupBy("crash_year").agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"),
                               F.col("crash_year").cast("int").alias("crash_year"), "row_count"))

    # The tables are independent writes: a few run at once to keep executors busy.
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(write_one, names))
    return reduce(lambda a, b: a.unionByName(b), counts)


CRASH_TABLES_PARTITIONED_WRITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(year(c.CRASH_TS) AS INTEGER) AS crash_year, COUNT(*) AS row_count "
    f"FROM {'(SELECT DISTINCT * FROM ' + t + ')' if t in DEDUPLICATED_TABLES else t} x "
    f"LEFT JOIN crashes c USING (CRASH_ID) GROUP BY 2"
    if t != "crashes" else
    "SELECT 'crashes' AS table_name, CAST(year(CRASH_TS) AS INTEGER) AS crash_year, "
    "COUNT(*) AS row_count FROM crashes GROUP BY 2"
    for t in ALL_TABLES)

PERSON_UNIT_VIEW_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT p.*, u.UNIT_DESC_ID, u.VEH_PARKED_FL, u.VEH_LIC_STATE_ID, u.VIN, u.VEH_MOD_YEAR,
       u.VEH_COLOR_ID, u.VEH_MAKE_ID, u.VEH_MOD_ID, u.VEH_BODY_STYL_ID, u.FIN_RESP_TYPE_ID,
       u.VEH_DMAG_AREA_1_ID, u.VEH_DMAG_SCL_1_ID, u.VEH_DMAG_SCL_2_ID, u.VEH_TRVL_DIR_ID,
       u.CONTRIB_FACTR_1_ID, u.CONTRIB_FACTR_2_ID, u.CONTRIB_FACTR_P1_ID,
       u.TOT_INJRY_CNT AS UNIT_TOT_INJRY_CNT, u.DEATH_CNT AS UNIT_DEATH_CNT
FROM primaryperson p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def run_person_unit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CrashTables.from_folder(spark, data_dir)
    return write_person_unit_view(t.primaryperson, t.units_distinct,
                                  workspace.run_folder(spark, "person_unit_view"))


def run_crash_fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_crash_fact_summary(CrashTables.from_folder(spark, data_dir),
                                    workspace.run_folder(spark, "crash_fact_summary"))


def run_crash_tables_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_partitioned_tables(CrashTables.from_folder(spark, data_dir),
                                    workspace.run_folder(spark, "crash_tables_partitioned_write"))
