"""Data fit for publication: nobody in it can be told apart from fewer than nine others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions.derived import age_band, utc_year
from crashlens.plans.materialize import write_table
from crashlens.sources.tables import CrashTables

# What could identify a person: people who agree in all of these form a group.
GROUP = ["crash_year", "county", "age_band", "PRSN_GNDR_ID"]
PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
DETAILS = ["PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_HELMET_ID", "DEATH_CNT"]
WITHHELD = "WITHHELD"


def _with_group_size(rows: DataFrame) -> DataFrame:
    """Rows with ``_people``, the number of different persons in their group.

    Persons are dealt out one by one, as a single crash can hold a tenth of them. The sizes are
    broadcast: there is one for each year, county, age band and gender, however many people there are.
    """
    sizes = (rows.select(*GROUP, *PERSON).repartition(*PERSON).distinct()
                 .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_people")))
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in GROUP])
    return rows.alias("r").join(F.broadcast(sizes.alias("g")), same).select("r.*", "_people")


def public_person_release(persons: DataFrame, crashes: DataFrame, smallest: int = 10) -> DataFrame:
    """Distinct person rows without identifiers, with year, county and age band only.

    Groups of fewer than ``smallest`` people lose their county. Those still smaller after that
    are left out, so every group in the result has at least ``smallest`` people.
    """
    places = crashes.select("CRASH_ID", utc_year("CRASH_TS").alias("crash_year"), F.col("RPT_CNTY_ID").alias("county"))
    # A hash join streams the persons, where a sort would hold all those of a crash in memory.
    rows = (persons.repartition(*PERSON).dropDuplicates().join(places.hint("shuffle_hash"), "CRASH_ID", "left")
                   .select(*PERSON, "crash_year", "county", age_band().alias("age_band"), "PRSN_GNDR_ID", *DETAILS))
    county = F.when(F.col("_people") < smallest, F.lit(WITHHELD)).otherwise(F.col("county"))
    coarse = _with_group_size(rows).withColumn("county", county).drop("_people")
    return _with_group_size(coarse).where(F.col("_people") >= smallest).select(*GROUP, *DETAILS)


PUBLIC_PERSON_RELEASE_SQL = f"""
WITH p AS (
  SELECT p.*, CAST(year(c.CRASH_TS) AS INTEGER) AS crash_year, c.RPT_CNTY_ID AS county,
         CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE <= 0 THEN 'unknown' WHEN PRSN_AGE >= 100 THEN '100+'
              ELSE (PRSN_AGE // 10 * 10) || '-' || (PRSN_AGE // 10 * 10 + 9) END AS age_band
  FROM (SELECT DISTINCT * FROM primaryperson) p LEFT JOIN crashes c USING (CRASH_ID)),
coarse AS (
  SELECT * REPLACE (CASE WHEN COUNT(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) OVER g < 10 THEN 'WITHHELD' ELSE county END
                    AS county)
  FROM p WINDOW g AS (PARTITION BY {", ".join(GROUP)}))
SELECT {", ".join(GROUP + DETAILS)} FROM coarse
QUALIFY COUNT(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) OVER (PARTITION BY {", ".join(GROUP)}) >= 10
"""


def run_public_person_release(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CrashTables.from_folder(spark, data_dir)
    return write_table(public_person_release(t.primaryperson, t.crashes),
                       workspace.run_folder(spark, "public_person_release"))
