"""Crashes linked through shared vehicles.

Two crashes are linked when a unit row of each carries the same VIN (exact text; NULL and
'UNKNOWN' ignored). Groups of linked crashes, followed through any number of links, are the
connected components of a crash-VIN graph. Only VINs seen in two or more crashes can link
anything, so the graph is cut to those before propagation.

Two crashes close in time whose vehicles are largely the same are probably one event, filed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.graph import bipartite_components
from crashlens.plans.profiles import valid_vins
from crashlens.sources.tables import CrashTables


def vin_crash_components(units: DataFrame) -> DataFrame:
    """Every linked crash with its component id (smallest crash id) and component size."""
    pairs = valid_vins(units)
    shared = (pairs.groupBy("VIN").agg(F.count(F.lit(1)).alias("_crashes"))
                   .where(F.col("_crashes") >= 2).select("VIN"))
    links = pairs.join(shared, "VIN", "left_semi")
    labels = bipartite_components(links, member="CRASH_ID", shared="VIN")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("CRASH_ID", "component_id", "component_size")


VIN_CRASH_COMPONENTS_SQL = """
WITH RECURSIVE
pairs AS (SELECT DISTINCT VIN, CRASH_ID FROM units WHERE VIN IS NOT NULL AND VIN <> 'UNKNOWN'),
shared AS (SELECT VIN FROM pairs GROUP BY VIN HAVING COUNT(*) >= 2),
links AS (SELECT p.* FROM pairs p JOIN shared USING (VIN)),
edges AS (SELECT DISTINCT a.CRASH_ID AS src, b.CRASH_ID AS dst
          FROM links a JOIN links b USING (VIN)),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS CRASH_ID, MIN(dst) AS component_id FROM reach GROUP BY src)
SELECT CRASH_ID, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
"""


def run_vin_crash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return vin_crash_components(CrashTables.from_folder(spark, data_dir).units)


DAY_MICROS = 24 * 3600 * 1_000_000


def duplicate_crash_reports(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of crashes at most a day apart that share half or more of the vehicles of each.

    Crashes meet on a shared VIN and on the day, where the earlier half of a pair looks into its own
    day and both neighbours. Numbers of vehicles that differ more than twofold rule a pair out before
    anything is counted, so a bulk-filed crash meets no small ones. Crash ids without a crash
    record are ignored. The first of a pair is the one reported first.
    """
    vehicles = valid_vins(units)
    size = vehicles.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("size"))
    time = F.unix_micros("CRASH_TS")
    known = (vehicles.join(size, "CRASH_ID")
                     .join(crashes.select("CRASH_ID", "RPT_TS", time.alias("time"), F.floor(time / DAY_MICROS).alias("day")), "CRASH_ID"))
    own = known.select("VIN", "day", F.struct("RPT_TS", "CRASH_ID").alias("first"), F.col("time").alias("t1"), F.col("size").alias("n1"))
    near = known.select("VIN", F.explode(F.array(F.col("day") - 1, F.col("day"), F.col("day") + 1)).alias("day"),
                        F.struct("RPT_TS", "CRASH_ID").alias("second"), F.col("time").alias("t2"), F.col("size").alias("n2"))
    shared = (own.join(near, ["VIN", "day"])
                 .where((F.col("first") < F.col("second")) & (F.abs(F.col("t1") - F.col("t2")) <= DAY_MICROS)
                        & (F.col("n1") <= 2 * F.col("n2")) & (F.col("n2") <= 2 * F.col("n1")))
                 .groupBy("first", "second", "n1", "n2").agg(F.count(F.lit(1)).alias("shared_vehicles")))
    return (shared.where(2 * F.col("shared_vehicles") >= F.greatest("n1", "n2"))
                  .select(F.col("first.CRASH_ID").alias("first_crash_id"), F.col("second.CRASH_ID").alias("second_crash_id"), "shared_vehicles"))


DUPLICATE_CRASH_REPORTS_SQL = """
WITH v AS (SELECT DISTINCT CRASH_ID, VIN FROM units WHERE VIN IS NOT NULL AND VIN <> 'UNKNOWN' AND CRASH_ID IN (SELECT CRASH_ID FROM crashes)),
n AS (SELECT CRASH_ID, COUNT(*) AS n FROM v GROUP BY CRASH_ID),
p AS (SELECT a.CRASH_ID AS a, b.CRASH_ID AS b, COUNT(*) AS shared FROM v a JOIN v b USING (VIN) WHERE a.CRASH_ID <> b.CRASH_ID GROUP BY 1, 2)
SELECT a AS first_crash_id, b AS second_crash_id, shared AS shared_vehicles
FROM p JOIN crashes x ON x.CRASH_ID = a JOIN crashes y ON y.CRASH_ID = b
     JOIN n nx ON nx.CRASH_ID = a JOIN n ny ON ny.CRASH_ID = b
WHERE (x.RPT_TS, a) < (y.RPT_TS, b) AND abs(epoch_us(x.CRASH_TS) - epoch_us(y.CRASH_TS)) <= 86400000000
      AND 2 * shared >= nx.n AND 2 * shared >= ny.n
"""


def run_duplicate_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = CrashTables.from_folder(spark, data_dir)
    return duplicate_crash_reports(tables.crashes, tables.units)
