"""The unit feed: its current table and the history of every record.

Sending agencies deliver each unit once and correct some later. Deliveries are numbered as they
arrive, but versions can arrive out of order, so the time an agency made a version decides
which one is in force; of versions of the same time the one delivered last counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.plans.upsert import units_table
from crashlens.schema import TABLE_COLUMNS, UNIT_KEY

KEY = list(UNIT_KEY)
UNIT_COLUMNS = [name for name, _ in TABLE_COLUMNS["units"]]


def merge_unit_deliveries(deliveries: DataFrame, root: str, batch_ids: int = 1_000_000, most_batches: int = 1000) -> DataFrame:
    """Merge the deliveries not merged yet into the unit table at ``root``; return the whole table.

    Each range of ``batch_ids`` delivery ids is a batch, named by its range and its number of rows. As an
    id is delivered only once, a batch of the same name holds the same rows and is skipped; one that has
    grown since has a new name and is merged again, which is harmless. So the job can stop anywhere, start
    again with more deliveries or other batches, and miss none. At most ``most_batches`` are merged in one
    step, after which a stop loses nothing.
    """
    table = units_table(deliveries.sparkSession, root)
    number = F.floor(F.col("DELIVERY_ID") / batch_ids)
    rows = deliveries.groupBy(number.alias("_number")).count()
    # One row per batch.
    named = rows.select("_number", F.format_string(f"{batch_ids} ids from %020d: %d", F.col("_number") * batch_ids, "count").alias("batch"))
    pending = [row["_number"] for row in named.join(table.merged(), "batch", "left_anti").orderBy("_number").collect()]
    labelled = deliveries.withColumn("_number", number).join(F.broadcast(named), "_number").drop("_number")
    for first in range(0, len(pending), most_batches):
        step = pending[first:first + most_batches]
        table.apply(labelled.where(F.col("DELIVERY_ID").between(step[0] * batch_ids, (step[-1] + 1) * batch_ids - 1)))
    current = table.read()
    return deliveries if current is None else current.select(*deliveries.columns)


def unit_version_history(deliveries: DataFrame) -> DataFrame:
    """Each differing version of each unit with the time from and to which it was in force."""
    same_time = Window.partitionBy(*KEY, "VERSION_TS").orderBy(F.desc("DELIVERY_ID"))
    in_order = Window.partitionBy(*KEY).orderBy("VERSION_TS")
    values = F.struct(*UNIT_COLUMNS)
    versions = (deliveries.withColumn("_place", F.row_number().over(same_time)).where("_place = 1")
                          .withColumn("_before", F.lag(values).over(in_order))
                          .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)))
    return versions.select(*UNIT_COLUMNS, F.col("VERSION_TS").alias("valid_from"),
                           F.lead("VERSION_TS").over(in_order).alias("valid_to"))


UNITS_UPSERT_MERGE_SQL = f"""
SELECT DELIVERY_ID, VERSION_TS, {", ".join(UNIT_COLUMNS)} FROM unit_deliveries
QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY VERSION_TS DESC, DELIVERY_ID DESC) = 1
"""

UNIT_VERSION_HISTORY_SQL = f"""
WITH d AS (SELECT *, ROW({", ".join(UNIT_COLUMNS)}) AS v FROM unit_deliveries
           QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR, VERSION_TS ORDER BY DELIVERY_ID DESC) = 1),
     n AS (SELECT * FROM d WINDOW w AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY VERSION_TS)
           QUALIFY ROW_NUMBER() OVER w = 1 OR LAG(v) OVER w IS DISTINCT FROM v)
SELECT {", ".join(UNIT_COLUMNS)}, VERSION_TS AS valid_from,
       LEAD(VERSION_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY VERSION_TS) AS valid_to
FROM n
"""


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/unit_deliveries.parquet")


def run_units_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed merged in about four steps."""
    deliveries = _deliveries(spark, data_dir)
    last = deliveries.agg(F.max("DELIVERY_ID")).first()[0] or 0
    return merge_unit_deliveries(deliveries, workspace.run_folder(spark, "units_upsert_merge"), last // 4 + 1, most_batches=1)


def run_unit_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history, written as a table below the shared folder for reports to read."""
    path = workspace.run_folder(spark, "unit_version_history")
    unit_version_history(_deliveries(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
