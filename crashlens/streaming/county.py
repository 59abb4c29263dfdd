"""Casualties per county and month, current while crash reports and unit records stream in.

Both streams are merged into keyed tables, batch by batch. The figures are taken from the rows now in
force, so a correction replaces what its unit counted before, units that arrive before their crash
count once it arrives, and neither order, replays nor restarts change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import workspace
from crashlens.functions.derived import utc_month_start
from crashlens.plans.upsert import KeyedTable, crash_table, units_table
from crashlens.schema import table_schema
from crashlens.streaming.sinks import run_to_end, start_merge
from crashlens.streaming.sources import stream_files

DELIVERY_SCHEMA = T.StructType([T.StructField("DELIVERY_ID", T.LongType()), T.StructField("VERSION_TS", T.TimestampType()),
                                *table_schema("units").fields])


class CountyCasualties:
    """The merged crash and unit tables below ``root`` and the figures taken from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.crashes = crash_table(spark, f"{self.root}/crashes")
        self.units = units_table(spark, f"{self.root}/units")

    def follow(self, crashes: DataFrame, deliveries: DataFrame, processing_time: str | None = None) -> list:
        """Start merging both streams; :meth:`read` can be called at any time."""
        return [start_merge(stream, table, f"{self.root}/checkpoints/{name}", processing_time)
                for stream, table, name in ((crashes, self.crashes, "crashes"), (deliveries, self.units, "units"))]

    def read(self) -> DataFrame:
        """Crashes, units, injured and killed per county and month, of what has arrived so far.

        Units whose crash has not arrived form one row with county and month NULL and no crashes.
        """
        def rows(table: KeyedTable, schema: T.StructType) -> DataFrame:
            held = table.read()
            return self.spark.createDataFrame([], schema) if held is None else held

        per_crash = rows(self.units, DELIVERY_SCHEMA).groupBy("CRASH_ID").agg(
            F.count(F.lit(1)).alias("units"), F.sum("TOT_INJRY_CNT").alias("injured"), F.sum("DEATH_CNT").alias("killed"))
        crashes = rows(self.crashes, table_schema("crashes")).select(
            "CRASH_ID", "RPT_CNTY_ID", utc_month_start("CRASH_TS").alias("month"), F.lit(1).alias("crash"))
        total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
        return (crashes.join(per_crash, "CRASH_ID", "full").groupBy("RPT_CNTY_ID", "month", F.col("crash").isNull().alias("unknown"))
                       .agg(total("crash").alias("crashes"), *(total(name).alias(name) for name in ("units", "injured", "killed")))
                       .drop("unknown"))


COUNTY_CASUALTIES_LIVE_SQL = """
WITH u AS (SELECT * FROM unit_deliveries
           QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY VERSION_TS DESC, DELIVERY_ID DESC) = 1),
s AS (SELECT CRASH_ID, COUNT(*) AS units, SUM(TOT_INJRY_CNT) AS injured, SUM(DEATH_CNT) AS killed FROM u GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, RPT_CNTY_ID, CAST(date_trunc('month', CRASH_TS) AS DATE) AS month, 1 AS crash FROM crashes)
SELECT RPT_CNTY_ID, month, COUNT(crash) AS crashes, CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(injured), 0) AS BIGINT) AS injured, CAST(COALESCE(SUM(killed), 0) AS BIGINT) AS killed
FROM c FULL JOIN s USING (CRASH_ID) GROUP BY RPT_CNTY_ID, month, crash IS NULL
"""


def run_county_casualties_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables streamed to their end."""
    live = CountyCasualties(spark, workspace.run_folder(spark, "county_casualties_live"))
    run_to_end(*live.follow(stream_files(spark, f"{data_dir}/crashes.parque[t]", table_schema("crashes")),
                            stream_files(spark, f"{data_dir}/unit_deliveries.parque[t]", DELIVERY_SCHEMA)))
    return live.read()
