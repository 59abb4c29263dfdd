"""How many crashes recent weeks will have once all their reports are in.

Reports come in days to months after the crash. Earlier weeks show how their counts grew from one
week of delay to the next, and the same growth is expected of the weeks that are still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.watch import MONDAY_OFFSET, WEEK_MICROS
from crashlens.sources.tables import CrashTables


def _week(ts: str) -> Column:
    """Number of the week, starting on Monday 00:00 UTC, that a time lies in."""
    return F.floor((F.unix_micros(ts) + MONDAY_OFFSET) / WEEK_MICROS)


def late_report_forecast(crashes: DataFrame) -> DataFrame:
    """Crashes known, expected and reported later for each week with a crash.

    The last week is that of the latest crash, and reports received by its end are known. The growth
    from delay d to d + 1 (in weeks) is taken over all weeks for which both are known; a week's
    forecast is its known crashes times all growth still ahead of it. After the first aggregation there
    is one row per week and delay, whatever the number of crashes.
    """
    counts = (crashes.groupBy(_week("CRASH_TS").alias("week"), _week("RPT_TS").alias("report_week"))
                     .agg(F.count(F.lit(1)).alias("n")))
    last = F.broadcast(counts.agg(F.max("week").alias("last")))
    counts = (counts.join(last).withColumn("age", F.col("last") - F.col("week"))
                    .withColumn("delay", F.greatest(F.col("report_week") - F.col("week"), F.lit(0)))
                    .withColumn("known", F.col("report_week") <= F.col("last")))
    weeks = counts.groupBy("week", "age").agg(F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("reported"),
                                              F.coalesce(F.sum(F.when(~F.col("known"), F.col("n"))), F.lit(0)).alias("reported_later"))
    so_far = Window.partitionBy("week").orderBy("delay")
    grown = (weeks.select("week", "age", F.explode(F.sequence(F.lit(0).cast("long"), "age")).alias("delay"))
                  .join(counts.where("known").groupBy("week", "delay").agg(F.sum("n").alias("n")), ["week", "delay"], "left")
                  .withColumn("until", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
                  .withColumn("until_next", F.lead("until").over(so_far)).where("delay < age"))
    growth = grown.groupBy("delay").agg(F.sum("until_next").alias("next"), F.sum("until").alias("now"))
    # One row per week of delay: few, so the window needs no partitions.
    ahead = growth.select(F.col("delay").alias("age"), F.product(F.when(F.col("now") > 0, F.col("next") / F.col("now")).otherwise(1.0))
                          .over(Window.orderBy(F.desc("delay"))).alias("ahead"))
    monday = F.date_from_unix_date((F.col("week") * 7 - 3).cast("int"))
    return weeks.join(ahead, "age", "left").select(
        monday.alias("week_start"), "reported", (F.col("reported") * F.coalesce("ahead", F.lit(1.0))).alias("forecast"), "reported_later")


LATE_REPORT_FORECAST_SQL = """
WITH c AS (SELECT CAST(date_trunc('week', CRASH_TS) AS DATE) AS w, CAST(date_trunc('week', RPT_TS) AS DATE) AS r FROM crashes),
l AS (SELECT MAX(w) AS w FROM c),
k AS (SELECT c.w, GREATEST((r - c.w) // 7, 0) AS d FROM c, l WHERE r <= l.w),
ages AS (SELECT DISTINCT c.w, (l.w - c.w) // 7 AS age FROM c, l),
steps AS (SELECT UNNEST(range((SELECT MAX(age) FROM ages))) AS d),
growth AS (SELECT s.d, CASE WHEN COUNT(*) FILTER (k.d <= s.d) = 0 THEN 1.0
                  ELSE COUNT(*) FILTER (k.d <= s.d + 1) / COUNT(*) FILTER (k.d <= s.d) END AS g
           FROM steps s JOIN ages a ON a.age > s.d LEFT JOIN k ON k.w = a.w GROUP BY s.d)
SELECT a.w AS week_start, (SELECT COUNT(*) FROM k WHERE k.w = a.w) AS reported,
       (SELECT COUNT(*) FROM k WHERE k.w = a.w) * COALESCE((SELECT PRODUCT(g) FROM growth WHERE d >= a.age), 1.0) AS forecast,
       (SELECT COUNT(*) FROM c, l WHERE c.w = a.w AND c.r > l.w) AS reported_later
FROM ages a
"""


def run_late_report_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_report_forecast(CrashTables.from_folder(spark, data_dir).crashes)
