"""Crash counts with all subtotals, fit for publication: small counts can't be read or worked out.

Hiding a small count is not enough where its total and the other counts beside it are shown, as the
difference gives it away. So more counts are hidden until no total tells about its parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions.derived import utc_year
from crashlens.sources.tables import CrashTables


def counts_with_subtotals(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """``dimensions``, ``summed`` and ``n``: rows per combination and for every subtotal.

    ``summed`` lists the dimensions that a subtotal adds up, which are NULL in its row; a dimension that is NULL and
    not in the list is a missing value. Rows are counted before they are spread over the subtotals.
    """
    summed = F.filter(F.array(*(F.when(F.grouping(d) == 1, F.lit(d)) for d in dimensions)), lambda d: d.isNotNull())
    return (rows.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("n")).cube(*dimensions)
                .agg(summed.alias("summed"), F.sum("n").alias("n")).where("n > 0"))


def _sums(cells: DataFrame, dimensions: list[str]) -> DataFrame:
    """Every cell once for each sum that it belongs to: as the total over a dimension, or as a part of it."""
    def along(dimension: str):
        others = F.struct(*(d for d in dimensions if d != dimension),
                          F.array_remove("summed", dimension).alias("summed"))
        return F.struct(F.lit(dimension).alias("along"), F.to_json(others).alias("line"),
                        F.array_contains("summed", dimension).alias("is_total"))

    return cells.withColumn("sum", F.explode(F.array(*map(along, dimensions)))).select("*", "sum.*").drop("sum")


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def hide_small_counts(cells: DataFrame, dimensions: list[str], least: int, root: str) -> DataFrame:
    """Replace ``n`` by NULL for counts below ``least`` and for those that would give them away.

    No total with its parts then leaves a single unknown, or hidden parts that are known to add up to less than
    ``least``. Each sum is judged by itself; several sums solved together may still narrow a count down. The
    smallest counts are hidden first, ties by the order of the dimensions. Each pass is written below ``root``, a
    folder that no earlier run has used.
    """
    key = F.struct("n", "summed", *dimensions)
    cell = F.to_json(F.struct("summed", *dimensions))
    cells = _written(cells.select("*", cell.alias("cell"), (F.col("n") < least).alias("hidden")), f"{root}/pass=0")
    turn = 0
    while True:
        unknown = F.count_if("hidden")
        shown_total = F.bool_or(F.col("is_total") & ~F.col("hidden"))
        parts = F.sum(F.when(F.col("hidden") & ~F.col("is_total"), F.col("n")))
        more = (_sums(cells, dimensions).groupBy("along", "line")
                .agg(unknown.alias("unknown"), (shown_total & (parts < least)).alias("telling"),
                     F.min_by("cell", F.when(~F.col("hidden"), key)).alias("cell"))
                .where("unknown = 1 OR telling").select("cell").distinct())
        turn += 1
        more = _written(more, f"{root}/more={turn}")
        if more.isEmpty():
            return cells.select(*dimensions, "summed", F.when(~F.col("hidden"), F.col("n")).alias("n"))
        found = more.withColumn("found", F.lit(True))
        cells = _written(cells.join(found, "cell", "left")
                                 .withColumn("hidden", F.col("hidden") | F.col("found").isNotNull()).drop("found"),
                            f"{root}/pass={turn}")


def crash_severity_cube(crashes: DataFrame, root: str, least: int = 10) -> DataFrame:
    """Crashes per county, UTC year and severity with all subtotals, and counts under ``least`` hidden.

    Repeated rows of ``crashes`` count once.
    """
    dimensions = ["county", "crash_year", "severity"]
    rows = (crashes.dropDuplicates()
                   .select(F.col("RPT_CNTY_ID").alias("county"), utc_year("CRASH_TS").alias("crash_year"),
                           F.col("CRASH_SEV_ID").alias("severity")))
    return hide_small_counts(counts_with_subtotals(rows, dimensions), dimensions, least, root).withColumnRenamed("n", "crashes")


def run_crash_severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash_severity_cube(CrashTables.from_folder(spark, data_dir).crashes,
                               workspace.run_folder(spark, "crash_severity_cube"))
