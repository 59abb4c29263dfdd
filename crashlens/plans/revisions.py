"""How published answers change as unit records arrive and are corrected.

The vehicle analyses are run again with the unit records as they stood at the end of each month, and
each month's answers are kept as tables. Comparing them shows what later records added and removed.

What the analyses count is counted once, over all versions of the units, for each span of months in
which versions were in force. A month's answers add up the spans that hold it, so the record tables are
read once, however many months there are.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions.derived import utc_month_start
from crashlens.plans import analyses as A
from crashlens.plans.unit_versions import KEY, UNIT_COLUMNS, unit_version_history
from crashlens.sources.tables import CrashTables


def units_as_of(deliveries: DataFrame, as_of: datetime.date) -> DataFrame:
    """The unit table as it stood at 00:00 UTC of a day: the newest version of each unit made before."""
    before = F.unix_micros("VERSION_TS") < _midnight(as_of)
    newest = F.max_by(F.struct(*UNIT_COLUMNS), F.struct("VERSION_TS", "DELIVERY_ID"))
    return deliveries.where(before).groupBy(*KEY).agg(newest.alias("_unit")).select("_unit.*")


def units_in_force(history: DataFrame, as_of: datetime.date) -> DataFrame:
    """The same units, picked from :func:`unit_version_history` without grouping them again."""
    ended = F.unix_micros("valid_to") < _midnight(as_of)
    return history.where((F.unix_micros("valid_from") < _midnight(as_of)) & ~F.coalesce(ended, F.lit(False))).select(*UNIT_COLUMNS)


def _midnight(day: datetime.date) -> Column:
    return F.unix_date(F.lit(day)).cast("long") * 86_400_000_000


#: The first and last month's end at which a version was in force; no last one while it still is.
SPAN = ("first_end", "last_end")


def with_span(history: DataFrame) -> DataFrame:
    """The versions of :func:`unit_version_history` that were in force at any month's end, with their :data:`SPAN`."""
    first, last = F.add_months(utc_month_start("valid_from"), 1), utc_month_start("valid_to")
    spans = history.select(*UNIT_COLUMNS, first.alias("first_end"), last.alias("last_end"))
    return spans.where("last_end IS NULL OR first_end <= last_end")


def within_span(rows: DataFrame, end: datetime.date) -> DataFrame:
    """The rows whose :data:`SPAN` holds a month's end, without these columns."""
    return rows.where((F.col("first_end") <= F.lit(end)) & (F.col("last_end").isNull() | (F.col("last_end") >= F.lit(end)))).drop(*SPAN)


def vehicle_counts(tables: CrashTables, units: DataFrame, per: Sequence[str] = ()) -> dict[str, DataFrame]:
    """What the vehicle analyses pick and count of the units, for each value of the unit columns ``per``."""
    persons, plates = tables.primaryperson, ["VEH_COLOR_ID", "VEH_LIC_STATE_ID"]
    return {"two_wheelers": A.two_wheeler_units(units),
            "casualties": A.casualty_totals_by_make(units, per=per),
            "ethnicities": A.ethnicity_pair_counts(persons, units, per=per),
            "alcohol": A.alcohol_pairs_by_zip(persons, units, per=per),
            "insured_crashes": A.insured_severe_no_property(units, tables.damages_distinct, per=per),
            "plates": units.groupBy(*plates, *per).agg(F.count(F.lit(1)).alias("unit_count")),
            "speeding": A.speeding_rows(persons, units, tables.charges_distinct, ["VEH_MAKE_ID", *plates, *per])}


def vehicle_analyses(tables: CrashTables, units: DataFrame, counts: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The answers that depend on units, by the name of their analysis.

    ``counts`` are the :func:`vehicle_counts` of these units, in one or more parts, if they are known already."""
    persons, counts = tables.primaryperson, counts or vehicle_counts(tables, units)

    def total(name: str, measure: str) -> DataFrame:
        parts = counts[name]
        return parts.groupBy(*(c for c in parts.columns if c != measure)).agg(F.sum(measure).alias(measure))

    plates = counts["plates"]
    return {"Analysis2": counts["two_wheelers"],
            "Analysis4": A.makes_by_casualties(units, totals=total("casualties", "TOT_INJRY_DEATH")),
            "Analysis5": A.top_ethnicity_by_body_style(persons, units, counts=total("ethnicities", "pair_count")),
            "Analysis6": A.top_alcohol_zips(persons, units, counts=total("alcohol", "CRASH_COUNT")),
            "Analysis7": counts["insured_crashes"].distinct(),
            "Analysis8": A.top_speeding_makes(persons, units, tables.charges_distinct, cells=counts["speeding"],
                                              colors=A.top_vehicle_colors(plates, number="unit_count"),
                                              states=A.top_vehicle_states(plates, number="unit_count"))}


def report_revisions(tables: CrashTables, deliveries: DataFrame, root: str) -> DataFrame:
    """Rows of each vehicle analysis at each month's end, and those added and removed since the month before.

    There is one month's end for each UTC month in which a version was made. Answers are written to
    ``root/<analysis>/as_of=<day>``, the units of each month to ``root/units/as_of=<day>``, all their
    versions to ``root/versions`` and what was counted of them to ``root/counts``.
    """
    spark = tables.spark
    months = deliveries.select(F.add_months(utc_month_start("VERSION_TS"), 1).alias("m")).distinct().orderBy("m")
    ends = [row["m"] for row in months.collect()]     # one row per month
    # Versions are put in order once; each month then only picks the ones in force.
    unit_version_history(deliveries.where("VERSION_TS IS NOT NULL").repartition(*KEY)).write.parquet(f"{root}/versions")
    history = spark.read.parquet(f"{root}/versions")
    counts: dict[str, DataFrame] = {}
    for name, rows in vehicle_counts(tables, with_span(history), per=SPAN).items():
        rows.write.parquet(f"{root}/counts/{name}")
        counts[name] = spark.read.parquet(f"{root}/counts/{name}")
    names: list[str] = []
    for end in ends:
        units = units_in_force(history, end)
        units.write.parquet(f"{root}/units/as_of={end}")
        answers = vehicle_analyses(tables, units, {name: within_span(rows, end) for name, rows in counts.items()})
        names = list(answers)
        for name, answer in answers.items():
            answer.write.parquet(f"{root}/{name}/as_of={end}")
    if not ends:
        return spark.createDataFrame([], "as_of date, analysis string, row_count long, rows_added long, rows_removed long")

    places = spark.createDataFrame(list(zip(ends, range(len(ends)))), "as_of date, place int")

    def changes(name: str) -> DataFrame:
        answers = spark.read.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}")
        held = answers.withColumn("as_of", F.col("as_of").cast("date")).join(F.broadcast(places), "as_of")
        rows = held.groupBy(*(c for c in answers.columns if c != "as_of")).agg(F.collect_set("place").alias("held"))
        each = rows.select("held", F.explode(F.sequence(F.lit(0), F.lit(len(ends) - 1))).alias("place"))
        now, before = F.array_contains("held", F.col("place")), F.array_contains("held", F.col("place") - 1)
        counts = each.groupBy("place").agg(F.count_if(now).alias("row_count"), F.count_if(now & ~before).alias("rows_added"),
                                           F.count_if(before & ~now).alias("rows_removed"))
        # Months without any row in the answer count, too.
        return (places.join(counts, "place", "left").na.fill(0)
                      .select("as_of", F.lit(name).alias("analysis"), "row_count", "rows_added", "rows_removed"))

    return reduce(DataFrame.unionByName, map(changes, names))


def run_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_revisions(CrashTables.from_folder(spark, data_dir), spark.read.parquet(f"{data_dir}/unit_deliveries.parquet"),
                            workspace.run_folder(spark, "report_revisions"))
