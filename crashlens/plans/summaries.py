"""Daily summaries of the eight analyses, from which dashboards add up any span of days.

A summary holds, per day and analysis, the amounts of the leading items: each item with more
than ``share`` of the day's total. It has at most ``1 / share`` items per group, however many
rows the day has. Amounts of several days are added. What an item loses on all days together
is at most ``share`` of the total, so with the default half a percent every item above one
percent is present and correct to half a percent. Counts of rows are exact, as each row belongs
to one crash and each crash to one day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions.derived import casualties, utc_date
from crashlens.functions.predicates import not_in_values
from crashlens.operators.pairs import count_pairs
from crashlens.plans import analyses as A
from crashlens.plans.materialize import write_table
from crashlens.schema import FEMALE, NON_BODY_STYLES, NON_ETHNICITIES, NON_MAKES, NON_ZIPS, UNIT_KEY
from crashlens.sources.tables import CrashTables

KEY = list(UNIT_KEY)


def daily_amounts(t: CrashTables, units: DataFrame, days: DataFrame) -> DataFrame:
    """(day, analysis, item_group, item, amount) for every item of every day.

    ``days`` gives the day of each crash; ``units`` are the distinct units with their ``day``.
    """
    none = F.lit(None).cast("string")
    persons = t.primaryperson.join(days, "CRASH_ID", "left")
    rows = F.count(F.lit(1)).alias("amount")

    def part(name: str, df: DataFrame, item: Column = none, group: Column = none, amount: str = "amount") -> DataFrame:
        return df.select("day", F.lit(name).alias("analysis"), group.alias("item_group"), item.alias("item"),
                         F.coalesce(F.col(amount), F.lit(0)).cast("bigint").alias("amount"))

    ethnicities = count_pairs(t.primaryperson.where(not_in_values("PRSN_ETHNICITY_ID", NON_ETHNICITIES)),
                              units.where(not_in_values("VEH_BODY_STYL_ID", NON_BODY_STYLES)), KEY,
                              left_by=["PRSN_ETHNICITY_ID"], right_by=["VEH_BODY_STYL_ID", "day"])
    zips = count_pairs(t.primaryperson.where(not_in_values("DRVR_ZIP", NON_ZIPS)), A.alcohol_units(units), KEY,
                       left_by=["DRVR_ZIP"], right_by=["day"])
    vehicles = A.restrict_to(A.restrict_to(units, A.top_vehicle_colors(units), "VEH_COLOR_ID"),
                             A.top_vehicle_states(units), "VEH_LIC_STATE_ID")
    speeding = A.speeding_rows(t.primaryperson, vehicles, t.charges_distinct, ["VEH_MAKE_ID", "day"])
    return reduce(lambda a, b: a.unionByName(b), [
        part("Analysis1", A.male_fatalities(persons).dropDuplicates().groupBy("day").agg(rows)),
        part("Analysis2", A.two_wheeler_units(units).groupBy("day").agg(rows)),
        part("Analysis3", persons.where(F.col("PRSN_GNDR_ID") == FEMALE).groupBy("day", "DRVR_LIC_STATE_ID").agg(rows),
             F.col("DRVR_LIC_STATE_ID")),
        part("Analysis4", units.where(not_in_values("VEH_MAKE_ID", NON_MAKES)).groupBy("day", "VEH_MAKE_ID")
                               .agg(F.sum(casualties()).alias("amount")), F.col("VEH_MAKE_ID")),
        part("Analysis5", ethnicities, F.col("PRSN_ETHNICITY_ID"), F.col("VEH_BODY_STYL_ID"), "pairs"),
        part("Analysis6", zips, F.col("DRVR_ZIP"), amount="pairs"),
        part("Analysis7", A.insured_severe_no_property(t.units, t.damages).join(days, "CRASH_ID", "left")
                           .groupBy("day").agg(rows)),
        part("Analysis8", speeding, F.col("VEH_MAKE_ID"), amount="COUNT"),
    ])


def write_daily_summaries(t: CrashTables, root: str, share: float = 0.005) -> DataFrame:
    """Write the summary of every day to ``root/daily`` and return it.

    Crashes without a crash record belong to day NULL. Repeats are removed from the units
    once: what the summaries need of them is kept in ``root/units``.
    """
    days = t.crashes.select("CRASH_ID", utc_date("CRASH_TS").alias("day"))
    used = [*KEY, "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "CONTRIB_FACTR_1_ID",
            "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID", "TOT_INJRY_CNT", "DEATH_CNT"]
    units = write_table(t.units_distinct.select(*used).join(days, "CRASH_ID", "left"), f"{root}/units")
    amounts = write_table(daily_amounts(t, units, days), f"{root}/amounts")
    group = ["day", "analysis", "item_group"]
    totals = amounts.groupBy(*group).agg(F.sum("amount").alias("_total"))
    same = reduce(lambda a, b: a & b, [F.col(f"a.{c}").eqNullSafe(F.col(f"t.{c}")) for c in group])
    leading = (amounts.alias("a").join(totals.alias("t"), same)
                      .where(F.col("amount") > F.col("_total") * share).select("a.*"))
    return write_table(leading, f"{root}/daily")


def monthly_summaries(daily: DataFrame) -> DataFrame:
    """The summaries of each month, added up from those of its days alone."""
    return (daily.groupBy(F.trunc("day", "month").alias("month"), "analysis", "item_group", "item")
                 .agg(F.sum("amount").alias("estimate")))


def run_crash_report_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_summaries(write_daily_summaries(CrashTables.from_folder(spark, data_dir),
                                                   workspace.run_folder(spark, "crash_report_sketches")))
