"""Streaming versions of ingestion, cleaning and the running analysis counts.

Every job declares its input schema, keeps its progress in a checkpoint folder, and can be
stopped and restarted at any point without losing or repeating rows. Stream-static joins
use the same pre-reduced static sides as the batch analyses (counts per unit key), so each
streamed row meets at most one small row per matching unit version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions.derived import utc_day, within_days
from crashlens.functions.predicates import not_in_values
from crashlens.plans.analyses import (alcohol_units, restrict_to, top_vehicle_colors,
                                      top_vehicle_states)
from crashlens.schema import (KILLED_SEVERITY, MALE, NON_ZIPS, SPEED_TEXT, UNIT_KEY,
                              UNLICENSED_TYPES, table_schema)
from crashlens.sources.tables import CrashTables
from crashlens.streaming.sinks import (latest_updates, run_to_end, start_append, start_snapshot,
                                       start_upserts)
from crashlens.streaming.sources import stream_files, stream_table

KEY = list(UNIT_KEY)


# Ingestion --------------------------------------------------------------------------------

def ingest_crash_files(spark: SparkSession, source_folder: str, table_path: str,
                       checkpoint: str, max_files_per_trigger: int = 1,
                       fmt: str = "parquet") -> None:
    """Append every not-yet-ingested crash file in ``source_folder`` to the crash table.

    The file sink's commit log and the checkpointed source offsets make a restart resume
    after the last committed file: no row is lost or added twice.
    """
    stream = stream_files(spark, source_folder, table_schema("crashes"), fmt=fmt,
                          max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_append(stream, table_path, checkpoint))


def distinct_stream(stream: DataFrame) -> DataFrame:
    """Drop rows equal in every column (NULL equal to NULL) to a row already emitted.

    The set of emitted rows is streaming state kept in the checkpoint; with no event time
    to expire it, it grows with the distinct rows, so a large deployment should use the
    RocksDB state store provider.
    """
    return stream.dropDuplicates()


def units_stream_dedup(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the unit file, keep first arrivals of each exact row, append them to a table."""
    stream = stream_table(spark, folder, "units", max_files_per_trigger)
    run_to_end(start_append(distinct_stream(stream), table_path, checkpoint))
    return spark.read.parquet(table_path)


# Running counts -----------------------------------------------------------------------------

def running_male_fatality_count(persons: DataFrame) -> DataFrame:
    """Streaming count of male person rows with exactly one death."""
    return (persons.where((F.col("PRSN_GNDR_ID") == MALE) & (F.col("DEATH_CNT") == 1))
                   .groupBy().agg(F.count(F.lit(1)).alias("person_count")))


def alcohol_unit_versions(units_distinct: DataFrame) -> DataFrame:
    """Static side of the alcohol stream: distinct alcohol-factor unit rows per unit key."""
    return alcohol_units(units_distinct).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_nu"))


def running_alcohol_zip_counts(persons: DataFrame, versions: DataFrame) -> DataFrame:
    """Streaming alcohol-factor person-unit pair counts per driver ZIP.

    ``versions`` is the static side from :func:`alcohol_unit_versions`, one row per unit
    key, so each streamed person row joins at most one row.
    """
    drivers = persons.where(not_in_values("DRVR_ZIP", NON_ZIPS))
    return (drivers.join(versions, KEY, "inner")
                   .groupBy("DRVR_ZIP").agg(F.sum("_nu").cast("bigint").alias("CRASH_COUNT")))


def speeding_static_side(persons: DataFrame, units_distinct: DataFrame, top_colors: int = 5,
                         top_states: int = 25) -> DataFrame:
    """Static side of the speeding stream: per unit key and make, unit versions and persons.

    The top colour and state lists are computed once from the units; units are reduced to
    (key, make) versions in those lists and licensed persons to a count per key.
    """
    colors = top_vehicle_colors(units_distinct, top_colors)
    states = top_vehicle_states(units_distinct, top_states)
    vehicles = (restrict_to(restrict_to(units_distinct, colors, "VEH_COLOR_ID"), states,
                            "VEH_LIC_STATE_ID")
                .groupBy(*KEY, "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("_nu")))
    drivers = (persons.where(not_in_values("DRVR_LIC_TYPE_ID", UNLICENSED_TYPES))
                      .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_np")))
    return vehicles.join(drivers, KEY, "inner")


def running_speeding_make_counts(charges: DataFrame, static: DataFrame) -> DataFrame:
    """Streaming speeding person-unit-charge rows per make, with Analysis 8's filters.

    Charges stream in and repeats of an earlier row are dropped; ``static`` comes from
    :func:`speeding_static_side`.
    """
    # Filtering first keeps only speeding charges in the de-duplication state.
    speeding = distinct_stream(charges.where(F.col("CHARGE").contains(SPEED_TEXT)))
    return (speeding.join(static, KEY, "inner")
                    .groupBy("VEH_MAKE_ID")
                    .agg(F.sum(F.col("_nu") * F.col("_np")).cast("bigint").alias("COUNT")))


def fixed_side(df: DataFrame, path: str) -> DataFrame:
    """Write the static side of a stream-static join once and read it back.

    Spark re-plans a static side for every micro-batch; a written table makes each batch
    read small files instead of recomputing de-duplications and top lists.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_of(spark: SparkSession, aggregate: DataFrame, root: str) -> DataFrame:
    """Run an aggregation stream to the end and return its final complete result."""
    table = f"{root}/result"
    # Appending nothing makes the table exist even if no file ever arrives, and leaves the
    # result of an earlier run in place when a restart finds no new files.
    spark.createDataFrame([], aggregate.schema).write.mode("append").parquet(table)
    run_to_end(start_snapshot(aggregate, table, f"{root}/checkpoint"))
    return spark.read.parquet(table)


# Event-time windows with late data ------------------------------------------------------------

def fatal_crashes_daily(spark: SparkSession, crashes: DataFrame, root: str,
                        on_time_days: int = 30) -> DataFrame:
    """Daily counts of on-time fatal crashes by UTC crash day; late reports set aside.

    A report is on time when it arrives 0 to ``on_time_days`` days after the crash. Late
    rows (any severity) are appended unchanged to ``root/late``. On-time fatal crashes are
    counted in one-day event-time windows; the watermark trails the newest crash time by
    one day more than the on-time limit, so with reports arriving in order no on-time row
    is ever behind it, and windows older than that are closed and dropped from state.
    Returns the final count per day.
    """
    on_time = within_days("CRASH_TS", "RPT_TS", on_time_days)
    late = crashes.where(~on_time)
    fatal = crashes.where(on_time & (F.col("CRASH_SEV_ID") == KILLED_SEVERITY))
    daily = (fatal.withWatermark("CRASH_TS", f"{on_time_days + 1} days")
                  .groupBy(F.window("CRASH_TS", "1 day").alias("w"))
                  .agg(F.count(F.lit(1)).alias("crash_count")))
    # An empty first partition, so the result table exists even before any crash arrives.
    (spark.createDataFrame([], daily.schema).write.mode("append")
          .parquet(f"{root}/daily/batch_id=-1"))
    late_q = start_append(late, f"{root}/late", f"{root}/checkpoints/late")
    daily_q = start_upserts(daily, f"{root}/daily", f"{root}/checkpoints/daily")
    run_to_end(late_q, daily_q)
    final = latest_updates(spark, f"{root}/daily", ["w"])
    return final.select(utc_day("w.start").alias("crash_day"), "crash_count")


# Runners over a folder of tables ------------------------------------------------------------

def run_units_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.run_folder(spark, "units_stream_dedup")
    return units_stream_dedup(spark, data_dir, f"{root}/table", f"{root}/checkpoint")


def run_male_fatality_stream_count(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.run_folder(spark, "male_fatality_stream_count")
    persons = stream_table(spark, data_dir, "primaryperson")
    return snapshot_of(spark, running_male_fatality_count(persons), root)


def run_alcohol_zip_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.run_folder(spark, "alcohol_zip_stream_counts")
    units = CrashTables.from_folder(spark, data_dir).units_distinct
    versions = fixed_side(alcohol_unit_versions(units), f"{root}/static")
    persons = stream_table(spark, data_dir, "primaryperson")
    return snapshot_of(spark, running_alcohol_zip_counts(persons, versions), root)


def run_speeding_makes_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.run_folder(spark, "speeding_makes_stream_counts")
    t = CrashTables.from_folder(spark, data_dir)
    static = fixed_side(speeding_static_side(t.primaryperson, t.units_distinct), f"{root}/static")
    charges = stream_table(spark, data_dir, "charges")
    return snapshot_of(spark, running_speeding_make_counts(charges, static), root)
