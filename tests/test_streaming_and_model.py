"""Streaming jobs end equal to their batch answers; the risk model ranks held-out units."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans.model import fatality_risk_model, is_held_out
from crashlens.schema import table_schema
from crashlens.sources.tables import CrashTables
from crashlens.streaming import jobs
from crashlens.streaming.sources import stream_files, stream_table


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_running_counts_equal_batch_answers(spark, small_dir, scratch_dir):
    t = CrashTables.from_folder(spark, small_dir)
    persons = stream_table(spark, small_dir, "primaryperson")
    count = jobs.snapshot_of(spark, jobs.running_male_fatality_count(persons),
                             os.path.join(scratch_dir, "male"))
    assert _same(count, A.male_fatality_count(t.primaryperson))
    versions = jobs.fixed_side(jobs.alcohol_unit_versions(t.units_distinct),
                               os.path.join(scratch_dir, "static_zips"))
    zips = jobs.snapshot_of(spark, jobs.running_alcohol_zip_counts(persons, versions),
                            os.path.join(scratch_dir, "zips"))
    assert _same(zips, A.alcohol_pairs_by_zip(t.primaryperson, t.units_distinct))
    charges = stream_table(spark, small_dir, "charges")
    static = jobs.speeding_static_side(t.primaryperson, t.units_distinct)
    makes = jobs.snapshot_of(spark, jobs.running_speeding_make_counts(charges, static),
                             os.path.join(scratch_dir, "makes"))
    assert _same(makes, A.speeding_charges_by_make(t.primaryperson, t.units_distinct,
                                                   t.charges_distinct))


def test_stream_dedup_keeps_first_arrivals_across_batches(spark, small_dir, scratch_dir):
    units = CrashTables.from_folder(spark, small_dir).units
    incoming = os.path.join(scratch_dir, "incoming")
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    # Three deliveries that overlap, so repeats arrive in later micro-batches too.
    for part in (units.where("CRASH_ID % 3 = 0"), units.where("CRASH_ID % 3 <> 2"), units):
        part.repartition(1).write.mode("append").parquet(incoming)
        stream = stream_files(spark, incoming, table_schema("units"), max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_append(jobs.distinct_stream(stream), table, checkpoint))
    assert _same(spark.read.parquet(table), units.dropDuplicates())


def test_crash_ingest_restarts_without_loss_or_repeats(spark, small_dir, scratch_dir):
    crashes = CrashTables.from_folder(spark, small_dir).crashes
    incoming = os.path.join(scratch_dir, "incoming")
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    crashes.where("CRASH_ID % 2 = 0").write.mode("append").parquet(incoming)
    jobs.ingest_crash_files(spark, incoming, table, checkpoint)
    jobs.ingest_crash_files(spark, incoming, table, checkpoint)  # nothing new: no repeats
    crashes.where("CRASH_ID % 2 = 1").write.mode("append").parquet(incoming)
    jobs.ingest_crash_files(spark, incoming, table, checkpoint)
    assert _same(spark.read.parquet(table), crashes)


def test_fatal_daily_windows_split_late_rows(spark, small_dir, scratch_dir):
    crashes = CrashTables.from_folder(spark, small_dir).crashes
    incoming = os.path.join(scratch_dir, "incoming")
    crashes.orderBy("RPT_TS").repartition(1).write.parquet(incoming)
    stream = stream_files(spark, incoming, table_schema("crashes"))
    root = os.path.join(scratch_dir, "job")
    daily = jobs.fatal_crashes_daily(spark, stream, root)
    delay = F.unix_micros("RPT_TS") - F.unix_micros("CRASH_TS")
    on_time = (delay >= 0) & (delay <= 30 * 86400 * 1_000_000)
    expected = (crashes.where(on_time & (F.col("CRASH_SEV_ID") == "K - KILLED"))
                       .groupBy(F.to_date("CRASH_TS").alias("crash_day"))
                       .agg(F.count(F.lit(1)).alias("crash_count")))
    assert _same(daily, expected)
    assert _same(spark.read.parquet(os.path.join(root, "late")), crashes.where(~on_time))


def _auc(scored):
    pdf = scored.toPandas()
    ranks = pdf["probability"].rank()
    positives = pdf["label"] == 1
    n1, n0 = int(positives.sum()), int((~positives).sum())
    return (ranks[positives].sum() - n1 * (n1 + 1) / 2) / (n1 * n0), n1


def test_risk_model_ranks_deaths_above_survivals(spark, mid_dir):
    t = CrashTables.from_folder(spark, mid_dir)
    scored = fatality_risk_model(t.units_distinct, t.primaryperson)
    labels = (t.units_distinct.where(F.col("DEATH_CNT").isNotNull())
              .groupBy("CRASH_ID", "UNIT_NBR")
              .agg(F.max(F.when(F.col("DEATH_CNT") >= 1, 1).otherwise(0)).alias("label")))
    joined = scored.join(labels, ["CRASH_ID", "UNIT_NBR"])
    assert joined.count() == labels.where(is_held_out()).count()
    assert joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).isEmpty()
    auc, positives = _auc(joined)
    assert positives >= 20
    assert auc >= 0.75
