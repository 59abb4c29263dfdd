"""Keeping the eight report folders current as crash batches land, without recomputing.

Each landed batch is reduced once to small additive partial results: the rows it adds to
the row-level answers (male fatalities, two-wheelers, insured crash ids) and its totals per
key (female persons per state, casualties per make, person-unit pairs per body style and
ethnicity and per ZIP, distinct units per colour and per plate state, and speeding rows per
make, colour and state). A refresh combines the partials of every landed batch, which are
tiny next to the data, and writes the eight folders. It adds up the totals of all batches once;
each answer then reads only the sums it needs, however many batches landed.

All totals are sums over crashes. When a batch brings rows for crashes that landed before
(a correction, a late charge), the totals of just those crashes are computed twice, without
and with the new rows, and the batch records the difference. Only earlier batches that hold
such a crash are read. So batches may overlap in any way, and a refresh stays equal to a
full recompute.

A batch delivered again is recognised by its id and not landed twice. A batch is recorded in
a ledger only after all its rows and partials are written, so a stop in between is repaired by
landing it again. Refreshes are recorded as well: delivering a batch again completes a refresh
that a stop prevented.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.ranking import rank_slice, top_k
from crashlens.plans import analyses as A
from crashlens.plans.report import RESULT_SCHEMA, receipts_path, write_analyses
from crashlens.schema import RECORD_TABLES
from crashlens.sources.tables import CrashTables, open_append_table

LEDGER_SCHEMA = "batch string"
REFRESH_SCHEMA = "landed string"

#: Totals kept per batch: name -> (keys, measure).
TOTALS = {
    "female_by_state": (["DRVR_LIC_STATE_ID"], "person_count"),
    "casualties_by_make": (["VEH_MAKE_ID"], "TOT_INJRY_DEATH"),
    "ethnicity_pairs": (["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], "pair_count"),
    "alcohol_pairs": (["DRVR_ZIP"], "CRASH_COUNT"),
    "units_by_color": (["VEH_COLOR_ID"], "unit_count"),
    "units_by_state": (["VEH_LIC_STATE_ID"], "unit_count"),
    "speeding_cells": (["VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"], "COUNT"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def batch_totals(t: CrashTables, sign: int = 1) -> DataFrame:
    """Every total of :data:`TOTALS` over the given tables, as (total, keys, amount) rows."""
    units = t.units_distinct
    frames = {
        "female_by_state": A.female_persons_by_licence_state(t.primaryperson),
        "casualties_by_make": A.casualty_totals_by_make(units),
        "ethnicity_pairs": A.ethnicity_pair_counts(t.primaryperson, units),
        "alcohol_pairs": A.alcohol_pairs_by_zip(t.primaryperson, units),
        "units_by_color": units.groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("unit_count")),
        "units_by_state": units.groupBy("VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("unit_count")),
        "speeding_cells": A.speeding_rows(t.primaryperson, units, t.charges_distinct, TOTALS["speeding_cells"][0]),
    }
    return _union([frames[name].select(F.lit(name).alias("total"), F.array(*keys).alias("keys"),
                                       (F.col(measure) * sign).cast("bigint").alias("amount"))
                   for name, (keys, measure) in TOTALS.items()])


def combine_partials(totals: DataFrame, male_fatalities: DataFrame, two_wheelers: DataFrame,
                     insured_crashes: DataFrame) -> list[tuple[str, DataFrame, bool]]:
    """The eight report answers from the partial results of all batches.

    ``totals`` are those of all batches added up: one row for each total and its keys."""
    def total(name: str) -> DataFrame:
        keys, measure = TOTALS[name]
        return (totals.where(F.col("total") == name)
                      .select(*[F.col("keys")[i].alias(key) for i, key in enumerate(keys)], F.col("amount").alias(measure)))

    colors = top_k(total("units_by_color"), "unit_count", "VEH_COLOR_ID", 5)
    states = top_k(total("units_by_state"), "unit_count", "VEH_LIC_STATE_ID", 25)
    cells = A.restrict_to(A.restrict_to(total("speeding_cells"), colors, "VEH_COLOR_ID"), states, "VEH_LIC_STATE_ID")
    speeding = cells.groupBy("VEH_MAKE_ID").agg(F.sum("COUNT").alias("COUNT"))
    female = total("female_by_state").withColumnRenamed("person_count", "ACCIDENT_COUNT")
    return [
        ("Analysis1", male_fatalities, False),
        ("Analysis2", two_wheelers.dropDuplicates(), False),
        ("Analysis3", top_k(female, "ACCIDENT_COUNT", "DRVR_LIC_STATE_ID", 1), True),
        ("Analysis4", rank_slice(total("casualties_by_make"), "TOT_INJRY_DEATH", "VEH_MAKE_ID", 5, 15), True),
        ("Analysis5", A.leading_ethnicities(total("ethnicity_pairs")), True),
        ("Analysis6", top_k(total("alcohol_pairs"), "CRASH_COUNT", "DRVR_ZIP", 5), True),
        ("Analysis7", insured_crashes.distinct(), False),
        ("Analysis8", top_k(speeding, "COUNT", "VEH_MAKE_ID", 5), True),
    ]


class IncrementalReport:
    """Land crash batches and keep the eight report folders equal to a full recompute.

    ``root`` holds the landed rows, their cleaned units, the partial results, their sums at each refresh
    and the ledgers of landed batches and refreshes; ``folders`` are the report's output folders; ``parallel`` is how many
    independent writes run at the same time.
    """

    def __init__(self, spark: SparkSession, root: str, folders: Mapping[str, str],
                 names=RECORD_TABLES, parallel: int = 4):
        self.spark = spark
        self.parallel = max(1, parallel)
        self.root = root.rstrip("/")
        self.folders = dict(folders)
        self.names = tuple(names)
        self._opened: set[str] = set()

    def _path(self, name: str, batch_id: str) -> str:
        return f"{self.root}/{name}/batch-{quote(batch_id, safe='')}"

    def _write(self, df: DataFrame, name: str, batch_id: str) -> None:
        df.write.mode("overwrite").parquet(self._path(name, batch_id))

    def _read(self, name: str, batches: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[self._path(name, b) for b in batches])

    def _ledger(self, name: str, schema: str) -> list[str]:
        """The entries of a ledger: one for each delivery at most."""
        path = f"{self.root}/{name}"
        if name not in self._opened:
            open_append_table(self.spark, path, schema)
            self._opened.add(name)
        return sorted(row[0] for row in self.spark.read.schema(schema).parquet(path).collect())

    def _record(self, name: str, schema: str, entry: str) -> None:
        self.spark.createDataFrame([(entry,)], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def batches(self) -> list[str]:
        """Ids of the landed batches."""
        return self._ledger("_ledger", LEDGER_SCHEMA)

    def landed_tables(self, batches: list[str] | None = None) -> CrashTables:
        """The rows of every table that landed, or landed in the given batches."""
        batches = self.batches() if batches is None else batches
        return CrashTables.from_frames(self.spark, **{n: self._read(n, batches) for n in self.names})

    def _landed_before(self, batch_id: str, landed: list[str]) -> CrashTables | None:
        """Earlier rows of the crashes in a new batch, or None if all its crashes are new."""
        if not landed:
            return None
        new = self._read("crash_ids", [batch_id]).select(F.col("CRASH_ID").alias("_id"))
        seen = self._read("crash_ids", landed)    # one scan, however many batches landed
        shared = seen.join(new, F.col("CRASH_ID").eqNullSafe(F.col("_id")), "left_semi")
        holders = [row["batch"] for row in shared.select("batch").distinct().collect()]
        if not holders:
            return None
        earlier = self.landed_tables(holders)
        return CrashTables.from_frames(self.spark, **{
            n: earlier.table(n).join(new, F.col("CRASH_ID").eqNullSafe(F.col("_id")), "left_semi")
            for n in self.names})

    def land(self, batch_id: str, frames: Mapping[str, DataFrame]) -> bool:
        """Land one batch of every table with its partial results; False if already landed."""
        landed = self.batches()
        if batch_id in landed:
            return False
        with ThreadPoolExecutor(max_workers=self.parallel) as pool:
            list(pool.map(lambda n: self._write(frames[n], n, batch_id), self.names))
        batch = self.landed_tables([batch_id])
        ids = _union([batch.table(n).select("CRASH_ID") for n in self.names]).distinct()
        self._write(ids.withColumn("batch", F.lit(batch_id)), "crash_ids", batch_id)

        before = self._landed_before(batch_id, landed)
        now = batch if before is None else CrashTables.from_frames(
            self.spark, **{n: batch.table(n).unionByName(before.table(n)) for n in self.names})
        # Written, not cached: each total then reads only its columns, in as few tasks as the batch needs.
        self._write(now.units_distinct, "cleaned_units", batch_id)
        units = self._read("cleaned_units", [batch_id])
        now = now.with_frames(units_distinct=units)
        totals = batch_totals(now) if before is None else batch_totals(now).unionByName(batch_totals(before, -1))
        partials = {
            "totals": totals.groupBy("total", "keys").agg(F.sum("amount").alias("amount")),
            "male_fatalities": A.male_fatalities(batch.primaryperson),
            "two_wheelers": A.two_wheeler_units(units),
            "insured_crashes": A.insured_severe_no_property(units, now.damages),
        }
        with ThreadPoolExecutor(max_workers=self.parallel) as pool:
            list(pool.map(lambda item: self._write(item[1], item[0], batch_id), partials.items()))
        self._record("_ledger", LEDGER_SCHEMA, batch_id)
        return True

    @staticmethod
    def _state(batches: list[str]) -> str:
        """A digest of the ids of landed batches."""
        return hashlib.sha256("\n".join(["incremental", *map(quote, batches)]).encode()).hexdigest()

    def _summed_totals(self, batches: list[str]) -> DataFrame:
        """The totals of the batches added up, written to a new folder with a part for each total."""
        summed = self._read("totals", batches).groupBy("total", "keys").agg(F.sum("amount").alias("amount"))
        path = f"{self.root}/summed_totals/{uuid.uuid4().hex}"
        summed.write.partitionBy("total").parquet(path)
        return self.spark.read.schema(summed.schema).parquet(path)    # readable without any row, too

    def refresh(self) -> DataFrame:
        """Rewrite the eight folders from the landed batches; returns rows per folder."""
        batches = self.batches()
        state = self._state(batches)
        answers = combine_partials(self._summed_totals(batches), *[
            self._read(name, batches) for name in ("male_fatalities", "two_wheelers", "insured_crashes")])
        counts = write_analyses(self.spark, answers, self.folders, state, receipts_path(self.folders),
                                parallel=self.parallel)
        self._record("_refreshes", REFRESH_SCHEMA, state)
        return self.spark.createDataFrame(counts, RESULT_SCHEMA)

    def land_and_refresh(self, batch_id: str, frames: Mapping[str, DataFrame]) -> DataFrame | None:
        """Land a batch and refresh; None when the batch was landed before and the folders are current."""
        if self.land(batch_id, frames) or self._state(self.batches()) not in self._ledger("_refreshes", REFRESH_SCHEMA):
            return self.refresh()
        return None
