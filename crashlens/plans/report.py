"""The batch report: eight analyses written to eight folders, restartable after a stop.

:func:`crash_analysis_report` loads the record tables once, removes whole-row repeats from
units, charges and damages, runs the eight analyses with their default parameters, and
writes each answer as one headered CSV file to its own folder, replacing what was there.
Three analyses read most cleaned units. They share the columns they need, persisted for the run
(recomputed from their lineage if an executor is lost). The others filter units before repeats
are removed, so few whole rows are ever moved.

After each folder is written a receipt is appended to a receipt table (``_receipts`` beside
the folders by default) naming the folder, the input, the row count and the file written. The
input is told by path, size and modification time of all its files. A rerun with
``resume=True`` keeps a folder only when its newest receipt, of whatever input, is for the
current input and the folder holds exactly the file it names. Any other folder is rewritten
whole. Spark's overwrite removes everything the folder held, so old and new files never mix.

Incremental refreshing as batches land is in :mod:`crashlens.plans.incremental`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans import analyses as A
from crashlens.schema import RECORD_TABLES, UNIT_KEY
from crashlens.sources.csv_io import read_csv_text, write_single_csv
from crashlens.sources.tables import CrashTables, open_append_table
from crashlens import workspace

# Output folder names, in the order the analyses run.
ANALYSIS_FOLDERS = tuple(f"Analysis{i}" for i in range(1, 9))
RECEIPTS = "_receipts"
REPORT_VERSION = "crash-report-1"

RESULT_SCHEMA = T.StructType([T.StructField("analysis", T.StringType(), False),
                              T.StructField("row_count", T.LongType(), False)])


# Columns of the cleaned units that analyses 4, 5 and 8 read.
SHARED_UNIT_COLUMNS = (*UNIT_KEY, *A.CASUALTY_COLUMNS, "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")


def report_analyses(tables: CrashTables) -> list[tuple[str, DataFrame, bool]]:
    """The eight analyses with default parameters: (folder name, result, is ordered).

    ``tables.units_distinct`` needs no more than :data:`SHARED_UNIT_COLUMNS`."""
    p, u, c = tables.primaryperson, tables.units_distinct, tables.charges_distinct
    motorcycles = A.two_wheeler_units(tables.units).dropDuplicates()
    alcohol = A.alcohol_units(tables.units).dropDuplicates()
    return [
        ("Analysis1", A.male_fatalities(p), False),
        ("Analysis2", motorcycles, False),
        ("Analysis3", A.top_state_female(p), True),
        ("Analysis4", A.makes_by_casualties(u), True),
        ("Analysis5", A.top_ethnicity_by_body_style(p, u), True),
        ("Analysis6", A.top_alcohol_zips(p, alcohol), True),
        ("Analysis7", A.insured_severe_no_property(tables.units, tables.damages_distinct), False),
        ("Analysis8", A.top_speeding_makes(p, u, c), True),
    ]


def snapshot_fingerprint(tables: CrashTables, names=RECORD_TABLES) -> str:
    """A digest of the files behind the tables: their paths, sizes and modification times."""
    digest = hashlib.sha256(REPORT_VERSION.encode())
    for name in names:
        digest.update(name.encode())
        paths = [unquote(path) for path in tables.table(name).inputFiles()]
        for file in list_files(tables.spark, paths) if paths else ():
            digest.update(repr(file).encode())
    return digest.hexdigest()


def list_files(spark: SparkSession, paths: str | list[str]) -> list[tuple[str, int, str]]:
    """(path, size, modification time) of every data file; contents are not read."""
    files = (spark.read.format("binaryFile").load(paths)
                  .select("path", "length", F.col("modificationTime").cast("string").alias("modified")))
    return sorted((row["path"], row["length"], row["modified"]) for row in files.collect())


RECEIPT_SCHEMA = ("analysis string, folder string, fingerprint string, row_count long, "
                  "file string, bytes long, written_at timestamp")


def receipts_path(folders: Mapping[str, str]) -> str:
    """Default receipt table: ``_receipts`` beside the first analysis folder."""
    return f"{folders[ANALYSIS_FOLDERS[0]].rstrip('/').rsplit('/', 1)[0]}/{RECEIPTS}"


def _receipt_folder(receipts: str, folder: str) -> str:
    """Each output folder appends its receipts to a sub-folder of its own, so writers of
    different folders running at the same time never share a commit area."""
    digest = hashlib.sha256(folder.encode()).hexdigest()[:16]
    return f"{receipts.rstrip('/')}/{digest}"


def read_receipts(spark: SparkSession, receipts: str) -> DataFrame:
    """Every receipt of a receipt table (empty if none was written yet)."""
    open_append_table(spark, f"{receipts.rstrip('/')}/started", RECEIPT_SCHEMA)
    return (spark.read.schema(RECEIPT_SCHEMA).option("recursiveFileLookup", "true")
                 .parquet(receipts))


def _latest_receipts(receipts: DataFrame) -> dict[str, Row]:
    """The newest receipt of each folder, whatever input it was for (a few rows)."""
    newest = F.max_by(F.struct("fingerprint", "row_count", "file", "bytes"), "written_at")
    return {r["folder"]: r["newest"] for r in
            receipts.groupBy("folder").agg(newest.alias("newest")).collect()}


def folder_is_current(spark: SparkSession, folder: str, receipt: Row | None, fingerprint: str) -> bool:
    """True when the folder's newest receipt is for this input and names all that it holds."""
    if receipt is None or receipt["fingerprint"] != fingerprint:
        return False
    try:
        held = list_files(spark, folder)
    except AnalysisException:  # the folder is gone
        return False
    return [(path, size) for path, size, _ in held] == [(receipt["file"], receipt["bytes"])]


def write_analysis(spark: SparkSession, frame: DataFrame, folder: str, ordered: bool,
                   fingerprint: str, receipts: str) -> int:
    """Write one analysis folder, then its receipt; return the data rows written.

    The rows are counted by reading the file back as CSV, so a line break inside a field
    does not count as a row.
    """
    write_single_csv(frame, folder, ordered=ordered)
    files = list_files(spark, folder)
    if len(files) != 1:
        raise RuntimeError(f"{folder}: expected one data file after writing")
    rows = read_csv_text(spark, folder, multiline=True).count()
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    (spark.createDataFrame([(name, folder, fingerprint, rows, *files[0][:2])],
                           "analysis string, folder string, fingerprint string, row_count long, "
                           "file string, bytes long")
          .withColumn("written_at", F.current_timestamp())
          .write.mode("append").parquet(_receipt_folder(receipts, folder)))
    return rows


def write_analyses(spark: SparkSession, answers: list[tuple[str, DataFrame, bool]],
                   folders: Mapping[str, str], fingerprint: str, receipts: str,
                   keep: Mapping[str, int] | None = None, parallel: int = 4) -> list[tuple[str, int]]:
    """Write every answer to its folder, several at a time; (name, rows) in answer order.

    The answers are independent Spark jobs, so submitting a few at once keeps executors
    busy while one job waits on a small final stage. ``keep`` maps folders already
    verified complete to their row count; those are not rewritten.
    """
    keep = dict(keep or {})

    def one(answer: tuple[str, DataFrame, bool]) -> tuple[str, int]:
        name, frame, ordered = answer
        folder = folders[name]
        if folder in keep:
            return name, keep[folder]
        return name, write_analysis(spark, frame, folder, ordered, fingerprint, receipts)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(one, answers))


def crash_analysis_report(tables: CrashTables, folders: Mapping[str, str],
                          resume: bool = False, receipts: str | None = None,
                          parallel: int = 4) -> DataFrame:
    """Run the eight analyses on one snapshot and write each to ``folders[AnalysisN]``.

    Returns one row per analysis with the data rows now in its folder. With ``resume``,
    folders already complete for this very input are kept and all others rewritten.
    ``receipts`` is the receipt table (default: ``_receipts`` beside the folders);
    ``parallel`` is how many folders are written at the same time.
    """
    spark = tables.spark
    missing = [f for f in ANALYSIS_FOLDERS if f not in folders]
    if missing:
        raise ValueError(f"no output folder for {missing}")
    receipts = receipts or receipts_path(folders)
    fingerprint = snapshot_fingerprint(tables)
    keep = {}
    if resume:
        receipted = _latest_receipts(read_receipts(spark, receipts))
        keep = {folders[n]: receipted[folders[n]]["row_count"] for n in ANALYSIS_FOLDERS
                if folder_is_current(spark, folders[n], receipted.get(folders[n]), fingerprint)}
    units = tables.units_distinct_columns(*SHARED_UNIT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if len(keep) < len(ANALYSIS_FOLDERS):
            units.count()  # fill the cache once, before the writers share it
        answers = report_analyses(tables.with_frames(units_distinct=units))
        counts = write_analyses(spark, answers, folders, fingerprint, receipts, keep, parallel)
    finally:
        units.unpersist()
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def report_folders(root: str) -> dict[str, str]:
    """``root/Analysis1`` ... ``root/Analysis8``."""
    base = root.rstrip("/")
    return {name: f"{base}/{name}" for name in ANALYSIS_FOLDERS}


def run_crash_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch report over a folder of tables, written to a fresh shared folder."""
    tables = CrashTables.from_folder(spark, data_dir)
    return crash_analysis_report(tables, report_folders(workspace.run_folder(spark, "crash_analysis_report")))


# Rows each folder of the report holds, stated from the analyses' own SQL.
REPORT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, COUNT(*) AS row_count FROM ({sql})"
    for name, sql in zip(ANALYSIS_FOLDERS, (
        A.MALE_FATALITIES_SQL, A.TWO_WHEELER_UNITS_SQL, A.TOP_STATE_FEMALE_SQL,
        A.MAKES_BY_CASUALTIES_SQL, A.TOP_ETHNICITY_BY_BODY_STYLE_SQL, A.TOP_ALCOHOL_ZIPS_SQL,
        A.INSURED_SEVERE_NO_PROPERTY_SQL, A.TOP_SPEEDING_MAKES_SQL)))

CRASH_ANALYSIS_REPORT_SQL = REPORT_ROW_COUNTS_SQL
