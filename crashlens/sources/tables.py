"""Loading the crash record tables.

Tables are read lazily: building a :class:`CrashTables` touches no file, and each table is
opened only when an analysis asks for it. The three cleaned views (units, charges and damages
without whole-row repeats) are ``dropDuplicates()`` plans, so Catalyst can still push filters
below them. Units and charges are first dealt out by unit: a task then compares the rows of its
own units only, not every row of a file, and later groupings by unit need no further shuffle.
Where few columns of the cleaned units are needed, :meth:`CrashTables.units_distinct_columns`
moves only those.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions.derived import row_identity
from crashlens.schema import ALL_TABLES, UNIT_KEY
from crashlens.sources.csv_io import read_typed_csv


def table_paths(folder: str, names=ALL_TABLES, suffix: str = ".parquet") -> dict[str, str]:
    """Map each table name to ``<folder>/<name><suffix>``."""
    base = folder.rstrip("/")
    return {name: f"{base}/{name}{suffix}" for name in names}


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               table: str | None = None) -> DataFrame:
    """Read one table. Parquet carries its own types; headered CSV is read as text bound by
    header name and the known columns of ``table`` are typed by name."""
    if fmt == "csv":
        return read_typed_csv(spark, path, table=table)
    return spark.read.format(fmt).load(path)


class CrashTables:
    """The crash record tables of one snapshot, opened on first use.

    ``paths`` maps table names (``units``, ``primaryperson``, ...) to locations. Use
    :meth:`from_folder` for a folder holding ``<name>.parquet`` for each table, or
    :meth:`from_frames` to wrap DataFrames that are already built.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str] | None = None,
                 frames: Mapping[str, DataFrame] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self._paths = dict(paths or {})
        self._frames = dict(frames or {})
        self._fmt = fmt

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "CrashTables":
        return cls(spark, table_paths(folder, suffix=f".{fmt}"), fmt=fmt)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "CrashTables":
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        """The raw table, every row as delivered."""
        if name not in self._frames:
            if name not in self._paths:
                raise KeyError(f"no table named {name!r}")
            self._frames[name] = read_table(self.spark, self._paths[name], self._fmt, name)
        return self._frames[name]

    @property
    def crashes(self) -> DataFrame:
        return self.table("crashes")

    @property
    def units(self) -> DataFrame:
        return self.table("units")

    @property
    def primaryperson(self) -> DataFrame:
        return self.table("primaryperson")

    @property
    def charges(self) -> DataFrame:
        return self.table("charges")

    @property
    def damages(self) -> DataFrame:
        return self.table("damages")

    @property
    def endorses(self) -> DataFrame:
        return self.table("endorses")

    @property
    def restricts(self) -> DataFrame:
        return self.table("restricts")

    # Cleaned views: rows equal in every column (NULL equal to NULL) kept once.
    @cached_property
    def units_distinct(self) -> DataFrame:
        return self.units.repartition(*UNIT_KEY).dropDuplicates()

    def units_distinct_columns(self, *columns: str) -> DataFrame:
        """``columns`` of the cleaned units: one row for each distinct whole unit row.

        Rows are told apart by :func:`row_identity`, so only that and ``columns`` are moved and held."""
        if "units_distinct" in self.__dict__:     # already cleaned, e.g. materialised
            return self.units_distinct.select(*columns)
        rows = self.units.select(*row_identity(self.units), *columns)
        dealt_by = UNIT_KEY if set(UNIT_KEY) <= set(columns) else ("_row",)
        # With a stated number of parts, Spark does not merge small ones: it would go by their compressed
        # size, and a task would then hold several times more rows.
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(parts, *dealt_by).dropDuplicates().select(*columns)

    @cached_property
    def charges_distinct(self) -> DataFrame:
        return self.charges.repartition(*UNIT_KEY).dropDuplicates()

    @cached_property
    def damages_distinct(self) -> DataFrame:
        return self.damages.dropDuplicates()

    def with_frames(self, **frames: DataFrame) -> "CrashTables":
        """A copy whose named tables are replaced, e.g. by materialised cleaned views."""
        merged = CrashTables(self.spark, self._paths, {**self._frames, **frames}, self._fmt)
        for view in ("units_distinct", "charges_distinct", "damages_distinct"):
            if view in frames:
                merged.__dict__[view] = frames[view]
        return merged


def load_tables(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> CrashTables:
    """Load named tables from a name-to-path map, as a configured batch job does.

    ``fmt`` is ``parquet`` or ``csv`` (headered files, columns bound by name)."""
    return CrashTables(spark, paths, fmt=fmt)


def open_append_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """An append-only Parquet table (a ledger or receipt log), created empty on first use.

    Appending an empty frame makes sure the folder exists, so reading it never fails and an
    absent table simply reads as no rows.
    """
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
