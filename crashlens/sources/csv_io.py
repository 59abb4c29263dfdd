"""Headered CSV in and out.

Raw record files arrive as headered CSV. They are read with every column as text and bound
by header name, never by position, then the columns the record system types (ids, counts,
years, timestamps) are cast by name. A field that is not a valid number becomes NULL and
its row is kept, so one bad value never fails a load; unknown columns stay text.

Results are written as one headered CSV file per folder. Every field is quoted and quotes
are doubled, so commas, quotes, accents and inner or outer spaces read back byte for byte.
NULL and the empty string are both written as ``""`` and read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import KNOWN_TYPES, TABLE_COLUMNS

# Timestamps keep microseconds and their UTC offset in text form.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """Plain headered CSV with optional type inference (an extra pass over the data)."""
    return spark.read.options(**READ_OPTIONS).option("inferSchema", str(infer_schema).lower()).csv(path)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headered CSV with every column as text, bound by header name.

    ``multiline`` allows quoted line breaks inside fields; it makes each file one task, so
    leave it off for large files that hold none.
    """
    return (spark.read.options(**READ_OPTIONS).option("inferSchema", "false")
                 .option("multiLine", str(multiline).lower()).csv(path))


def type_known_columns(df: DataFrame, table: str | None = None) -> DataFrame:
    """Cast known columns by name; keep others as text. Known tables get their column order.

    Invalid numbers and times become NULL (``try_cast``), whatever ANSI mode says.
    """
    typed = {c: (F.col(c).try_cast(KNOWN_TYPES[c]) if c in KNOWN_TYPES else F.col(c))
             for c in df.columns}
    order = [c for c, _ in TABLE_COLUMNS.get(table, ())] if table else []
    first = [c for c in order if c in typed]
    rest = [c for c in df.columns if c not in first]
    return df.select(*[typed[c].alias(c) for c in first + rest])


def read_typed_csv(spark: SparkSession, path: str, table: str | None = None,
                   multiline: bool = False) -> DataFrame:
    """A raw record file as a typed DataFrame (see :func:`type_known_columns`)."""
    return type_known_columns(read_csv_text(spark, path, multiline), table)


def write_single_csv(df: DataFrame, path: str, ordered: bool = False) -> None:
    """Replace ``path`` with exactly one headered CSV file holding ``df``.

    The upstream plan keeps its parallelism: an unordered result is shuffled into one
    partition just before the write, and an ordered one is merged in order (its sort has
    already run in parallel). An empty result gives a header-only file.
    """
    single = df.coalesce(1) if ordered else df.repartition(1)
    single.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_single_csv`, every column as text.

    Every other value reads back byte for byte; an empty string reads back as NULL, since
    a fully quoted file writes both as ``""``.
    """
    return read_csv_text(spark, path, multiline=True)
