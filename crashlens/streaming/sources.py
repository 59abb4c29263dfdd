"""Record tables read as streams of files, with their schemas declared up front.

A file stream never infers a schema: the record tables' declared schemas are used, so a
new file with a drifting layout fails loudly instead of changing types mid-stream. Each
new file in the folder becomes part of a micro-batch; ``max_files_per_trigger`` bounds how
many files one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.schema import table_schema


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                 name_glob: str | None = None, max_files_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """Stream every file in ``folder`` (optionally only names matching ``name_glob``)."""
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def stream_table(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a record table stored as ``<folder>/<table>.parquet`` beside other tables.

    The table may be one file or a folder of part files. A streamed path that is a pattern
    takes both, while a plain one must be a folder.
    """
    return stream_files(spark, f"{folder.rstrip('/')}/{table}.parque[t]", table_schema(table),
                        max_files_per_trigger=max_files_per_trigger)
