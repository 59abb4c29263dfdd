"""Intermediate tables of the text operators, kept below the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a folder of its own and read it back.

    Later steps then read the files, so neither a lost executor nor a second use of the
    table repeats the work behind it.
    """
    path = f"{run_folder(df.sparkSession, name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
