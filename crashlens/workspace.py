"""Where jobs put the tables and folders they write when the caller names no location.

Jobs that must write (reports, materialised views, stream sinks and their checkpoints)
take explicit paths. Their ``run_*`` conveniences instead write below the shared folder the
cluster names in ``spark.checkpoint.dir``, in a fresh sub-folder per run, so that no two
runs share output and nothing lands on one machine's local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no shared folder configured: set spark.checkpoint.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/crashlens/{job}/{uuid.uuid4().hex}"
