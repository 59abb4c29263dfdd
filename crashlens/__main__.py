"""Command-line batch job: ``python -m crashlens --config job.json [--format csv] [--resume]``.

The configuration names where the six record tables are and where each answer goes:

    {"source_paths": {"units": "...", "primaryperson": "...", "charges": "...",
                      "damages": "...", "endorses": "...", "restricts": "..."},
     "output_paths": {"Analysis1": "...", ..., "Analysis8": "..."}}

The job loads the tables, runs the eight analyses on one snapshot, writes one headered CSV
file per output folder, and prints the rows written per folder. ``--resume`` keeps folders
a stopped earlier run already completed for the same input.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from crashlens.plans.report import ANALYSIS_FOLDERS, crash_analysis_report
from crashlens.schema import RECORD_TABLES
from crashlens.sources.tables import load_tables


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    parser.add_argument("--config", required=True, help="JSON file with source and output paths")
    parser.add_argument("--format", default="csv", choices=("csv", "parquet"),
                        help="format of the source tables (default: headered CSV)")
    parser.add_argument("--resume", action="store_true",
                        help="keep output folders already complete for this input")
    return parser.parse_args(argv)


def run(spark: SparkSession, config: dict, fmt: str = "csv", resume: bool = False):
    """Run the batch report for a parsed configuration; returns rows written per folder."""
    sources = config["source_paths"]
    outputs = config["output_paths"]
    missing = [n for n in RECORD_TABLES if n not in sources]
    missing += [n for n in ANALYSIS_FOLDERS if n not in outputs]
    if missing:
        raise ValueError(f"configuration lacks {missing}")
    tables = load_tables(spark, {n: sources[n] for n in RECORD_TABLES}, fmt=fmt)
    return crash_analysis_report(tables, outputs, resume=resume)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    with open(args.config, encoding="utf-8") as fh:
        config = json.load(fh)
    spark = SparkSession.builder.appName("crashlens-report").getOrCreate()
    for row in run(spark, config, args.format, args.resume).collect():
        print(f"{row['analysis']}: {row['row_count']} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
