"""Library queries that have a SQL statement of their result, found by naming convention.

Each ``run_<name>(spark, data_dir)`` in a plans module whose module also defines
``<NAME>_SQL`` is paired with that SQL.
"""

from __future__ import annotations

import importlib

MODULES = ("analyses", "questions", "profiles", "quality", "estimates", "linkage",
           "materialize", "validation", "report", "building_blocks", "unit_versions", "watch", "late_reports", "matching", "spellings")


def sql_checked_queries():
    pairs = []
    for module in MODULES:
        mod = importlib.import_module(f"crashlens.plans.{module}")
        for attr in sorted(dir(mod)):
            if not attr.startswith("run_"):
                continue
            name = attr[4:]
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                pairs.append((name, getattr(mod, attr), sql))
    return pairs
