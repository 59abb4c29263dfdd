"""Published counts: shown ones are right, small ones stay hidden, and no single sum gives one away."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.plans.disclosure import counts_with_subtotals, crash_severity_cube, hide_small_counts
from crashlens.functions.derived import utc_year

ALL = "all values"


def _check(shown: dict, rows: list[tuple], least: int) -> None:
    """``shown`` maps cells, with ALL for what is summed, to counts; compare with plain counting."""
    width = len(rows[0])
    counts = Counter(tuple(ALL if hide else value for value, hide in zip(row, mask))
                     for row in rows for mask in itertools.product([False, True], repeat=width))
    assert shown.keys() == counts.keys()
    for cell, n in shown.items():
        assert n is None if counts[cell] < least else n in (None, counts[cell])
    for total in counts:
        for i in (i for i in range(width) if total[i] is ALL):
            parts = [c for c in counts if c[i] is not ALL and c[:i] + (ALL,) + c[i + 1:] == total]
            unknown = [c for c in parts if shown[c] is None]
            assert len(unknown) + (shown[total] is None) != 1
            assert not unknown or shown[total] is None or sum(counts[c] for c in unknown) >= least


def _cells(result, dimensions, n):
    found = [(tuple(ALL if d in r["summed"] else r[d] for d in dimensions), r[n]) for r in result.collect()]
    assert len(found) == len(dict(found))
    return dict(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_rows(spark, scratch_dir, seed):
    draw = random.Random(seed)     # invented rows, with missing values and the text that names no total
    rows = [(draw.choice(["a", "a", "a", "b", "c", None]), int(draw.expovariate(0.6)), draw.choice("xxxxxy")) for _ in range(300)]
    counts = counts_with_subtotals(spark.createDataFrame(rows, "p string, q int, r string"), ["p", "q", "r"])
    _check(_cells(hide_small_counts(counts, ["p", "q", "r"], 5, scratch_dir), "pqr", "n"), rows, 5)


def test_no_rows(spark, small_dir, scratch_dir):
    crashes = spark.read.parquet(os.path.join(small_dir, "crashes.parquet"))
    assert crash_severity_cube(crashes.where("false"), scratch_dir).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crash_counts(spark, data_root, scratch_dir, folder):
    path = os.path.join(data_root, folder, "crashes.parquet")
    if not os.path.exists(path):
        pytest.skip("no such tables")
    crashes = spark.read.parquet(path)
    rows = [tuple(r) for r in crashes.distinct().select("RPT_CNTY_ID", utc_year("CRASH_TS"), F.col("CRASH_SEV_ID")).collect()]
    shown = _cells(crash_severity_cube(crashes, scratch_dir), ["county", "crash_year", "severity"], "crashes")
    _check(shown, rows, 10)
    assert any(n is not None for n in shown.values())
