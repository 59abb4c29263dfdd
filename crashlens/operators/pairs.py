"""Counting join results without building them.

Several analyses count the rows of an inner join (every person row paired with every
distinct unit row of its key, and for the speeding analysis also with every charge of the
unit) grouped by columns of either side. Building those rows costs persons x versions x
charges per unit key and lets one crowded key swamp a task. Because a count of an inner
join factorises per key, each side is first reduced to a count per key and grouping
columns (with map-side partial aggregation, so a hot key collapses before the shuffle),
the small reduced sides are joined on the key, and the products are summed. The result
equals counting the joined rows exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _reduce(df: DataFrame, on: Sequence[str], by: Sequence[str],
            sums: Mapping[str, Column], weight: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(weight)]
    aggs += [F.sum(expr).alias(name) for name, expr in sums.items()]
    return df.groupBy(*on, *by).agg(*aggs)


def count_pairs(left: DataFrame, right: DataFrame, on: Sequence[str],
                left_by: Sequence[str] = (), right_by: Sequence[str] = (),
                left_sums: Mapping[str, Column] | None = None,
                name: str = "pairs") -> DataFrame:
    """Rows of ``left JOIN right USING (on)`` counted per ``left_by + right_by``.

    ``left_sums`` maps output names to per-row expressions of ``left`` (e.g. a killed flag);
    each is summed over the joined rows as well. NULL keys match nothing, as in the join.
    Grouping columns of the two sides must not share names.
    """
    sums = dict(left_sums or {})
    lhs = _reduce(left, on, left_by, sums, "_nl")
    rhs = _reduce(right, on, right_by, {}, "_nr")
    joined = lhs.join(rhs, list(on), "inner")
    aggs = [F.sum(F.col("_nl") * F.col("_nr")).alias(name)]
    aggs += [F.sum(F.col(s) * F.col("_nr")).alias(s) for s in sums]
    return joined.groupBy(*left_by, *right_by).agg(*aggs)


def count_triples(middle: DataFrame, first: DataFrame, last: DataFrame, on: Sequence[str],
                  middle_by: Sequence[str], name: str = "triples") -> DataFrame:
    """Rows of ``first JOIN middle JOIN last`` on the same key, counted per ``middle_by``."""
    mid = _reduce(middle, on, middle_by, {}, "_nm")
    a = _reduce(first, on, (), {}, "_na")
    b = _reduce(last, on, (), {}, "_nb")
    joined = mid.join(a, list(on), "inner").join(b, list(on), "inner")
    return joined.groupBy(*middle_by).agg(
        F.sum(F.col("_nm") * F.col("_na") * F.col("_nb")).alias(name))
