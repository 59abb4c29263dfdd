"""Column predicates used by the analyses.

All matching is exact and case-sensitive, as the record system's labels are. A NULL input
makes a predicate NULL, and ``where`` drops NULL, so these helpers never keep a NULL by
accident. Every helper returns a built-in Column expression, so it runs inside whole-stage
code generation and can be pushed to the Parquet scan where Spark allows it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_of(conditions: Iterable[Column]) -> Column:
    """OR of several conditions; a NULL operand only matters if no other is true."""
    conds = list(conditions)
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


def contains_text(column, text: str) -> Column:
    """Literal, case-sensitive substring test."""
    return _col(column).contains(text)


def any_contains(columns: Iterable, text: str) -> Column:
    """True when any of the columns holds ``text`` as a substring."""
    return any_of(contains_text(c, text) for c in columns)


def any_in(columns: Iterable, values: Iterable[str]) -> Column:
    """True when any of the columns equals one of ``values``."""
    vals = list(values)
    return any_of(_col(c).isin(vals) for c in columns)


def not_in_values(column, values: Iterable[str]) -> Column:
    """Keeps non-NULL values outside ``values``; NULL is dropped with the placeholders."""
    c = _col(column)
    return c.isNotNull() & ~c.isin(list(values))
