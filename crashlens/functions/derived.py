"""Derived columns: casualty totals, age bands, ZIP classes and report-delay buckets.

Each function maps input columns to one built-in Column expression (no Python UDF), so the
work stays in the JVM and in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Types whose text names one value only. Other columns are compared as they are.
_PLAIN_TYPES = {"string", "tinyint", "smallint", "int", "bigint", "boolean", "date", "timestamp"}


def row_identity(df: DataFrame) -> list[Column]:
    """Columns that are equal for two rows of ``df`` exactly when the rows are equal (NULL equal to NULL).

    That is ``_row``, 128 bits of the SHA-256 of all texts, numbers and times, then any column of another
    type as ``_row_1``, ``_row_2`` and so on. Finding repeats by it moves and holds 16 bytes a row, not the row. Every value is written with its
    length before it, so values cannot run together.
    """
    parts, others = [], []
    for name, kind in df.dtypes:
        value = F.col(f"`{name}`")
        if kind not in _PLAIN_TYPES:
            others.append(value.alias(f"_row_{len(others) + 1}"))
            continue
        text = (F.unix_micros(value) if kind == "timestamp" else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.lit(""), *parts), 256), 1, 32))
    return [digest.alias("_row"), *others]


def casualties(injuries: str = "TOT_INJRY_CNT", deaths: str = "DEATH_CNT") -> Column:
    """Injuries plus deaths of a unit; NULL when either count is NULL (never filled with 0)."""
    return F.col(injuries) + F.col(deaths)


def killed(deaths: str = "DEATH_CNT") -> Column:
    """1 for a row recording one death or more, else 0 (NULL counts as not killed)."""
    return F.when(F.col(deaths) >= 1, F.lit(1)).otherwise(F.lit(0))


def age_band(age: str = "PRSN_AGE") -> Column:
    """Ten-year band of an age: '10-19', '20-29', ..., '100+'; 'unknown' for NULL or age <= 0."""
    a = F.col(age)
    low = F.floor(a / 10) * 10
    band = F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))
    return (F.when(a.isNull() | (a <= 0), F.lit("unknown"))
             .when(a >= 100, F.lit("100+"))
             .otherwise(band))


# A five-digit ZIP, and ZIP+4, in ASCII digits only.
ZIP5_PATTERN = r"\A[0-9]{5}\z"
ZIP9_PATTERN = r"\A[0-9]{5}-[0-9]{4}\z"


def zip_class(zip_col: str = "DRVR_ZIP", placeholders=("NONE", "UNKNOWN")) -> Column:
    """Class of a driver ZIP: 'null', 'sentinel', 'zip5', 'zip9' or 'malformed'."""
    z = F.col(zip_col)
    return (F.when(z.isNull(), F.lit("null"))
             .when(z.isin(list(placeholders)), F.lit("sentinel"))
             .when(z.rlike(ZIP5_PATTERN), F.lit("zip5"))
             .when(z.rlike(ZIP9_PATTERN), F.lit("zip9"))
             .otherwise(F.lit("malformed")))


# Report-delay buckets: label and exclusive upper bound in seconds, in increasing order.
DAY_SECONDS = 86400
DELAY_BUCKETS = (
    ("0-1d", 1 * DAY_SECONDS),
    ("1-7d", 7 * DAY_SECONDS),
    ("7-30d", 30 * DAY_SECONDS),
    ("30-90d", 90 * DAY_SECONDS),
)


def delay_micros(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` comes first)."""
    return F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))


def delay_bucket(crash_ts: str = "CRASH_TS", report_ts: str = "RPT_TS") -> Column:
    """Bucket of report time minus crash time: 'negative', '0-1d', ..., '90d+'."""
    micros = delay_micros(crash_ts, report_ts)
    expr = F.when(micros < 0, F.lit("negative"))
    for label, upper in DELAY_BUCKETS:
        expr = expr.when(micros < F.lit(upper * 1_000_000), F.lit(label))
    return expr.otherwise(F.lit("90d+"))


def within_days(crash_ts: str, report_ts: str, days: int) -> Column:
    """True when the report came 0 to ``days`` days (inclusive) after the crash."""
    micros = delay_micros(crash_ts, report_ts)
    return (micros >= 0) & (micros <= F.lit(days * DAY_SECONDS * 1_000_000))


# Microseconds per UTC hour and day: calendar parts are computed from the epoch, so they do
# not depend on the session time zone or its daylight-saving shifts.
MICROS_PER_HOUR = 3600 * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _ts(ts) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_date(ts) -> Column:
    """UTC calendar day of a timestamp, as a date."""
    days = F.floor(F.unix_micros(_ts(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, as a date."""
    return utc_date(ts)


def utc_year(ts) -> Column:
    """UTC year of a timestamp."""
    return F.year(utc_date(ts))


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(_ts(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts) -> Column:
    """UTC day of the week of a timestamp, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(utc_date(ts))
