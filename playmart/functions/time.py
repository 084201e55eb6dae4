"""Time expressions: epoch milliseconds to zone-free timestamps and calendar parts.

Log times are epoch milliseconds. A start time is the epoch plus the whole
seconds of that value, truncated toward zero, as a TIMESTAMP_NTZ: it carries no
zone, so neither the session time zone nor the reader's zone can shift it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: Column | str, divisor: int) -> Column:
    """Integer division truncated toward zero (SQL `a div b`), exact for any BIGINT."""
    return F.call_function("div", _col(c).cast("bigint"), F.lit(divisor))


def epoch_ms_to_start_time(ts_ms: Column | str) -> Column:
    """Epoch milliseconds to the TIMESTAMP_NTZ of its whole second; NULL stays NULL."""
    return F.timestamp_add("SECOND", int_div(ts_ms, 1000), F.expr(EPOCH_NTZ))


def utc_date_from_ms(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_start_time(ts_ms))


def minute_floor(ts: Column | str) -> Column:
    """Start of the whole minute of a TIMESTAMP_NTZ."""
    return F.date_trunc("minute", _col(ts)).cast("timestamp_ntz")


def weekday_sunday_zero(ts: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(ts)) - 1


def iso_week_year(ts: Column | str) -> Column:
    """ISO 8601 week-numbering year (2025-12-29 belongs to 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts))


def calendar_parts(ts: Column | str) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday (Sunday = 0) as SMALLINT."""
    t = _col(ts)
    return [
        F.hour(t).cast("smallint").alias("hour"),
        F.dayofmonth(t).cast("smallint").alias("day"),
        F.weekofyear(t).cast("smallint").alias("week"),
        F.month(t).cast("smallint").alias("month"),
        F.year(t).cast("smallint").alias("year"),
        weekday_sunday_zero(t).cast("smallint").alias("weekday"),
    ]
