"""Period, date and local timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


def business_now(time_zone: str | None = None) -> datetime:
    """Return the current naive datetime in the lender's time zone, defaulting to the system time zone."""
    return datetime.now(ZoneInfo(time_zone) if time_zone else None).replace(tzinfo=None)


def check_period(period: str) -> str:
    """Return ``period`` if it is a month in ``yyyyMM`` format; raise ``ValueError`` otherwise."""
    if not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(f"{period!r} is not a period of the form yyyyMM")
    return period


def month_number(period: str) -> int:
    """Convert ``period`` to months since the start of year 0, so consecutive months differ by one."""
    year, month = divmod(int(check_period(period)), 100)
    return year * 12 + month - 1


def period_start(period: str, month_offset: int = 0) -> date:
    """Return the first day of ``period``, shifted by ``month_offset`` months."""
    year, month = divmod(month_number(period) + month_offset, 12)
    return date(year, month + 1, 1)


def distinct_periods(days: Iterable[date]) -> list[str]:
    """Return the sorted distinct periods that contain the given days."""
    return sorted({f"{day.year:04}{day.month:02}" for day in days})


def is_valid_period(period: str) -> Column:
    """Check whether the column holds six ASCII digits ending in 01 to 12."""
    return F.col(period).rlike(rf"\A{PERIOD_PATTERN}\z")


def to_period(date_col: str) -> Column:
    """Convert a date or local timestamp to its ``yyyyMM`` period."""
    return F.expr(f"lpad(string(year({date_col}) * 100 + month({date_col})), 6, '0')")


def to_month_number(date_col: str) -> Column:
    """Convert a date or local timestamp to its month number."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def period_to_month(period: str) -> Column:
    """Convert a valid period to its month number."""
    period_int = F.col(period).try_cast("int")
    return (period_int / 100).cast("int") * 12 + period_int % 100 - 1


def month_to_period(month_col: str) -> Column:
    """Convert a month number to its ``yyyyMM`` period."""
    month_index = F.col(month_col)
    return F.lpad(
        ((month_index / 12).cast("int") * 100 + month_index % 12 + 1).cast("string"),
        6,
        "0",
    )


def period_dates(period: str) -> Column:
    """Return an array of all calendar days in a valid period."""
    period_int = F.col(period).try_cast("int")
    month_start = F.when(
        is_valid_period(period),
        F.make_date((period_int / 100).cast("int"), period_int % 100, F.lit(1)),
    )
    return F.sequence(month_start, F.last_day(month_start))


def local_time_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret a datetime in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a local timestamp to exact seconds since 1970-01-01, ignoring daylight saving time."""
    return (F.col(timestamp_col) - local_time_literal(date(1970, 1, 1))).cast(
        "decimal(18,6)"
    )


def epoch_millis(timestamp_col: str) -> Column:
    """Return :func:`epoch_seconds` as whole milliseconds."""
    return (epoch_seconds(timestamp_col) * 1000).cast("long")


def to_instant(timestamp_col: str, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to a time-zone-aware timestamp."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(epoch_seconds(timestamp_col)), time_zone
    )


def to_local_time(instant_col: str, time_zone: str) -> Column:
    """Convert a time-zone-aware timestamp to a local timestamp in ``time_zone``."""
    micros = F.unix_micros(F.from_utc_timestamp(instant_col, time_zone))
    return local_time_literal(date(1970, 1, 1)) + micros * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
