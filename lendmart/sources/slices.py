"""Table slices: row filters that support partition pruning and predicate pushdown for each source type.

Spark does not push TIMESTAMP_NTZ filters down to Parquet, and outside UTC they are not pushed down to
a database either. A slice therefore also filters on any :data:`PARTITION_SCHEMA` columns in the table,
and can be rendered as a SQL predicate for JDBC sources.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lendmart.functions.periods import check_period
from lendmart.operators.columns import quoted
from lendmart.schemas import DATE, INT, make_schema

# Optional partition (or regular) columns of a source table, and the source column each must be consistent with.
PARTITION_SCHEMA = make_schema(grant_date=DATE, arrival_date=DATE, period_month=INT)
PARTITION_COLUMN_BY_SOURCE = {
    "granted_at": "grant_date",
    "recorded_at": "arrival_date",
    "period": "period_month",
}
ONE_MICROSECOND = timedelta(microseconds=1)


def jdbc_literal(value: date | datetime) -> str:
    """Format a date or local timestamp using the driver-independent JDBC escape syntax."""
    return (
        f"{{ts '{value.isoformat(' ')}'}}"
        if isinstance(value, datetime)
        else f"{{d '{value}'}}"
    )


def _sql_or(predicates: Iterable[str]) -> str:
    return "(" + (" OR ".join(predicates) or "1 = 0") + ")"


def _sql_in(expr: str, values: Iterable[str]) -> str:
    in_list = ", ".join(values)
    return f"{expr} IN ({in_list})" if in_list else "1 = 0"


def _jdbc_range_predicate(
    column: str, data_type: DataType, start: datetime, end: datetime
) -> str:
    """Build a range predicate. Timestamps use an exclusive upper bound, as lower-precision databases would round ``end`` up."""
    if isinstance(data_type, DateType):
        return f"{column} BETWEEN {jdbc_literal(start.date())} AND {jdbc_literal(end.date())}"
    predicates = [f"{column} IS NOT NULL"]
    if isinstance(data_type, TimestampType | TimestampNTZType):
        predicates += (
            [f"{column} >= {jdbc_literal(start)}"] if start > datetime.min else []
        )
        predicates += (
            [f"{column} < {jdbc_literal(end + ONE_MICROSECOND)}"]
            if end < datetime.max
            else []
        )
    return " AND ".join(predicates)


def _spark_range_predicate(column: str, start: datetime, end: datetime) -> str:
    return f"{column} >= TIMESTAMP_NTZ '{start}' AND {column} <= TIMESTAMP_NTZ '{end}'"


@dataclass(frozen=True)
class TimeRangeSlice:
    """Selects rows whose local timestamp ``column`` is between ``first`` and ``last``, inclusive."""

    column: str
    first: datetime = datetime.min
    last: datetime = datetime.max

    def exact(self) -> str:
        return _spark_range_predicate(quoted(self.column), self.first, self.last)

    def on_helper(self, partition_column: str) -> str:
        return f"{partition_column} >= DATE '{self.first.date()}' AND {partition_column} <= DATE '{self.last.date()}'"

    def in_database(self, column: str, data_type: DataType) -> str:
        return _jdbc_range_predicate(column, data_type, self.first, self.last)


@dataclass(frozen=True)
class DaySlice:
    """Selects rows whose local timestamp ``column`` falls on one of ``days``."""

    column: str
    days: Collection[date]

    def exact(self) -> str:
        column = quoted(self.column)
        range_predicate = _sql_or(
            _spark_range_predicate(column, *bounds) for bounds in self._ranges()
        )
        return (
            range_predicate
            if len(self.days) == 1
            else f"{range_predicate} AND {self.on_helper(f'date({column})')}"
        )

    def on_helper(self, partition_column: str) -> str:
        return _sql_in(partition_column, (f"DATE '{day}'" for day in sorted(self.days)))

    def in_database(self, column: str, data_type: DataType) -> str:
        return _sql_or(
            _jdbc_range_predicate(column, data_type, *bounds)
            for bounds in self._ranges()
        )

    def _ranges(self) -> Iterable[tuple[datetime, datetime]]:
        """Yield one range per month, so an outlier date does not force a scan of everything in between."""
        for _, month_days in itertools.groupby(
            sorted(self.days), lambda day: (day.year, day.month)
        ):
            days = list(month_days)
            yield datetime.combine(days[0], time.min), datetime.combine(
                days[-1], time.max
            )


@dataclass(frozen=True)
class MonthSlice:
    """Selects rows whose ``column`` is one of ``periods``, ignoring trailing padding.

    Includes a prefix match, which can be pushed down to files or indexes, unlike a comparison of trimmed values.
    """

    column: str
    periods: Collection[str]

    def __post_init__(self) -> None:
        for period in self.periods:
            check_period(period)

    def exact(self) -> str:
        column = quoted(self.column)
        return f"{self._prefixed(column)} AND {_sql_in(f'rtrim({column})', map(repr, sorted(self.periods)))}"

    def on_helper(self, partition_column: str) -> str:
        return _sql_in(partition_column, sorted(self.periods))

    def in_database(self, column: str, data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            return self._prefixed(column)
        return (
            self.on_helper(column)
            if isinstance(data_type, IntegralType)
            else f"{column} IS NOT NULL"
        )

    def _prefixed(self, column: str) -> str:
        return _sql_or(f"{column} LIKE '{period}%'" for period in sorted(self.periods))


Slice = TimeRangeSlice | DaySlice | MonthSlice


def filter_by_slices(df: DataFrame, slices: Iterable[Slice]) -> DataFrame:
    """Return exactly the rows that match all ``slices``."""
    predicates = []
    for slice_ in slices:
        predicates.append(slice_.exact())
        if (
            partition_column := PARTITION_COLUMN_BY_SOURCE.get(slice_.column)
        ) in df.columns:
            predicates.append(slice_.on_helper(partition_column))
    return df.where(" AND ".join(predicates)) if predicates else df
