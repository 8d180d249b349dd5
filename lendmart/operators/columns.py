"""Column mapping, casting and validation between source and target tables.

Whole-table projections use SQL expression strings, which need far fewer JVM calls than ``Column``s.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Error message prefix for a null in a required column. The column name is appended.
MISSING_VALUE_MESSAGE = "a row has no usable"


class MissingColumnsError(ValueError):
    """Raised when a mapping or schema references columns missing from the DataFrame."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted_column(name: str) -> Column:
    return F.col(quoted(name))


def require_columns(df: DataFrame, column_names: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has all the named columns."""
    existing_columns = df.columns
    missing_columns = [name for name in column_names if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(f"missing columns: {', '.join(missing_columns)}")


def trim_padding(df: DataFrame) -> DataFrame:
    """Strip trailing spaces from every string column, preserving tabs and leading spaces as data."""
    columns = [(quoted(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        [f"rtrim({c}) AS {c}" if dtype == "string" else c for c, dtype in columns]
    )


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, in mapping order.

    All renames are applied in one projection, so a mapping may swap two names or reuse one.
    """
    require_columns(df, mapping)
    if len(set(mapping.values())) < len(mapping):
        raise ValueError(f"two columns are mapped to the same name in {dict(mapping)}")
    return df.selectExpr(
        [
            f"{quoted(old_name)} AS {quoted(new_name)}"
            for old_name, new_name in mapping.items()
        ]
    )


def _build_cast_sql(field: StructField) -> str:
    return f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    require_columns(df, schema.names)
    return df.selectExpr(
        [f"{_build_cast_sql(field)} AS {quoted(field.name)}" for field in schema]
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast like :func:`cast_to_schema`, but fail at execution time on a null in a non-nullable column."""

    def build_checked_cast(field: StructField) -> str:
        message = text_literal(f"{MISSING_VALUE_MESSAGE} {field.name}")
        return (
            _build_cast_sql(field)
            if field.nullable
            else f"coalesce({_build_cast_sql(field)}, raise_error({message}))"
        )

    require_columns(df, schema.names)
    return df.selectExpr(
        [f"{build_checked_cast(field)} AS {quoted(field.name)}" for field in schema]
    )


def require_value(df: DataFrame, name: str, value: object) -> DataFrame:
    """Add a check that fails at execution time if column ``name`` differs from ``value`` in any row."""
    error_expr = F.raise_error(f"a row lies outside {name} = {value}")
    return df.withColumn(
        name,
        F.when(_quoted_column(name) == value, _quoted_column(name)).otherwise(
            error_expr
        ),
    )


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return reduce(
        operator.and_, [_quoted_column(name).isNotNull() for name in column_names]
    )


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *[F.when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
