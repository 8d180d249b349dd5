"""A storage-agnostic interface to the lender's source tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendmart.operators.columns import cast_to_schema, map_columns, trim_padding
from lendmart.policy import DEFAULT_POLICY, Policy
from lendmart.schemas import TABLES
from lendmart.sources.jdbc import Database
from lendmart.sources.parquet import read_table
from lendmart.sources.slices import (
    PARTITION_SCHEMA,
    ONE_MICROSECOND,
    MonthSlice,
    Slice,
    TimeRangeSlice,
    filter_by_slices,
)

# Default partition columns for JDBC reads of growing tables. The settings can override them.
_JDBC_PARTITION_COLUMNS = {
    "loans": "granted_at",
    "balances": "granted_at",
    "assignments": "assignment_id",
    "users": "user_id",
    "staff": "person_id",
}


@dataclass(frozen=True)
class TableMapping:
    """Mapping from a declared table to its physical table in a catalog or database.

    Attributes:
        name: Qualified name of the physical table.
        columns: Mapping from declared to physical column names. Columns missing from a source table
            may be omitted, in which case only jobs that do not need them can use it. May also include
            the date or month columns of :data:`~lendmart.sources.slices.PARTITION_SCHEMA`.
        split_column: Physical column used to partition large JDBC reads.
    """

    name: str
    columns: Mapping[str, str] | None = None
    split_column: str | None = None

    def stored_name(self, column: str | None) -> str | None:
        """Return the physical name of a declared column, or ``None`` if the table lacks it."""
        return column if self.columns is None else self.columns.get(column)

    def declared(
        self, df: DataFrame, schema: StructType, slices: Collection[Slice] = ()
    ) -> DataFrame:
        """Rename and cast columns to the declared schema, then filter by ``slices``."""
        full_schema = StructType(schema.fields + PARTITION_SCHEMA.fields)
        if self.columns is None:
            column_names = [
                name
                for name in full_schema.names
                if name in schema.names or name in df.columns
            ]
        else:
            column_names = list(self.columns)
            df = map_columns(
                df,
                {physical_name: name for name, physical_name in self.columns.items()},
            )
        return _filter_and_drop_partition_columns(
            cast_to_schema(
                df, StructType([full_schema[name] for name in column_names])
            ),
            slices,
        )


def _filter_and_drop_partition_columns(
    df: DataFrame, slices: Collection[Slice]
) -> DataFrame:
    return filter_by_slices(df, slices).drop(*PARTITION_SCHEMA.names)


@dataclass(frozen=True)
class Ledger:
    """The source tables and their reporting policy.

    Attributes:
        scan: Takes a declared table name and any number of slices, and returns the matching raw rows.
            It is called on every access, so long-running jobs see newly arrived rows.
    """

    scan: Callable[..., DataFrame]
    policy: Policy = DEFAULT_POLICY

    @classmethod
    def from_tables(
        cls, load_table: Callable[[str], DataFrame], policy: Policy = DEFAULT_POLICY
    ) -> Ledger:
        """Create a ledger from ``load_table``, which maps a table name to a DataFrame with the declared columns."""
        return cls(
            lambda name, *slices: _filter_and_drop_partition_columns(
                load_table(name), slices
            ),
            policy,
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        policy: Policy = DEFAULT_POLICY,
        verify: bool = True,
    ) -> Ledger:
        """Create a ledger from ``<folder>/<name>.parquet`` tables. ``verify`` requires all declared columns."""
        return cls(partial(read_table, spark, folder, verify=verify), policy)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        table_mappings: Mapping[str, TableMapping],
        policy: Policy = DEFAULT_POLICY,
    ) -> Ledger:
        """Create a ledger from Spark catalog tables or views. Unmapped tables use their declared names."""

        def scan(name: str, *slices: Slice) -> DataFrame:
            mapping = table_mappings.get(name, TableMapping(name))
            return mapping.declared(spark.table(mapping.name), TABLES[name], slices)

        return cls(scan, policy)

    @classmethod
    def from_database(
        cls,
        database: Database,
        table_mappings: Mapping[str, TableMapping],
        policy: Policy = DEFAULT_POLICY,
    ) -> Ledger:
        """Create a ledger from database tables or views. Unmapped tables use their declared names."""

        def scan(name: str, *slices: Slice) -> DataFrame:
            mapping = table_mappings.get(name, TableMapping(name))
            split_column = mapping.split_column or mapping.stored_name(
                _JDBC_PARTITION_COLUMNS.get(name)
            )
            source_slices = [
                replace(
                    slice_, column=mapping.stored_name(slice_.column) or slice_.column
                )
                for slice_ in slices
            ]
            return mapping.declared(
                database.read_table(mapping.name, split_column, source_slices),
                TABLES[name],
                slices,
            )

        return cls(scan, policy)

    def raw(self, name: str) -> DataFrame:
        """Read a table with its values as stored."""
        return self.scan(name)

    def table(self, name: str) -> DataFrame:
        """Read a table for reporting, with padding trimmed from string columns."""
        return trim_padding(self.raw(name))

    def with_table(self, name: str, df: DataFrame) -> Ledger:
        """Return a ledger with table ``name`` replaced by ``df``."""
        return self._changed(
            [name], lambda _, *slices: _filter_and_drop_partition_columns(df, slices)
        )

    def where(self, condition: Column, *table_names: str) -> Ledger:
        """Return a ledger that filters the given tables on their raw values at scan time."""
        return self._changed(
            table_names, lambda name, *slices: self.scan(name, *slices).where(condition)
        )

    def sliced(self, slice_: Slice, *table_names: str) -> Ledger:
        """Return a ledger that pushes ``slice_`` down to the source when scanning the given tables."""
        return self._changed(
            table_names, lambda name, *slices: self.scan(name, slice_, *slices)
        )

    def in_periods(self, periods: Collection[str]) -> Ledger:
        """Return a ledger with balances restricted to the given months."""
        return self.sliced(MonthSlice("period", periods), "balances")

    def as_of(self, cutoff: datetime) -> Ledger:
        """Return a ledger with loans and balances restricted to those recorded before ``cutoff``."""
        return self.sliced(
            TimeRangeSlice("recorded_at", last=cutoff - ONE_MICROSECOND),
            "loans",
            "balances",
        )

    def since(self, cutoff: datetime) -> Ledger:
        """Return a ledger with loans and balances restricted to those recorded at or after ``cutoff``."""
        return self.sliced(
            TimeRangeSlice("recorded_at", first=cutoff), "loans", "balances"
        )

    def _changed(
        self, table_names: Collection[str], scan: Callable[..., DataFrame]
    ) -> Ledger:
        return replace(
            self,
            scan=lambda name, *slices: (scan if name in table_names else self.scan)(
                name, *slices
            ),
        )
