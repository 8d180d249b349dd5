"""Verified Parquet snapshots of database source tables, partitioned for reading a single day or month."""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.money import total
from lendmart.functions.periods import PERIOD_PATTERN
from lendmart.operators.columns import require_columns
from lendmart.policy import DEFAULT_POLICY, Policy
from lendmart.schemas import LONG, MONEY_TOTAL, TABLES, make_schema
from lendmart.sources.folders import Folder
from lendmart.sources.jdbc import Database, quote_identifier, quote_table
from lendmart.sources.ledger import Ledger, TableMapping
from lendmart.sources.slices import (
    PARTITION_COLUMN_BY_SOURCE,
    PARTITION_SCHEMA,
    Slice,
    filter_by_slices,
)

log = logging.getLogger(__name__)

MIRRORED_TABLES = ("loans", "balances", "assignments", "users", "user_groups", "staff")
_PARTITION_COLUMN_BY_TABLE = {"loans": "grant_date", "balances": "period_month"}
_AMOUNT_COLUMN_BY_TABLE = {"loans": "amount", "balances": "balance"}
_CONTROL_TOTALS_SCHEMA = make_schema(row_count=LONG, money_total=MONEY_TOTAL)
_VERIFIED_MARKER_PREFIX = "_VERIFIED_"


class ControlTotalsMismatchError(RuntimeError):
    """A snapshot's control totals do not match the source database. The previous snapshot remains active."""


def _derive_partition_columns(name: str) -> dict[str, Column]:
    month = F.regexp_extract("period", rf"\A({PERIOD_PATTERN}) *\z", 1)
    source_exprs = {
        "granted_at": F.col("granted_at"),
        "recorded_at": F.col("recorded_at"),
        "period": month,
    }
    partition_exprs = {
        PARTITION_COLUMN_BY_SOURCE[column]: expr
        for column, expr in source_exprs.items()
        if column in TABLES[name].names
    }
    return {
        partition_column: expr.try_cast(PARTITION_SCHEMA[partition_column].dataType)
        for partition_column, expr in partition_exprs.items()
    }


class Mirror:
    """Table snapshots under ``folder``, with all source values unchanged.

    Each table has two slots. A refresh overwrites the inactive slot and writes a marker file after
    verification, so readers always see a complete snapshot, even if the refresh is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._root = Folder(spark, folder)

    def refresh(
        self, database: Database, name: str, mapping: TableMapping | None = None
    ) -> int:
        """Take a full snapshot of the declared table ``name`` and return its row count.

        Raises:
            MissingColumnsError: If the source table lacks a declared column.
            ControlTotalsMismatchError: If the row count or total amount differs from the source, e.g. due to concurrent writes.
        """
        mapping = mapping or TableMapping(name)
        df = Ledger.from_database(database, {name: mapping}).raw(name)
        require_columns(df, TABLES[name].names)
        df = df.withColumns(_derive_partition_columns(name))
        partition_columns = (
            [_PARTITION_COLUMN_BY_TABLE[name]]
            if name in _PARTITION_COLUMN_BY_TABLE
            else []
        )
        if partition_columns:
            df = df.hint("rebalance", *partition_columns).sortWithinPartitions(
                *partition_columns, "granted_at"
            )

        generation = self._generation(name) + 1
        slot = self._slot(name, generation)
        df.write.option("partitionOverwriteMode", "static").parquet(
            slot.path, "overwrite", partition_columns
        )
        snapshot_totals = tuple(self._open(name, slot).agg(*self._totals(name)).first())
        if snapshot_totals != (
            source_totals := self._source_totals(database, name, mapping)
        ):
            raise ControlTotalsMismatchError(
                f"{name}: the copy has rows and money {snapshot_totals}, the database {source_totals}"
            )
        slot.mark(f"{_VERIFIED_MARKER_PREFIX}{generation}")
        log.info("Mirrored %d rows of %s", snapshot_totals[0], name)
        return snapshot_totals[0]

    def scan(self, name: str, *slices: Slice) -> DataFrame:
        """Read the active snapshot, optionally filtered by ``slices``."""
        if not (generation := self._generation(name)):
            raise FileNotFoundError(f"{self._root.path} has no verified copy of {name}")
        return filter_by_slices(
            self._open(name, self._slot(name, generation)), slices
        ).drop(*PARTITION_SCHEMA.names)

    def ledger(self, policy: Policy = DEFAULT_POLICY) -> Ledger:
        """Return a ledger over the snapshots. The policy must list blocked users unless ``blocked_users`` is mirrored."""
        return Ledger(self.scan, policy)

    def control_totals(self, name: str) -> DataFrame:
        """Return a snapshot's row count and total amount per ``slice``: a grant date, a month, or null for other rows."""
        grant_date = F.col("grant_date").cast("string")
        month = F.lpad(F.col("period_month").cast("string"), 6, "0")
        slice_key = {"loans": grant_date, "balances": month}.get(
            name, F.lit(None).cast("string")
        )
        df = self._open(name, self._slot(name, self._generation(name)))
        return df.groupBy(
            F.lit(name).alias("table_name"), slice_key.alias("slice")
        ).agg(*self._totals(name))

    def _slot(self, name: str, generation: int) -> Folder:
        return self._root / name / str(generation % 2)

    def _generation(self, name: str) -> int:
        markers = [
            entry
            for slot in (0, 1)
            for entry in self._slot(name, slot).names(f"{_VERIFIED_MARKER_PREFIX}*")
        ]
        return max(
            (int(marker.removeprefix(_VERIFIED_MARKER_PREFIX)) for marker in markers),
            default=0,
        )

    def _open(self, name: str, slot: Folder) -> DataFrame:
        fields = [
            *TABLES[name],
            *(
                PARTITION_SCHEMA[partition_column]
                for partition_column in _derive_partition_columns(name)
            ),
        ]
        return self._spark.read.schema(
            make_schema(**{f.name: f.dataType for f in fields})
        ).parquet(slot.path)

    @staticmethod
    def _totals(name: str) -> list[Column]:
        money_total = (
            total(_AMOUNT_COLUMN_BY_TABLE[name])
            if name in _AMOUNT_COLUMN_BY_TABLE
            else F.lit(None).cast(MONEY_TOTAL)
        )
        return [F.count("*").alias("row_count"), money_total.alias("money_total")]

    @staticmethod
    def _source_totals(
        database: Database, name: str, mapping: TableMapping
    ) -> tuple[int, Decimal | None]:
        amount_expr = (
            quote_identifier(mapping.stored_name(_AMOUNT_COLUMN_BY_TABLE[name]))
            if name in _AMOUNT_COLUMN_BY_TABLE
            else "0"
        )
        aggregates = f'COUNT(*) AS "row_count", COALESCE(SUM(CAST({amount_expr} AS DECIMAL(28, 2))), 0) AS "money_total"'
        row_count, money_total = database.read_query(
            f"SELECT {aggregates} FROM {quote_table(mapping.name)}",
            _CONTROL_TOTALS_SCHEMA,
        ).first()
        return row_count, money_total if name in _AMOUNT_COLUMN_BY_TABLE else None
