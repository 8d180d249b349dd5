"""The three reporting tables that the dashboards read."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from lendmart.schemas import ADVISOR_MART, BRANCH_MART, DAILY_MART, TABLES
from lendmart.sources.jdbc import Database, JdbcTable
from lendmart.sources.ledger import TableMapping
from lendmart.sources.parquet import BY_DAY, BY_MONTH, ParquetTable
from lendmart.sources.table import SlicedTable


class Marts(NamedTuple):
    """Disbursements per day and branch, and the monthly portfolio per branch and per advisor."""

    daily: SlicedTable
    branch: SlicedTable
    advisor: SlicedTable

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Marts:
        """Return Parquet-backed marts under ``folder``, partitioned by the slice that each load overwrites."""
        return cls(
            ParquetTable(spark, f"{folder}/daily_mart", DAILY_MART, BY_DAY),
            ParquetTable(spark, f"{folder}/branch_mart", BRANCH_MART, BY_MONTH),
            ParquetTable(spark, f"{folder}/advisor_mart", ADVISOR_MART, BY_MONTH),
        )

    @classmethod
    def in_database(
        cls,
        database: Database,
        table_mappings: Mapping[str, TableMapping] | None = None,
    ) -> Marts:
        """Return JDBC-backed marts. Unmapped tables use their declared names."""

        def build_table(name: str, slice_column: str, split_column: str) -> JdbcTable:
            mapping = (table_mappings or {}).get(name, TableMapping(name))
            return JdbcTable(
                database,
                mapping.name,
                TABLES[name],
                slice_column,
                split_column,
                mapping.columns or {},
            )

        return cls(
            build_table("daily_mart", "business_date", "business_date"),
            build_table("branch_mart", "period", "period"),
            build_table("advisor_mart", "period", "advisor_id"),
        )
