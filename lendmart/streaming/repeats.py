"""Detect duplicate loans, which are double-counted in the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from lendmart.loads.landing import upsert_latest
from lendmart.operators.columns import trim_padding
from lendmart.schemas import (
    LOAN_KEY_SCHEMA,
    LOAN_KEY,
    TIMESTAMP_NTZ,
    LONG,
    extend_schema,
)
from lendmart.sources.parquet import BY_GRANT_MONTH, ParquetTable
from lendmart.streaming.feeds import start_stream

DUPLICATE_LOANS_SCHEMA = extend_schema(
    LOAN_KEY_SCHEMA,
    copies=LONG,
    first_recorded_at=TIMESTAMP_NTZ,
    last_recorded_at=TIMESTAMP_NTZ,
    conflicting=BooleanType(),
)


def find_duplicate_loans(loans: DataFrame) -> DataFrame:
    """Return duplicate loans in a batch or streaming DataFrame, flagging those with conflicting terms."""
    terms = F.struct("amount", "product_type")
    return (
        trim_padding(loans)
        .dropna(subset=LOAN_KEY)
        .groupBy(*LOAN_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
            (F.min(terms) != F.max(terms)).alias("conflicting"),
        )
        .where(F.col("copies") > 1)
    )


class DuplicateLoanStream:
    """Maintains the ``repeats`` table of duplicate loans under ``folder``.

    A duplicate may arrive at any time after the original, so the state keeps one fixed-size entry per loan.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.repeats = ParquetTable(
            spark, f"{folder}/repeated_loans", DUPLICATE_LOANS_SCHEMA, BY_GRANT_MONTH
        )

    def start(self, loans: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``loans``, resuming from the checkpoint if one exists."""
        return start_stream(
            find_duplicate_loans(loans),
            self.folder,
            self.apply_batch,
            interval,
            "update",
        )

    def apply_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert loans with new duplicates. The row with the highest ``copies`` count is the latest."""
        upsert_latest(self.repeats, updates_df, LOAN_KEY, ["copies"])
