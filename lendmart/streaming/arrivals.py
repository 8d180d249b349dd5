"""Landing table for streamed rows, partitioned so that each day can be read independently."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.schemas import DATE, LONG, extend_schema
from lendmart.sources.parquet import PartitionSpec, ParquetTable

BY_GRANT_DATE = PartitionSpec("grant_date")


class LandingTable:
    """A table of streamed loan records, partitioned by ``grant_date``.

    Each batch is merged into the affected partitions, so small files do not accumulate across batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.table = ParquetTable(
            spark,
            path,
            extend_schema(schema, batch_id=LONG, grant_date=DATE),
            BY_GRANT_DATE,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Write a batch idempotently and return the affected grant dates.

        Rows with a null ``granted_at`` are partitioned by their arrival date instead.
        """
        grant_date = F.coalesce(
            F.coalesce("granted_at", "recorded_at").cast("date"),
            F.lit(date(1970, 1, 1)),
        )
        new_df = batch_df.withColumns(
            {"batch_id": F.lit(batch_id), "grant_date": grant_date}
        )
        self.table.recover()
        days = self.table.partitions_of(new_df)
        existing_days = sorted(set(days) & set(self.table.partitions()))
        day_exists = F.array_contains(
            F.split(F.lit(" ".join(existing_days)), " "),
            F.col("grant_date").cast("string"),
        )
        if existing_days:
            is_other_batch = F.col("batch_id") != batch_id
            self.table.rewrite(
                lambda df: df.where(is_other_batch).unionByName(
                    new_df.where(day_exists)
                ),
                existing_days,
            )
        if len(existing_days) < len(days):
            self.table.replace_all(new_df.where(~day_exists), (), gather=True)
        return list(map(date.fromisoformat, days))

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing files in any other partition."""
        return self.table.read(days).drop("batch_id")
