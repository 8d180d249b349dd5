"""Landing tables for source data: incremental appends, validation and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.periods import business_now, is_valid_period, local_time_literal
from lendmart.operators.columns import (
    all_not_null,
    cast_to_schema,
    first_failed_check,
    trim_padding,
)
from lendmart.operators.ordering import top_n_per_key
from lendmart.plans.loans import filter_valid_key_balances
from lendmart.schemas import (
    BALANCES,
    BOOLEAN,
    INT,
    LOAN_KEY,
    LOANS,
    TEXT,
    extend_schema,
)
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger
from lendmart.sources.parquet import PartitionSpec, ParquetTable
from lendmart.sources.slices import ONE_MICROSECOND, TimeRangeSlice, filter_by_slices

LOAN_COPY_SCHEMA = extend_schema(LOANS, postdated=BOOLEAN, run_no=INT)
RUN_LAYOUT = PartitionSpec("run_no")

REJECTED_BALANCES_SCHEMA = extend_schema(BALANCES, reject_reason=TEXT)
VALID_PERIOD_LAYOUT = PartitionSpec("period")


def append_incremental_loans(
    ledger: Ledger, target: ParquetTable, run_no: int, cutoff: datetime | None = None
) -> int:
    """Append loans not ingested by an earlier run to ``target`` and return the row count.

    ``target`` must be partitioned by :data:`RUN_LAYOUT`, and run numbers must increase. Each run commits
    one new partition atomically, and the watermark is the target's latest ``recorded_at``. The data and
    the watermark therefore stay consistent, and reruns are idempotent.

    Rows recorded after ``cutoff`` (default: the current local time) are appended as ``postdated``. They do
    not advance the watermark, and later runs exclude them. On a live source, set ``cutoff`` slightly in
    the past so that no row can still arrive with an earlier ``recorded_at``.
    """
    target.recover()
    runs = sorted(map(int, target.partitions()), reverse=True)
    if (
        runs
        and run_no <= runs[0]
        and not target.read(run for run in runs if run >= run_no).isEmpty()
    ):
        return 0
    run_watermarks = (
        target.read([run]).where("NOT postdated").agg(F.max("recorded_at")).first()[0]
        for run in runs
    )
    watermark = next(filter(None, run_watermarks), None)
    slices = (
        [TimeRangeSlice("recorded_at", first=watermark + ONE_MICROSECOND)]
        if watermark
        else []
    )
    new_df = ledger.scan("loans", *slices)
    ingested_df = filter_by_slices(target.read().where("postdated"), slices)
    if not ingested_df.isEmpty():
        new_df = new_df.exceptAll(ingested_df.select(new_df.columns))
    is_postdated = F.col("recorded_at") > local_time_literal(cutoff or business_now())
    return target.replace_slice(
        new_df.withColumns({"postdated": is_postdated, "run_no": F.lit(run_no)}), run_no
    )


def reject_reason() -> Column:
    """Return the reject reason for a trimmed balances row, or null. Zero and negative balances are valid."""
    return first_failed_check(
        {
            "null_key": all_not_null(LOAN_KEY),
            "bad_period": is_valid_period("period"),
            "null_assignment": F.col("assignment_id").isNotNull(),
            "null_balance": F.col("balance").isNotNull(),
        }
    )


def land_balances(
    raw_df: DataFrame, valid_table: ParquetTable, quarantine_table: ParquetTable
) -> tuple[int, int]:
    """Overwrite the two tables with the valid and rejected rows of ``raw_df`` and return both row counts."""
    validated_df = trim_padding(cast_to_schema(raw_df, BALANCES)).withColumn(
        "reject_reason", reject_reason()
    )
    is_valid = F.col("reject_reason").isNull()
    # Each task produces only a few rejects, so rebalance to avoid writing one small file per task.
    rejected_df = validated_df.where(~is_valid).hint("rebalance")
    return valid_table.replace_all(
        validated_df.where(is_valid)
    ), quarantine_table.replace_all(rejected_df)


def upsert_latest(
    table: ParquetTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> list[str]:
    """Upsert a batch, keeping the existing or incoming row with the highest ``order_by`` values per key.

    The upsert is idempotent and independent of batch order. The table's partition must be derivable
    from the key. Only the affected partitions are rewritten, and their values are returned.
    The batch is evaluated once.
    """

    def merge(updates_df: DataFrame, partitions: list[str]) -> None:
        table.rewrite(
            lambda existing_df: top_n_per_key(
                existing_df.union(updates_df), keys, order_by
            ),
            partitions,
        )

    incoming_df = cast_to_schema(batch_df, table.schema)
    table.recover()
    if not table.partitions():
        # An empty table has no rows to look up, so the affected partitions can be listed after the write.
        merge(incoming_df, [])
        return table.partitions()
    incoming_df = materialise(incoming_df)
    affected_partitions = table.partitions_of(incoming_df)
    if affected_partitions:
        merge(incoming_df, affected_partitions)
    return affected_partitions


def merge_current_balances(table: ParquetTable, raw_df: DataFrame) -> None:
    """Upsert each loan's latest balance. A late-arriving row for an older month never overwrites a newer one."""
    order_by = ["period", "recorded_at", "balance", "days_overdue", "assignment_id"]
    upsert_latest(
        table, filter_valid_key_balances(trim_padding(raw_df)), LOAN_KEY, order_by
    )
