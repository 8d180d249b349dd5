"""Validation and storage of manually entered goals, which may be late, duplicated or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.functions.branches import parse_branch_number, is_branch_code
from lendmart.functions.periods import is_valid_period
from lendmart.loads.landing import upsert_latest
from lendmart.operators.columns import first_failed_check
from lendmart.operators.ordering import top_n_per_key
from lendmart.plans.disbursements import aggregate_disbursements
from lendmart.schemas import BRANCH_TARGETS, TEXT, extend_schema
from lendmart.sources.ledger import Ledger
from lendmart.sources.parquet import ParquetTable

GOALS_SCHEMA = StructType(
    [column for column in BRANCH_TARGETS if column.name != "remark"]
)
REJECTED_GOALS_SCHEMA = extend_schema(BRANCH_TARGETS, reject_reason=TEXT)

GOAL_KEY = ["period", "branch_id"]
METRIC_COLUMNS = ["target_loans", "target_amount", "advisor_count"]
_VERSION_COLUMNS = ["received_at", "target_id"]


def validate_goal_entries(entries_df: DataFrame) -> DataFrame:
    """Trim the key columns and add ``reject_reason``, which is null for valid goals."""
    checks = {
        "bad_period": is_valid_period("period"),
        "bad_branch": is_branch_code("branch_id"),
        **{f"bad_{metric}": F.col(metric) > 0 for metric in METRIC_COLUMNS},
    }
    trimmed_df = entries_df.withColumns({name: F.rtrim(name) for name in GOAL_KEY})
    return trimmed_df.withColumn("reject_reason", first_failed_check(checks))


def get_current_goals(ledger: Ledger) -> DataFrame:
    """Return the latest valid entry per period and branch. Invalid revisions are ignored."""
    valid_df = validate_goal_entries(ledger.raw("branch_targets")).where(
        F.col("reject_reason").isNull()
    )
    return top_n_per_key(valid_df, GOAL_KEY, _VERSION_COLUMNS).select(
        *GOAL_KEY, *METRIC_COLUMNS
    )


def get_goals_by_branch_number(ledger: Ledger) -> DataFrame:
    """Return :func:`get_current_goals` with an integer ``branch_id`` to match the daily mart."""
    return get_current_goals(ledger).withColumn(
        "branch_id", parse_branch_number("branch_id")
    )


def upsert_goals(
    entries_df: DataFrame, goals_table: ParquetTable, quarantine_table: ParquetTable
) -> None:
    """Upsert a batch's valid entries into the goals table and quarantine the invalid ones."""
    validated_df = validate_goal_entries(entries_df)
    is_valid = F.col("reject_reason").isNull()
    upsert_latest(
        quarantine_table, validated_df.where(~is_valid), ["target_id"], _VERSION_COLUMNS
    )
    upsert_latest(goals_table, validated_df.where(is_valid), GOAL_KEY, _VERSION_COLUMNS)


def find_missing_goals(ledger: Ledger) -> DataFrame:
    """Find branches that disbursed loans in a month but submitted no goal for it, or only invalid ones."""
    disbursements_df = (
        aggregate_disbursements(ledger, [*GOAL_KEY, "advisor_id"])
        .where(is_branch_code("branch_id"))
        .groupBy(GOAL_KEY)
        .agg(F.sum("loan_count").alias("loan_count"), F.count("*").alias("advisors"))
    )
    submissions_df = (
        validate_goal_entries(ledger.raw("branch_targets"))
        .groupBy(GOAL_KEY)
        .agg(F.bool_or(F.col("reject_reason").isNull()).alias("usable"))
    )
    reason = first_failed_check(
        {"not_sent": F.col("usable").isNotNull(), "invalid": F.col("usable")}
    )
    return (
        disbursements_df.join(submissions_df, GOAL_KEY, "left")
        .select(*GOAL_KEY, reason.alias("reason"), "loan_count", "advisors")
        .dropna(subset=["reason"])
    )
