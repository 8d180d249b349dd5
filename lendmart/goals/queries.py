"""Goal reports over a folder of Parquet tables. Each takes a SparkSession and the folder path."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.defaults import NEXT_PERIOD, PERIOD_START
from lendmart.functions.periods import local_time_literal
from lendmart.goals import intake, progress, proposals
from lendmart.sources.ledger import Ledger
from lendmart.sources.parquet import ParquetTable, read_table


def upsert_branch_targets(
    spark: SparkSession, folder: str, second_batch_from: datetime = PERIOD_START
) -> DataFrame:
    """Upsert branch targets in two batches and return the latest valid goal per month and branch."""
    targets_df = read_table(spark, folder, "branch_targets")
    goals_table = ParquetTable.scratch(spark, "goals", intake.GOALS_SCHEMA)
    quarantine_table = ParquetTable.scratch(
        spark, "rejected_goals", intake.REJECTED_GOALS_SCHEMA
    )
    in_first_batch = F.col("received_at") < local_time_literal(second_batch_from)
    for batch_df in (
        targets_df.where(in_first_batch),
        targets_df.where(~in_first_batch),
    ):
        intake.upsert_goals(batch_df, goals_table, quarantine_table)
    return goals_table.read().select(
        *intake.GOAL_KEY, *intake.METRIC_COLUMNS, "target_id"
    )


def missing_branch_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return branches with disbursements but no valid goals in a month, so their managers can be reminded."""
    return intake.find_missing_goals(Ledger.from_folder(spark, folder))


def propose_branch_targets(
    spark: SparkSession, folder: str, period: str = NEXT_PERIOD
) -> DataFrame:
    """Propose goals for branches that have none for ``period``, based on past goals, lending and staffing."""
    return proposals.propose_goals(Ledger.from_folder(spark, folder), period)


def branch_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's monthly disbursements and portfolio balance alongside its goals."""
    return progress.build_branch_scorecard(Ledger.from_folder(spark, folder))


def month_to_date_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's month-to-date disbursements against its goals for every calendar day."""
    return progress.compute_month_to_date_progress(Ledger.from_folder(spark, folder))


def advisor_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank advisors within their branch by monthly lending and compare each to an equal share of the branch goal."""
    return progress.compute_advisor_productivity(Ledger.from_folder(spark, folder))
