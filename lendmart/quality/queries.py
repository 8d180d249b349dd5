"""Data quality checks over a directory of Parquet tables. Each takes a SparkSession and the directory path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.plans import disbursements
from lendmart.quality import coverage, drift, keys
from lendmart.sources.ledger import Ledger
from lendmart.sources.parquet import read_table


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate keys in each source table."""
    return keys.source_key_audit(Ledger.from_folder(spark, folder))


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that report joins would drop or duplicate, per foreign key relationship."""
    return keys.broken_references(Ledger.from_folder(spark, folder))


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each loan's monthly balance snapshots, which understate the portfolio."""
    return keys.snapshot_gaps(Ledger.from_folder(spark, folder))


def disbursement_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loans excluded from the daily totals, each with its exclusion reason."""
    return coverage.disbursement_exclusions(Ledger.from_folder(spark, folder))


def portfolio_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each month's raw balance total with the reported portfolio."""
    return coverage.portfolio_bridge(Ledger.from_folder(spark, folder))


def superseded_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the portfolio overstatement caused by resent and corrected balances, per month and branch."""
    return coverage.superseded_balances(Ledger.from_folder(spark, folder))


def unplaced_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loans that block a daily load, with the advisor whose branch code is invalid."""
    return disbursements.find_invalid_branch_disbursements(
        Ledger.from_folder(spark, folder)
    )


def late_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise disbursements that same-day runs miss because the loan or balance arrives after midnight."""
    return coverage.late_disbursements(Ledger.from_folder(spark, folder))


def daily_mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days and branches in the daily mart that need a reload."""
    daily_mart = read_table(spark, folder, "daily_mart")
    return drift.daily_mart_drift(Ledger.from_folder(spark, folder), daily_mart)


def advisor_mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the advisors and months whose stored portfolio would change on reload."""
    advisor_mart = read_table(spark, folder, "advisor_mart")
    return drift.advisor_mart_drift(Ledger.from_folder(spark, folder), advisor_mart)


def mart_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the monthly totals of the two portfolio marts with each other and with the source."""
    marts = [
        read_table(spark, folder, name) for name in ("branch_mart", "advisor_mart")
    ]
    return drift.mart_totals_check(Ledger.from_folder(spark, folder), *marts)
