"""Report queries over a directory of Parquet tables. Each takes a SparkSession and the directory path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.defaults import DEFAULT_REPORT_PERIOD
from lendmart.plans import advisors, disbursements, estimates, loans, portfolio
from lendmart.policy import DEFAULT_POLICY, Policy
from lendmart.sources.ledger import Ledger


def eligible_advisors(spark: SparkSession, folder: str) -> DataFrame:
    """Return active credit advisor assignments with their reporting branch."""
    advisors_df = advisors.eligible_advisors(Ledger.from_folder(spark, folder))
    return advisors_df.select("assignment_id", "advisor_id", "branch_id", "person_id")


def resolve_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each assignment's reporting branch, as both a string and a number."""
    return advisors.resolve_assignments(Ledger.from_folder(spark, folder))


def branch_portfolio_view(
    spark: SparkSession,
    folder: str,
    period: str = DEFAULT_REPORT_PERIOD,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Register and return the ``branch_portfolio`` view: one month's portfolio and arrears targets per branch."""
    return portfolio.create_branch_view(
        Ledger.from_folder(spark, folder, policy), period
    )


def advisor_portfolio_view(
    spark: SparkSession,
    folder: str,
    period: str = DEFAULT_REPORT_PERIOD,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Register and return the ``advisor_portfolio`` view: one month's portfolio and targets per advisor and branch."""
    return portfolio.create_advisor_view(
        Ledger.from_folder(spark, folder, policy), period
    )


def daily_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the loan count and amount per day and branch directly from the source tables."""
    return disbursements.daily_disbursements(Ledger.from_folder(spark, folder))


def disbursement_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return loan-level detail for the daily totals, including advisor and branch."""
    return disbursements.disbursement_detail(Ledger.from_folder(spark, folder))


def latest_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent disbursements per branch and overall."""
    return disbursements.latest_disbursements(Ledger.from_folder(spark, folder))


def disbursement_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate disbursements and borrower counts over a cube of month, branch and product."""
    return disbursements.disbursement_subtotals(Ledger.from_folder(spark, folder))


def portfolio_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return balance-level detail for the portfolio totals, including advisor and branch."""
    return portfolio.portfolio_detail(Ledger.from_folder(spark, folder))


def branch_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the portfolio amount that branch rules remap from source codes to reporting branches."""
    return portfolio.branch_rule_impact(Ledger.from_folder(spark, folder))


def portfolio_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each branch's monthly portfolio change into entries, exits, transfers and repayments."""
    return portfolio.portfolio_movement(Ledger.from_folder(spark, folder))


def loan_month_snapshot(
    spark: SparkSession, folder: str, period: str = DEFAULT_REPORT_PERIOD
) -> DataFrame:
    """Join each loan to its balance for the given month and compute the amount repaid."""
    return loans.loan_month_snapshot(Ledger.from_folder(spark, folder), period)


def loan_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's assignment history with start and end months."""
    return loans.loan_assignment_history(Ledger.from_folder(spark, folder))


def approx_active_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and year-to-date distinct borrower counts per branch."""
    return estimates.estimate_active_borrowers(Ledger.from_folder(spark, folder))


def approx_loan_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate loan size quantiles per branch and month."""
    return estimates.estimate_loan_size_quantiles(Ledger.from_folder(spark, folder))


def approx_heavy_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Find assignments that account for at least 0.1% of the rows in ``balances``."""
    return estimates.find_frequent_assignments(Ledger.from_folder(spark, folder))
