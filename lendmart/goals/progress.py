"""Reports comparing actual disbursements with goals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.money import AMOUNT_RANGE, or_zero, safe_divide, total
from lendmart.functions.periods import period_dates
from lendmart.goals.intake import (
    METRIC_COLUMNS,
    GOAL_KEY,
    get_current_goals,
    get_goals_by_branch_number,
)
from lendmart.operators.columns import union_by_name
from lendmart.operators.ordering import with_rank
from lendmart.plans.advisors import compute_advisor_weights
from lendmart.plans.disbursements import (
    daily_disbursements,
    aggregate_disbursements,
    aggregate_by_branch_number,
)
from lendmart.plans.portfolio import aggregate_portfolio
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger


def _loan_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("loan_count"), F.lit(0)).alias("loan_count"),
        total("loan_amount").alias("loan_amount"),
    ]


def _month_to_date_sum(metric: str) -> Column:
    return F.sum(metric).over(Window.partitionBy(GOAL_KEY).orderBy("business_date"))


def build_branch_scorecard(ledger: Ledger) -> DataFrame:
    """Combine disbursements, portfolio and goals for each branch and month present in any of them."""
    portfolio_df = aggregate_portfolio(ledger, ["period", "branch_number"])
    source_dfs = [
        aggregate_by_branch_number(ledger, ["period"]),
        portfolio_df.withColumnRenamed("branch_number", "branch_id"),
        get_goals_by_branch_number(ledger),
    ]
    return (
        union_by_name(source_dfs)
        .dropna(subset=["branch_id"])
        .groupBy(GOAL_KEY)
        .agg(
            *_loan_aggregates(),
            total("portfolio").alias("portfolio"),
            *[F.max(metric).alias(metric) for metric in METRIC_COLUMNS],
        )
        .withColumns(
            {
                "count_attainment": safe_divide("loan_count", "target_loans"),
                "amount_attainment": safe_divide("loan_amount", "target_amount"),
                "loans_per_advisor": safe_divide("loan_count", "advisor_count"),
            }
        )
        .drop("advisor_count")
    )


def compute_month_to_date_progress(ledger: Ledger) -> DataFrame:
    """Compute month-to-date disbursements and attainment per goal and day, including days without loans."""
    calendar_df = get_goals_by_branch_number(ledger).withColumn(
        "business_date", F.explode(period_dates("period"))
    )
    return (
        calendar_df.join(
            daily_disbursements(ledger), ["business_date", *GOAL_KEY], "left"
        )
        .withColumns(
            {
                "loan_count": F.coalesce("loan_count", F.lit(0)),
                "loan_amount": or_zero("loan_amount"),
            }
        )
        .withColumns(
            {
                "mtd_count": _month_to_date_sum("loan_count"),
                "mtd_amount": or_zero(_month_to_date_sum("loan_amount")),
            }
        )
        .withColumns(
            {
                "count_attainment": safe_divide("mtd_count", "target_loans"),
                "amount_attainment": safe_divide("mtd_amount", "target_amount"),
            }
        )
        .drop(*METRIC_COLUMNS)
    )


def find_reached_goals(ledger: Ledger, daily_df: DataFrame) -> DataFrame:
    """Find goals whose loan count target is met in ``daily_df``, with the grant date it was first met."""
    reached_on = F.when(
        F.col("so_far") >= F.col("target_loans"), F.col("business_date")
    )
    return (
        daily_df.join(get_goals_by_branch_number(ledger), GOAL_KEY)
        .withColumn("so_far", _month_to_date_sum("loan_count"))
        .groupBy(*GOAL_KEY, "target_loans")
        .agg(
            F.min(reached_on).alias("reached_on"),
            F.sum("loan_count").alias("loan_count"),
        )
        .dropna(subset=["reached_on"])
    )


def compute_advisor_productivity(ledger: Ledger) -> DataFrame:
    """Rank eligible advisors within each branch by monthly disbursements, including those with no loans.

    ``attainment`` is the disbursed amount relative to an equal share of the branch's goal.
    """
    grain = [*GOAL_KEY, "advisor_id"]
    disbursements_df = materialise(aggregate_disbursements(ledger, grain))
    periods = [
        period for (period,) in disbursements_df.select("period").distinct().collect()
    ]
    roster_df = compute_advisor_weights(ledger, ["branch_id", "advisor_id"]).select(
        F.explode(F.lit(periods).cast("array<string>")).alias("period"),
        "branch_id",
        "advisor_id",
    )
    metrics_df = materialise(
        union_by_name([disbursements_df, roster_df])
        .groupBy(grain)
        .agg(*_loan_aggregates())
    )
    return (
        with_rank(metrics_df, GOAL_KEY, "loan_amount", "branch_rank", AMOUNT_RANGE)
        .join(get_current_goals(ledger), GOAL_KEY, "left")
        .select(
            *grain,
            "loan_count",
            "loan_amount",
            F.col("branch_rank").cast("int"),
            safe_divide(
                F.col("loan_amount") * F.col("advisor_count"), "target_amount"
            ).alias("attainment"),
        )
    )
