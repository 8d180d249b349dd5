"""Portfolio arrears metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.arrears import overdue_balance
from lendmart.functions.money import safe_divide, total
from lendmart.functions.periods import to_month_number, to_period, period_to_month
from lendmart.operators.columns import union_by_name
from lendmart.plans.loans import filter_valid_key_balances
from lendmart.plans.portfolio import aggregate_portfolio
from lendmart.schemas import LOAN_KEY
from lendmart.sources.ledger import Ledger


def arrears_vs_targets(ledger: Ledger) -> DataFrame:
    """Compute arrears ratios per period at the 'advisor', 'branch' and 'total' levels.

    Targets are checked against the exact decimal sums rather than the floating-point ratios.
    """
    targets = {9: ledger.policy.arrears9_target, 31: ledger.policy.arrears31_target}
    overdue_measures = {f"overdue{days}": overdue_balance(days) for days in targets}
    grain = ["period", "branch_id", "advisor_id"]
    level = (
        F.when(F.grouping("branch_id") == 1, "total")
        .when(F.grouping("advisor_id") == 1, "branch")
        .otherwise("advisor")
    )
    return (
        aggregate_portfolio(ledger, grain, overdue_measures)
        .groupingSets([grain, grain[:2], grain[:1]], *grain)
        .agg(
            level.alias("level"),
            *[total(name).alias(name) for name in ("portfolio", *overdue_measures)],
        )
        .select(
            "period",
            "level",
            "branch_id",
            "advisor_id",
            "portfolio",
            *[
                safe_divide(f"overdue{days}", "portfolio").alias(f"arrears{days}_share")
                for days in targets
            ],
            *[
                (F.col(f"overdue{days}") <= F.col("portfolio") * F.lit(target)).alias(
                    f"meets{days}"
                )
                for days, target in targets.items()
            ],
        )
    )


def vintage_arrears(ledger: Ledger) -> DataFrame:
    """Compute the cumulative share of loans ever more than 30 days overdue, by grant month and loan age."""
    cohort = to_period("granted_at").alias("cohort")
    balances_with_age = (
        filter_valid_key_balances(ledger.table("balances"))
        .withColumn(
            "age_months", period_to_month("period") - to_month_number("granted_at")
        )
        .where(F.col("age_months") >= 0)
    )
    # Loans that were never more than 30 days overdue are counted under a null age.
    first_overdue_ages = (
        balances_with_age.groupBy(*LOAN_KEY)
        .agg(
            F.min(F.when(overdue_balance(31) > 0, F.col("age_months"))).alias(
                "age_months"
            )
        )
        .select(cohort, "age_months", F.lit(1).alias("loans"))
    )
    observed_ages = balances_with_age.select(
        cohort, "age_months", F.lit(0).alias("loans")
    )
    cohort_window = Window.partitionBy("cohort")
    return (
        union_by_name([first_overdue_ages, observed_ages])
        .groupBy("cohort", "age_months")
        .agg(F.sum("loans").alias("loans"))
        .select(
            "cohort",
            "age_months",
            F.sum("loans").over(cohort_window).alias("cohort_loans"),
            F.sum("loans")
            .over(cohort_window.orderBy(F.asc_nulls_last("age_months")))
            .alias("ever_late31"),
        )
        .dropna(subset=["age_months"])
        .withColumn("late_share", safe_divide("ever_late31", "cohort_loans"))
    )
