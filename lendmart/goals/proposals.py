"""Fallback goals for branches whose managers have not submitted one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.branches import is_branch_code
from lendmart.functions.money import safe_divide
from lendmart.functions.periods import period_start
from lendmart.goals.intake import GOAL_KEY, get_current_goals
from lendmart.plans.advisors import compute_advisor_weights
from lendmart.plans.disbursements import aggregate_disbursements, filter_granted_before
from lendmart.schemas import MONEY
from lendmart.sources.ledger import Ledger

_MIN_STRETCH, _MAX_STRETCH = 1.0, 1.25
_AMOUNT_STEP = 100
# Exponential decay: the weight of a month with loans relative to the branch's next such month.
_DECAY_FACTOR = 0.7


def _ceil_at_least_one(value: Column) -> Column:
    """Round up to an integer of at least 1, ignoring floating-point noise."""
    return F.greatest(F.ceil(F.round(value, 6)), F.lit(1))


def propose_goals(ledger: Ledger, period: str) -> DataFrame:
    """Propose a goal for ``period`` for each branch that has advisors but no valid goal.

    The target loan count is the branch's monthly ``usual_loans`` times its ``stretch``, and the target
    amount is that count times its ``usual_size``. ``basis`` names the first available source:

    - 'lending': medians over all earlier months, which are robust to a single campaign or mistyped amount.
      The loan count median is weighted by recency. The stretch is the margin by which past goals exceeded
      actual loan counts, clamped between 0% and 25%.
    - 'goals': the branch's most recent prior goal.
    - 'staff': its ``advisor_count`` times the typical loans per advisor at the other branches.
    """
    goals_df = get_current_goals(ledger)
    staffing_df = (
        compute_advisor_weights(ledger, ["branch_id", "advisor_id"])
        .where(is_branch_code("branch_id"))
        .groupBy("branch_id")
        .agg(F.count_distinct("advisor_id").alias("advisor_count"))
    )
    latest_goal = F.max_by(
        F.struct("period", "target_loans", "target_amount"), "period"
    ).alias("goal")
    latest_goals_df = (
        goals_df.where(F.col("period") <= period).groupBy("branch_id").agg(latest_goal)
    )
    branches_df = staffing_df.join(
        _compute_branch_baselines(ledger, goals_df, period), "branch_id", "left"
    ).join(latest_goals_df, "branch_id", "left")

    # Branch codes have two digits, so this unpartitioned window holds at most 100 rows.
    global_window = Window.partitionBy()
    median_loans = F.col("lent")
    median_size = F.col("size")
    advisor_count = F.col("advisor_count")
    loans_per_advisor = safe_divide(
        F.sum(median_loans).over(global_window),
        F.sum(F.when(median_loans.isNotNull(), advisor_count)).over(global_window),
    )
    goal_loans = F.col("goal.target_loans")
    goal_size = safe_divide("goal.target_amount", "goal.target_loans")
    baselines_df = branches_df.withColumns(
        {
            "usual_loans": F.coalesce(
                median_loans, goal_loans, advisor_count * loans_per_advisor, F.lit(0.0)
            ),
            "usual_size": F.coalesce(
                median_size,
                goal_size,
                F.median(median_size).over(global_window),
                F.lit(0.0),
            ),
            "stretch": F.least(
                F.greatest("stretch", F.lit(_MIN_STRETCH)), F.lit(_MAX_STRETCH)
            ),
        }
    )
    target_loans = _ceil_at_least_one(F.col("usual_loans") * F.col("stretch"))
    target_amount = (
        _ceil_at_least_one(target_loans * F.col("usual_size") / _AMOUNT_STEP)
        * _AMOUNT_STEP
    )
    return baselines_df.where(~F.col("goal.period").eqNullSafe(period)).select(
        F.lit(period).alias("period"),
        "branch_id",
        target_loans.alias("target_loans"),
        target_amount.cast(MONEY).alias("target_amount"),
        "advisor_count",
        "usual_loans",
        "usual_size",
        "stretch",
        F.when(median_loans.isNotNull(), "lending")
        .when(goal_loans.isNotNull(), "goals")
        .otherwise("staff")
        .alias("basis"),
    )


def _compute_branch_baselines(
    ledger: Ledger, goals_df: DataFrame, period: str
) -> DataFrame:
    """Compute each branch's median monthly loans (``lent``), loan ``size`` and ``stretch`` before ``period``."""
    branch_window = Window.partitionBy("branch_id")
    cumulative_share = F.sum("weight").over(
        branch_window.orderBy("loan_count")
    ) / F.sum("weight").over(branch_window)
    return (
        aggregate_disbursements(
            filter_granted_before(ledger, period_start(period)), GOAL_KEY
        )
        .join(goals_df, GOAL_KEY, "left")
        .withColumn(
            "weight",
            _DECAY_FACTOR
            ** F.row_number().over(branch_window.orderBy(F.desc("period"))),
        )
        .withColumn("share", cumulative_share)
        .groupBy("branch_id")
        .agg(
            F.min(F.when(F.col("share") >= 0.5, F.col("loan_count"))).alias("lent"),
            F.median(safe_divide("loan_amount", "loan_count")).alias("size"),
            F.median(safe_divide("target_loans", "loan_count")).alias("stretch"),
        )
    )
