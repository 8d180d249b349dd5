"""Monthly outstanding balances, attributed to the advisor assigned to each loan in that month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.money import or_zero, safe_divide, total
from lendmart.functions.periods import is_valid_period, month_to_period, period_to_month
from lendmart.operators.ordering import window_by
from lendmart.plans.advisors import (
    compute_advisor_weights,
    attribute_to_advisors,
    eligible_advisors,
    join_assignments,
)
from lendmart.policy import Policy
from lendmart.schemas import LOAN_KEY, SHARE
from lendmart.sources.ledger import Ledger


def filter_outstanding_balances(balances: DataFrame) -> DataFrame:
    """Filter to portfolio rows: positive balances with a valid period."""
    return balances.where((F.col("balance") > 0) & is_valid_period("period"))


def portfolio_detail(ledger: Ledger) -> DataFrame:
    """Return the balance rows underlying the portfolio totals, with their advisor and branch."""
    advisor_cols = ["branch_id", "branch_code", "advisor_id"]
    advisors = eligible_advisors(ledger, staffed=True).select(
        "assignment_id", *advisor_cols
    )
    balance_cols = [*LOAN_KEY, "balance", "days_overdue"]
    balances = filter_outstanding_balances(ledger.table("balances")).select(
        "assignment_id", "period", *balance_cols
    )
    return join_assignments(balances, advisors, ledger).select(
        "period", *advisor_cols, *balance_cols
    )


def get_weighted_branch_balances(ledger: Ledger, columns: Sequence[str]) -> DataFrame:
    """Return the given ``columns`` of outstanding balances with their branch and ``weight``.

    A balance with k join matches in a branch is returned as one row with ``weight`` k.
    """
    balances = filter_outstanding_balances(ledger.table("balances")).select(
        "assignment_id", *columns
    )
    return join_assignments(
        balances, compute_advisor_weights(ledger, ["branch_id"], staffed=True), ledger
    )


def aggregate_portfolio(
    ledger: Ledger,
    group_cols: Sequence[str],
    extra_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum the balances of :func:`portfolio_detail` as ``portfolio``, grouped by ``group_cols``.

    ``extra_measures`` defines additional expressions over balance rows to sum in the same pass.
    """
    measures = {"portfolio": F.col("balance"), **(extra_measures or {})}
    facts = filter_outstanding_balances(ledger.table("balances")).withColumns(measures)
    totals = attribute_to_advisors(
        facts, ledger, group_cols, list(measures), staffed=True
    )
    return totals.withColumn("portfolio", or_zero("portfolio"))


def with_arrears_targets(totals: DataFrame, policy: Policy) -> DataFrame:
    """Rename ``portfolio`` to ``opening_portfolio`` and add the two target arrears ratios used by the marts."""
    return totals.withColumnRenamed("portfolio", "opening_portfolio").withColumns(
        {
            "opening_portfolio": or_zero("opening_portfolio"),
            "arrears9_target": F.lit(policy.arrears9_target).cast(SHARE),
            "arrears31_target": F.lit(policy.arrears31_target).cast(SHARE),
        }
    )


def advisor_portfolio(ledger: Ledger) -> DataFrame:
    """Return portfolio totals and arrears targets per period, advisor and branch."""
    return with_arrears_targets(
        aggregate_portfolio(ledger, ["period", "advisor_id", "branch_id"]),
        ledger.policy,
    )


def branch_portfolio(
    ledger: Ledger, advisor_totals: DataFrame | None = None
) -> DataFrame:
    """Return portfolio totals per period and branch, with target columns named after risk classes.

    Pass the output of :func:`advisor_portfolio` as ``advisor_totals`` to roll it up without rereading balances.
    """
    group_cols = ["period", "branch_id"]
    if advisor_totals is None:
        totals = aggregate_portfolio(ledger, group_cols)
    else:
        totals = advisor_totals.groupBy(group_cols).agg(
            F.sum("opening_portfolio").alias("portfolio")
        )
    return with_arrears_targets(totals, ledger.policy).withColumnsRenamed(
        {"arrears9_target": "cpp_target", "arrears31_target": "deficient_target"}
    )


def create_branch_view(
    ledger: Ledger, period: str, view_name: str = "branch_portfolio"
) -> DataFrame:
    """Create or replace a temp view of :func:`branch_portfolio` for ``period`` and return it."""
    return _create_view(branch_portfolio(ledger.in_periods([period])), view_name)


def create_advisor_view(
    ledger: Ledger, period: str, view_name: str = "advisor_portfolio"
) -> DataFrame:
    """Create or replace a temp view of :func:`advisor_portfolio` for ``period`` and return it."""
    return _create_view(advisor_portfolio(ledger.in_periods([period])), view_name)


def _create_view(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def branch_rule_impact(ledger: Ledger) -> DataFrame:
    """Break down each stored branch code's portfolio by reporting branch for each period."""
    group_cols = ["period", "branch_code", "branch_id"]
    branch_code_total = F.sum("portfolio").over(
        Window.partitionBy("period", "branch_code")
    )
    return (
        aggregate_portfolio(
            ledger, [*group_cols, "advisor_id"], {"balance_rows": F.lit(1)}
        )
        .groupBy(
            *group_cols,
            (~F.col("branch_id").eqNullSafe(F.col("branch_code"))).alias("reassigned"),
        )
        .agg(
            F.count("*").alias("advisors"),
            F.sum("balance_rows").alias("balance_rows"),
            total("portfolio").alias("portfolio"),
        )
        .withColumn("share", safe_divide("portfolio", branch_code_total))
    )


def _get_loan_movements(ledger: Ledger) -> DataFrame:
    """Return each loan's balance per month and branch, with its location in the previous and next month.

    ``before`` and ``after`` are 'here' (same branch), 'elsewhere' (another branch) or 'nowhere' (not in
    the portfolio). The windows process one row per loan, month and branch, regardless of duplicates.
    """
    monthly_balances = (
        get_weighted_branch_balances(ledger, [*LOAN_KEY, "period", "balance"])
        .groupBy(*LOAN_KEY, "branch_id", period_to_month("period").alias("month"))
        .agg(F.sum(F.col("balance") * F.col("weight")).alias("balance"))
    )
    loan_window = window_by(LOAN_KEY).orderBy("branch_id", "month")
    unbounded_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {"before": -1, "after": 1}
    adjacent_rows = {
        name: F.lead(F.struct("branch_id", "month"), offset).over(loan_window)
        for name, offset in offsets.items()
    }
    locations = {
        name: F.when(
            F.col(name) == F.struct("branch_id", F.col("month") + offset), "here"
        )
        .when(F.array_contains("months", F.col("month") + offset), "elsewhere")
        .otherwise("nowhere")
        for name, offset in offsets.items()
    }
    months = F.collect_list("month").over(unbounded_window)
    return monthly_balances.withColumns(
        {"months": months, **adjacent_rows}
    ).withColumns(locations)


def portfolio_movement(ledger: Ledger) -> DataFrame:
    """Compute each branch's month-over-month portfolio roll-forward.

    ``closing = opening + entered + moved_in - moved_out - exited + net_change``, where ``moved_in`` and
    ``moved_out`` are transfers between branches, and ``net_change`` is the balance change on retained loans.
    """
    grouped_movements = _get_loan_movements(ledger).groupBy(
        "month", "branch_id", "before", "after"
    )
    # Each balance is both its own month's closing balance and the next month's opening balance.
    balance_entries = F.array(
        F.struct(
            "month", F.lit(True).alias("closes"), F.col("before").alias("other_end")
        ),
        F.struct(
            (F.col("month") + 1).alias("month"),
            F.lit(False).alias("closes"),
            F.col("after").alias("other_end"),
        ),
    )
    is_closing = F.col("closes")
    adjacent_location = F.col("other_end")
    balance = F.col("balance")
    movement = (
        grouped_movements.agg(F.sum("balance").alias("balance"))
        .select("branch_id", "balance", F.inline(balance_entries))
        .groupBy(month_to_period("month").alias("period"), "branch_id")
        .agg(
            total(balance, ~is_closing).alias("opening"),
            total(balance, is_closing & (adjacent_location == "nowhere")).alias(
                "entered"
            ),
            total(balance, is_closing & (adjacent_location == "elsewhere")).alias(
                "moved_in"
            ),
            total(balance, ~is_closing & (adjacent_location == "elsewhere")).alias(
                "moved_out"
            ),
            total(balance, ~is_closing & (adjacent_location == "nowhere")).alias(
                "exited"
            ),
            total(
                F.when(is_closing, balance).otherwise(-balance),
                adjacent_location == "here",
            ).alias("net_change"),
            total(balance, is_closing).alias("closing"),
        )
    )
    period_window = Window.partitionBy("period")
    has_both_months = (F.max("opening").over(period_window) > 0) & (
        F.max("closing").over(period_window) > 0
    )
    return (
        movement.withColumn("comparable", has_both_months)
        .where("comparable")
        .drop("comparable")
    )
