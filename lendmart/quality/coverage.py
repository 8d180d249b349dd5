"""Coverage checks that identify records excluded from the reports and explain why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.money import or_zero, total
from lendmart.functions.periods import is_valid_period
from lendmart.operators.columns import all_not_null, union_by_name
from lendmart.operators.joins import build_lookup_table
from lendmart.operators.ordering import top_n_per_key
from lendmart.plans.advisors import (
    get_active_assignments,
    compute_advisor_weights,
    attribute_to_advisors,
    get_credit_groups,
    join_assignments,
    get_user_accounts,
    exclude_blocked_users,
)
from lendmart.plans.disbursements import (
    loan_count_and_amount_aggs,
    filter_grant_month_balances,
    is_reported_product,
    get_reported_loans,
    compute_loan_multiplicity,
)
from lendmart.schemas import LOAN_KEY
from lendmart.sources.ledger import Ledger

# Stages at which a loan can be excluded from the daily totals, in order. "counted" means it passed them all.
STAGES = (
    "product",
    "no_balance",
    "no_active_assignment",
    "no_user",
    "not_credit_group",
    "blocked",
    "counted",
)


def _max_stage_per_key(
    df: DataFrame, key_cols: list[str], default_stage: str
) -> DataFrame:
    """Return the maximum ``stage`` per key, treating null stages as ``default_stage``."""
    stage = F.coalesce("stage", F.lit(STAGES.index(default_stage)))
    return build_lookup_table(df, key_cols, F.max(stage).alias("stage"))


def disbursement_exclusions(ledger: Ledger) -> DataFrame:
    """Return the loan rows excluded from the daily totals, each with its exclusion reason.

    Stages are computed in reverse, from users to loans, and aggregated to one row per key at each
    step, so duplicate keys never cause join fan-out.
    """
    users = get_user_accounts(ledger)
    credit_users = users.join(get_credit_groups(ledger), "group_id", "left_semi")
    user_stage_dfs = [
        users,
        credit_users.withColumn("stage", F.lit(STAGES.index("blocked"))),
        exclude_blocked_users(credit_users, ledger).withColumn(
            "stage", F.lit(STAGES.index("counted"))
        ),
    ]
    stage_by_user = _max_stage_per_key(
        union_by_name(user_stage_dfs), ["advisor_id"], "not_credit_group"
    )
    assignments = get_active_assignments(ledger).join(
        stage_by_user, "advisor_id", "left"
    )
    stage_by_assignment = _max_stage_per_key(assignments, ["assignment_id"], "no_user")
    loan_assignments = filter_grant_month_balances(ledger.table("balances")).select(
        *LOAN_KEY, "assignment_id"
    )
    loan_assignments = join_assignments(
        loan_assignments, stage_by_assignment, ledger, "left"
    )
    stage_by_loan = _max_stage_per_key(
        loan_assignments, LOAN_KEY, "no_active_assignment"
    )

    stage_name = F.coalesce(F.get(F.lit(list(STAGES)), "stage"), F.lit("no_balance"))
    reason = F.when(is_reported_product(ledger), stage_name).otherwise("product")
    return (
        ledger.table("loans")
        .join(stage_by_loan, LOAN_KEY, "left")
        .select(*LOAN_KEY, "amount", reason.alias("reason"))
        .where(F.col("reason") != "counted")
    )


def portfolio_bridge(ledger: Ledger) -> DataFrame:
    """Reconcile the raw balance total with the reported portfolio for each period.

    ``reported = raw_total - not_positive - no_advisor - no_staff + multiplied``.
    """
    balance = F.col("balance")
    outstanding = F.col("owed")
    weight = F.col("weight")
    assignment_totals = (
        ledger.table("balances")
        .where(is_valid_period("period"))
        .groupBy("period", "assignment_id")
        .agg(total(balance).alias("raw"), total(balance, balance > 0).alias("owed"))
    )
    eligible_assignments = compute_advisor_weights(ledger, []).select(
        "assignment_id", F.lit(True).alias("advised")
    )
    return (
        assignment_totals.join(eligible_assignments, "assignment_id", "left")
        .join(
            compute_advisor_weights(ledger, [], staffed=True), "assignment_id", "left"
        )
        .groupBy("period")
        .agg(
            total("raw").alias("raw_total"),
            total(F.col("raw") - outstanding).alias("not_positive"),
            total(outstanding, F.col("advised").isNull()).alias("no_advisor"),
            total(outstanding, F.col("advised") & weight.isNull()).alias("no_staff"),
            total(outstanding * (weight - 1)).alias("multiplied"),
            total(outstanding * weight).alias("reported"),
        )
    )


def superseded_balances(ledger: Ledger) -> DataFrame:
    """Compute the portfolio overstatement caused by resent and corrected balances, per period and branch.

    The reports sum all rows for a loan and month. ``corrected`` includes only the latest record.
    """
    balances = ledger.table("balances").where(is_valid_period("period"))
    is_positive = F.col("balance") > 0
    has_key = all_not_null(LOAN_KEY)
    latest = top_n_per_key(
        balances.where(has_key),
        [*LOAN_KEY, "period"],
        ["recorded_at", "balance", "assignment_id"],
    )
    facts = [
        balances.where(is_positive).withColumns(
            {
                "reported": F.col("balance"),
                "corrected": F.when(~has_key, F.col("balance")),
            }
        ),
        latest.where(is_positive).withColumn("corrected", F.col("balance")),
    ]
    measures = ["reported", "corrected"]
    totals = attribute_to_advisors(
        union_by_name(facts), ledger, ["period", "branch_id"], measures, staffed=True
    )
    reported, corrected = map(or_zero, measures)
    return totals.withColumns(
        {
            "reported": reported,
            "corrected": corrected,
            "overstated": or_zero(reported - corrected),
        }
    )


def late_disbursements(ledger: Ledger) -> DataFrame:
    """Summarise late-arriving loans that a same-day run would miss, per day and branch.

    A loan is available once both its loan and balance records have arrived. To limit join fan-out, each
    side is pre-aggregated by loan and delay in days, and the balance side also by branch.
    """
    days_after_grant = F.greatest(F.datediff("recorded_at", "granted_at"), F.lit(0))
    grouped_loans = get_reported_loans(ledger).groupBy(
        *LOAN_KEY, days_after_grant.alias("loan_delay")
    )
    loan_multiplicity = compute_loan_multiplicity(
        ledger, ["branch_id"], balance_delay=days_after_grant
    )

    delay = F.greatest("loan_delay", "balance_delay")
    count, amount = (
        F.col(name) * F.col("times") for name in ("loan_count", "loan_amount")
    )
    return (
        grouped_loans.agg(*loan_count_and_amount_aggs())
        .join(loan_multiplicity, LOAN_KEY)
        .groupBy(F.col("granted_at").cast("date").alias("business_date"), "branch_id")
        .agg(
            F.sum(count).alias("loan_count"),
            F.sum(F.when(delay > 0, count).otherwise(0)).alias("late_count"),
            total(amount, delay > 0).alias("late_amount"),
            F.max(delay).alias("max_delay_days"),
        )
    )
