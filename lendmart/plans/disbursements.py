"""Disbursement reports, attributing each loan to the advisor assigned to it in its grant month."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.branches import parse_branch_number
from lendmart.functions.money import or_zero, total
from lendmart.functions.periods import to_period, distinct_periods
from lendmart.operators.columns import union_by_name
from lendmart.operators.joins import join_dimension, build_lookup_table
from lendmart.operators.ordering import top_n_per_key, window_by
from lendmart.plans.advisors import (
    compute_advisor_weights,
    attribute_to_advisors,
    eligible_advisors,
    join_assignments,
)
from lendmart.schemas import LOAN_KEY
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger
from lendmart.sources.slices import ONE_MICROSECOND, DaySlice, TimeRangeSlice


def filter_granted_on(ledger: Ledger, days: Collection[date]) -> Ledger:
    """Restrict the ledger to the data needed for disbursements on ``days``.

    ``granted_at`` is part of the loan key, so the date filter applies to both loans and balances.
    """
    return ledger.in_periods(distinct_periods(days)).sliced(
        DaySlice("granted_at", days), "loans", "balances"
    )


def filter_granted_before(ledger: Ledger, day: date) -> Ledger:
    """Restrict the ledger to loans granted before ``day`` and their balances."""
    return ledger.sliced(
        TimeRangeSlice(
            "granted_at", last=datetime.combine(day, time()) - ONE_MICROSECOND
        ),
        "loans",
        "balances",
    )


def is_reported_product(ledger: Ledger) -> Column:
    """Return a predicate matching product types included in reports. Null product types are excluded."""
    return F.col("product_type") != ledger.policy.excluded_product


def get_reported_loans(ledger: Ledger) -> DataFrame:
    """Return loans whose product type is included in reports."""
    return ledger.table("loans").where(is_reported_product(ledger))


def loan_count_and_amount_aggs() -> list[Column]:
    """Return the ``loan_count`` and ``loan_amount`` aggregate expressions for the loans table."""
    return [F.expr("count(*) AS loan_count"), F.expr("sum(amount) AS loan_amount")]


def filter_grant_month_balances(balances: DataFrame) -> DataFrame:
    """Filter balances to each loan's grant month, which identifies the originating advisor."""
    return balances.where(F.col("period") == to_period("granted_at"))


def disbursement_detail(ledger: Ledger) -> DataFrame:
    """Return the loan-level rows underlying the daily totals.

    ``known_at`` is the later of the loan and balance ``recorded_at`` timestamps.
    """
    loans = get_reported_loans(ledger)
    loan_assignments = filter_grant_month_balances(ledger.table("balances")).select(
        *LOAN_KEY, "assignment_id", F.col("recorded_at").alias("balance_recorded_at")
    )
    advisors = eligible_advisors(ledger).select(
        "assignment_id", "branch_id", "advisor_id"
    )
    return join_assignments(
        loans.join(loan_assignments, LOAN_KEY), advisors, ledger
    ).select(
        F.col("granted_at").cast("date").alias("business_date"),
        to_period("granted_at").alias("period"),
        "branch_id",
        "advisor_id",
        *LOAN_KEY,
        "product_type",
        "amount",
        F.greatest("recorded_at", "balance_recorded_at").alias("known_at"),
    )


def find_invalid_branch_disbursements(ledger: Ledger) -> DataFrame:
    """Return counts and amounts per advisor and loan for disbursements with a non-numeric branch.

    Any such loan fails that day's load. Balances are filtered by the few invalid assignments before
    any loans are shuffled. Duplicates are counted as weights to avoid join fan-out.
    """
    advisor_cols = ["branch_id", "advisor_id"]
    invalid_assignments = compute_advisor_weights(ledger, advisor_cols).where(
        parse_branch_number("branch_id").isNull()
    )
    balances = filter_grant_month_balances(ledger.table("balances")).select(
        *LOAN_KEY, "assignment_id"
    )
    weights = (
        join_assignments(balances, invalid_assignments, ledger)
        .groupBy(*advisor_cols, *LOAN_KEY)
        .agg(F.sum("weight").alias("times"))
    )
    loans = join_dimension(
        get_reported_loans(ledger).select(*LOAN_KEY, "amount"), weights, LOAN_KEY
    )
    return loans.groupBy(
        F.col("granted_at").cast("date").alias("business_date"),
        *advisor_cols,
        *LOAN_KEY,
    ).agg(
        F.sum("times").alias("loan_count"),
        total(F.col("amount") * F.col("times")).alias("loan_amount"),
    )


def compute_loan_multiplicity(
    ledger: Ledger, advisor_cols: Sequence[str], **balance_exprs: Column
) -> DataFrame:
    """Compute each loan row's join multiplicity as ``times``, per loan key and ``advisor_cols``.

    ``balance_exprs`` defines additional grouping columns over the loan's grant-month balance rows.
    """
    balances = filter_grant_month_balances(ledger.table("balances")).withColumns(
        {"times": F.lit(1), **balance_exprs}
    )
    return attribute_to_advisors(
        balances, ledger, [*LOAN_KEY, *advisor_cols, *balance_exprs], ["times"]
    )


def aggregate_disbursements(
    ledger: Ledger, group_cols: Sequence[str], **loan_aggs: Column
) -> DataFrame:
    """Compute ``loan_count`` and ``loan_amount`` for :func:`disbursement_detail`, grouped by ``group_cols``.

    ``group_cols`` accepts the detail columns up to ``product_type``, plus ``branch_number``.
    ``loan_aggs`` defines additional grouping columns as aggregates over a loan's duplicate rows.
    """
    keys = [*LOAN_KEY, *({"product_type"} & set(group_cols))]
    extra_aggs = [agg.alias(name) for name, agg in loan_aggs.items()]
    loans = build_lookup_table(
        get_reported_loans(ledger), keys, *loan_count_and_amount_aggs(), *extra_aggs
    )
    facts = filter_grant_month_balances(ledger.table("balances")).join(loans, LOAN_KEY)
    if "business_date" in group_cols:
        facts = facts.withColumn("business_date", F.col("granted_at").cast("date"))
    totals = attribute_to_advisors(
        facts, ledger, [*group_cols, *loan_aggs], ["loan_count", "loan_amount"]
    )
    return totals.withColumn("loan_amount", or_zero("loan_amount"))


def aggregate_by_branch_number(ledger: Ledger, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate disbursements by ``group_cols`` and integer ``branch_id``, so '3' and '03' are one branch.

    Loans with a non-numeric branch are grouped under a null ``branch_id``.
    """
    totals = aggregate_disbursements(ledger, [*group_cols, "branch_number"])
    return totals.withColumnRenamed("branch_number", "branch_id")


def daily_disbursements(
    ledger: Ledger, days: Collection[date] | None = None
) -> DataFrame:
    """Build the daily mart rows for ``days``, or for all days if omitted.

    Branches without loans are omitted. Rows with a null ``branch_id`` cannot be loaded.
    """
    source = ledger if days is None else filter_granted_on(ledger, days)
    if days is None or len(days) != 1:
        return aggregate_by_branch_number(source, ["business_date", "period"])
    date_literals = (
        f"DATE '{min(days)}' AS business_date",
        f"'{min(distinct_periods(days))}' AS period",
    )
    return aggregate_by_branch_number(source, []).selectExpr(*date_literals, "*")


def latest_disbursements(ledger: Ledger, n: int = 10) -> DataFrame:
    """Return the latest ``n`` disbursements per branch (scope 'branch') and overall (scope 'all').

    Balances determine every sort key except the amount, so the top balance rows per branch are
    selected first and only those are joined to their loan rows.
    """
    order_cols = [
        "granted_at",
        "account_id",
        "note_id",
        "advisor_id",
        "branch_id",
        "amount",
    ]
    advisors = compute_advisor_weights(ledger, ["advisor_id", "branch_id"])
    balances = filter_grant_month_balances(ledger.table("balances")).select(
        *LOAN_KEY, "assignment_id"
    )
    loan_advisors = join_assignments(
        balances.join(get_reported_loans(ledger), LOAN_KEY, "left_semi"),
        advisors,
        ledger,
    )
    latest = materialise(
        top_n_per_key(loan_advisors, ["branch_id"], order_cols[:-1], n)
    )
    # Cap duplicates at n on both sides of the join, since any further rows cannot be in the top n.
    replicated = latest.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("weight", F.lit(n))))
    )
    loans = join_dimension(
        get_reported_loans(ledger), latest.select(LOAN_KEY).distinct(), LOAN_KEY
    )
    candidates = (
        top_n_per_key(loans, LOAN_KEY, ["amount"], n)
        .join(replicated, LOAN_KEY)
        .select(order_cols)
    )
    per_branch = top_n_per_key(candidates, ["branch_id"], order_cols, n, rank="row_no")
    # The overall top n is a subset of the per-branch top n.
    overall = (
        per_branch.orderBy(*map(F.desc, order_cols))
        .limit(n)
        .agg(
            F.sort_array(F.collect_list(F.struct(order_cols)), asc=False).alias(
                "newest"
            )
        )
        .select(F.posexplode("newest"))
        .select("col.*", (F.col("pos") + 1).alias("row_no"))
    )
    scopes = [
        per_branch.withColumn("scope", F.lit("branch")),
        overall.withColumn("scope", F.lit("all")),
    ]
    return union_by_name(scopes).select(
        "scope", "branch_id", "row_no", "advisor_id", *LOAN_KEY, "amount"
    )


def _first_changed_column_position(order_cols: Sequence[str]) -> Column:
    """Return the 1-based position of the first of ``order_cols`` that differs from the account's previous row.

    Returns 0 for an account's first row. Rows must be unique on ``order_cols`` within an account.
    """
    account_window = window_by(["account_id"]).orderBy(*order_cols)
    first_change = F.when(F.row_number().over(account_window) == 1, 0)
    for position, name in enumerate(order_cols[:-1], start=1):
        first_change = first_change.when(
            ~F.lag(name).over(account_window).eqNullSafe(F.col(name)), position
        )
    return first_change.otherwise(len(order_cols))


def disbursement_subtotals(ledger: Ledger) -> DataFrame:
    """Compute disbursements and distinct borrowers for every grouping set of period, branch and product.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which distinguishes
    a subtotal from a null branch. A cube with a distinct count would expand every account's rows eight
    times. Instead, only an account's first row in each group counts as a borrower. This makes the counts
    additive, so only the totals per period, branch and product are expanded to the eight grouping sets.
    """
    dimension_bits = {"period": 4, "branch_id": 2, "product_type": 1}
    dimensions = list(dimension_bits)
    # Every grouping set is a prefix of one of these three sort orders.
    sort_orders = {
        f"change_by_{name}": dimensions[start:] + dimensions[:start]
        for start, name in enumerate(dimensions)
    }
    borrower_counts = {
        sum(dimension_bits[name] for name in order[prefix_len:]): F.count_if(
            F.col(change_col) <= prefix_len
        )
        for change_col, order in sort_orders.items()
        for prefix_len in range(len(order) + 1)
    }
    sum_aggs = [
        F.sum("loan_count").alias("loan_count"),
        total("loan_amount").alias("loan_amount"),
    ]
    masked_dims = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        aggregate_disbursements(ledger, [*dimension_bits, "account_id"])
        .select(
            "*",
            *[
                _first_changed_column_position(order).alias(change_col)
                for change_col, order in sort_orders.items()
            ],
        )
        .groupBy(*dimension_bits)
        .agg(
            *sum_aggs,
            F.array(*[borrower_counts[grouping_id] for grouping_id in range(8)]).alias(
                "per_subset"
            ),
        )
        .select(
            *dimension_bits,
            "loan_count",
            "loan_amount",
            F.posexplode("per_subset").alias("rolled_up", "borrowers"),
        )
        .withColumns(masked_dims)
        .groupBy("rolled_up", *dimension_bits)
        .agg(*sum_aggs, F.sum("borrowers").alias("borrowers"))
    )
