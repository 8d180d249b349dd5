"""Loan-level reports built from monthly balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.periods import is_valid_period
from lendmart.operators.columns import union_by_name
from lendmart.operators.joins import SaltingPlan
from lendmart.operators.ordering import top_n_per_key, window_by
from lendmart.schemas import LOAN_KEY, MONEY_TOTAL
from lendmart.sources.ledger import Ledger


def filter_valid_key_balances(balances: DataFrame) -> DataFrame:
    """Filter balances to rows with a non-null loan key and a valid period."""
    return balances.dropna(subset=LOAN_KEY).where(is_valid_period("period"))


def loan_month_snapshot(ledger: Ledger, period: str) -> DataFrame:
    """Join loans to their balances for ``period`` and compute the amount ``repaid``."""
    period_balances = ledger.in_periods([period]).table("balances")
    repaid = (F.col("amount") - F.col("balance")).cast(MONEY_TOTAL)
    return (
        ledger.table("loans")
        .join(period_balances.select(*LOAN_KEY, "assignment_id", "balance"), LOAN_KEY)
        .select(
            *LOAN_KEY,
            "product_type",
            "amount",
            "assignment_id",
            "balance",
            repaid.alias("repaid"),
        )
    )


def loan_assignment_history(ledger: Ledger) -> DataFrame:
    """Build each loan's assignment history (SCD Type 2), with one row per interval of unchanged assignment.

    The latest record in each month determines its assignment. A missing month does not end an interval.
    Rows are first deduplicated by loan and month, so a loan's window is bounded by the number of months.

    Both steps share one shuffle by loan and one sort. An initial pass detects hot loan keys with too
    many rows for one task, and those rows are also deduplicated before that shuffle.
    """
    balances = filter_valid_key_balances(ledger.table("balances")).dropna(
        subset=["assignment_id"]
    )
    dedup_keys = [*LOAN_KEY, "period"]
    order_cols = ["recorded_at", "assignment_id"]
    is_hot = SaltingPlan.detect(balances, LOAN_KEY).is_hot()
    pre_deduped = union_by_name(
        [
            balances.where(~is_hot),
            top_n_per_key(balances.where(is_hot), dedup_keys, order_cols),
        ]
    )
    partitioned = pre_deduped.repartition(*LOAN_KEY).withColumn(
        "loan_hash", F.hash(*LOAN_KEY)
    )
    monthly_assignments = top_n_per_key(
        partitioned, dedup_keys, order_cols, lead="loan_hash"
    )

    loan_window = window_by(LOAN_KEY, lead="loan_hash").orderBy("period")
    assignment_id = F.col("assignment_id")
    boundaries = monthly_assignments.withColumns(
        {
            "starts": ~assignment_id.eqNullSafe(F.lag(assignment_id).over(loan_window)),
            "ends": ~assignment_id.eqNullSafe(F.lead(assignment_id).over(loan_window)),
        }
    ).where("starts OR ends")
    first_period = F.when(F.col("starts"), F.col("period")).otherwise(
        F.lag("period").over(loan_window)
    )
    intervals = boundaries.select(
        *LOAN_KEY,
        F.count_if("starts").over(loan_window).cast("int").alias("spell_no"),
        "assignment_id",
        first_period.alias("from_period"),
        F.col("period").alias("to_period"),
        F.lead("period").over(loan_window).isNull().alias("is_latest"),
        "ends",
    )
    return intervals.where("ends").drop("ends")
