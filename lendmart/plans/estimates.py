"""Statistics based on sketches and histograms, which avoid collecting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.money import AMOUNT_RANGE
from lendmart.functions.periods import to_period
from lendmart.operators.frequent import find_frequent_values
from lendmart.operators.ordering import weighted_quantiles
from lendmart.plans.disbursements import get_reported_loans, compute_loan_multiplicity
from lendmart.plans.portfolio import get_weighted_branch_balances
from lendmart.schemas import LOAN_KEY
from lendmart.sources.ledger import Ledger

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_active_borrowers(ledger: Ledger) -> DataFrame:
    """Estimate monthly and calendar year-to-date distinct borrowers per branch.

    The year-to-date estimate merges the monthly sketches, so balances are read only once.
    """
    account_hash = F.when(F.col("account_id").isNotNull(), F.xxhash64("account_id"))
    ytd_window = Window.partitionBy("branch_id", F.substring("period", 1, 4)).orderBy(
        "period"
    )
    return (
        get_weighted_branch_balances(ledger, ["period", "account_id"])
        .groupBy("period", "branch_id")
        .agg(
            F.sum("weight").alias("balance_rows"),
            F.hll_sketch_agg(account_hash, _HLL_LG_CONFIG_K).alias("accounts"),
        )
        .select(
            "period",
            "branch_id",
            "balance_rows",
            F.hll_sketch_estimate("accounts").alias("borrowers"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts").over(ytd_window)).alias(
                "borrowers_ytd"
            ),
        )
    )


def estimate_loan_size_quantiles(ledger: Ledger) -> DataFrame:
    """Compute the median, 90th and 99th percentile loan amounts per branch and month.

    Spark's quantile sketch does not support weights, so it would need every duplicate row as input.
    A histogram of distinct amounts supports weights and also makes the results exact.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amount_counts = get_reported_loans(ledger).groupBy(*LOAN_KEY, "amount").count()
    weighted_amounts = amount_counts.join(
        compute_loan_multiplicity(ledger, ["branch_id"]), LOAN_KEY
    ).withColumns(
        {
            "period": to_period("granted_at"),
            "amount_count": F.col("count") * F.col("times"),
        }
    )
    group_cols = ["period", "branch_id"]
    return weighted_quantiles(
        weighted_amounts, group_cols, "amount", "amount_count", quantiles, AMOUNT_RANGE
    )


def find_frequent_assignments(ledger: Ledger, min_fraction: float = 0.001) -> DataFrame:
    """Find assignments that appear in at least ``min_fraction`` of all balance rows.

    The result may include false positives, but none with a frequency below half that threshold.
    """
    heavy_hitters = find_frequent_values(
        ledger.raw("balances"), F.col("assignment_id"), min_fraction
    )
    return heavy_hitters.withColumnRenamed("value", "assignment_id")
