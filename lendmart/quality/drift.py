"""Drift checks that compare the stored marts with values recomputed from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.money import total
from lendmart.operators.columns import first_failed_check, union_by_name, trim_padding
from lendmart.plans.disbursements import aggregate_by_branch_number
from lendmart.plans.portfolio import aggregate_portfolio
from lendmart.schemas import MONEY_TOTAL
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger


def daily_mart_drift(ledger: Ledger, daily_mart: DataFrame) -> DataFrame:
    """Return the days and branches whose mart rows are missing, extra, duplicated or mismatched."""
    key_cols = ["business_date", "branch_id"]
    source = (
        aggregate_by_branch_number(ledger, ["business_date"])
        .dropna(subset=["branch_id"])
        .withColumnsRenamed(
            {"loan_count": "source_count", "loan_amount": "source_amount"}
        )
    )
    stored = daily_mart.groupBy(key_cols).agg(
        F.count("*").alias("stored_rows"),
        F.sum("loan_count").alias("stored_count"),
        total("loan_amount").alias("stored_amount"),
    )
    finding = first_failed_check(
        {
            "missing": F.col("stored_rows").isNotNull(),
            "extra": F.col("source_count").isNotNull(),
            "repeated": F.col("stored_rows") == 1,
            "differs": F.expr(
                "source_count = stored_count AND source_amount = stored_amount"
            ),
        }
    )
    measures = ["source_count", "source_amount", "stored_count", "stored_amount"]
    comparison = source.join(stored, key_cols, "full").select(
        *key_cols, finding.alias("finding"), *measures
    )
    return comparison.dropna(subset=["finding"])


def advisor_mart_drift(ledger: Ledger, advisor_mart: DataFrame) -> DataFrame:
    """Return advisors whose portfolio would change on reloading the month, with source and stored values.

    Months with no portfolio in the source are excluded because the load skips them.
    """
    key_cols = ["period", "advisor_id"]
    inputs = [
        aggregate_portfolio(ledger, key_cols).withColumnRenamed(
            "portfolio", "source_portfolio"
        ),
        trim_padding(advisor_mart).select(
            *key_cols, F.col("opening_portfolio").alias("stored_portfolio")
        ),
    ]
    measures = ["source_portfolio", "stored_portfolio"]
    sum_exprs = [F.sum(name).cast(MONEY_TOTAL).alias(name) for name in measures]
    comparison = materialise(union_by_name(inputs).groupBy(key_cols).agg(*sum_exprs))
    source, stored = map(F.col, measures)
    finding = first_failed_check(
        {
            "missing": stored.isNotNull(),
            "extra": source.isNotNull(),
            "differs": source == stored,
        }
    )
    source_periods = (
        comparison.where(source.isNotNull()).select("period").distinct().collect()
    )
    return (
        comparison.where(F.col("period").isin([row.period for row in source_periods]))
        .select(*key_cols, finding.alias("finding"), *measures)
        .dropna(subset=["finding"])
    )


def mart_totals_check(
    ledger: Ledger, branch_mart: DataFrame, advisor_mart: DataFrame
) -> DataFrame:
    """Return monthly totals for the branch mart, advisor mart and source, with their differences."""
    inputs = {
        "branch_total": (branch_mart, "opening_portfolio"),
        "advisor_total": (advisor_mart, "opening_portfolio"),
        "source_total": (aggregate_portfolio(ledger, ["period"]), "portfolio"),
    }
    amounts = union_by_name(
        df.select(F.rtrim("period").alias("period"), F.col(amount_col).alias(name))
        for name, (df, amount_col) in inputs.items()
    )
    return (
        amounts.groupBy("period")
        .agg(*[F.sum(name).cast(MONEY_TOTAL).alias(name) for name in inputs])
        .withColumns(
            {
                "mart_gap": (F.col("branch_total") - F.col("advisor_total")).cast(
                    MONEY_TOTAL
                ),
                "source_gap": (F.col("branch_total") - F.col("source_total")).cast(
                    MONEY_TOTAL
                ),
            }
        )
    )
