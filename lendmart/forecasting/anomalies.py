"""Detection of anomalies in daily disbursements that suggest data quality issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.forecasting.calendar import (
    fill_calendar,
    is_misdated,
    count_misdated_loans,
)
from lendmart.forecasting.rhythm import (
    OUTLIER_Z_THRESHOLD,
    poisson_residual,
    with_seasonal_forecast,
)
from lendmart.functions.money import or_zero, total
from lendmart.plans.disbursements import aggregate_disbursements
from lendmart.schemas import LOAN_KEY
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger

# A duplicate load has about two rows per loan, across enough loans to rule out chance.
_DUPLICATE_LOAD_RATIO = 1.8
_DUPLICATE_LOAD_MIN_LOANS = 5
# Z-score threshold for a loan's log amount, and the lower bound on the standard deviation.
_AMOUNT_Z_THRESHOLD = 3.5
_MIN_LOG_STDDEV = 0.25


def detect_branch_anomalies(
    ledger: Ledger, holidays_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per branch, day and ``finding``, with the ``observed`` and ``expected`` values.

    - 'stalled_feed': far fewer loans than the branch's seasonal model predicts.
    - 'doubled_load': most of the day's loans are duplicated.
    - 'volume_spike': far more loans than expected, not explained by a duplicate load.
    - 'mistyped_amount': the day's largest loan is an extreme outlier for the branch.
    - 'mistyped_date': loans recorded half a year or more from their grant date, or dated far from all
      other lending activity. They are excluded from the other findings and from model fitting.

    ``lender_idle`` flags days with no loans at any branch although many were expected, which means
    either a full feed outage or a holiday. These days are reported even for branches too small for
    a zero count to be significant on its own. If ``holidays_df`` is given, the volume on each
    ``holiday_date`` is excluded from both fitting and scoring.
    """
    daily_df = fill_calendar(materialise(_compute_daily_statistics(ledger)))
    loan_count = F.col("loan_count")
    is_scored = F.col("open")
    if holidays_df is not None:
        daily_df = daily_df.withColumn(
            "holidays", holidays_df.agg(F.collect_set("holiday_date")).scalar()
        )
        is_scored &= ~F.array_contains("holidays", F.col("business_date"))
    misdated_count = F.when(F.col("open"), F.col("misdated_loans")).otherwise(
        loan_count
    )
    count_columns = {
        "all_loans": loan_count,
        "misdated_loans": misdated_count,
        "loan_count": loan_count - misdated_count,
    }
    daily_df = with_seasonal_forecast(
        daily_df.withColumns({"judged": is_scored, **count_columns}),
        F.when(F.col("judged"), 1.0),
    )
    for name in ("expected", "surprise"):
        daily_df = daily_df.withColumn(
            name, F.when(F.col("judged"), F.col(name)).otherwise(0)
        )

    branch_window = Window.partitionBy("branch_id")
    log_mean, log_mean_square = (
        F.try_divide(
            F.sum(name).over(branch_window), F.sum("amounts").over(branch_window)
        )
        for name in ("log_sum", "log_squares")
    )
    log_stddev = F.sqrt(
        F.greatest(log_mean_square - log_mean * log_mean, F.lit(_MIN_LOG_STDDEV**2))
    )
    # The expected maximum grows with sample size, so raise the threshold with the number of loans.
    z_threshold = F.sqrt(_AMOUNT_Z_THRESHOLD**2 + 2 * F.log("amounts"))
    daily_df = daily_df.withColumns(
        {
            "usual_amount": F.exp(log_mean),
            "mistyped": F.log("largest") > log_mean + z_threshold * log_stddev,
        }
    )
    actual_total, expected_total = (
        F.sum(name).over(Window.partitionBy("business_date"))
        for name in ("loan_count", "expected")
    )
    daily_df = daily_df.withColumn(
        "lender_idle",
        (actual_total == 0)
        & (poisson_residual(actual_total, expected_total) <= -OUTLIER_Z_THRESHOLD),
    )

    distinct_loans = F.col("distinct_loans")
    z_score = F.col("surprise")
    is_duplicate_load = (
        (F.col("repeated_loans") >= _DUPLICATE_LOAD_MIN_LOANS)
        & (F.col("repeated_loans") * 2 > distinct_loans)
        & (loan_count >= _DUPLICATE_LOAD_RATIO * distinct_loans)
    )
    is_stalled = (z_score <= -OUTLIER_Z_THRESHOLD) | (
        F.col("lender_idle") & (F.col("expected") >= 1)
    )
    findings = F.array(
        _build_finding("stalled_feed", is_stalled, "loan_count", "expected"),
        _build_finding(
            "doubled_load", is_duplicate_load, "loan_count", "distinct_loans"
        ),
        _build_finding(
            "volume_spike",
            (z_score >= OUTLIER_Z_THRESHOLD) & ~is_duplicate_load,
            "loan_count",
            "expected",
        ),
        _build_finding("mistyped_amount", F.col("mistyped"), "largest", "usual_amount"),
        _build_finding(
            "mistyped_date", F.col("misdated_loans") > 0, "misdated_loans", None
        ),
    )
    return daily_df.select(
        "branch_id",
        "business_date",
        F.col("all_loans").alias("loan_count"),
        or_zero("loan_amount").alias("loan_amount"),
        F.inline(F.array_compact(findings)),
        "lender_idle",
    )


def _build_finding(
    name: str, condition: Column, observed_col: str, expected_col: str | None
) -> Column:
    return F.when(
        condition,
        F.struct(
            F.lit(name).alias("finding"),
            F.col(observed_col).cast("double").alias("observed"),
            F.round(
                F.col(expected_col).cast("double") if expected_col else F.lit(0.0), 2
            ).alias("expected"),
        ),
    )


def _compute_daily_statistics(ledger: Ledger) -> DataFrame:
    """Compute totals, duplicate counts and additive moments of the log amounts per branch and day."""
    loan_aggregates = {"largest_amount": F.max("amount"), "misdated": is_misdated()}
    has_valid_date = ~F.col("misdated")
    amount = F.when(has_valid_date, F.col("largest_amount"))
    log_amount = F.log(amount)
    return (
        aggregate_disbursements(
            ledger, ["branch_id", "business_date", *LOAN_KEY], **loan_aggregates
        )
        .dropna(subset=["branch_id"])
        .groupBy("branch_id", "business_date")
        .agg(
            F.sum("loan_count").alias("loan_count"),
            total("loan_amount").alias("loan_amount"),
            count_misdated_loans(),
            F.count_if(has_valid_date).alias("distinct_loans"),
            F.count_if(has_valid_date & (F.col("loan_count") > 1)).alias(
                "repeated_loans"
            ),
            F.max(amount).alias("largest"),
            F.count(log_amount).alias("amounts"),
            F.sum(log_amount).alias("log_sum"),
            F.sum(log_amount * log_amount).alias("log_squares"),
        )
    )
