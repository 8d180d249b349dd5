"""Per-branch date spine, so that days without loans are counted as zero.

A single mistyped year must not add years of empty days. The spine is therefore built from the days
with validly dated loans at any branch, and only gaps of normal length between them are filled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A loan is misdated if it was first recorded more than this many days before or after its grant date.
_MAX_ARRIVAL_DELAY_DAYS = 180
# Longer gaps with no loans at any branch are treated as closures and are not filled.
_MAX_GAP_DAYS = 120


def is_misdated() -> Column:
    """Return an aggregate over a loan's rows that flags a grant date too far from its first arrival."""
    return (
        F.abs(F.min(F.datediff("recorded_at", "granted_at"))) > _MAX_ARRIVAL_DELAY_DAYS
    ).eqNullSafe(True)


def count_misdated_loans() -> Column:
    """Return an aggregate that sums ``loan_count`` over the rows flagged as ``misdated``."""
    return F.sum(F.when(F.col("misdated"), F.col("loan_count")).otherwise(0)).alias(
        "misdated_loans"
    )


def fill_calendar(
    daily_df: DataFrame, forecast_range: tuple[date, date] | None = None
) -> DataFrame:
    """Zero-fill each branch's missing days from its first loan onward, and flag the ``open`` days.

    ``daily_df`` has one row per ``branch_id`` and ``business_date``, with a ``loan_count`` that includes
    its ``misdated_loans``. All input rows are preserved. Days in ``forecast_range`` (inclusive) are open
    for every branch. An isolated day, far from all other lending activity, is not open.
    """
    day = F.col("business_date")
    has_valid_loans = F.col("loan_count") > F.col("misdated_loans")
    dates_df = daily_df.where(has_valid_loans).select(day)
    if forecast_range:
        dates_df = dates_df.union(
            daily_df.sparkSession.range(1).select(
                F.explode(F.sequence(*map(F.lit, forecast_range)))
            )
        )
    date_window = Window.orderBy(day)
    gap_before = F.datediff(day, F.lag(day).over(date_window))
    gap_after = F.datediff(F.lead(day).over(date_window), day)
    is_isolated = F.least(gap_before, gap_after) > _MAX_GAP_DAYS
    span_days = (
        F.when(is_isolated, None)
        .when(gap_after <= _MAX_GAP_DAYS, gap_after)
        .otherwise(1)
    )
    spans_df = dates_df.distinct().select(
        F.sequence(day, F.date_add(day, span_days - 1)).alias("days")
    )
    open_days = spans_df.agg(F.flatten(F.collect_list("days"))).scalar()
    first_loan_date = F.array_min(F.array_intersect("lent_on", "days"))
    calendar_df = (
        daily_df.groupBy("branch_id")
        .agg(F.collect_list(F.when(has_valid_loans, day)).alias("lent_on"))
        .withColumn("days", open_days)
        .withColumn(
            "start",
            (
                F.least(first_loan_date, F.lit(forecast_range[0]))
                if forecast_range
                else first_loan_date
            ),
        )
        .select("branch_id", "start", F.explode("days").alias("business_date"))
        .where(day >= F.col("start"))
        .select("branch_id", day, F.lit(True).alias("open"))
    )
    filled_df = calendar_df.join(daily_df, ["branch_id", "business_date"], "full")
    return filled_df.fillna({"open": False, "loan_count": 0, "misdated_loans": 0})
