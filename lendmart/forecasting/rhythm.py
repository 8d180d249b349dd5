"""Seasonal model of daily loans per branch: a linear trend times weekday and month-end factors.

Loans are first aggregated to one row per branch and day, so each window partition is bounded by
the number of days in a branch's calendar.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendmart.forecasting.calendar import (
    fill_calendar,
    is_misdated,
    count_misdated_loans,
)
from lendmart.functions.periods import period_start
from lendmart.plans.disbursements import aggregate_disbursements, filter_granted_before
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger

log = logging.getLogger(__name__)

# Z-score at which a day counts as an outlier, and the multiplier applied to an outlier's weight.
OUTLIER_Z_THRESHOLD = 4.0
_OUTLIER_WEIGHT = 0.001

_BRANCH_COLUMN = "branch_id"
_MONTH_END_DAYS = 3
# The recency weight is (1 + age / _LOOKBACK_DAYS) ** -4: half after 20 weeks, and never zero.
_LOOKBACK_DAYS = 730
# Shrinkage priors: the slope is halved when the dates have this standard deviation in days, and a
# seasonal factor is shrunk halfway to 1 when it is based on this many loans.
_TREND_PRIOR_DAYS = 14
_FACTOR_PRIOR_LOANS = 1.0
# Converts the median absolute deviation (MAD) of normal noise to its standard deviation.
_MEDIAN_TO_SIGMA = 1.4826


@dataclass(frozen=True)
class ForecastMetrics:
    """Actual loan count and total absolute errors of the forecast and the baseline."""

    actual_loans: int
    forecast: float
    baseline: float


def with_seasonal_forecast(daily_df: DataFrame, weight: Column) -> DataFrame:
    """Add each day's ``expected`` loan count and its residual z-score, ``surprise``.

    The model is fitted using ``weight``, where null excludes a day. It is then refitted with the
    outliers from the first pass, such as holidays and campaigns, heavily downweighted.
    """
    robust_weight = F.when(F.abs("surprise") < OUTLIER_Z_THRESHOLD, weight).otherwise(
        weight * _OUTLIER_WEIGHT
    )
    first_fit_df = _fit_seasonal_model(daily_df.withColumn("_weight", weight))
    return _fit_seasonal_model(first_fit_df.withColumn("_weight", robust_weight)).drop(
        "_weight"
    )


def _fit_seasonal_model(daily_df: DataFrame) -> DataFrame:
    weight = F.col("_weight")
    loan_count = F.col("loan_count")
    branch_window = Window.partitionBy(_BRANCH_COLUMN)

    def weighted_sum(value: Column | int, window: WindowSpec = branch_window) -> Column:
        return F.coalesce(F.sum(weight * value).over(window), F.lit(0.0))

    epoch_day = F.unix_date("business_date")
    daily_df = daily_df.withColumn(
        "_offset", epoch_day - F.try_divide(weighted_sum(epoch_day), weighted_sum(1))
    )
    offset = F.col("_offset")
    mean = F.coalesce(
        F.try_divide(weighted_sum(loan_count), weighted_sum(1)), F.lit(0.0)
    )
    slope = F.try_divide(
        weighted_sum(offset * loan_count),
        weighted_sum(offset * offset + _TREND_PRIOR_DAYS**2),
    )
    daily_df = daily_df.withColumn(
        "expected", F.greatest(mean + slope * offset, mean / 10)
    ).drop("_offset")

    is_month_end = (
        F.datediff(F.last_day("business_date"), "business_date") < _MONTH_END_DAYS
    )
    for season in (F.dayofweek("business_date"), is_month_end):
        season_window = Window.partitionBy(_BRANCH_COLUMN, season)
        actual, expected = (
            weighted_sum(value, season_window) + _FACTOR_PRIOR_LOANS
            for value in (loan_count, F.col("expected"))
        )
        daily_df = daily_df.withColumn(
            "expected", F.col("expected") * actual / expected
        )

    # Counts at busy branches are overdispersed, so scale residuals by each branch's own dispersion.
    robust_stddev = (
        F.median(F.when(weight > _OUTLIER_WEIGHT, F.abs("surprise"))).over(
            branch_window
        )
        * _MEDIAN_TO_SIGMA
    )
    daily_df = daily_df.withColumn(
        "surprise", poisson_residual(F.col("loan_count"), F.col("expected"))
    )
    return daily_df.withColumn(
        "surprise", F.col("surprise") / F.greatest(robust_stddev, F.lit(1.0))
    )


def poisson_residual(actual: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual of a count, which is approximately standard normal."""
    expected = F.greatest(expected, F.lit(1e-3))
    deviance = (
        F.when(actual > 0, actual * F.log(actual / expected)).otherwise(0)
        - actual
        + expected
    )
    return F.signum(actual - expected) * F.sqrt(2 * F.abs(deviance))


def forecast_month(ledger: Ledger, period: str) -> DataFrame:
    """Forecast ``predicted_loans`` per day of ``period`` for each branch with loans before that month.

    The model is fitted on all earlier days, weighted by recency. ``actual_loans`` holds the counts
    recorded in the ledger for the month, and ``baseline_loans`` the previous month's daily mean.
    """
    prev_month_start, month_start, next_month_start = (
        period_start(period, offset) for offset in (-1, 0, 1)
    )
    daily_df = (
        aggregate_disbursements(
            filter_granted_before(ledger, next_month_start),
            [_BRANCH_COLUMN, "business_date"],
            misdated=is_misdated(),
        )
        .dropna(subset=[_BRANCH_COLUMN])
        .groupBy(_BRANCH_COLUMN, "business_date")
        .agg(F.sum("loan_count").alias("loan_count"), count_misdated_loans())
    )
    filled_df = fill_calendar(
        materialise(daily_df), (month_start, next_month_start - timedelta(days=1))
    )

    day = F.col("business_date")
    branch_window = Window.partitionBy(_BRANCH_COLUMN)
    eligible_df = filled_df.withColumn("since", F.min(day).over(branch_window)).where(
        F.col("since") < month_start
    )
    prev_month_loans = F.when(
        (day >= prev_month_start) & (day < month_start), F.col("loan_count")
    ).otherwise(0)
    baseline = (
        F.sum(prev_month_loans).over(branch_window)
        / (month_start - prev_month_start).days
    )
    forecast_df = materialise(
        with_seasonal_forecast(
            eligible_df,
            F.when(
                day < month_start,
                (1 + F.datediff(F.lit(month_start), day) / _LOOKBACK_DAYS) ** -4,
            ),
        )
        .select(
            _BRANCH_COLUMN,
            day,
            F.round("expected", 6).alias("predicted_loans"),
            F.col("loan_count").alias("actual_loans"),
            baseline.alias("baseline_loans"),
        )
        .where(day >= month_start)
    )
    log.info(
        "Forecast of %s on the held-out month: %s",
        period,
        evaluate_forecast(forecast_df),
    )
    return forecast_df


def evaluate_forecast(forecast_df: DataFrame) -> ForecastMetrics:
    """Compute the total absolute errors of a :func:`forecast_month` result and its baseline."""
    actual = F.col("actual_loans")
    errors = [
        F.abs(F.col(prediction_col) - actual)
        for prediction_col in ("predicted_loans", "baseline_loans")
    ]
    totals_df = forecast_df.agg(
        *[F.coalesce(F.sum(value), F.lit(0)) for value in (actual, *errors)]
    )
    return ForecastMetrics(*totals_df.first())
