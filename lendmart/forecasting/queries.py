"""Forecasting queries. Each takes a Spark session and the path to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.defaults import PREVIOUS_PERIOD
from lendmart.forecasting import anomalies, rhythm
from lendmart.sources.ledger import Ledger


def forecast_branch_disbursements(
    spark: SparkSession, folder: str, period: str = PREVIOUS_PERIOD
) -> DataFrame:
    """Forecast each branch's daily loan counts for a month from prior history, alongside actuals."""
    return rhythm.forecast_month(Ledger.from_folder(spark, folder), period).drop(
        "baseline_loans"
    )


def unusual_branch_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily branch anomalies such as mistyped amounts, duplicate loads and stalled feeds."""
    return anomalies.detect_branch_anomalies(Ledger.from_folder(spark, folder))


def unusual_feed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily branch anomalies in the raw loan feed, skipping volume checks on holidays."""
    ledger = Ledger.from_folder(spark, folder)
    return anomalies.detect_branch_anomalies(
        ledger.with_table("loans", ledger.raw("loan_feed")), ledger.raw("holidays")
    )
