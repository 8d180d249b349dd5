"""Arrears reports over a directory of Parquet tables. Each takes a SparkSession and the directory path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.defaults import PREVIOUS_PERIOD, DEFAULT_REPORT_PERIOD
from lendmart.risk import arrears, networks, peers, scoring, transitions
from lendmart.sources.ledger import Ledger


def arrears_vs_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare overdue portfolio shares with both arrears targets per advisor, per branch and overall."""
    return arrears.arrears_vs_targets(Ledger.from_folder(spark, folder))


def vintage_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative share of loans ever over 30 days overdue, by origination month and loan age."""
    return arrears.vintage_arrears(Ledger.from_folder(spark, folder))


def arrears_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month roll rates between arrears states."""
    return transitions.compute_roll_rates(Ledger.from_folder(spark, folder))


def arrears_projection(
    spark: SparkSession, folder: str, period: str = DEFAULT_REPORT_PERIOD
) -> DataFrame:
    """Project each assignment's loan counts by arrears state over the next twelve months."""
    return transitions.arrears_projection(Ledger.from_folder(spark, folder), period)


def arrears_risk_scores(
    spark: SparkSession, folder: str, period: str = PREVIOUS_PERIOD
) -> DataFrame:
    """Return each current loan's predicted probability of arrears next month and the actual outcome."""
    return scoring.compute_risk_scores(Ledger.from_folder(spark, folder), period)


def handover_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of advisors linked by loan handovers."""
    return networks.handover_networks(Ledger.from_folder(spark, folder))


def advisor_peer_groups(
    spark: SparkSession, folder: str, period: str = DEFAULT_REPORT_PERIOD
) -> DataFrame:
    """Cluster advisors into five peer groups by portfolio size, loan size and arrears."""
    return peers.assign_peer_groups(
        peers.build_advisor_profiles(Ledger.from_folder(spark, folder), period)
    )
