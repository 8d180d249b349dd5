"""Queries that replay a folder of Parquet tables through the streaming jobs.

Each query takes a session and the folder path, writes a table to a temporary feed in several batches
in arrival order, and returns the job's output table. The stream stops after each batch and resumes
from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendmart.schemas import TABLES
from lendmart.session import make_scratch_path
from lendmart.sources.ledger import Ledger
from lendmart.sources.parquet import read_table
from lendmart.streaming.disbursements import DisbursementStream, GoalStream
from lendmart.streaming.feeds import FileFeed, build_arrival_filters
from lendmart.streaming.matching import MatchStream
from lendmart.streaming.portfolio import PortfolioStream
from lendmart.streaming.repeats import DuplicateLoanStream

DEFAULT_NUM_BATCHES = 3


def stream_daily_disbursements(
    spark: SparkSession, folder: str, parts: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the loans and return daily disbursement totals, with past days corrected for late arrivals."""
    job = DisbursementStream(
        spark, Ledger.from_folder(spark, folder), make_scratch_path(spark, "stream")
    )
    _replay(spark, folder, "loans", parts, job.start)
    return job.daily.read()


def stream_target_reached(
    spark: SparkSession, folder: str, parts: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the loans and return the date on which each branch reached its monthly loan count goal."""
    job = GoalStream(
        spark, Ledger.from_folder(spark, folder), make_scratch_path(spark, "stream")
    )
    _replay(spark, folder, "loans", parts, job.start)
    return job.reached.read()


def stream_advisor_portfolio(
    spark: SparkSession, folder: str, parts: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the balances and return each advisor's monthly portfolio."""
    job = PortfolioStream(
        spark, Ledger.from_folder(spark, folder), make_scratch_path(spark, "stream")
    )
    _replay(spark, folder, "balances", parts, job.start)
    return job.portfolio.read()


def stream_repeated_loans(
    spark: SparkSession, folder: str, parts: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the loans and return the duplicates, regardless of how far apart they arrived."""
    job = DuplicateLoanStream(spark, make_scratch_path(spark, "stream"))
    _replay(spark, folder, "loans", parts, job.start)
    return job.repeats.read()


def stream_loan_balance_match(
    spark: SparkSession, folder: str, parts: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return each loan with its first balance if recorded within a day of the loan, or with nulls otherwise."""
    job = MatchStream(spark, make_scratch_path(spark, "stream"))
    for feeds in _deliver_batches(spark, folder, ["loans", "balances"], parts):
        job.catch_up(*feeds)
    return job.matches.read().drop("grant_date")


def _replay(
    spark: SparkSession,
    folder: str,
    name: str,
    parts: int,
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    for (feed,) in _deliver_batches(spark, folder, [name], parts):
        start(feed.stream()).awaitTermination()


def _deliver_batches(
    spark: SparkSession, folder: str, names: list[str], parts: int
) -> Iterator[list[FileFeed]]:
    """For each arrival time range, append each table's matching rows to its feed and yield the feeds."""
    tables = [read_table(spark, folder, name) for name in names]
    feeds = [
        FileFeed(spark, make_scratch_path(spark, f"{name}-feed"), TABLES[name])
        for name in names
    ]
    for arrival_filter in build_arrival_filters(tables[0], parts):
        for feed, df in zip(feeds, tables):
            feed.deliver(df.where(arrival_filter))
        yield feeds
