"""Daily disbursements and goal attainment, updated incrementally from a stream of loans.

Each batch of loans is stored, and the affected grant dates are then recomputed from the stored
loans. A stream-static join would scan every balance in every batch, and permanently drop any loan
whose balance row arrives after it. Instead, each batch reads only the stored loans and ledger balances
for the affected days. Late loans are never dropped, and a loan with a missing balance is picked up the
next time its day is recomputed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmart.functions.periods import distinct_periods
from lendmart.goals.progress import find_reached_goals
from lendmart.plans.disbursements import (
    daily_disbursements,
    filter_granted_on,
    find_invalid_branch_disbursements,
)
from lendmart.schemas import (
    DAILY_MART,
    DATE,
    INT,
    LOAN_KEY_SCHEMA,
    LOANS,
    LONG,
    MONEY_TOTAL,
    TEXT,
    make_schema,
    extend_schema,
)
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger
from lendmart.sources.parquet import BY_DAY, BY_MONTH, PartitionSpec, ParquetTable
from lendmart.sources.table import SlicedTable
from lendmart.streaming.arrivals import LandingTable
from lendmart.streaming.feeds import start_stream

QUARANTINE_SCHEMA = extend_schema(
    LOAN_KEY_SCHEMA,
    advisor_id=TEXT,
    branch_id=TEXT,
    loan_count=LONG,
    loan_amount=MONEY_TOTAL,
    business_date=DATE,
)
REACHED_GOALS_SCHEMA = make_schema(
    period=TEXT, branch_id=INT, target_loans=LONG, reached_on=DATE, loan_count=LONG
)


class LoanStream(ABC):
    """Base class for jobs that store streamed loans under ``folder`` and read other tables from ``ledger``."""

    def __init__(self, spark: SparkSession, ledger: Ledger, folder: str) -> None:
        self.ledger = ledger
        self.folder = folder
        self._loans = LandingTable(spark, f"{folder}/loans", LOANS)

    def start(self, loans: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``loans``, resuming from the checkpoint if one exists."""
        return start_stream(loans, self.folder, self.apply_batch, interval)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and refresh the outputs for the affected days."""
        if days := self._loans.store(batch_df.dropna(subset=["granted_at"]), batch_id):
            self.refresh(self.ledger.with_table("loans", self._loans.read(days)), days)

    @abstractmethod
    def refresh(self, ledger: Ledger, days: Sequence[date]) -> None:
        """Recompute the outputs for ``days``. ``ledger`` holds the loans received so far for those days."""


class DisbursementStream(LoanStream):
    """Maintains the daily disbursement totals.

    Attributes:
        daily: The target mart. Defaults to a new table under ``folder``.
        quarantine: Loans excluded from the totals because their branch ID is not numeric.
    """

    def __init__(
        self,
        spark: SparkSession,
        ledger: Ledger,
        folder: str,
        daily_mart: SlicedTable | None = None,
    ) -> None:
        super().__init__(spark, ledger, folder)
        self.daily = daily_mart or ParquetTable(
            spark, f"{folder}/daily_mart", DAILY_MART, BY_DAY
        )
        self.quarantine = ParquetTable(
            spark,
            f"{folder}/unplaced_loans",
            QUARANTINE_SCHEMA,
            PartitionSpec("business_date"),
        )

    def refresh(self, ledger: Ledger, days: Sequence[date]) -> None:
        totals = materialise(daily_disbursements(ledger, days))
        has_valid_branch = F.col("branch_id").isNotNull()
        self.daily.replace_slices(totals.where(has_valid_branch))

        invalid_days = {
            day
            for (day,) in totals.where(~has_valid_branch)
            .select("business_date")
            .collect()
        }
        if invalid_days:
            self.quarantine.replace_slices(
                find_invalid_branch_disbursements(
                    filter_granted_on(ledger, invalid_days)
                )
            )
        self.quarantine.clear(set(days) - invalid_days)


class GoalStream(LoanStream):
    """Tracks when each branch reaches its monthly loan count goal.

    Attributes:
        reached: One row per goal reached. A late-arriving loan can move ``reached_on`` earlier.
    """

    def __init__(self, spark: SparkSession, ledger: Ledger, folder: str) -> None:
        super().__init__(spark, ledger, folder)
        self.reached = ParquetTable(
            spark, f"{folder}/reached_goals", REACHED_GOALS_SCHEMA, BY_MONTH
        )
        self._daily = ParquetTable(
            spark, f"{folder}/daily_totals", DAILY_MART, BY_MONTH
        )

    def refresh(self, ledger: Ledger, days: Sequence[date]) -> None:
        """Recompute totals for ``days`` only, then re-evaluate goals from all totals in the affected months."""
        periods = distinct_periods(days)
        new_totals = daily_disbursements(ledger, days).dropna(subset=["branch_id"])
        is_other_day = f"string(business_date) NOT IN ({', '.join(repr(str(day)) for day in days)})"
        self._daily.rewrite(
            lambda df: df.where(is_other_day).unionByName(new_totals), periods
        )
        self.reached.replace_all(
            find_reached_goals(ledger, self._daily.read(periods)), periods
        )
