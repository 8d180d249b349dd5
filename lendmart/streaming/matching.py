"""Match the loan stream with the balance stream to flag loans whose first balance is overdue.

Both streams are stored partitioned by grant date, which is part of the loan key. After each batch, the
affected days are rejoined from the stored rows. There is no watermark and no join state, so rows may
arrive in any order and in batches of any size, and late data is never dropped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmart.functions.periods import local_time_literal
from lendmart.operators.columns import union_by_name, trim_padding
from lendmart.operators.joins import SaltingPlan, two_sided_salted_join
from lendmart.plans.disbursements import filter_grant_month_balances
from lendmart.schemas import (
    DATE,
    BOOLEAN,
    LOAN_KEY_SCHEMA,
    LOAN_KEY,
    TIMESTAMP_NTZ,
    LONG,
    MONEY,
    extend_schema,
)
from lendmart.session import materialise
from lendmart.sources.parquet import ParquetTable
from lendmart.streaming.arrivals import BY_GRANT_DATE, LandingTable
from lendmart.streaming.feeds import FileFeed, start_stream

MATCHES_SCHEMA = extend_schema(
    LOAN_KEY_SCHEMA,
    amount=MONEY,
    loan_recorded_at=TIMESTAMP_NTZ,
    assignment_id=LONG,
    balance_recorded_at=TIMESTAMP_NTZ,
    grant_date=DATE,
)
_UNION_SCHEMA = extend_schema(
    LOAN_KEY_SCHEMA,
    recorded_at=TIMESTAMP_NTZ,
    is_loan=BOOLEAN,
    amount=MONEY,
    assignment_id=LONG,
)


def join_within_window(
    loans: DataFrame,
    balances: DataFrame,
    window_hours: int,
    how: str = "inner",
    salting_plans: tuple[SaltingPlan, SaltingPlan] | None = None,
) -> DataFrame:
    """Join each loan to its balances recorded within ``window_hours`` of it.

    ``how`` and ``salting_plans`` are passed to :func:`two_sided_salted_join`. A left join keeps unmatched loans.
    """
    delay = F.abs(F.col("balance_recorded_at") - F.col("loan_recorded_at"))
    is_within_window = delay <= F.expr(f"INTERVAL {int(window_hours)} HOURS")
    return two_sided_salted_join(
        loans, balances, LOAN_KEY, how, [is_within_window], salting_plans
    )


class MatchStream:
    """Maintains ``matches`` under ``folder``: all loans received, left-joined to their grant-month balances.

    Attributes:
        window_hours: Maximum hours between the recording of a loan and its balance, in either direction.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window_hours: int = 24
    ) -> None:
        self.folder = folder
        self.window_hours = window_hours
        self.matches = ParquetTable(
            spark, f"{folder}/matches", MATCHES_SCHEMA, BY_GRANT_DATE
        )
        self._arrivals = LandingTable(spark, f"{folder}/arrivals", _UNION_SCHEMA)

    def start(
        self, loans: DataFrame, balances: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``loans`` and ``balances``, resuming from the checkpoint if one exists."""
        streams = [
            trim_padding(loans).withColumn("is_loan", F.lit(True)),
            filter_grant_month_balances(trim_padding(balances)).withColumn(
                "is_loan", F.lit(False)
            ),
        ]
        return start_stream(
            union_by_name(streams).select(_UNION_SCHEMA.names),
            self.folder,
            self.apply_batch,
            interval,
        )

    def catch_up(self, loan_feed: FileFeed, balance_feed: FileFeed) -> None:
        """Process all available data in both feeds in micro-batches, blocking until done."""
        self.start(loan_feed.stream(), balance_feed.stream()).awaitTermination()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and recompute the matches for the affected days."""
        if not (days := self._arrivals.store(materialise(batch_df), batch_id)):
            return
        arrivals = self._arrivals.read(days)
        loans = arrivals.where("is_loan")
        balances = arrivals.where("NOT is_loan")
        loans = loans.selectExpr(
            *LOAN_KEY, "recorded_at AS loan_recorded_at", "amount", "grant_date"
        )
        balances = balances.selectExpr(
            *LOAN_KEY, "recorded_at AS balance_recorded_at", "assignment_id"
        )
        salting_plans = SaltingPlan.detect_both(arrivals, LOAN_KEY, "is_loan")
        self.matches.replace_all(
            join_within_window(
                loans, balances, self.window_hours, "left", salting_plans
            ),
            days,
            gather=True,
        )

    def overdue(self, now: datetime) -> DataFrame:
        """Return loans whose window closed without a matching balance, as of local time ``now``."""
        window_closed = F.col("loan_recorded_at") < local_time_literal(
            now - timedelta(hours=self.window_hours)
        )
        return self.matches.read().where(
            F.col("balance_recorded_at").isNull() & window_closed
        )
