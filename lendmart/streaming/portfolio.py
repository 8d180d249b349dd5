"""Monthly portfolio per advisor, updated incrementally from a stream of balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmart.loads.landing import upsert_latest
from lendmart.operators.columns import trim_padding
from lendmart.plans.advisors import attribute_to_advisors
from lendmart.plans.portfolio import filter_outstanding_balances, with_arrears_targets
from lendmart.schemas import LONG, MONEY_TOTAL, SHARE, TEXT, make_schema
from lendmart.sources.ledger import Ledger
from lendmart.sources.parquet import BY_MONTH, ParquetTable
from lendmart.streaming.feeds import start_stream

ADVISOR_PORTFOLIO_SCHEMA = make_schema(
    period=TEXT,
    advisor_id=TEXT,
    branch_id=TEXT,
    opening_portfolio=MONEY_TOTAL,
    arrears9_target=SHARE,
    arrears31_target=SHARE,
)
_ASSIGNMENT_TOTALS_SCHEMA = make_schema(
    period=TEXT, assignment_id=LONG, portfolio=MONEY_TOTAL
)
_ASSIGNMENT_TOTALS_KEY = ["period", "assignment_id"]


class PortfolioStream:
    """Maintains the ``portfolio`` table under ``folder``. Advisors are read from ``ledger``.

    The state holds one running sum per month and assignment, and partial aggregation limits skew from
    hot assignments. There is no watermark, since balances for past months count however late they
    arrive. After each batch, the sums for the affected months are attributed to advisors.
    """

    def __init__(self, spark: SparkSession, ledger: Ledger, folder: str) -> None:
        self.ledger = ledger
        self.folder = folder
        self.portfolio = ParquetTable(
            spark, f"{folder}/advisor_portfolio", ADVISOR_PORTFOLIO_SCHEMA, BY_MONTH
        )
        self._books = ParquetTable(
            spark, f"{folder}/books", _ASSIGNMENT_TOTALS_SCHEMA, BY_MONTH
        )

    def start(self, balances: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``balances``, resuming from the checkpoint if one exists."""
        outstanding_balances = filter_outstanding_balances(trim_padding(balances))
        totals = outstanding_balances.groupBy(_ASSIGNMENT_TOTALS_KEY).agg(
            F.sum("balance").alias("portfolio")
        )
        return start_stream(totals, self.folder, self.apply_batch, interval, "update")

    def apply_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated totals. Only positive balances are summed, so the largest total is the latest."""
        months = upsert_latest(
            self._books, updates_df, _ASSIGNMENT_TOTALS_KEY, ["portfolio"]
        )
        grain = ["period", "advisor_id", "branch_id"]
        assignment_totals = self._books.read(months)
        advisor_totals = attribute_to_advisors(
            assignment_totals, self.ledger, grain, ["portfolio"], staffed=True
        )
        self.portfolio.replace_all(
            with_arrears_targets(advisor_totals, self.ledger.policy), months
        )
