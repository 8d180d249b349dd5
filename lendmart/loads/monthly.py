"""Loads for the monthly portfolio marts and any other table sliced by month."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.periods import check_period
from lendmart.loads.outcomes import Outcome, load_slice, load_slices
from lendmart.operators.columns import MissingColumnsError, map_columns
from lendmart.plans.portfolio import advisor_portfolio, branch_portfolio
from lendmart.session import create_local_df, materialise
from lendmart.sources.jdbc import Database
from lendmart.sources.ledger import Ledger
from lendmart.sources.marts import Marts
from lendmart.sources.slices import MonthSlice
from lendmart.sources.table import SlicedTable

# Column mappings from each portfolio report to its mart. The advisor mart has no branch column,
# so an advisor who works in two branches appears in two rows.
BRANCH_MAPPING = {
    "period": "period",
    "branch_id": "branch_id",
    "opening_portfolio": "opening_portfolio",
    "cpp_target": "arrears9_target",
    "deficient_target": "arrears31_target",
}
ADVISOR_MAPPING = {
    "period": "period",
    "advisor_id": "advisor_id",
    "opening_portfolio": "opening_portfolio",
    "arrears9_target": "arrears9_target",
    "arrears31_target": "arrears31_target",
}

Source = DataFrame | Callable[[], DataFrame]


def _resolve_period_column(target: SlicedTable, mapping: Mapping[str, str]) -> str:
    for source_column, target_column in mapping.items():
        if target_column == target.slice_column:
            return source_column
    raise ValueError(f"no column is mapped to {target.slice_column}")


def sync_month(
    source: Source, target: SlicedTable, period: str, mapping: Mapping[str, str]
) -> Outcome:
    """Overwrite one month of ``target`` from ``source``, applying an ordered column mapping.

    Values are copied unchanged. If a mapped column is missing, the load fails before the target is
    modified, unless the source has no rows for the month. Pass the source as a callable so that an
    error opening it fails only this load.
    """
    check_period(period)

    def extract() -> DataFrame:
        source_df = source if isinstance(source, DataFrame) else source()
        month_df = source_df.where(
            F.col(_resolve_period_column(target, mapping)) == period
        )
        try:
            return map_columns(month_df, mapping)
        except MissingColumnsError:
            if month_df.isEmpty():
                return create_local_df(month_df.sparkSession, [], target.schema)
            raise

    return load_slice(target, period, extract)


def sync_database_month(
    source: Database,
    view: str,
    target: SlicedTable,
    period: str,
    mapping: Mapping[str, str],
    split_column: str | None = None,
) -> Outcome:
    """Run :func:`sync_month` on a database view, fetching only that month's mapped columns."""

    def read_month() -> DataFrame:
        return source.read_table(
            view,
            split_column,
            [MonthSlice(_resolve_period_column(target, mapping), [period])],
        )

    return sync_month(read_month, target, period, mapping)


def sync_branch_portfolio(
    ledger: Ledger,
    target: SlicedTable,
    period: str,
    mapping: Mapping[str, str] = BRANCH_MAPPING,
) -> Outcome:
    """Recompute one month's portfolio per branch and overwrite that month in ``target``."""
    return sync_month(
        lambda: branch_portfolio(ledger.in_periods([period])), target, period, mapping
    )


def sync_advisor_portfolio(
    ledger: Ledger,
    target: SlicedTable,
    period: str,
    mapping: Mapping[str, str] = ADVISOR_MAPPING,
) -> Outcome:
    """Recompute one month's portfolio per advisor and overwrite that month in ``target``."""
    return sync_month(
        lambda: advisor_portfolio(ledger.in_periods([period])), target, period, mapping
    )


@dataclass(frozen=True)
class MonthlyLoad:
    """A monthly load defined by its source, target and column mapping."""

    source: Callable[[], DataFrame]
    target: SlicedTable
    mapping: Mapping[str, str]

    def sync(self, period: str) -> Outcome:
        """Overwrite one month in the target."""
        return sync_month(self.source, self.target, period, self.mapping)

    def backfill(self) -> list[Outcome]:
        """Reload every month present in the source."""
        return load_slices(
            self.target, lambda: map_columns(self.source(), self.mapping)
        )


def build_portfolio_loads(
    ledger: Ledger,
    marts: Marts,
    branch_mapping: Mapping[str, str] = BRANCH_MAPPING,
    advisor_mapping: Mapping[str, str] = ADVISOR_MAPPING,
) -> list[MonthlyLoad]:
    """Build the branch and advisor loads, which share a single scan of the balances.

    This halves the work and keeps the marts consistent even if balances arrive between the loads.
    """
    get_advisor_portfolio = cache(lambda: materialise(advisor_portfolio(ledger)))
    return [
        MonthlyLoad(
            lambda: branch_portfolio(ledger, get_advisor_portfolio()),
            marts.branch,
            branch_mapping,
        ),
        MonthlyLoad(get_advisor_portfolio, marts.advisor, advisor_mapping),
    ]


def sync_portfolios(
    ledger: Ledger,
    marts: Marts,
    period: str,
    branch_mapping: Mapping[str, str] = BRANCH_MAPPING,
    advisor_mapping: Mapping[str, str] = ADVISOR_MAPPING,
) -> list[Outcome]:
    """Load one month into the branch mart and then the advisor mart, committing each separately."""
    loads = build_portfolio_loads(
        ledger.in_periods([period]), marts, branch_mapping, advisor_mapping
    )
    return [load.sync(period) for load in loads]


def backfill_portfolios(ledger: Ledger, marts: Marts) -> list[Outcome]:
    """Backfill both portfolio marts for every month with balances, leaving other months unchanged."""
    return [
        outcome
        for load in build_portfolio_loads(ledger, marts)
        for outcome in load.backfill()
    ]
