"""Refresh all three marts before the dashboards read them."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

from lendmart.loads.daily import sync_day
from lendmart.loads.journal import Journal
from lendmart.loads.monthly import build_portfolio_loads
from lendmart.loads.outcomes import Outcome, require_success
from lendmart.sources.ledger import Ledger
from lendmart.sources.marts import Marts


def refresh_steps(
    ledger: Ledger, marts: Marts, journal: Journal, run_id: str, day: date, period: str
) -> Iterator[Outcome]:
    """Load the daily, branch and advisor marts, yielding each outcome once it is recorded.

    Restarting with the same ``run_id`` retries only the loads that failed or did not finish.
    """
    steps = [(marts.daily, str(day), partial(sync_day, ledger, marts.daily, day))]
    for load in build_portfolio_loads(ledger.in_periods([period]), marts):
        steps.append((load.target, period, partial(load.sync, period)))

    finished_loads = journal.finished_loads(run_id)
    for target, slice_value, run_load in steps:
        outcome = finished_loads.get((target.name, slice_value))
        if outcome is None:
            outcome = run_load()
            journal.record(run_id, [outcome])
        yield outcome


def refresh_marts(
    ledger: Ledger, marts: Marts, journal: Journal, run_id: str, day: date, period: str
) -> list[Outcome]:
    """Run all :func:`refresh_steps`, then signal that the dashboards may refresh.

    Raises:
        LoadFailed: If any load failed. All loads are attempted first, and no ready signal is sent.
    """
    outcomes = list(refresh_steps(ledger, marts, journal, run_id, day, period))
    require_success(outcomes)
    journal.signal_ready(run_id)
    return outcomes
