"""Load jobs for the daily disbursement mart."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import functions as F

from lendmart.functions.periods import business_now, local_time_literal
from lendmart.loads.journal import MAX_HISTORY_ENTRIES, Bookmark, Journal
from lendmart.loads.outcomes import FAILED, Outcome, load_slice, load_slices, log
from lendmart.operators.columns import union_by_name
from lendmart.plans.disbursements import (
    daily_disbursements,
    filter_grant_month_balances,
)
from lendmart.sources.ledger import Ledger
from lendmart.sources.table import SlicedTable


def business_today(time_zone: str | None = None) -> date:
    """Return today's date in the lender's time zone, falling back to the system time zone."""
    return business_now(time_zone).date()


def sync_day(ledger: Ledger, target: SlicedTable, day: date | None = None) -> Outcome:
    """Recompute one day, today by default, and overwrite it in ``target``.

    The date is resolved once, so a run that crosses midnight cannot delete one day and insert another.
    A loan with a non-numeric branch code fails the load, leaving the day's existing rows unchanged.
    """
    day = day or business_today()
    return load_slice(target, day, lambda: daily_disbursements(ledger, [day]))


def run_daily(
    load_day: Callable[[date], Outcome],
    journal: Journal,
    day: date,
    entries: int = MAX_HISTORY_ENTRIES,
) -> Outcome:
    """Run the daily job: record its start, call ``load_day``, record the outcome and trim the history.

    The history is trimmed to the latest ``entries`` rows even if the run fails. A failure to trim is
    logged and does not affect the load.
    """
    run_no = journal.note_start(day)
    try:
        outcome = load_day(day)
        journal.note_end(run_no, day, outcome)
        return outcome
    finally:
        try:
            journal.trim_history(entries)
        except Exception:
            log.warning("The history stays untrimmed until the next run", exc_info=True)


def sync_days(
    ledger: Ledger, target: SlicedTable, days: Collection[date] | None = None
) -> list[Outcome]:
    """Reload ``days``, or the full history by default, in one pass. Equivalent to :func:`sync_day` per day."""
    if days is not None and not days:
        return []
    return load_slices(target, lambda: daily_disbursements(ledger, days), days or ())


def find_affected_days(ledger: Ledger, cutoff: datetime) -> dict[date, datetime | None]:
    """Map each grant date affected by the ledger's rows to its latest ``recorded_at`` up to ``cutoff``."""
    source_dfs = [
        ledger.table("loans"),
        filter_grant_month_balances(ledger.table("balances")),
    ]
    latest_by_day = (
        union_by_name(df.select("granted_at", "recorded_at") for df in source_dfs)
        .dropna()
        .groupBy(F.col("granted_at").cast("date"))
        .agg(
            F.max(
                F.when(
                    F.col("recorded_at") <= local_time_literal(cutoff),
                    F.col("recorded_at"),
                )
            )
        )
    )
    return dict(latest_by_day.collect())


def reload_late_days(
    ledger: Ledger,
    target: SlicedTable,
    journal: Journal,
    cutoff: datetime | None = None,
) -> list[Outcome]:
    """Reload the days for which loans or balances have arrived since the journal's bookmark.

    The bookmark never advances past ``cutoff``, which defaults to the run's local start time. Future-dated
    rows are therefore loaded without causing later arrivals to be skipped.

    The bookmark is saved only after the loads finish, so an interrupted run is safe to rerun. It also
    stores the failed days for the next run to retry.
    """
    cutoff = cutoff or business_now()
    bookmark = journal.bookmark()
    affected_days = find_affected_days(
        ledger.since(min(bookmark.read_until, cutoff)) if bookmark else ledger, cutoff
    )
    outcomes = sync_days(
        ledger, target, {*affected_days, *(bookmark.retry_days if bookmark else ())}
    )
    watermark = max(
        filter(None, affected_days.values()), default=bookmark and bookmark.read_until
    )
    if outcomes and watermark:
        failed_days = tuple(
            date.fromisoformat(o.slice) for o in outcomes if o.status == FAILED
        )
        journal.save_bookmark(Bookmark(watermark, failed_days))
    return outcomes
