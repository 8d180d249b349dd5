"""Dry runs of the loads against a folder of Parquet tables.

Each function takes a session and the folder path, runs a real load on scratch copies of its targets
in the cluster's shared folder, and returns the resulting state. The input folder is never modified.
A day with an invalid branch is logged and keeps its existing rows. Any other failure is raised,
unless the function returns load outcomes that report it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.defaults import (
    PERIOD_START,
    PREVIOUS_PERIOD,
    DEFAULT_REPORT_DATE,
    DEFAULT_REPORT_PERIOD,
)
from lendmart.functions.money import total
from lendmart.functions.periods import local_time_literal, period_start
from lendmart.loads import daily, landing, monthly, refresh
from lendmart.loads.journal import AUDIT_SCHEMA, MAX_HISTORY_ENTRIES, Bookmark
from lendmart.loads.outcomes import LOADED, LoadFailed, Outcome, require_success
from lendmart.operators.columns import map_columns, union_by_name
from lendmart.schemas import BALANCES, DAILY_MART, MONEY, TEXT, make_schema
from lendmart.session import materialise
from lendmart.settings import dry_run
from lendmart.sources.ledger import Ledger
from lendmart.sources.marts import Marts
from lendmart.sources.parquet import (
    BY_DAY,
    BY_GRANT_MONTH,
    BY_MONTH,
    ParquetTable,
    read_table,
)


def sync_daily_disbursements(
    spark: SparkSession, folder: str, day: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Recompute and overwrite one day, then return the daily mart."""
    run = dry_run(spark, folder, "daily_mart")
    require_success(
        [daily.sync_day(run.ledger, run.marts.daily, day)], allow_unusable_rows=True
    )
    return run.marts.daily.read()


def intraday_reruns(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_REPORT_DATE,
    hours: Sequence[int] = (10, 12, 15, 18, 24),
) -> DataFrame:
    """Reload a day from the source as of each hour and return a daily mart snapshot per run."""
    ledger = Ledger.from_folder(spark, folder)
    mart = ParquetTable.scratch(spark, "daily_mart", DAILY_MART, BY_DAY)
    snapshots = []
    for run_no, hour in enumerate(hours, start=1):
        ledger_as_of = ledger.as_of(
            datetime.combine(day, time()) + timedelta(hours=hour)
        )
        require_success(
            [daily.sync_day(ledger_as_of, mart, day)], allow_unusable_rows=True
        )
        snapshots.append(
            materialise(mart.read().select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_by_name(snapshots)


def retain_run_history(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_REPORT_DATE,
    offsets: Sequence[int] = (-2, -1, 0, 0, 1, 20, 13),
    entries: int = MAX_HISTORY_ENTRIES,
) -> DataFrame:
    """Run the daily job once per offset and return its history, which each run trims to the latest entries."""
    run = dry_run(spark, folder, "daily_mart")
    outcomes = [
        daily.run_daily(run.load_day, run.journal, day + timedelta(offset), entries)
        for offset in offsets
    ]
    require_success(outcomes, allow_unusable_rows=True)
    return run.journal.history.read()


def audit_daily_loads(
    spark: SparkSession, folder: str, period: str = DEFAULT_REPORT_PERIOD
) -> DataFrame:
    """Load every day of a month and return the audit table of loaded, skipped and failed days."""
    run = dry_run(spark, folder, "daily_mart")
    start = period_start(period)
    end = period_start(period, 1)
    days = [start + timedelta(days=offset) for offset in range((end - start).days)]
    outcomes = daily.sync_days(run.ledger, run.marts.daily, days)
    run.journal.record(period, outcomes)
    require_success(outcomes, allow_unusable_rows=True)
    return run.journal.audit.read().select(
        "target", "slice", "status", "rows_written", "error"
    )


def backfill_daily_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every valid day in the loan history and return the daily mart."""
    run = dry_run(spark, folder, "daily_mart")
    require_success(
        daily.sync_days(run.ledger, run.marts.daily), allow_unusable_rows=True
    )
    return run.marts.daily.read()


def reload_late_days(
    spark: SparkSession, folder: str, last_run: datetime = PERIOD_START
) -> DataFrame:
    """Reload only the days with rows that arrived since the last run and return the daily mart."""
    run = dry_run(spark, folder, "daily_mart")
    run.journal.save_bookmark(Bookmark(last_run))
    outcomes = daily.reload_late_days(run.ledger, run.marts.daily, run.journal)
    run.journal.record(f"since-{last_run:%Y%m%d}", outcomes)
    require_success(outcomes, allow_unusable_rows=True)
    return run.marts.daily.read()


def sync_branch_portfolio(
    spark: SparkSession, folder: str, period: str = DEFAULT_REPORT_PERIOD
) -> DataFrame:
    """Recompute and overwrite one month, then return the branch mart."""
    run = dry_run(spark, folder, "branch_mart")
    require_success(
        [monthly.sync_branch_portfolio(run.ledger, run.marts.branch, period)]
    )
    return run.marts.branch.read()


def sync_advisor_portfolio(
    spark: SparkSession, folder: str, period: str = DEFAULT_REPORT_PERIOD
) -> DataFrame:
    """Recompute and overwrite one month, then return the advisor mart."""
    run = dry_run(spark, folder, "advisor_mart")
    require_success(
        [monthly.sync_advisor_portfolio(run.ledger, run.marts.advisor, period)]
    )
    return run.marts.advisor.read()


def skip_empty_month(
    spark: SparkSession, folder: str, periods: Sequence[str] = ("202507", "202508")
) -> DataFrame:
    """Sync and return advisor mart months with their load status. A month without balances keeps its rows."""
    run = dry_run(spark, folder, "advisor_mart")
    mart = run.marts.advisor
    outcomes = [
        monthly.sync_advisor_portfolio(run.ledger, mart, period) for period in periods
    ]
    require_success(outcomes)
    mart_df = mart.read()
    return union_by_name(
        mart_df.where(F.col("period") == outcome.slice).withColumn(
            "status", F.lit(outcome.status)
        )
        for outcome in outcomes
    )


def sync_month_mapped(
    spark: SparkSession, folder: str, period: str = PREVIOUS_PERIOD
) -> DataFrame:
    """Copy a mid-month balances snapshot with renamed columns, resync that month and return the copy."""
    mapping = {
        "period": "period",
        "note_id": "account_id",
        "account_id": "borrower_id",
        "balance": "outstanding",
    }
    schema = make_schema(
        period=TEXT, account_id=TEXT, borrower_id=TEXT, outstanding=MONEY
    )
    ledger = Ledger.from_folder(spark, folder)
    target = ParquetTable.scratch(spark, "outstanding", schema, BY_MONTH)
    mid_month = datetime.combine(period_start(period).replace(day=16), time())
    target.append(map_columns(ledger.as_of(mid_month).raw("balances"), mapping))
    require_success(
        [monthly.sync_month(ledger.raw("balances"), target, period, mapping)]
    )
    return target.read()


def run_monthly_sync(
    spark: SparkSession, folder: str, period: str = DEFAULT_REPORT_PERIOD
) -> DataFrame:
    """Run the monthly sync and return row counts and totals per month for both portfolio marts."""
    run = dry_run(spark, folder, "branch_mart", "advisor_mart", period=period)
    outcomes = monthly.sync_portfolios(run.ledger, run.marts, run.period)
    require_success(outcomes)
    loaded_targets = [
        outcome.target for outcome in outcomes if outcome.status == LOADED
    ]
    return (
        _union_portfolio_marts(run.marts)
        .groupBy("target", "period")
        .agg(
            F.count("*").alias("row_count"),
            total("opening_portfolio").alias("portfolio_total"),
        )
        .withColumn(
            "reloaded",
            F.col("target").isin(loaded_targets) & (F.col("period") == run.period),
        )
    )


def monthly_sync_bad_mapping(
    spark: SparkSession, folder: str, period: str = DEFAULT_REPORT_PERIOD
) -> DataFrame:
    """Run the monthly sync with a nonexistent column in the branch mapping and return both outcomes."""
    run = dry_run(spark, folder, "branch_mart", "advisor_mart")
    mapping = {**monthly.BRANCH_MAPPING, "region_id": "region_id"}
    outcomes = monthly.sync_portfolios(
        run.ledger, run.marts, period, branch_mapping=mapping
    )
    run.journal.record(period, outcomes)
    return _summarize_outcomes(run.marts, outcomes).select(
        "target", "status", "rows_written", "slice_rows", "slice_total", "error"
    )


def backfill_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every month in the balance history and return both portfolio marts."""
    run = dry_run(spark, folder, "branch_mart", "advisor_mart")
    require_success(monthly.backfill_portfolios(run.ledger, run.marts))
    return _union_portfolio_marts(run.marts)


def run_full_refresh(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_REPORT_DATE,
    period: str = DEFAULT_REPORT_PERIOD,
) -> DataFrame:
    """Interrupt a refresh of all marts after its first load, resume it and return the outcomes."""
    run = dry_run(spark, folder, "daily_mart", "branch_mart", "advisor_mart")
    refresh_args = (run.ledger, run.marts, run.journal, f"refresh-{day}", day, period)
    next(refresh.refresh_steps(*refresh_args))
    try:
        outcomes = refresh.refresh_marts(*refresh_args)
    except LoadFailed as error:
        outcomes = error.outcomes
    return _summarize_outcomes(run.marts, outcomes).select(
        "step",
        "target",
        "slice",
        "status",
        "rows_written",
        "rows_stored",
        "slice_total",
    )


def append_new_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loans landing table after three incremental runs, with the second run executed twice."""
    ledger = Ledger.from_folder(spark, folder)
    target = ParquetTable.scratch(
        spark, "loans", landing.LOAN_COPY_SCHEMA, landing.RUN_LAYOUT
    )
    after_report_day = datetime.combine(DEFAULT_REPORT_DATE + timedelta(days=1), time())
    for run_no, cutoff in (
        (1, PERIOD_START),
        (2, after_report_day),
        (2, after_report_day),
    ):
        landing.append_incremental_loans(ledger.as_of(cutoff), target, run_no, cutoff)
    landing.append_incremental_loans(ledger, target, 3)
    return target.read().drop("postdated")


def land_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed balances: valid rows, stored by month, and quarantined rows with a reject reason."""
    valid_table = ParquetTable.scratch(
        spark, "balances", BALANCES, landing.VALID_PERIOD_LAYOUT
    )
    quarantine_table = ParquetTable.scratch(
        spark, "rejected_balances", landing.REJECTED_BALANCES_SCHEMA
    )
    landing.land_balances(
        read_table(spark, folder, "balances"), valid_table, quarantine_table
    )
    return union_by_name([valid_table.read(), quarantine_table.read()])


def upsert_current_balances(
    spark: SparkSession, folder: str, second_batch_from: datetime = PERIOD_START
) -> DataFrame:
    """Upsert the balances in two batches and return the latest balance for each loan."""
    balances_df = read_table(spark, folder, "balances")
    table = ParquetTable.scratch(spark, "current_balances", BALANCES, BY_GRANT_MONTH)
    in_first_batch = F.col("recorded_at") < local_time_literal(second_batch_from)
    for batch_df in (
        balances_df.where(in_first_batch),
        balances_df.where(~in_first_batch),
    ):
        landing.merge_current_balances(table, batch_df)
    return table.read()


def _union_portfolio_marts(marts: Marts) -> DataFrame:
    """Union both portfolio marts, renaming the branch or advisor ID to ``unit_id``."""
    return union_by_name(
        mart.read()
        .withColumnRenamed(id_column, "unit_id")
        .select(F.lit(mart.name).alias("target"), "*")
        for mart, id_column in (
            (marts.branch, "branch_id"),
            (marts.advisor, "advisor_id"),
        )
    )


def _summarize_outcomes(marts: Marts, outcomes: Sequence[Outcome]) -> DataFrame:
    """Return each outcome with its mart's current row count and its slice's row count and total."""
    marts_by_name = {mart.name: mart for mart in marts}
    summaries = []
    for step, outcome in enumerate(outcomes, start=1):
        mart = marts_by_name[outcome.target]
        in_slice = F.col(mart.slice_column).cast("string") == outcome.slice
        amount_column = "loan_amount" if mart is marts.daily else "opening_portfolio"
        summaries.append(
            mart.read().agg(
                F.lit(step).alias("step"),
                *[
                    F.lit(v).cast(AUDIT_SCHEMA[k].dataType).alias(k)
                    for k, v in asdict(outcome).items()
                ],
                F.count("*").alias("rows_stored"),
                F.count_if(in_slice).alias("slice_rows"),
                total(amount_column, in_slice).alias("slice_total"),
            )
        )
    return union_by_name(summaries)
