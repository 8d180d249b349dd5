"""Tests for load job output, idempotency and failure recovery."""

import logging
from datetime import date, datetime, time, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendmart import Ledger, Marts
from lendmart.goals.intake import (
    GOALS_SCHEMA,
    REJECTED_GOALS_SCHEMA,
    get_current_goals,
    upsert_goals,
)
from lendmart.loads import daily, landing, monthly, queries
from lendmart.loads.journal import Bookmark, Journal
from lendmart.loads.outcomes import FAILED, LOADED, SKIPPED, LoadFailed
from lendmart.loads.refresh import refresh_marts, refresh_steps
from lendmart.loads.sql import CURRENT_BALANCES
from lendmart.operators.columns import MissingColumnsError
from lendmart.runlog.history import LOG_FORMAT, parse_runs, trim_history
from lendmart.schemas import BALANCES, LOAN_KEY, RUN_LOG, TABLES
from lendmart.settings import dry_run
from lendmart.sources.jdbc import Database, JdbcTable
from lendmart.sources.parquet import BY_GRANT_MONTH, ParquetTable, read_table
from tests import worked_example
from tests.support import (
    SourceDataBuilder,
    assert_matches_sql,
    to_multiset,
    list_data_files,
    make_df,
    collect_tuples,
    write_tables,
)
from tests.worked_example import ADVISOR_ROWS, BRANCH_ROWS, DAILY_ROWS, DAY, PERIOD


@pytest.fixture
def marts(spark, tmp_path):
    return Marts.in_folder(spark, str(tmp_path / "marts"))


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path / "journal"))


def get_statuses(outcomes):
    return [outcome.status for outcome in outcomes]


def with_invalid_branch(ledger):
    """Return the example ledger with one of the report day's loans assigned to the invalid branch 'S/N'."""
    branch_code = F.when(F.col("assignment_id") == 6, "S/N").otherwise(
        F.col("branch_code")
    )
    return ledger.with_table(
        "assignments", ledger.raw("assignments").withColumn("branch_code", branch_code)
    )


def test_sync_day_defaults_to_today(spark, tmp_path, marts):
    builder = SourceDataBuilder()
    assignment_id = builder.hire("02")
    for offset in (-1, 0, 1):
        builder.lend(
            assignment_id, datetime.combine(date.today() + timedelta(offset), time(9))
        )
    start_date = date.today()
    outcome = daily.sync_day(builder.ledger(spark, tmp_path), marts.daily)
    assert start_date <= date.fromisoformat(outcome.slice) <= date.today()
    assert collect_tuples(marts.daily.read().selectExpr("string(business_date)")) == [
        (outcome.slice,)
    ]


def test_invalid_branch_fails_only_affected_day(example, marts):
    daily.sync_day(example, marts.daily, DAY)
    invalid_ledger = with_invalid_branch(example)
    outcome = daily.sync_day(invalid_ledger, marts.daily, DAY)
    assert outcome.status == FAILED and "branch_id" in outcome.error

    days = [DAY + timedelta(offset) for offset in (-1, 0, 1)]
    assert get_statuses(daily.sync_days(invalid_ledger, marts.daily, days)) == [
        LOADED,
        FAILED,
        SKIPPED,
    ]
    assert to_multiset(marts.daily.read()) == to_multiset(
        [*DAILY_ROWS, (days[0], PERIOD, 6, 1, 700)]
    )


def test_load_logs_can_be_parsed_into_runs(spark, example, marts, caplog):
    with caplog.at_level(logging.INFO, "lendmart.loads"):
        daily.sync_day(example, marts.daily, DAY)
        daily.sync_day(with_invalid_branch(example), marts.daily, DAY)
        monthly.sync_branch_portfolio(example, marts.branch, "202001")
    records = [record for record in caplog.records if record.name == "lendmart.loads"]
    lines = "\n".join(map(logging.Formatter(LOG_FORMAT).format, records)).splitlines()
    runs_df = parse_runs(
        make_df(
            spark,
            RUN_LOG,
            [(line_id, "site", line) for line_id, line in enumerate(lines)],
        )
    )
    assert collect_tuples(
        runs_df.orderBy("start_line_id").select("target", "status", "rows_written")
    ) == [
        ("daily_mart", LOADED, 4),
        ("daily_mart", FAILED, None),
        ("branch_mart", SKIPPED, None),
    ]


def test_invalid_mapping_writes_nothing_and_does_not_block_other_loads(example, marts):
    mapping = {**monthly.BRANCH_MAPPING, "region_id": "region_id"}
    outcomes = monthly.sync_portfolios(example, marts, PERIOD, branch_mapping=mapping)
    assert (
        get_statuses(outcomes) == [FAILED, LOADED] and "region_id" in outcomes[0].error
    )
    assert not list_data_files(marts.branch.path)
    assert to_multiset(marts.advisor.read()) == to_multiset(ADVISOR_ROWS)


def test_interrupted_refresh_resumes_without_repeating_completed_loads(
    example, marts, journal
):
    refresh_args = (example, marts, journal, "run-1", DAY, PERIOD)
    next(refresh_steps(*refresh_args))
    initial_files = list_data_files(marts.daily.path)
    assert journal.signals.read().isEmpty() and marts.branch.read().isEmpty()

    assert [outcome.rows_written for outcome in refresh_marts(*refresh_args)] == [
        4,
        5,
        5,
    ]
    assert list_data_files(marts.daily.path) == initial_files
    assert [to_multiset(mart.read()) for mart in marts] == [
        to_multiset(DAILY_ROWS),
        to_multiset(BRANCH_ROWS),
        to_multiset(ADVISOR_ROWS),
    ]
    assert journal.audit.read().where("started_at < finished_at").count() == 3
    assert collect_tuples(journal.signals.read().select("run_id")) == [("run-1",)]


def test_failed_refresh_runs_remaining_loads_and_signals_only_after_successful_retry(
    example, marts, journal
):
    with pytest.raises(LoadFailed, match="daily_mart") as exc_info:
        refresh_marts(
            with_invalid_branch(example), marts, journal, "run-1", DAY, PERIOD
        )
    assert get_statuses(exc_info.value.outcomes) == [FAILED, LOADED, LOADED]
    assert journal.signals.read().isEmpty()

    assert (
        get_statuses(refresh_marts(example, marts, journal, "run-1", DAY, PERIOD))
        == [LOADED] * 3
    )
    assert (journal.audit.read().count(), journal.signals.read().count()) == (4, 1)


def test_refresh_from_jdbc_source_to_jdbc_target(spark, example, journal):
    source_db = Database.embedded(spark)
    for name in worked_example.TABLES:
        table = JdbcTable(source_db, name, TABLES[name], TABLES[name].names[0])
        table.create()
        table.append(example.raw(name))
    marts = Marts.in_database(Database.embedded(spark))
    for mart in marts:
        mart.create()
    refresh_marts(
        Ledger.from_database(source_db, {}), marts, journal, "run-1", DAY, PERIOD
    )
    assert [to_multiset(mart.read()) for mart in marts] == [
        to_multiset(DAILY_ROWS),
        to_multiset(BRANCH_ROWS),
        to_multiset(ADVISOR_ROWS),
    ]


def test_late_reload_processes_only_days_with_new_rows_and_retries_failures(
    spark, tmp_path, marts, journal
):
    builder = SourceDataBuilder()
    valid_assignment = builder.hire("02")
    invalid_assignment = builder.hire("S/N")
    builder.lend(valid_assignment, datetime(2026, 6, 1))
    builder.lend(valid_assignment, datetime(2026, 6, 2), late=timedelta(30))
    builder.lend(invalid_assignment, datetime(2026, 7, 3))
    builder.lend(valid_assignment, datetime(2026, 7, 4))
    ledger = builder.ledger(spark, tmp_path)
    journal.save_bookmark(Bookmark(datetime(2026, 7, 1)))

    initial_statuses = {
        o.slice: o.status for o in daily.reload_late_days(ledger, marts.daily, journal)
    }
    assert initial_statuses == {
        "2026-06-02": LOADED,
        "2026-07-03": FAILED,
        "2026-07-04": LOADED,
    }
    assert journal.bookmark() == Bookmark(datetime(2026, 7, 4), (date(2026, 7, 3),))

    fixed_ledger = ledger.with_table(
        "assignments", ledger.raw("assignments").replace("S/N", "03")
    )
    retry_statuses = {
        o.slice: o.status
        for o in daily.reload_late_days(fixed_ledger, marts.daily, journal)
    }
    assert retry_statuses == {"2026-07-03": LOADED, "2026-07-04": LOADED}
    assert journal.bookmark() == Bookmark(datetime(2026, 7, 4))


def test_interrupted_reload_does_not_advance_bookmark(
    example, marts, journal, monkeypatch
):
    def raise_system_exit(df):
        raise SystemExit

    monkeypatch.setattr(marts.daily, "replace_slices", raise_system_exit)
    with pytest.raises(SystemExit):
        daily.reload_late_days(example, marts.daily, journal)
    assert journal.bookmark() is None


def test_backfills_are_idempotent(example, marts):
    snapshots = []
    for _ in range(2):
        outcomes = daily.sync_days(example, marts.daily) + monthly.backfill_portfolios(
            example, marts
        )
        assert get_statuses(outcomes) == [LOADED] * 7
        snapshots.append([to_multiset(mart.read()) for mart in marts])
    assert snapshots[0] == snapshots[1]


def test_incremental_append_preserves_existing_files_and_recovers_from_failure(
    spark, example, tmp_path
):
    def open_target():
        return ParquetTable(
            spark, str(tmp_path / "copy"), landing.LOAN_COPY_SCHEMA, landing.RUN_LAYOUT
        )

    loans_df = example.raw("loans")
    assert (
        landing.append_incremental_loans(
            example.as_of(datetime(2026, 7, 8, 10)), open_target(), 1
        )
        == 5
    )
    initial_files = list_data_files(tmp_path / "copy")
    failing_ledger = example.with_table(
        "loans", loans_df.withColumn("amount", F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        landing.append_incremental_loans(failing_ledger, open_target(), 2)
    assert [
        landing.append_incremental_loans(example, open_target(), run_no)
        for run_no in (3, 3, 4)
    ] == [8, 0, 0]
    assert initial_files < list_data_files(tmp_path / "copy")
    assert to_multiset(open_target().read(), *loans_df.columns) == to_multiset(loans_df)


def test_future_dated_row_does_not_cause_later_arrivals_to_be_skipped(
    spark, tmp_path, marts, journal
):
    builder = SourceDataBuilder()
    assignment_id = builder.hire("02")
    target = ParquetTable(
        spark, str(tmp_path / "copy"), landing.LOAN_COPY_SCHEMA, landing.RUN_LAYOUT
    )
    builder.lend(assignment_id, datetime(2026, 7, 1), late=timedelta(365))
    for run_no, now in enumerate(
        [datetime(2026, 7, 2), datetime(2026, 7, 5), datetime(2027, 8, 1)], start=1
    ):
        builder.lend(assignment_id, now)
        ledger = builder.ledger(spark, tmp_path)
        daily.reload_late_days(ledger, marts.daily, journal, now)
        landing.append_incremental_loans(ledger, target, run_no, now)
        assert (
            journal.bookmark() == Bookmark(now)
            and marts.daily.read().count() == run_no + 1
        )
        assert to_multiset(target.read(), *TABLES["loans"].names) == to_multiset(
            builder.tables["loans"]
        )


def test_history_is_trimmed_and_failed_trim_does_not_roll_back_load(
    example, marts, journal, monkeypatch
):
    def run_load(day):
        return daily.run_daily(
            partial(daily.sync_day, example, marts.daily), journal, day, entries=3
        ).status

    with monkeypatch.context() as patch:
        patch.setattr(
            journal.history,
            "_swap_in",
            lambda staged: (journal.history.clear(["all"]), 1 / 0),
        )
        assert run_load(DAY) == LOADED and to_multiset(
            marts.daily.read()
        ) == to_multiset(DAILY_ROWS)
    assert run_load(DAY - timedelta(300)) == SKIPPED
    assert to_multiset(journal.history.read(), "run_no", "event") == to_multiset(
        [(1, LOADED), (2, "started"), (2, SKIPPED)]
    )
    assert len(list_data_files(f"{journal.history.path}/part=all")) == 1


@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        (queries.sync_month_mapped, "balances", "balance"),
        (queries.sync_daily_disbursements, "loans", "amount"),
    ],
)
def test_missing_source_column_fails_load_and_leaves_mart_unchanged(
    spark, tmp_path, marts, query, table, column
):
    source_dir = write_tables(tmp_path / "source", worked_example.TABLES)
    daily.sync_day(Ledger.from_folder(spark, source_dir), marts.daily, DAY)
    path = f"{source_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises((MissingColumnsError, LoadFailed), match=column):
        query(spark, source_dir)
    assert (
        daily.sync_day(Ledger.from_folder(spark, source_dir), marts.daily, DAY).status
        == FAILED
    )
    assert to_multiset(marts.daily.read()) == to_multiset(DAILY_ROWS)
    assert (
        column
        not in Ledger.from_folder(spark, source_dir, verify=False).raw(table).columns
    )


@pytest.mark.parametrize(
    "query", [queries.monthly_sync_bad_mapping, queries.reload_late_days]
)
def test_dry_runs_record_their_outcomes(spark, example_folder, monkeypatch, query):
    runs = []
    monkeypatch.setattr(
        queries, "dry_run", lambda *args: runs.append(dry_run(*args)) or runs[0]
    )
    query(spark, example_folder)
    assert runs[0].journal.audit.read().count() == 2


def test_land_balances_overwrites_accepted_and_quarantine_tables(
    spark, example, awkward_folder
):
    accepted = ParquetTable.scratch(
        spark, "balances", BALANCES, landing.VALID_PERIOD_LAYOUT
    )
    quarantine = ParquetTable.scratch(
        spark, "rejected", landing.REJECTED_BALANCES_SCHEMA
    )
    assert (
        min(
            landing.land_balances(
                read_table(spark, awkward_folder, "balances"), accepted, quarantine
            )
        )
        > 0
    )
    assert landing.land_balances(example.raw("balances"), accepted, quarantine) == (
        13,
        0,
    )
    assert (
        to_multiset(accepted.read()) == to_multiset(example.raw("balances"))
        and quarantine.read().isEmpty()
    )
    assert collect_tuples(accepted.read(["202606"]).select("period")) == [("202606",)]


def test_merge_handles_out_of_order_duplicate_and_failed_batches(spark, awkward_folder):
    balances_df = read_table(spark, awkward_folder, "balances")
    table = ParquetTable.scratch(spark, "current", BALANCES, BY_GRANT_MONTH)
    is_newer = F.col("period").eqNullSafe("202607")
    for batch_df in (
        balances_df.where(is_newer),
        balances_df.where(~is_newer),
        balances_df.where(~is_newer),
    ):
        landing.merge_current_balances(table, batch_df)
    with pytest.raises(Exception, match="lost"):
        landing.merge_current_balances(
            table, balances_df.withColumn("balance", F.raise_error("lost"))
        )
    assert_matches_sql(table.read(), awkward_folder, CURRENT_BALANCES)


def make_balance_row(grant_month, period, note="N", holder=7):
    return (
        "A",
        datetime(2026, grant_month, 1),
        note,
        period,
        holder,
        None,
        0,
        datetime(2026, 7, 31),
    )


def test_upsert_evaluates_each_batch_once_and_rewrites_only_affected_partitions(spark):
    table = ParquetTable.scratch(spark, "current", BALANCES, BY_GRANT_MONTH)
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    def upsert(*rows):
        batch_df = make_df(spark, BALANCES, rows).mapInArrow(count_rows, BALANCES)
        return (
            landing.upsert_latest(table, batch_df, LOAN_KEY, ["period"]),
            rows_evaluated.value,
        )

    assert upsert(make_balance_row(5, "202605"), make_balance_row(6, "202606")) == (
        ["202605", "202606"],
        2,
    )
    may_files = list_data_files(f"{table.path}/grant_month=202605")
    assert upsert(make_balance_row(6, "202607"), make_balance_row(7, "202607")) == (
        ["202606", "202607"],
        4,
    )
    assert to_multiset(table.read()) == to_multiset(
        [
            make_balance_row(5, "202605"),
            make_balance_row(6, "202607"),
            make_balance_row(7, "202607"),
        ]
    )
    assert may_files and may_files <= list_data_files(table.path)


def test_empty_invalid_and_failed_batches_leave_new_and_populated_tables_unchanged(
    spark,
):
    table = ParquetTable.scratch(spark, "current", BALANCES, BY_GRANT_MONTH)
    valid_row = make_balance_row(6, "202606")
    invalid_rows = [
        make_balance_row(6, "202607", note=None),
        make_balance_row(6, "202613"),
        make_balance_row(6, None),
    ]
    valid_df = make_df(
        spark,
        BALANCES,
        [valid_row, valid_row, make_balance_row(6, "202606 ", note="N ", holder=None)],
    )
    for existing_rows in ([], [valid_row]):
        for rows in ([], invalid_rows):
            landing.merge_current_balances(table, make_df(spark, BALANCES, rows))
        with pytest.raises(Exception, match="lost"):
            landing.merge_current_balances(
                table, valid_df.withColumn("balance", F.raise_error("lost"))
            )
        assert collect_tuples(table.read()) == existing_rows
        landing.merge_current_balances(table, valid_df)
        assert collect_tuples(table.read()) == [valid_row]


def test_merge_recovers_staged_rows_after_interrupted_partition_swap(spark, tmp_path):
    # Simulate a rewrite that crashed after deleting the old partitions, leaving only its staged rows.
    staging_table = ParquetTable(
        spark, str(tmp_path / "_rewrites/dead"), BALANCES, BY_GRANT_MONTH
    )
    staging_table.append(make_df(spark, BALANCES, [make_balance_row(6, "202607")]))
    (tmp_path / "_rewrites/dead/_SAVED").touch()
    table = ParquetTable(spark, str(tmp_path), BALANCES, BY_GRANT_MONTH)
    landing.merge_current_balances(
        table, make_df(spark, BALANCES, [make_balance_row(6, "202606")])
    )
    assert collect_tuples(table.read()) == [make_balance_row(6, "202607")]


def test_invalid_goals_are_quarantined_once_with_a_reason(spark, awkward_folder):
    ledger = Ledger.from_folder(spark, awkward_folder)
    goals = ParquetTable.scratch(spark, "goals", GOALS_SCHEMA)
    quarantine = ParquetTable.scratch(spark, "rejected", REJECTED_GOALS_SCHEMA)
    for _ in range(2):
        upsert_goals(ledger.raw("branch_targets"), goals, quarantine)
    assert to_multiset(goals.read(), *get_current_goals(ledger).columns) == to_multiset(
        get_current_goals(ledger)
    )
    assert set(to_multiset(quarantine.read(), "target_id").values()) == {1}
    invalid_fields = (
        "period",
        "branch",
        "target_loans",
        "target_amount",
        "advisor_count",
    )
    assert set(to_multiset(quarantine.read(), "reject_reason")) == {
        (f"bad_{field}",) for field in invalid_fields
    }


def test_trim_history_is_idempotent(spark):
    history = ParquetTable.scratch(spark, "run_log", RUN_LOG)
    lines = [(line_id, "long" if line_id else "short", "") for line_id in range(6)]
    history.append(make_df(spark, RUN_LOG, lines))
    assert [trim_history(history, 3) for _ in range(2)] == [4, 4]
    assert to_multiset(history.read()) == to_multiset(lines[:1] + lines[3:])
