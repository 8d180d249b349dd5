"""Tests for filter pushdown in file and JDBC reads, and for database mirroring."""

import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lendmart import Ledger, Marts, Policy
from lendmart.cli import main
from lendmart.loads import daily, landing
from lendmart.loads.at_source import build_daily_totals_query, sync_day_at_source
from lendmart.loads.journal import Bookmark, Journal
from lendmart.loads.monthly import ADVISOR_MAPPING, sync_database_month
from lendmart.operators.columns import MissingColumnsError
from lendmart.plans.disbursements import filter_granted_on
from lendmart.schemas import ADVISOR_MART, TABLES
from lendmart.settings import Settings
from lendmart.sources.jdbc import Database, JdbcTable
from lendmart.sources.ledger import TableMapping
from lendmart.sources.mirror import ControlTotalsMismatchError, Mirror
from lendmart.sources.parquet import ParquetTable
from tests import worked_example
from tests.support import (
    SourceDataBuilder,
    to_multiset,
    make_df,
    count_scanned_rows,
    collect_tuples,
)
from tests.worked_example import ADVISOR_ROWS, BRANCH_ROWS, DAILY_ROWS, DAY, PERIOD

LOANS_PER_DAY = 20


def create_source_database(spark, ledger, table_names) -> Database:
    database = Database.embedded(spark)
    for name in table_names:
        table = JdbcTable(database, name, TABLES[name], TABLES[name].names[0])
        table.create()
        table.append(ledger.raw(name))
    return database


@pytest.fixture(scope="module")
def source(spark, example_folder) -> Database:
    """Return an embedded database populated with the worked example."""
    return create_source_database(
        spark, Ledger.from_folder(spark, example_folder), worked_example.TABLES
    )


@pytest.fixture
def marts(spark, tmp_path):
    return Marts.in_folder(spark, str(tmp_path / "marts"))


@pytest.fixture(scope="module")
def dated_ledger(spark, tmp_path_factory) -> Ledger:
    """Return a ledger with ten days of July loans and balances, partitioned by grant_date, with arrival_date added."""
    builder = SourceDataBuilder()
    flat_dir = tmp_path_factory.mktemp("plain")
    partitioned_dir = tmp_path_factory.mktemp("dated") / "tables"
    assignment_id = builder.hire("02")
    for i in range(10 * LOANS_PER_DAY):
        builder.lend(assignment_id, datetime(2026, 7, 1 + i % 10, 9))
    ledger = builder.ledger(spark, flat_dir)
    shutil.copytree(
        flat_dir,
        partitioned_dir,
        ignore=shutil.ignore_patterns("loans.*", "balances.*"),
    )
    date_columns = {
        "grant_date": F.to_date("granted_at"),
        "arrival_date": F.to_date("recorded_at"),
    }
    for name in ("loans", "balances"):
        ledger.raw(name).withColumns(date_columns).write.partitionBy(
            "grant_date"
        ).parquet(f"{partitioned_dir}/{name}.parquet")
    return Ledger.from_folder(spark, str(partitioned_dir))


def count_rows_scanned_by_load(load_fn, ledger) -> dict[str, int]:
    """Run a load and return the number of rows produced by its loans and balances file scans."""
    counts = {"loans": 0, "balances": 0}

    def counting_scan(name, *slices):
        if name in counts:
            counts[name] += count_scanned_rows(ledger.scan(name, *slices), name)
        return ledger.scan(name, *slices)

    load_fn(replace(ledger, scan=counting_scan))
    return counts


def test_daily_load_scans_single_day(dated_ledger, marts):
    scan_counts = count_rows_scanned_by_load(
        lambda ledger: daily.sync_day(ledger, marts.daily, DAY), dated_ledger
    )
    assert scan_counts == {"loans": LOANS_PER_DAY, "balances": LOANS_PER_DAY}
    assert collect_tuples(marts.daily.read().select("loan_count")) == [(LOANS_PER_DAY,)]


def test_late_data_reload_scans_new_arrivals_and_affected_days(
    spark, tmp_path, dated_ledger, marts
):
    journal = Journal(spark, str(tmp_path / "journal"))
    journal.save_bookmark(Bookmark(datetime(2026, 7, 10)))
    scan_counts = count_rows_scanned_by_load(
        lambda ledger: daily.reload_late_days(ledger, marts.daily, journal),
        dated_ledger,
    )
    assert scan_counts == {"loans": 2 * LOANS_PER_DAY, "balances": 2 * LOANS_PER_DAY}
    assert collect_tuples(marts.daily.read().select("business_date")) == [
        (date(2026, 7, 10),)
    ]


def test_incremental_append_scans_from_bookmark_date(spark, dated_ledger):
    target = ParquetTable.scratch(
        spark, "loans", landing.LOAN_COPY_SCHEMA, landing.RUN_LAYOUT
    )
    landing.append_incremental_loans(
        dated_ledger.as_of(datetime(2026, 7, 10)), target, 1
    )
    assert (
        count_rows_scanned_by_load(
            lambda ledger: landing.append_incremental_loans(ledger, target, 2),
            dated_ledger,
        )["loans"]
        == 40
    )
    assert target.read().count() == 10 * LOANS_PER_DAY


@pytest.mark.parametrize("split_column", ["advisor_id", "opening_portfolio"])
def test_partitioned_jdbc_read_pushes_month_filter_into_every_query(
    spark, monkeypatch, marts, capsys, split_column
):
    database = replace(Database.embedded(spark), rows_per_connection=2)
    statements = []
    view = JdbcTable(database, "portfolio", ADVISOR_MART, "period")
    view.create()
    view.append(
        make_df(
            spark,
            ADVISOR_MART,
            [(f"20260{m}", *row[1:]) for m in range(1, 9) for row in ADVISOR_ROWS],
        )
    )
    read_query = Database.read_query
    replace_slice = marts.advisor.replace_slice
    monkeypatch.setattr(
        Database,
        "read_query",
        lambda self, sql: statements.append(sql) or read_query(self, sql),
    )
    marts.advisor.replace_slice = lambda df, value: df.explain() or replace_slice(
        df, value
    )

    sync_database_month(
        database, "portfolio", marts.advisor, PERIOD, ADVISOR_MAPPING, split_column
    )
    scans = [
        line.partition(" sliced")[0]
        for line in capsys.readouterr().out.splitlines()
        if "JDBCRelation" in line
    ]
    assert (
        statements
        and scans
        and all("LIKE '202607%'" in sql for sql in statements + scans)
    )
    assert to_multiset(marts.advisor.read()) == to_multiset(ADVISOR_ROWS)


def test_date_filter_is_pushed_down_in_any_time_zone(
    source, example, machine_zone, monkeypatch
):
    fetched_dfs, read_table = [], Database.read_table
    monkeypatch.setattr(
        Database,
        "read_table",
        lambda *args: fetched_dfs.append(read_table(*args)) or fetched_dfs[-1],
    )
    ledger = Ledger.from_database(replace(source, rows_per_connection=3), {})
    expected = to_multiset(filter_granted_on(example, [DAY]).raw("loans"))
    assert (
        to_multiset(filter_granted_on(ledger, [DAY]).raw("loans"))
        == expected
        != to_multiset(example.raw("loans"))
    )
    assert (
        to_multiset(fetched_dfs[0]) == expected
        and fetched_dfs[0].rdd.getNumPartitions() > 1
    )


def test_query_prefix_is_prepended_to_full_statement(source):
    # Derby does not support WITH, so use a UNION to verify the position of the prefix.
    df = source.read_query(
        "SELECT n FROM (VALUES 2) t(n)",
        prefix="SELECT n FROM (VALUES 1) t(n) UNION ALL",
    )
    assert to_multiset(df) == to_multiset([(1,), (2,)])


def write_settings_file(tmp_path, source, extra_settings: str) -> str:
    path = tmp_path / "settings.toml"
    folder_settings = (
        f'marts.folder = "{tmp_path}/marts"\njournal.folder = "{tmp_path}/journal"'
    )
    path.write_text(f'source.url = "{source.url}"\n{folder_settings}\n{extra_settings}')
    return str(path)


def test_daily_command_loads_results_of_pushdown_query(
    spark, tmp_path, source, marts, machine_zone
):
    path = write_settings_file(
        tmp_path, source, f"daily.query = '''{build_daily_totals_query()}'''"
    )
    assert main(["daily", path, "--day", str(DAY)], spark) == 0
    assert to_multiset(marts.daily.read()) == to_multiset(DAILY_ROWS)


def test_pushdown_query_with_no_rows_missing_column_or_wrong_date_leaves_mart_unchanged(
    source, marts
):
    query = build_daily_totals_query()
    cases = [
        (query, DAY),
        (query, DAY + timedelta(9)),
        (query.replace('AS "loan_amount"', "AS other"), DAY),
    ]
    cases.append((query.replace("DATE('{day}')", "DATE('{next_day}')"), DAY))
    statuses = [
        sync_day_at_source(source, sql, marts.daily, day).status for sql, day in cases
    ]
    assert statuses == ["loaded", "skipped", "failed", "failed"] and to_multiset(
        marts.daily.read()
    ) == to_multiset(DAILY_ROWS)


def test_loads_run_on_mirror_with_partition_pruning(
    spark, tmp_path, source, example, marts
):
    mirror_settings = f'mirror = {{ folder = "{tmp_path}/mirror", tables = {list(worked_example.TABLES)} }}'
    path = write_settings_file(tmp_path, source, mirror_settings)
    assert (
        main(["mirror", path], spark)
        == main(["refresh", path, "--day", str(DAY)], spark)
        == 0
    )
    assert [to_multiset(mart.read()) for mart in marts] == [
        to_multiset(DAILY_ROWS),
        to_multiset(BRANCH_ROWS),
        to_multiset(ADVISOR_ROWS),
    ]
    ledger = Settings.from_file(spark, path).ledger
    assert (
        count_scanned_rows(
            filter_granted_on(ledger, [date(2026, 7, 7)]).raw("loans"), "loans"
        )
        == 1
    )
    assert (
        count_scanned_rows(ledger.in_periods(["202606"]).raw("balances"), "balances")
        == 1
    )


def test_mirror_preserves_values_and_is_unchanged_by_failed_refresh(
    spark, tmp_path, awkward_folder, monkeypatch
):
    original = Ledger.from_folder(spark, awkward_folder)
    database = create_source_database(spark, original, ["balances", "staff"])
    mirror = Mirror(spark, str(tmp_path))
    for _ in range(2):
        mirror.refresh(replace(database, rows_per_connection=50), "balances")
    database.execute('DELETE FROM "balances" WHERE "balance" > 10')
    with monkeypatch.context() as patch, pytest.raises(ControlTotalsMismatchError):
        patch.setattr(mirror, "_source_totals", lambda *args: (0, 0))
        mirror.refresh(database, "balances")
    with pytest.raises(MissingColumnsError):
        mirror.refresh(database, "balances", TableMapping("staff"))
    assert to_multiset(mirror.ledger(Policy()).raw("balances")) == to_multiset(
        original.raw("balances")
    )
    assert (
        mirror.refresh(database, "balances")
        == mirror.scan("balances").count()
        < original.raw("balances").count()
    )
