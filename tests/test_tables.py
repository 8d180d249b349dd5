"""Tests for replacing slices of Parquet and JDBC tables, including failure recovery."""

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lendmart.loads.outcomes import FAILED, LOADED, SKIPPED, load_slice
from lendmart.operators.columns import MissingColumnsError
from lendmart.schemas import TIMESTAMP_NTZ, LONG, TEXT, make_schema
from lendmart.sources.jdbc import Database, JdbcTable
from lendmart.sources.parquet import BY_MONTH, PartitionSpec, ParquetTable, read_table
from tests.support import to_multiset, list_data_files, make_df, collect_tuples

SCHEMA = make_schema(period=TEXT, unit=TEXT, money=LONG, required=("money",))
JUNE_ROWS = [("202606", "a  ", 1), ("202606", "a  ", 1), ("202606", None, 2)]
JULY_ROWS = [("202607", "a", 3), ("202607", "gone", 4)]
UPDATED_JULY_ROWS = [("202607", "a", 5), ("202607", "a", 5), ("202607", None, 6)]


@pytest.fixture
def parquet_table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "mart"), SCHEMA, BY_MONTH)
    table.append(make_df(spark, SCHEMA, JUNE_ROWS + JULY_ROWS))
    return table


@pytest.fixture
def database_table(spark):
    database = Database.embedded(spark)
    table = JdbcTable(
        database, 'odd "mart"', SCHEMA, "period", stored_names={"unit": "Order"}
    )
    table.create(text_length=8)
    table.append(make_df(spark, SCHEMA, JUNE_ROWS + JULY_ROWS))
    return table


@pytest.fixture(params=["parquet", "database"])
def table(request):
    return request.getfixturevalue(f"{request.param}_table")


def load_july(table, df):
    return load_slice(table, "202607", lambda: df)


def test_slice_replacement_resolves_columns_by_name_and_is_idempotent(spark, table):
    reordered_df = make_df(spark, SCHEMA, UPDATED_JULY_ROWS).select(
        F.col("money").cast("string"), "unit", "period"
    )
    for _ in range(2):
        outcome = load_july(table, reordered_df)
        assert (outcome.status, outcome.rows_written) == (LOADED, 3)
        assert to_multiset(table.read()) == to_multiset(JUNE_ROWS + UPDATED_JULY_ROWS)


def test_replaces_multiple_slices_in_one_call(spark, table):
    august_rows = [("202608", "b", 7)]
    assert (
        table.replace_slices(make_df(spark, SCHEMA, UPDATED_JULY_ROWS + august_rows))
        == 4
    )
    assert to_multiset(table.read()) == to_multiset(
        JUNE_ROWS + UPDATED_JULY_ROWS + august_rows
    )


def test_empty_extract_warns_and_preserves_existing_rows(spark, table, caplog):
    assert load_july(table, make_df(spark, SCHEMA, [])).status == SKIPPED
    assert ("WARNING", "EMPTY") in [
        (record.levelname, record.message) for record in caplog.records
    ]
    assert to_multiset(table.read()) == to_multiset(JUNE_ROWS + JULY_ROWS)


def test_failed_loads_preserve_existing_rows_and_allow_retry(spark, table):
    valid_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "'202607' AS period", "'x' AS unit", "id AS money"
    )
    faults = {
        "disk on fire": ("money", F.raise_error("disk on fire")),
        "no usable money": ("money", F.lit(None)),
        "outside period": ("period", F.lit("202606")),
    }
    for expected_error, (column, value) in faults.items():
        fault_expr = F.when(F.col("money") == 19_999, value).otherwise(F.col(column))
        outcome = load_july(table, valid_df.withColumn(column, fault_expr))
        assert outcome.status == FAILED and expected_error in outcome.error
        assert to_multiset(table.read()) == to_multiset(JUNE_ROWS + JULY_ROWS)
    assert load_july(table, make_df(spark, SCHEMA, UPDATED_JULY_ROWS)).status == LOADED
    assert to_multiset(table.read()) == to_multiset(JUNE_ROWS + UPDATED_JULY_ROWS)


def test_task_retries_do_not_drop_or_double_count_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    outcome = load_july(
        table,
        make_df(spark, SCHEMA, UPDATED_JULY_ROWS).mapInArrow(
            fail_first_attempt, SCHEMA
        ),
    )
    assert (outcome.status, outcome.rows_written) == (LOADED, 3)
    assert to_multiset(table.read()) == to_multiset(JUNE_ROWS + UPDATED_JULY_ROWS)


def test_other_partitions_are_not_rewritten(spark, parquet_table):
    june_files = list_data_files(f"{parquet_table.path}/month=202606")
    load_july(parquet_table, make_df(spark, SCHEMA, UPDATED_JULY_ROWS))
    assert june_files and june_files <= list_data_files(parquet_table.path)


def test_malformed_periods_round_trip(spark, parquet_table):
    malformed_rows = [
        (period, "x", 1)
        for period in (None, "", " ", "072026", "202607 ", "a/b=%", "other", "é" * 300)
    ]
    parquet_table.append(make_df(spark, SCHEMA, malformed_rows))
    load_july(parquet_table, make_df(spark, SCHEMA, UPDATED_JULY_ROWS))
    assert to_multiset(parquet_table.read()) == to_multiset(
        JUNE_ROWS + UPDATED_JULY_ROWS + malformed_rows
    )


def test_replace_all_clears_partitions_without_new_rows(spark, parquet_table):
    parquet_table.replace_all(make_df(spark, SCHEMA, UPDATED_JULY_ROWS))
    assert to_multiset(parquet_table.read()) == to_multiset(UPDATED_JULY_ROWS)


def test_rewrite_interrupted_during_swap_is_completed_by_next_write(
    spark, parquet_table, monkeypatch
):
    def crash_during_swap(saved):
        parquet_table.clear(["202606"])
        raise SystemError("process lost")

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(parquet_table, "_swap_in", crash_during_swap)
        parquet_table.rewrite(lambda df: df.where("money < 4"))

    reopened_table = ParquetTable(spark, parquet_table.path, SCHEMA, BY_MONTH)
    new_rows = [("202606", "later", 9)]
    for _ in range(2):
        reopened_table.append(make_df(spark, SCHEMA, new_rows))
    assert to_multiset(reopened_table.read()) == to_multiset(
        JUNE_ROWS + JULY_ROWS[:1] + new_rows * 2
    )


@pytest.mark.parametrize(
    "layout", [BY_MONTH, PartitionSpec("period", small=True)], ids=["large", "small"]
)
@pytest.mark.parametrize(
    "period", ["202607", "202608"], ids=["stored slice", "new slice"]
)
def test_interrupted_replacement_is_rolled_back_even_by_skipped_load(
    spark, tmp_path, caplog, layout, period
):
    def open_table(**overrides):
        table = ParquetTable(spark, str(tmp_path / "mart"), SCHEMA, layout)
        vars(table).update(overrides)
        return table

    def crash(saved):
        raise SystemExit

    def crash_during_swap(saved):
        open_table().clear([period])
        raise SystemExit

    open_table().append(make_df(spark, SCHEMA, JUNE_ROWS + JULY_ROWS))
    with pytest.raises(SystemExit):
        open_table(_commit=crash).replace_slice(
            make_df(spark, SCHEMA, [(period, "dead", 0)]), period
        )
    with pytest.raises(SystemExit):
        open_table(
            _swap_in=crash_during_swap if period == "202607" else crash
        ).recover()
    assert load_july(open_table(), make_df(spark, SCHEMA, [])).status == SKIPPED
    assert (
        to_multiset(open_table().read()) == to_multiset(JUNE_ROWS + JULY_ROWS)
        and "Recovered" in caplog.text
    )
    load_july(open_table(), make_df(spark, SCHEMA, UPDATED_JULY_ROWS))
    open_table().recover()
    assert to_multiset(open_table().read()) == to_multiset(
        JUNE_ROWS + UPDATED_JULY_ROWS
    )


def test_completed_rewrite_removes_staging_files(parquet_table):
    parquet_table.rewrite(lambda df: df.where("money < 4"), ["202607"])
    assert to_multiset(parquet_table.read()) == to_multiset(JUNE_ROWS + JULY_ROWS[:1])
    assert not list_data_files(f"{parquet_table.path}/_rewrites")


def test_read_with_schema_validation_fails_on_missing_column(spark, tmp_path):
    pq.write_table(
        pa.table({"user_id": ["U1"], "group_id": [1]}), tmp_path / "users.parquet"
    )
    with pytest.raises(MissingColumnsError, match="person_id"):
        read_table(spark, str(tmp_path), "users", verify=True)


def test_failed_insert_rolls_back_delete(spark, database_table):
    outcome = load_july(
        database_table,
        make_df(spark, SCHEMA, [*UPDATED_JULY_ROWS, ("202607", "far too long", 1)]),
    )
    assert outcome.status == FAILED and "truncation" in outcome.error
    assert to_multiset(database_table.read()) == to_multiset(JUNE_ROWS + JULY_ROWS)
    tables_df = database_table.database.read_query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert collect_tuples(tables_df) == [(database_table.name,)]


def test_repeated_task_commits_do_not_duplicate_rows(
    spark, database_table, monkeypatch
):
    insert_rows = Database.insert_rows
    monkeypatch.setattr(
        Database, "insert_rows", lambda *args: [insert_rows(*args) for _ in range(2)]
    )
    load_july(database_table, make_df(spark, SCHEMA, UPDATED_JULY_ROWS))
    assert to_multiset(database_table.read()) == to_multiset(
        JUNE_ROWS + UPDATED_JULY_ROWS
    )


def test_slice_values_are_safe_from_sql_injection(spark, database_table):
    injection_rows = [("' OR ''=", "x", 1)]
    database_table.replace_slices(make_df(spark, SCHEMA, injection_rows))
    assert to_multiset(database_table.read()) == to_multiset(
        JUNE_ROWS + JULY_ROWS + injection_rows
    )


@pytest.mark.parametrize("column", ["unit", "money", "period"])
def test_partitioned_jdbc_read_returns_every_row_once(database_table, column):
    database = replace(database_table.database, rows_per_connection=1)
    df = replace(database_table, database=database, split_column=column).read()
    assert df.rdd.getNumPartitions() > 1
    assert to_multiset(df) == to_multiset(JUNE_ROWS + JULY_ROWS)


def test_timestamp_ntz_round_trips_through_jdbc(spark, machine_zone):
    database = Database.embedded(spark)
    schema = make_schema(at=TIMESTAMP_NTZ)
    timestamp_rows = [(datetime(2026, 7, 8, 23, 59, 59, 999999),), (None,)]
    database.create_table("times", schema)
    database.insert_rows("times", make_df(spark, schema, timestamp_rows))
    text_df = database.read_query(
        'SELECT CAST("at" AS VARCHAR(26)) AS shown FROM "times"'
    )
    assert to_multiset(text_df) == to_multiset(
        [("2026-07-08 23:59:59.999999",), (None,)]
    )
    assert to_multiset(database.read_table("times")) == to_multiset(timestamp_rows)
    assert to_multiset(
        database.read_query('SELECT * FROM "times"', schema)
    ) == to_multiset(timestamp_rows)


def test_database_repr_omits_credentials(spark):
    # This is a dummy password, not a real credential.
    assert "made-up" not in repr(
        Database(spark, "jdbc:none:;password=made-up", {"password": "made-up"})
    )
