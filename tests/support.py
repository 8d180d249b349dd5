"""Helpers for building small tables and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from lendmart import Ledger
from lendmart.schemas import TABLES
from lendmart.session import create_local_df

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every declared table to the folder as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_df(spark, schema, rows):
    return create_local_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def collect_tuples(df) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def to_multiset(rows, *columns) -> Counter:
    """Return the rows of a DataFrame or list as a multiset."""
    if isinstance(rows, list):
        return Counter(rows)
    return Counter(collect_tuples(rows.select(*columns) if columns else rows))


def list_data_files(folder) -> set[Path]:
    """Return the Parquet files under a folder. Spark generates new file names on every write."""
    return set(Path(folder).rglob("*.parquet"))


def count_scanned_rows(df, table: str) -> int:
    """Execute the query and return the total number of rows output by the file scans of ``table``."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            paths = node.relation().location().rootPaths().mkString("/ ") + "/"
            return node.metrics().apply("numOutputRows").value() * bool(
                re.search(f"/{table}[./]", paths)
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def max_operator_output_rows(df) -> int:
    """Execute the query and return the largest output row count of any operator in its physical plan."""

    def get_max_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_rows(node.plan())
        output_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.metrics().contains("numOutputRows")
            else 0
        )
        return max(
            [
                output_rows,
                *(
                    get_max_rows(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    df.collect()
    return get_max_rows(df._jdf.queryExecution().executedPlan())


def run_sql(folder: str, sql: str):
    """Return the DuckDB relation for a SQL query over the folder's Parquet tables."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(actual_df, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB, ignoring row order. Only doubles use a tolerance."""
    expected = run_sql(folder, sql)
    assert actual_df.columns == expected.columns
    types = [DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in actual_df.dtypes]
    assert types == list(map(str, expected.types))

    float_mask = [dtype == "double" for _, dtype in actual_df.dtypes]

    def split_exact_and_floats(rows):
        pairs = [
            (
                [value for value, is_float in zip(row, float_mask) if not is_float],
                [value for value, is_float in zip(row, float_mask) if is_float],
            )
            for row in rows
        ]
        pairs.sort(key=lambda pair: [(value is None, value) for value in pair[0]])
        return [exact for exact, _ in pairs], [
            value for _, floats in pairs for value in floats
        ]

    (actual_exact, actual_floats), (expected_exact, expected_floats) = (
        split_exact_and_floats(collect_tuples(actual_df)),
        split_exact_and_floats(expected.fetchall()),
    )
    assert actual_exact == expected_exact
    assert actual_floats == [
        None if value is None else pytest.approx(value, rel=1e-9)
        for value in expected_floats
    ]


@contextmanager
def session_settings(spark, settings: dict[str, object]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SourceDataBuilder:
    """Builds consistent source tables one advisor and one loan at a time."""

    def __init__(self) -> None:
        self.tables = {name: [] for name in TABLES} | {"user_groups": [(1, "CREDITOS")]}

    def hire(self, branch: str | None) -> int:
        """Add an eligible advisor and return the assignment id."""
        assignment_id = len(self.tables["assignments"]) + 1
        self.tables["assignments"].append(
            (assignment_id, f"U{assignment_id:05}X", branch, "A")
        )
        self.tables["users"].append((f"U{assignment_id:05}X", 1, f"P{assignment_id}"))
        self.tables["staff"].append((f"P{assignment_id}",))
        return assignment_id

    def lend(
        self,
        assignment_id: int,
        granted_at: datetime,
        amount=100,
        product="10",
        late=timedelta(0),
    ) -> tuple:
        """Add a loan and its initial balance, both recorded at ``granted_at + late``, and return the loan key."""
        loan_index = len(self.tables["loans"])
        loan_key = (f"A{loan_index}", granted_at, f"N{loan_index}")
        self.tables["loans"].append(
            (*loan_key, Decimal(amount), product, granted_at + late)
        )
        self.tables["balances"].append(
            (
                *loan_key,
                f"{granted_at:%Y%m}",
                assignment_id,
                Decimal(amount),
                0,
                granted_at + late,
            )
        )
        return loan_key

    def owe(
        self,
        loan_key: tuple,
        period: str,
        assignment_id: int,
        balance=100,
        days_overdue=0,
    ) -> None:
        """Add a loan's balance record for a later month."""
        recorded_at = datetime.strptime(f"{period}28", "%Y%m%d")
        self.tables["balances"].append(
            (
                *loan_key,
                period,
                assignment_id,
                Decimal(balance),
                days_overdue,
                recorded_at,
            )
        )

    def set_goal(self, period: str, branch: str, loans: int) -> None:
        targets = self.tables["branch_targets"]
        targets.append(
            (
                len(targets),
                period,
                branch,
                loans,
                Decimal(1000),
                1,
                datetime(2026, 1, 1),
                None,
            )
        )

    def ledger(self, spark, folder: Path) -> Ledger:
        return Ledger.from_folder(spark, write_tables(folder, self.tables))
