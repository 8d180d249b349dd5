"""Run-log reports over a directory of Parquet tables. Each takes a SparkSession and the directory path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.runlog.history import parse_runs, summarize_run_health, trim_history
from lendmart.schemas import RUN_LOG
from lendmart.sources.parquet import ParquetTable, read_table


def parse_sync_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one audit row per logged load, with its outcome, row count and duration."""
    return parse_runs(read_table(spark, folder, "run_log"))


def sync_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return load failure, duration and data freshness metrics per site and target."""
    return summarize_run_health(read_table(spark, folder, "run_log"))


def trim_run_log(spark: SparkSession, folder: str, lines: int = 10) -> DataFrame:
    """Return a scratch copy of the run history with each log trimmed to its last ``lines`` lines."""
    history_table = ParquetTable.scratch(spark, "run_log", RUN_LOG)
    history_table.append(read_table(spark, folder, "run_log"))
    trim_history(history_table, lines)
    return history_table.read()
