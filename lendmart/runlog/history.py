"""Parse raw log lines into one row per load. The input may be heavily skewed towards one log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.periods import epoch_millis
from lendmart.loads.outcomes import FAILED, LOADED, SKIPPED
from lendmart.operators.ordering import exact_median, top_n_per_key, with_next_value
from lendmart.session import materialise
from lendmart.sources.parquet import ParquetTable

UNFINISHED = "unfinished"

# Log format used by load jobs, and the regex that matches their start and end events.
LOG_FORMAT = "%(asctime)s - %(levelname)s - %(message)s"
_EVENT_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
    r" - (INFO|WARNING|ERROR) - (START |LOADED [0-9]{1,9}\z|EMPTY\z|FAILED)"
)
_MINUTE_MS = 60_000


def _parse_events(log_df: DataFrame) -> DataFrame:
    """Parse load start and end events, dropping malformed and traceback lines.

    Start events have a null ``status``.
    """
    timestamp_str = F.replace(
        F.substring_index("line", " - ", 1), F.lit(","), F.lit(".")
    )
    message = F.col("message")
    detail = F.substr(message, F.instr(message, " ") + 1)
    status = (
        F.when(message.startswith("LOADED"), LOADED)
        .when(message == "EMPTY", SKIPPED)
        .when(message.startswith("FAILED"), FAILED)
    )
    row_count = F.when(message.startswith("LOADED"), detail.try_cast("long"))
    return (
        log_df.where(F.col("line").rlike(_EVENT_PATTERN))
        .withColumns(
            {
                "at": timestamp_str.try_cast("timestamp_ntz"),
                "message": F.split("line", " - ", 3)[2],
            }
        )
        .dropna(subset=["at"])
        .select(
            "log_name",
            "line_id",
            F.when(message.startswith("START"), detail).alias("target"),
            F.struct("at", status.alias("status"), row_count.alias("rows")).alias(
                "event"
            ),
        )
    )


def parse_runs(log_df: DataFrame) -> DataFrame:
    """Return one row per started load, with its outcome, row count and duration.

    The outcome is the next event in the same log. If that is another start, or there is none, the
    load is 'unfinished'. The duration can be negative if the clock was set back.
    """
    return (
        with_next_value(
            _parse_events(log_df), ["log_name"], "line_id", "event", "outcome"
        )
        .where(F.col("event.status").isNull())
        .select(
            F.col("line_id").alias("start_line_id"),
            "log_name",
            "target",
            F.col("event.at").alias("started_at"),
            F.coalesce("outcome.status", F.lit(UNFINISHED)).alias("status"),
            F.col("outcome.rows").alias("rows_written"),
            F.when(
                F.col("outcome.status").isNotNull(),
                epoch_millis("outcome.at") - epoch_millis("event.at"),
            ).alias("duration_ms"),
        )
    )


def summarize_run_health(log_df: DataFrame) -> DataFrame:
    """Return run and failure counts, median load time and the longest gap between loads per log and target."""
    group_cols = ["log_name", "target"]
    runs_df = materialise(
        parse_runs(log_df).select(*group_cols, "started_at", "status", "duration_ms")
    )
    is_loaded = F.col("status") == LOADED

    counts_df = runs_df.groupBy(*group_cols).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status").isin(FAILED, UNFINISHED)).alias("failed_runs"),
        F.max(F.when(is_loaded, F.col("started_at"))).alias("last_loaded_at"),
        F.count_if(is_loaded).alias("loaded_runs"),
    )
    valid_durations_df = runs_df.where(is_loaded & (F.col("duration_ms") >= 0))
    medians_df = exact_median(
        valid_durations_df,
        group_cols,
        "duration_ms",
        "median_ms",
        block_width=_MINUTE_MS,
    )
    start_times_df = (
        runs_df.where(is_loaded)
        .select(*group_cols, epoch_millis("started_at").alias("ms"))
        .distinct()
    )
    gaps_df = (
        with_next_value(start_times_df, group_cols, "ms", "ms", "next_ms")
        .groupBy(*group_cols)
        .agg(F.max(F.col("next_ms") - F.col("ms")).alias("gap"))
    )
    # Report a gap of zero when there are several loads and all share the same start time.
    longest_gap = F.when(F.col("loaded_runs") > 1, F.coalesce("gap", F.lit(0)))
    return (
        counts_df.join(medians_df, group_cols, "left")
        .join(gaps_df, group_cols, "left")
        .select(
            *group_cols,
            "runs",
            "failed_runs",
            "median_ms",
            "last_loaded_at",
            longest_gap.alias("longest_gap_ms"),
        )
    )


def trim_history(history_table: ParquetTable, max_lines: int = 10) -> int:
    """Keep only the last ``max_lines`` lines of each log and return the total number retained."""
    return history_table.rewrite(
        lambda df: top_n_per_key(df, ["log_name"], ["line_id"], max_lines)
    )
