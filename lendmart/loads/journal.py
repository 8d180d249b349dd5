"""Load state persisted between runs: outcomes, bookmarks and dashboard refresh signals."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from lendmart.loads.outcomes import FAILED, LOADED, Outcome
from lendmart.schemas import DATE, INT, TIMESTAMP_NTZ, LONG, TEXT, make_schema
from lendmart.session import create_local_df
from lendmart.sources.parquet import ParquetTable

AUDIT_SCHEMA = make_schema(
    run_id=TEXT,
    target=TEXT,
    slice=TEXT,
    status=TEXT,
    rows_written=LONG,
    error=TEXT,
    started_at=TimestampType(),
    finished_at=TimestampType(),
)
BOOKMARKS_SCHEMA = make_schema(
    read_until=TIMESTAMP_NTZ, retry_days=ArrayType(DATE), saved_at=TimestampType()
)
SIGNALS_SCHEMA = make_schema(run_id=TEXT, ready_at=TimestampType())
HISTORY_SCHEMA = make_schema(
    run_no=INT, business_date=DATE, event=TEXT, rows_written=LONG, error=TEXT
)
MAX_HISTORY_ENTRIES = 10
STARTED = "started"


@dataclass(frozen=True)
class Bookmark:
    """The incremental load's high watermark and the failed days to retry."""

    read_until: datetime
    retry_days: tuple[date, ...] = ()


class Journal:
    """Stores load metadata in four small Parquet tables under one folder.

    Attributes:
        audit: One row per slice load attempt, regardless of outcome.
        bookmarks: One row per incremental refresh.
        signals: One row per run after which the dashboards may refresh.
        history: Start and outcome events for the most recent daily runs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.audit = ParquetTable(spark, f"{folder}/audit", AUDIT_SCHEMA)
        self.bookmarks = ParquetTable(spark, f"{folder}/bookmarks", BOOKMARKS_SCHEMA)
        self.signals = ParquetTable(spark, f"{folder}/signals", SIGNALS_SCHEMA)
        self.history = ParquetTable(spark, f"{folder}/history", HISTORY_SCHEMA)

    def record(self, run_id: str, outcomes: Iterable[Outcome]) -> None:
        """Append the outcomes to the audit table."""
        _append(
            self.audit, [{"run_id": run_id, **asdict(outcome)} for outcome in outcomes]
        )

    def finished_loads(self, run_id: str) -> dict[tuple[str, str], Outcome]:
        """Return the run's load outcomes that need no retry, keyed by target and slice."""
        finished_df = self.audit.read().where(
            (F.col("run_id") == run_id) & (F.col("status") != FAILED)
        )
        outcomes = [
            Outcome(**row) for row in finished_df.drop("run_id").toArrow().to_pylist()
        ]
        return {(outcome.target, outcome.slice): outcome for outcome in outcomes}

    def bookmark(self) -> Bookmark | None:
        """Return the latest bookmark, or ``None`` before the first incremental refresh."""
        row = self.bookmarks.read().orderBy(F.desc("saved_at")).first()
        return row and Bookmark(row.read_until, tuple(row.retry_days))

    def save_bookmark(self, bookmark: Bookmark) -> None:
        _append(self.bookmarks, [{**asdict(bookmark), "saved_at": datetime.now(UTC)}])

    def signal_ready(self, run_id: str) -> None:
        """Signal to the dashboards that all marts are up to date as of this run."""
        _append(self.signals, [{"run_id": run_id, "ready_at": datetime.now(UTC)}])

    def note_start(self, day: date) -> int:
        """Record the start of a daily run in the history and return its run number."""
        self.history.recover()
        run_no = (self.history.read().agg(F.max("run_no")).first()[0] or 0) + 1
        _append(
            self.history, [{"run_no": run_no, "business_date": day, "event": STARTED}]
        )
        return run_no

    def note_end(self, run_no: int, day: date, outcome: Outcome) -> None:
        """Record the outcome of a daily run in the history."""
        result = (
            {"rows_written": outcome.rows_written}
            if outcome.status == LOADED
            else {"error": outcome.error}
        )
        _append(
            self.history,
            [
                {
                    "run_no": run_no,
                    "business_date": day,
                    "event": outcome.status,
                    **result,
                }
            ],
        )

    def trim_history(self, max_entries: int = MAX_HISTORY_ENTRIES) -> None:
        """Keep the latest ``max_entries`` entries, ordered by run number so clock changes have no effect."""
        _retain_latest_rows(
            self.history, max_entries, F.col("run_no"), F.col("event") != STARTED
        )

    def trim(self, max_rows: int) -> None:
        """Compact the audit, bookmark and signal tables to one file each, keeping the latest ``max_rows`` rows."""
        _retain_latest_rows(self.audit, max_rows, F.col("finished_at"))
        _retain_latest_rows(self.bookmarks, max_rows, F.col("saved_at"))
        _retain_latest_rows(self.signals, max_rows, F.col("ready_at"))


def _retain_latest_rows(table: ParquetTable, max_rows: int, *sort_keys: Column) -> None:
    if max_rows < 1:
        raise ValueError(f"at least 1 row must remain, not {max_rows}")
    table.rewrite(lambda df: df.orderBy(*map(F.desc, sort_keys)).limit(max_rows))


def _append(table: ParquetTable, records: list[dict]) -> None:
    table.append(create_local_df(table.spark, records, table.schema).hint("rebalance"))
