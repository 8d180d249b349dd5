"""Load execution with error handling and outcome logging.

Loads log ``START <target>`` and then ``LOADED <rows>``, ``EMPTY`` or ``FAILED <cause>``, which is
the format that :mod:`lendmart.runlog` parses. Failures are returned rather than raised so that the
remaining loads still run; :func:`require_success` raises afterwards.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.columns import MISSING_VALUE_MESSAGE, first_failed_check
from lendmart.session import materialise
from lendmart.sources.table import SlicedTable

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"

log = logging.getLogger("lendmart.loads")
_now = partial(datetime.now, UTC)


@dataclass(frozen=True)
class Outcome:
    """The result of loading one slice of a target table."""

    target: str
    slice: str
    status: str
    rows_written: int = 0
    error: str | None = None
    started_at: datetime = field(default_factory=_now, compare=False)
    finished_at: datetime = field(default_factory=_now, compare=False)


class LoadFailed(RuntimeError):
    """Raised when at least one load in a run fails. ``outcomes`` holds the outcome of every load."""

    def __init__(self, outcomes: Sequence[Outcome]) -> None:
        failures = [
            f"{o.target} {o.slice}: {o.error}" for o in outcomes if o.status == FAILED
        ]
        super().__init__("; ".join(failures))
        self.outcomes = list(outcomes)


def require_success(
    outcomes: Sequence[Outcome], *, allow_unusable_rows: bool = False
) -> None:
    """Raise :class:`LoadFailed` if any load failed. Skipped loads do not count as failures.

    Set ``allow_unusable_rows`` to tolerate slices rejected for nulls in required columns.
    """
    errors = [outcome.error for outcome in outcomes if outcome.status == FAILED]
    if any(
        not (allow_unusable_rows and MISSING_VALUE_MESSAGE in error) for error in errors
    ):
        raise LoadFailed(outcomes)


def load_slice(
    target: SlicedTable, slice_value: object, extract: Callable[[], DataFrame]
) -> Outcome:
    """Atomically overwrite one slice of ``target`` with the rows returned by ``extract``.

    An empty extract leaves the existing rows in place, so that a late or pruned source cannot
    empty a report.
    """
    make_outcome = _make_outcome_factory(target, slice_value)
    try:
        rows_written = target.replace_slice(extract(), slice_value)
    except Exception as error:
        return make_outcome(str(slice_value), FAILED, error=_log_failure(error))
    if not rows_written:
        _log_skip(target, slice_value)
    _log_end(rows_written)
    return make_outcome(
        str(slice_value), LOADED if rows_written else SKIPPED, rows_written
    )


def load_slices(
    target: SlicedTable,
    extract: Callable[[], DataFrame],
    expected_slices: Collection[object] = (),
) -> list[Outcome]:
    """Load every slice of ``extract`` as :func:`load_slice` would, in a single pass over the sources.

    A null in a required column fails only its own slice, which keeps its existing rows. Any of
    ``expected_slices`` with no source rows is reported as skipped.
    """
    make_outcome = _make_outcome_factory(
        target, f"{len(expected_slices) or 'all'} slices"
    )
    try:
        df = materialise(extract())
        row_counts, slice_errors = _validate_slices(df, target)
        rows_written = target.replace_slices(
            df.where(~F.col(target.slice_column).isin(list(slice_errors)))
        )
    except Exception as error:
        cause = _log_failure(error)
        return [
            make_outcome(str(value), FAILED, error=cause)
            for value in sorted(expected_slices) or ["all"]
        ]

    outcomes = []
    for value in sorted({*row_counts, *expected_slices}):
        if value in slice_errors:
            log.error(
                "%s keeps its old rows of %s: %s",
                target.name,
                value,
                slice_errors[value],
            )
            outcomes.append(make_outcome(str(value), FAILED, error=slice_errors[value]))
        elif value in row_counts:
            log.info("%s has %d new rows for %s", target.name, row_counts[value], value)
            outcomes.append(make_outcome(str(value), LOADED, row_counts[value]))
        else:
            _log_skip(target, value)
            outcomes.append(make_outcome(str(value), SKIPPED))
    _log_end(rows_written)
    return outcomes


def _validate_slices(df: DataFrame, target: SlicedTable) -> tuple[dict, dict]:
    """Return row counts and validation errors keyed by slice. Slices are days or months."""
    not_null_checks = {
        f"{MISSING_VALUE_MESSAGE} {column.name}": F.col(column.name).isNotNull()
        for column in target.schema
        if not column.nullable or column.name == target.slice_column
    }
    slice_stats = (
        df.groupBy(target.slice_column)
        .agg(F.count("*"), F.min(first_failed_check(not_null_checks)))
        .collect()
    )
    if any(value is None for value, _, _ in slice_stats):
        raise ValueError(f"a row has no {target.slice_column}")
    row_counts = {value: row_count for value, row_count, _ in slice_stats}
    return row_counts, {value: error for value, _, error in slice_stats if error}


def _make_outcome_factory(
    target: SlicedTable, slice_label: object
) -> Callable[..., Outcome]:
    log.info("START %s", target.name)
    log.info("Replacing %s in %s", slice_label, target.name)
    return partial(Outcome, target.name, started_at=_now())


def _log_skip(target: SlicedTable, slice_value: object) -> None:
    log.warning(
        "The source has no rows for %s; %s keeps its old ones", slice_value, target.name
    )


def _log_end(rows_written: int) -> None:
    if rows_written:
        log.info("LOADED %d", rows_written)
    else:
        log.warning("EMPTY")


def _log_failure(error: Exception) -> str:
    """Log the error with its traceback and return the root cause as a single line."""
    if isinstance(error, Py4JJavaError):
        root_exception = error.java_exception
        while root_exception.getCause() is not None:
            root_exception = root_exception.getCause()
        message = root_exception.toString()
    else:
        message = str(error)
    cause = message.strip().partition("\n")[0] or type(error).__name__
    # Strip Spark's error class and SQLSTATE from errors raised by this library's row validation.
    cause = re.sub(r".*\[USER_RAISED_EXCEPTION\] (.*) SQLSTATE: \w+", r"\1", cause)
    log.error("FAILED %s", cause, exc_info=error)
    return cause
