"""Arrears buckets used by the two portfolio marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from best to worst, so the maximum severity over a loan's rows gives its worst state.
ARREARS_STATES = ("closed", "current", "late9", "late31")
CLOSED, CURRENT, LATE9, LATE31 = range(len(ARREARS_STATES))


def severity() -> Column:
    """Return a balance row's index in :data:`ARREARS_STATES`. Null ``days_overdue`` counts as not overdue."""
    return (
        F.when(F.col("balance") <= 0, CLOSED)
        .when(F.col("days_overdue") >= 31, LATE31)
        .when(F.col("days_overdue") >= 9, LATE9)
        .otherwise(CURRENT)
    )


def state_name(severity_col: str) -> Column:
    """Map a severity index to its arrears state name."""
    return F.get(F.lit(list(ARREARS_STATES)), severity_col)


def overdue_balance(min_days: int) -> Column:
    """Return the balance if the row is at least ``min_days`` overdue, otherwise null."""
    return F.when(F.col("days_overdue") >= min_days, F.col("balance"))
