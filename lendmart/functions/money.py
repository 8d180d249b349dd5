"""Monetary expressions. Sums use exact decimal arithmetic; only ratios use floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.schemas import MONEY_TOTAL

# Bucket width for sorting amounts. Each bucket holds at most a million distinct values.
AMOUNT_RANGE = 10_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_TOTAL``, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return an aggregate that sums the amounts matching ``where``, or 0.00 if there are none."""
    return or_zero(
        F.sum(amount if where is None else F.when(where, _to_column(amount)))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if ``denominator`` is null or zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
