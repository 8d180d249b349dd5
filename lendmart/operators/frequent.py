"""Approximate detection of a column's frequent values (heavy hitters) without shuffling the values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-task sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: Column, support: float) -> DataFrame:
    """Return every ``value`` that occurs in at least a ``support`` fraction of the non-null rows.

    Values below half of ``support`` are never returned. Each result includes ``estimated_rows`` and the
    exact ``total_rows``. A frequent-items sketch with m counters has an error of at most 3.5 / m of all
    rows, regardless of row order. m is chosen to keep that error below a quarter of ``support``, and the
    reporting threshold is three quarters of ``support``.
    """
    num_counters = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    estimate_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        df.select(column.alias("value"))
        .dropna()
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
        )
        # Unlike a global aggregate, grouping by a constant yields no row when there is no sketch to merge.
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total_rows"), F.expr(estimate_sql).alias("frequent"))
        .select(F.inline("frequent").alias("value", "estimated_rows"), "total_rows")
        .where(F.col("estimated_rows") >= 0.75 * support * F.col("total_rows"))
    )
