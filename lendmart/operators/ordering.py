"""Skew-tolerant ranking, ordering and quantile operators.

A plain window processes each group in a single task. These operators return the same exact results
while each task processes only a bounded part of a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendmart.operators.columns import union_by_name
from lendmart.operators.joins import join_null_safe
from lendmart.session import materialise

_NUM_SALTS = 1024

# Splits a 64-bit position into levels of at most 2**16, 2**24 and 2**24 members.
_BLOCK_BITS = (16, 40)


def window_by(keys: Sequence[Column | str], lead: str | None = None) -> WindowSpec:
    """Build a window for many small groups, partitioned by the hash of ``keys`` and then by ``keys``.

    Spark's sort prefix is the first eight bytes of the first column, which zero-padded codes share.
    Use the window in a single ``select``: each additional one would rehash and reshuffle. To share
    one sort across several windows, set ``lead`` to a column containing the hash of their common keys.
    """
    return Window.partitionBy(lead or F.hash(*keys), *keys)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    n: int = 1,
    rank: str | None = None,
    lead: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per key, ordered by ``order_cols`` descending with nulls last.

    If ``rank`` is set, a 1-based row number is added under that name. For small ``n``, Spark limits
    each group before the shuffle; for larger ``n``, a salted first pass reduces the groups instead.
    ``lead`` is passed to :func:`window_by`.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")

    def filter_top_n(candidates: DataFrame, partition_cols: list) -> DataFrame:
        window = window_by(partition_cols, lead).orderBy(
            *map(F.desc_nulls_last, order_cols)
        )
        return candidates.withColumn("_rank", F.row_number().over(window)).where(
            F.col("_rank") <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(
            df, [*keys, F.pmod(F.xxhash64(*order_cols), F.lit(_NUM_SALTS))]
        )
    top_rows = filter_top_n(df, list(keys))
    return top_rows.withColumnRenamed("_rank", rank) if rank else top_rows.drop("_rank")


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the next row's ``value_col`` within each key, or null for the last row.

    ``position_col`` must be an integer that is unique within a key, and ``value_col`` must be non-null.
    Next values are first resolved within blocks of positions. Only the first and last row of each
    block are passed to the next, coarser level.
    """
    pending = df.withColumn(output_col, F.lit(None).cast(df.schema[value_col].dataType))
    resolved = []
    for bits in _BLOCK_BITS:
        window = Window.partitionBy(*keys, F.shiftright(position_col, bits)).orderBy(
            position_col
        )
        is_interior = (
            F.lag(position_col).over(window).isNotNull()
            & F.lead(position_col).over(window).isNotNull()
        )
        with_next = pending.withColumns(
            {
                output_col: F.coalesce(output_col, F.lead(value_col).over(window)),
                "_inside": is_interior,
            }
        )
        resolved.append(with_next.where("_inside").drop("_inside"))
        pending = with_next.where("not _inside").drop("_inside")
    key_window = Window.partitionBy(*keys).orderBy(position_col)
    return union_by_name(
        [
            *resolved,
            pending.withColumn(
                output_col, F.coalesce(output_col, F.lead(value_col).over(key_window))
            ),
        ]
    )


def compute_rank_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    block_width: int,
    weight_col: str | None = None,
) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct value within its key.

    Returns one row per key and non-null ``value_col`` value. Rows are first counted per value.
    Cumulative sums are then computed within and across value ranges of ``block_width``, so no task
    sorts more than one range's values or one key's ranges. If ``weight_col`` is set, rows are
    weighted by that column.
    """
    histogram = materialise(
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight_col or F.lit(1)).alias("equal"))
        .withColumn("_block", F.floor(F.col(value_col) / block_width))
    )
    key_window = Window.partitionBy(*keys)
    block_offsets = (
        histogram.groupBy(*keys, "_block")
        .agg(F.sum("equal").alias("_rows"))
        .select(
            *keys,
            "_block",
            (F.sum("_rows").over(key_window.orderBy("_block")) - F.col("_rows")).alias(
                "_before"
            ),
            F.sum("_rows").over(key_window).alias("_all"),
        )
    )
    block_running_count = F.sum("equal").over(
        Window.partitionBy(*keys, "_block").orderBy(value_col)
    )
    return (
        join_null_safe(histogram, block_offsets, [*keys, "_block"])
        .withColumn("_through", F.col("_before") + block_running_count)
        .select(
            *keys,
            value_col,
            (F.col("_through") - F.col("equal")).alias("below"),
            "equal",
            (F.col("_all") - F.col("_through")).alias("above"),
        )
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    block_width: int,
) -> DataFrame:
    """Add ``output_col`` with the descending rank of ``value_col`` within each key, as in SQL ``RANK``."""
    ranks = compute_rank_counts(df, keys, value_col, block_width).select(
        *keys, value_col, (F.col("above") + 1).alias(output_col)
    )
    return join_null_safe(df, ranks, [*keys, value_col], "left")


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    block_width: int,
) -> DataFrame:
    """Return the total weight and the named weighted ``quantiles`` per key.

    Each quantile is the smallest value whose cumulative weight reaches the requested fraction.
    """
    cum_weight = F.col("below") + F.col("equal")
    cum_fraction = cum_weight / (cum_weight + F.col("above"))
    quantile_aggs = [
        F.min(F.when(cum_fraction >= q, F.col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    rank_counts = compute_rank_counts(df, keys, value_col, block_width, weight_col)
    return rank_counts.groupBy(*keys).agg(
        F.sum("equal").alias(weight_col), *quantile_aggs
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    block_width: int,
) -> DataFrame:
    """Return the exact median for each key with non-null values, averaging the middle two for even counts."""
    is_middle = F.abs(F.col("below") - F.col("above")) <= F.col("equal")
    return (
        compute_rank_counts(df, keys, value_col, block_width)
        .where(is_middle)
        .groupBy(*keys)
        .agg(F.avg(F.col(value_col).cast("double")).alias(output_col))
    )
