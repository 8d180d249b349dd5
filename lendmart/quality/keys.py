"""Key uniqueness, completeness and referential integrity checks for the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.periods import month_to_period, to_period, period_to_month
from lendmart.operators.columns import all_not_null, union_by_name
from lendmart.plans.loans import filter_valid_key_balances
from lendmart.schemas import LOAN_KEY
from lendmart.sources.ledger import Ledger

TABLE_KEYS = {
    "loans": LOAN_KEY,
    "balances": [*LOAN_KEY, "period"],
    "assignments": ["assignment_id"],
    "users": ["user_id"],
    "user_groups": ["group_id"],
    "staff": ["person_id"],
}

# (child, parent) pairs. The child's foreign key references the parent's key in TABLE_KEYS.
TABLE_RELATIONSHIPS = (
    ("loans", "balances"),
    ("balances", "assignments"),
    ("assignments", "users"),
    ("users", "user_groups"),
    ("users", "staff"),
)


def _count_rows_where(condition: Column) -> Column:
    """Return an aggregate that sums ``copies`` over keys matching the condition, or 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))


def compute_key_stats(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single row of completeness and uniqueness statistics for ``key_cols``."""
    has_key = all_not_null(key_cols)
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
        .agg(
            _count_rows_where(F.lit(True)).alias("row_count"),
            _count_rows_where(~has_key).alias("null_key_rows"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (F.col("copies") > 1)).alias("repeated_keys"),
            F.coalesce(F.max(F.when(has_key, F.col("copies"))), F.lit(0)).alias(
                "max_copies"
            ),
        )
    )


def source_key_audit(ledger: Ledger) -> DataFrame:
    """Run :func:`compute_key_stats` on each source table. Duplicate keys inflate reported totals."""
    return union_by_name(
        compute_key_stats(ledger.table(name), key_cols).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key_cols in TABLE_KEYS.items()
    )


def compute_foreign_key_stats(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a single row counting child rows with a null key and with zero, one or multiple parents.

    Both tables are counted per key in a single aggregation, which avoids a join.
    """
    has_key = all_not_null(key_cols)
    match_count = F.col("matches")
    all_keys = child_df.select(*key_cols, F.lit(True).alias("is_child")).union(
        parent_df.select(*key_cols, F.lit(False))
    )
    return (
        all_keys.groupBy(*key_cols)
        .agg(
            F.count_if("is_child").alias("copies"),
            F.count_if(~F.col("is_child")).alias("matches"),
        )
        .agg(
            _count_rows_where(~has_key).alias("null_rows"),
            _count_rows_where(has_key & (match_count == 0)).alias("unmatched_rows"),
            _count_rows_where(has_key & (match_count == 1)).alias("single_rows"),
            _count_rows_where(has_key & (match_count > 1)).alias("multiple_rows"),
        )
    )


def broken_references(ledger: Ledger) -> DataFrame:
    """Run :func:`compute_foreign_key_stats` on each relationship. Loans reference their grant-month balances."""
    tables = {name: ledger.table(name) for name in TABLE_KEYS}
    tables["loans"] = tables["loans"].withColumn("period", to_period("granted_at"))
    return union_by_name(
        compute_foreign_key_stats(
            tables[child], tables[parent], TABLE_KEYS[parent]
        ).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "*"
        )
        for child, parent in TABLE_RELATIONSHIPS
    )


def snapshot_gaps(ledger: Ledger) -> DataFrame:
    """Find gaps in each loan's monthly balance snapshots.

    The collected set is bounded by the number of calendar months, regardless of duplicate rows.
    ``collect_set`` needs one shuffle, whereas deduplicating and then applying a window would need two.
    """
    months = F.col("months")
    return (
        filter_valid_key_balances(ledger.table("balances"))
        .groupBy(*LOAN_KEY)
        .agg(F.sort_array(F.collect_set(period_to_month("period"))).alias("months"))
        .where(F.array_max(months) - F.array_min(months) >= F.size(months))
        .select(*LOAN_KEY, months, F.posexplode(months).alias("place", "before"))
        .withColumn("after", F.get(months, F.col("place") + 1))
        .select(
            *LOAN_KEY,
            month_to_period("before").alias("period_before"),
            month_to_period("after").alias("period_after"),
            (F.col("after") - F.col("before") - 1).alias("missing_months"),
        )
        .where(F.col("missing_months") > 0)
    )
