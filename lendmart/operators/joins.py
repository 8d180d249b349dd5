"""Join operators for skewed data, where one key may account for a large share of the rows.

Every joined table may grow with the lender, so no side is broadcast unless its size has been checked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lendmart.operators.columns import quoted, union_by_name
from lendmart.operators.frequent import find_frequent_values
from lendmart.session import materialise

MAX_BROADCAST_BYTES = 64 << 20
# Caps the hot key list at 2,000 entries per side. Less frequent keys are left to adaptive query execution (AQE).
_MIN_HOT_KEY_FRACTION = 0.001
SALT_COLUMN = "_lendmart_join_salt"


@dataclass(frozen=True)
class SaltingPlan:
    """The hashes of a join's hot keys and the number of salt buckets (``ways``) per hot key.

    The ``keys`` must have the same data types on both sides.
    """

    keys: tuple[Column | str, ...]
    hot: tuple[int, ...] = ()
    ways: int = 1

    @classmethod
    def detect(cls, df: DataFrame, keys: Sequence[str], sides: int = 1) -> SaltingPlan:
        """Detect, in one pass, the keys that would fill at least half a shuffle partition.

        If ``df`` contains several sides of a join, the threshold is divided by ``sides``.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_keys = find_frequent_values(
            df,
            F.xxhash64(*keys),
            max(0.5 / num_partitions, _MIN_HOT_KEY_FRACTION) / sides,
        )
        return cls(
            tuple(keys),
            tuple(row.value for row in hot_keys.collect()),
            4 * num_partitions,
        )

    @classmethod
    def detect_both(
        cls, df: DataFrame, keys: Sequence[str], is_left_col: str
    ) -> tuple[SaltingPlan, SaltingPlan]:
        """Build the left and right salting plans in one pass over a DataFrame containing both sides."""
        combined_plan = cls.detect(df, [*keys, is_left_col], sides=2)
        return replace(combined_plan, keys=(*keys, F.lit(True))), replace(
            combined_plan, keys=(*keys, F.lit(False))
        )

    def is_hot(self) -> Column:
        """Return a predicate matching hot keys. If there are none, Spark prunes any step that filters on it."""
        return F.xxhash64(*self.keys).isin(list(self.hot))

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        hashable_cols = [
            quoted(name)
            for name, dtype in df.dtypes
            if not re.search("map<|variant", dtype)
        ]
        # The partition ID separates exact duplicates. Unlike a random salt, it is stable across task retries.
        row_hash = F.xxhash64(*hashable_cols, F.spark_partition_id())
        return df.withColumn(SALT_COLUMN, F.pmod(row_hash, self._salts()).cast("int"))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts() - 1))
        )

    def _salts(self) -> Column:
        return F.when(self.is_hot(), self.ways).otherwise(1)


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of ``expr`` in bytes."""
    match dtype:
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({expr}), 0)"
        case StructType():
            return " + ".join(
                [
                    "16L",
                    *(
                        _byte_size_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                        for f in dtype
                    ),
                ]
            )
        case ArrayType():
            return f"coalesce(aggregate({expr}, 24L, (n, x) -> n + {_byte_size_sql('x', dtype.elementType)}), 8)"
        case MapType():
            map_parts = ("map_keys", dtype.keyType), ("map_values", dtype.valueType)
            return " + ".join(
                _byte_size_sql(f"{func}({expr})", ArrayType(item_type))
                for func, item_type in map_parts
            )
    return "8L"


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_sample: Callable[[], DataFrame] | None = None,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner- or left-join a large fact table to a derived dimension.

    Spark cannot estimate the size of join output, and has already started shuffling the facts by the
    time runtime statistics are available. The dimension is therefore materialised and measured first,
    then broadcast if it fits in ``max_bytes``. Falls back to :func:`salted_join` if it is larger or
    the session disables broadcasts.
    """
    if not facts.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        row_size_sql = " + ".join(
            [
                "8",
                *(_byte_size_sql(quoted(f.name), f.dataType) for f in dimension.schema),
            ]
        )
        observation = Observation()
        dimension = materialise(
            dimension.observe(observation, F.expr(f"sum({row_size_sql}) AS bytes"))
        )
        if (observation.get["bytes"] or 0) <= max_bytes:
            return facts.join(F.broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how, key_sample)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_sample: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each hot key of ``left`` across all shuffle partitions.

    Only ``right`` rows with a hot key are replicated. Hot keys are detected in one pass over ``left``,
    or over a cheaper DataFrame with a similar key distribution returned by ``key_sample``. An
    unrepresentative sample affects performance but not correctness.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise ValueError(f"both sides must have the same types for {', '.join(keys)}")
    plan = SaltingPlan.detect(left if key_sample is None else key_sample(), keys)
    if not plan.hot:
        return left.join(right, list(keys), how)
    return (
        plan.spread(left)
        .join(plan.copy(right), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    conditions: Sequence[Column] = (),
    salting_plans: tuple[SaltingPlan, SaltingPlan] | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of both sides.

    Keys that are hot on both sides are distributed over a two-dimensional salt grid. Rows match if they
    have the same ``keys`` and meet all ``conditions``. Hot keys are detected in one pass over each side,
    unless the left and right ``salting_plans`` are provided.
    """
    left_plan, right_plan = salting_plans or (
        SaltingPlan.detect(left, keys),
        SaltingPlan.detect(right, keys),
    )
    left_salt_col = f"{SALT_COLUMN}_left"
    right_aliases = {
        key: f"_right_{key}" for key in (*keys, left_salt_col, SALT_COLUMN)
    }
    salted_left = right_plan.copy(
        left_plan.spread(left).withColumnRenamed(SALT_COLUMN, left_salt_col)
    )
    salted_right = right_plan.spread(
        left_plan.copy(right).withColumnRenamed(SALT_COLUMN, left_salt_col)
    )
    key_conditions = [
        F.col(key) == F.col(alias) for key, alias in right_aliases.items()
    ]
    is_replicated = right_plan.is_hot()
    is_matched = F.col(right_aliases[SALT_COLUMN]).isNotNull()
    joined = (
        salted_left.join(
            salted_right.withColumnsRenamed(right_aliases),
            [*key_conditions, *conditions],
            how,
        )
        .where(is_matched | ~is_replicated)
        .drop(left_salt_col, SALT_COLUMN, *right_aliases.values())
    )
    if how == "inner":
        return joined

    # A replicated left row is unmatched only if none of its replicas matched. Recover those with an anti join.
    if right_plan.hot:
        joined = materialise(joined)
    matched_left = build_lookup_table(
        joined.where(is_replicated), left.columns, F.count("*")
    )
    return union_by_name(
        [
            joined,
            join_null_safe(
                left.where(is_replicated), matched_left, left.columns, "left_anti"
            ),
        ]
    )


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key without blocking AQE skew handling in a downstream join.

    Spark splits a skewed join only when both sides read directly from a shuffle. A plain
    ``groupBy(keys)`` is already partitioned for the join, so it gets no extra shuffle, which
    forces the other side's hot key into a single task. Also grouping by the key's hash produces
    the same groups with a different partitioning.
    """
    key_hash = F.expr(f"hash({', '.join(map(quoted, keys))}) AS _hash")
    return df.groupBy(*keys, key_hash).agg(*aggregates).drop("_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), key_conditions, how).drop(
        *right_aliases.values()
    )
