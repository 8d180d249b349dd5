"""Tests comparing the generic DataFrame operators against brute-force results."""

import itertools
import math
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.operators.columns import (
    MissingColumnsError,
    cast_to_schema,
    map_columns,
    trim_padding,
)
from lendmart.operators.components import connected_components
from lendmart.operators.ordering import (
    exact_median,
    top_n_per_key,
    weighted_quantiles,
    with_next_value,
    with_rank,
)
from lendmart.schemas import INT, LONG, TEXT, make_schema, extend_schema
from tests.support import to_multiset, make_df, session_settings, collect_tuples

KEY_VALUE_SCHEMA = make_schema(key=TEXT, value=LONG)
KEYS = st.sampled_from(["hot", "hot", "hot", "cold", None])
FEW_EXAMPLES = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def group_values_by_key(pairs):
    values_by_key = {}
    for key, value in pairs:
        values_by_key.setdefault(key, []).append(value)
    return values_by_key


def test_map_columns_renames_simultaneously_in_mapping_order(spark):
    df = make_df(
        spark, make_schema(a=INT, b=INT, unmapped=INT, **{"c.d": INT}), [(1, 2, 3, 4)]
    )
    mapped_df = map_columns(df, {"b": "a", "a": "b", "c.d": "e"})
    assert (mapped_df.columns, collect_tuples(mapped_df)) == (
        ["a", "b", "e"],
        [(2, 1, 4)],
    )


def test_map_columns_rejects_invalid_mappings(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [])
    with pytest.raises(MissingColumnsError, match="region_id"):
        map_columns(df, {"key": "key", "region_id": "value"})
    with pytest.raises(ValueError, match="same name"):
        map_columns(df, {"key": "x", "value": "x"})


def test_cast_to_schema_matches_columns_by_name(spark):
    df = make_df(spark, make_schema(value=TEXT, extra=INT, key=INT), [("06", 0, 7)])
    assert collect_tuples(cast_to_schema(df, KEY_VALUE_SCHEMA)) == [("7", 6)]


def test_trim_padding_removes_only_trailing_spaces(spark):
    df = make_df(
        spark, KEY_VALUE_SCHEMA, [(" a  ", 1), ("a\t", 2), ("   ", 3), (None, 4)]
    )
    assert collect_tuples(trim_padding(df)) == [
        (" a", 1),
        ("a\t", 2),
        ("", 3),
        (None, 4),
    ]


@pytest.mark.parametrize(
    "group_limit", [1000, 2], ids=["cut before the shuffle", "salted"]
)
def test_top_n_per_key_keeps_largest_values(spark, group_limit):
    pairs = [
        (key, value)
        for key, size in (("a", 12), ("b", 10), (None, 3))
        for value in range(size)
    ]
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        actual = to_multiset(
            top_n_per_key(
                make_df(spark, KEY_VALUE_SCHEMA, [*pairs, ("b", None)]),
                ["key"],
                ["value"],
                10,
            )
        )
    assert actual == to_multiset(pairs) - to_multiset([("a", 0), ("a", 1)])


def test_top_n_per_key_rejects_zero_limit(spark):
    with pytest.raises(ValueError):
        top_n_per_key(make_df(spark, KEY_VALUE_SCHEMA, []), ["key"], ["value"], 0)


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(
            KEYS,
            st.sampled_from([0, 2**16, 2**17, 2**40, -(2**40), 2**62]),
            st.integers(-4, 4),
        ),
        min_size=40,
    )
)
def test_with_next_value_crosses_block_boundaries(spark, samples):
    pairs = list({(key, base + offset) for key, base, offset in samples})
    expected = [
        (key, value, next_value)
        for key, values in group_values_by_key(pairs).items()
        for value, next_value in itertools.pairwise([*sorted(values), None])
    ]
    assert to_multiset(
        with_next_value(
            make_df(spark, KEY_VALUE_SCHEMA, pairs), ["key"], "value", "value", "next"
        )
    ) == to_multiset(expected)


@FEW_EXAMPLES
@given(st.lists(st.tuples(KEYS, st.integers(-12, 12)), min_size=20))
def test_rank_and_median(spark, pairs):
    df = make_df(spark, KEY_VALUE_SCHEMA, [*pairs, ("hot", None)])
    values_by_key = group_values_by_key(pairs)
    expected_ranks = [
        (key, value, 1 + sum(other > value for other in values_by_key[key]))
        for key, value in pairs
    ]
    assert to_multiset(
        with_rank(df, ["key"], "value", "rank", block_width=5)
    ) == to_multiset([*expected_ranks, ("hot", None, None)])
    medians = dict(
        collect_tuples(exact_median(df, ["key"], "value", "median", block_width=5))
    )
    assert medians == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


@FEW_EXAMPLES
@given(st.lists(st.tuples(KEYS, st.integers(-12, 12), st.integers(1, 50)), min_size=10))
def test_weighted_quantiles(spark, weighted_rows):
    df = make_df(spark, extend_schema(KEY_VALUE_SCHEMA, weight=LONG), weighted_rows)
    quantiles_df = weighted_quantiles(
        df, ["key"], "value", "weight", {"half": 0.5, "most": 0.875}, block_width=5
    )
    values_by_key = group_values_by_key(
        (key, value) for key, value, weight in weighted_rows for _ in range(weight)
    )
    expected = [
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(quantile * len(values)) - 1]
                for quantile in (0.5, 0.875)
            ],
        )
        for key, values in values_by_key.items()
    ]
    assert to_multiset(quantiles_df) == to_multiset(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1600), 600)
    edges_by_root = {
        1000: list(itertools.pairwise(shuffled_nodes)),
        2000: [(2500, leaf) for leaf in range(2000, 2500)],
        3000: [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (3002, 3002)],
        5000: list(itertools.pairwise(range(5000, 25_000))),
    }
    all_edges = [*itertools.chain(*edges_by_root.values()), (4000, 4000), (4001, None)]
    expected = {
        (node, root)
        for root, edges in edges_by_root.items()
        for edge in edges
        for node in edge
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        components_df = connected_components(
            make_df(spark, make_schema(a=LONG, b=LONG), all_edges), "a", "b"
        )
    assert to_multiset(components_df) == to_multiset(
        [(node, root) for node, root in expected if node != root]
    )
