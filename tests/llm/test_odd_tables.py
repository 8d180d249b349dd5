"""Tests that all text operators handle empty tables and edge-case rows, and preserve extra input columns."""

import pytest
from pyspark.sql import functions as F

from lendmart.llm import (
    boilerplate,
    byte_pairs,
    importance,
    line_rules,
    mixing,
    queries,
    simhash,
    substrings,
)
from lendmart.llm.token_counts import count_tokens
from lendmart.llm.token_files import read_tokens, write_tokens
from lendmart.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_tuples

OPERATORS = {
    "mix": lambda df: mixing.plan_mix(
        df, queries.assign_round_robin_weights(df), 1.5, 2
    ),
    "round trip": lambda df: byte_pairs.round_trip(
        df, resolve_tokenizer_path(queries.RANKS_FILE)
    ),
    "counts": lambda df: count_tokens(
        df, resolve_tokenizer_path(queries.TOKENIZER_FILE)
    ),
    "boilerplate": boilerplate.drop_boilerplate,
    "repeats": lambda df: substrings.remove_repeats(df, 3),
    "rules": line_rules.clean_lines,
    "near duplicates": simhash.near_duplicates,
    "resample": lambda df: importance.resample(
        df, df.select("doc_id", (F.col("doc_id") > 4).alias("good"))
    ),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    key id version size taken copies target weight rank before _range one site line lines pages print root first
    fingerprint component_id good rows kept log_weight unique prefix start n_words n_tokens token_ids shard offset
    a.b
""".split()


def odd_rows(spark):
    duplicates = [(20, "the same three words", None)] * 3
    df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *duplicates,
            (20, "another text"),
            (None, "no id"),
            (None, None, None),
        ],
        2,
    )
    # Add a synthetic row with invalid UTF-8 bytes.
    return df.unionByName(
        spark.sql("SELECT 30L AS doc_id, string(X'61FF20C3') AS text, 'site' AS source")
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit("own"), F.lit(name)) for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_conflicting_columns_and_empty_input(spark, name):
    operator, df = OPERATORS[name], odd_rows(spark)
    as_bytes = F.col("text").cast("binary")
    baseline, with_conflicts = (
        operator(input_df).withColumn("text", as_bytes).toArrow()
        for input_df in (df, with_conflicting_columns(df))
    )
    assert len(baseline) == df.count()
    assert sorted(
        map(repr, with_conflicts.select(baseline.column_names).to_pylist())
    ) == sorted(map(repr, baseline.to_pylist()))
    for column in set(CONFLICTING_COLUMNS) - set(baseline.column_names):
        assert with_conflicts[column].to_pylist() == [[("own", column)]] * len(baseline)

    empty_df = operator(make_documents_df(spark, []))
    assert empty_df.columns == baseline.column_names and collect_tuples(empty_df) == []


def test_write_tokens_stores_all_edge_case_rows_with_conflicting_columns(
    spark, tmp_path, tokenizer_path
):
    df = with_conflicting_columns(odd_rows(spark))
    write_tokens(df, str(tmp_path), tokenizer_path, 0)
    assert (
        read_tokens(spark, str(tmp_path)).select("start").distinct().count()
        == df.count()
    )
