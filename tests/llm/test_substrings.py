"""Tests for substring deduplication and suffix trees against brute-force references."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendmart.llm import queries, sql
from lendmart.llm.substrings import partition_suffixes, remove_repeats
from lendmart.llm.suffix_trees import SuffixForest
from lendmart.session import materialise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset, session_settings, collect_tuples


def brute_force_deduplicate(rows, window):
    docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for _, words in docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, words), ngrams in zip(docs, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


@given(
    st.lists(st.integers(0, 2), min_size=6, max_size=40),
    st.integers(1, 6),
    st.randoms(),
)
def test_suffix_repeat_lengths_match_brute_force(symbols, cutoff, rng):
    starts = range(len(symbols) - cutoff + 1)
    copies = rng.choices([1, 1, 1, 2], k=len(starts))
    tree_ids = rng.choices([-7, 7], k=len(starts))
    forest = SuffixForest.build(
        *map(np.array, (symbols, starts, copies, tree_ids)), cutoff
    )

    def get_longest_repeat_length(start):
        others = [
            other
            for other in starts
            if tree_ids[other] == tree_ids[start]
            and (other != start or copies[start] > 1)
        ]
        common_prefixes = [
            os.path.commonprefix([symbols[start:][:cutoff], symbols[other:]])
            for other in others
        ]
        return max(map(len, common_prefixes), default=0)

    assert forest.repeat_lengths().tolist() == list(
        map(get_longest_repeat_length, starts)
    )


def test_substring_dedup_matches_sql_on_sample(spark, sample_folder, sample):
    assert_equals_sql(
        queries.substring_dedup(spark, sample_folder), sample, sql.WORDS_OUTSIDE_REPEATS
    )


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(1, 100), (9, 3), (35, 40), (35, 16_384)]
)
def test_remove_repeats_matches_brute_force_across_window_and_group_sizes(
    spark, window, group_suffixes
):
    rng = random.Random(window)
    passage = generate_text(rng, 80).split()
    overlapping_texts = [
        " ".join(
            [
                generate_text(rng, rng.randrange(50)),
                *passage[rng.randrange(30) : rng.randrange(40, 81)],
                "end",
            ]
        )
        for _ in range(120)
    ]
    low_entropy_texts = [
        " ".join(rng.choices("ab", [9, 1], k=rng.randrange(120))) for _ in range(40)
    ]
    periodic_texts = [
        "x " * 35,
        "y " * 36,
        "p q r " * 30,
        generate_text(rng, 50_000) + " " + " ".join(passage),
    ]
    duplicate_text = generate_text(rng, 60)
    unique_text = generate_text(rng, 60)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *overlapping_texts, *low_entropy_texts, *periodic_texts]
        ),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, unique_text),
    ]
    rows += [(None, generate_text(rng, 70)), (None, " ".join(passage))]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        deduplicated = collect_tuples(
            remove_repeats(make_documents_df(spark, rows), window, group_suffixes).drop(
                "source", "repeats"
            )
        )
    actual = [
        (doc_id, n_words, n_removed, tuple(text.encode().split()))
        for doc_id, text, n_words, n_removed in deduplicated
    ]
    assert to_multiset(actual) == to_multiset(
        list(brute_force_deduplicate(rows, window))
    )


def test_spans_are_maximal_and_whitespace_is_preserved(spark):
    deduplicated_df = remove_repeats(
        make_documents_df(spark, ["Intro\n\na b c d\nEnd  here", "a\tb c x b  c d"]),
        window=3,
    )
    assert collect_by_doc_id(deduplicated_df, "text", "repeats") == {
        0: ("Intro\n\nEnd  here", [{"start": 1, "stop": 5}]),
        1: ("x ", [{"start": 0, "stop": 3}, {"start": 4, "stop": 7}]),
    }


def test_prefixes_are_extended_only_until_groups_fit_size_limit(spark):
    passages_df = spark.range(600).selectExpr(
        "if(id < 10, 1L, 2L) AS prefix",
        "concat_ws(' ', 'the', id % 3, id % 7, id, 'a', 'b') AS passage",
        *["1L AS copies", "id", "id AS version", "0 AS start", "2 AS suffixes"],
    )
    groups_df = (
        partition_suffixes(passages_df, 5, 150, materialise)
        .groupBy("prefix")
        .agg(F.sum("suffixes"))
    )
    sizes = dict(collect_tuples(groups_df))
    assert sizes[1] == 20 and max(sizes.values()) <= 150 and sum(sizes.values()) == 1200
