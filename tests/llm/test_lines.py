"""Tests for per-site boilerplate removal and line-level quality rules."""

import random

import pytest
from pyspark.sql import functions as F

from lendmart.llm import queries, sql
from lendmart.llm.boilerplate import drop_boilerplate, extract_host
from lendmart.llm.line_rules import LineRules, clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import session_settings, collect_tuples


def test_line_dedup_matches_sql_on_sample(spark, sample_folder, sample):
    assert_equals_sql(
        queries.line_dedup(spark, sample_folder), sample, sql.TEXTS_WITHOUT_BOILERPLATE
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_drop_boilerplate_handles_edge_cases_and_site_skew(spark, broadcast_bytes):
    rng = random.Random(2)
    line_pool = ["Menu", " Menu\r", "", "  ", *(f"line {i}" for i in range(150))]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randrange(6))) for _ in range(600)),
    ]
    df = make_documents_df(
        spark,
        [
            (n, text, rng.choice(["hot", "hot", None, "", "small"]))
            for n, text in enumerate(texts)
        ],
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assert_equals_sql(drop_boilerplate(df), df, sql.TEXTS_WITHOUT_BOILERPLATE)


def test_boilerplate_threshold_applies_per_host(spark):
    pages = [
        (n, f"Home\npage {n}" + "\nhalf" * (n < 2), f"https://A.example.org/{n}")
        for n in range(4)
    ]
    other_pages = [
        (4, "Home\nHome\nHome", "http://b.example.org/"),
        (5, "x", "http://b.example.org/x"),
        (6, "Home", "?"),
    ]
    actual = collect_by_doc_id(
        drop_boilerplate(
            make_documents_df(spark, pages + other_pages),
            extract_host("source"),
            0.5,
            min_pages=2,
        ),
        "text",
    )
    assert [actual[n] for n in (0, 3, 4, 6)] == [
        "page 0\nhalf",
        "page 3",
        "Home\nHome\nHome",
        "Home",
    ]


def test_handles_very_long_boilerplate_only_pages(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(60_000))
    cleaned_df = drop_boilerplate(
        make_documents_df(spark, [boilerplate, boilerplate, boilerplate + "\nown"])
    )
    assert collect_by_doc_id(cleaned_df, "n_dropped_lines", "text") == {
        0: (60_000, ""),
        1: (60_000, ""),
        2: (60_000, "own"),
    }


def test_text_metrics_match_sql_on_sample_and_edge_cases(spark, sample_folder, sample):
    assert_equals_sql(
        queries.quality_rules(spark, sample_folder), sample, sql.TEXT_METRICS
    )
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é\n", "#\n", " \n"], k=size))
        for size in range(60)
    ]
    df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            generate_text(rng, 150_000),
            "again " * 100_000,
        ],
    )
    assert_equals_sql(clean_lines(df).where("kept OR NOT kept"), df, sql.TEXT_METRICS)


def test_drops_failing_lines_and_rejects_document_if_too_much_is_removed(spark):
    body = generate_text(random.Random(4), 80)
    # Synthetic navigation, boilerplate and spam lines.
    junk = [
        "Home | News | Contact.",
        "© Example. All Rights Reserved.",
        "no sentence ends here",
        "BUY!! NOW!!",
    ]
    texts = [
        "\n".join([*junk[:2], body, "", *junk[2:]]),
        "\n".join([body, *[body.replace(".", "")[::-1]] * 2]),
    ]
    count_cols = [
        f"n_{rule}_lines" for rule in ("navigation", "boilerplate", "punctuation")
    ]
    actual = collect_by_doc_id(
        clean_lines(make_documents_df(spark, texts), LineRules(max_repeat_share=1)),
        "text",
        *count_cols,
        "kept",
    )
    assert actual == {0: (body + "\n", 1, 1, 2, True), 1: (body, 0, 0, 2, False)}


def test_document_rule_thresholds_are_exact(spark):
    def make_text(n_unique, n_repeated):
        return " ".join(["same"] * n_repeated + [f"w{i}." for i in range(n_unique)])

    actual = collect_by_doc_id(
        clean_lines(
            make_documents_df(
                spark,
                [
                    make_text(49, 0),
                    make_text(50, 0),
                    make_text(25, 25),
                    make_text(25, 26),
                    None,
                ],
            )
        ),
        "kept",
    )
    assert actual == {0: False, 1: True, 2: True, 3: False, 4: False}


def test_kept_flag_agrees_with_quality_labels(spark, large_folder):
    labelled_df = queries.quality_rules(spark, large_folder).join(
        queries.read_quality_labels(spark, large_folder), "doc_id"
    )
    keep_rates = dict(
        collect_tuples(
            labelled_df.where("n_words >= 50")
            .groupBy("good")
            .agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[True] > 0.99 and keep_rates[False] < 0.01


@pytest.mark.parametrize("query", [queries.line_dedup, queries.quality_rules])
def test_plan_has_no_python_udfs_or_shuffle(spark, sample_folder, capsys, query):
    query(spark, sample_folder).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan and "Arrow" not in plan and "hashpartitioning" not in plan
    )
