"""Tests for source mixing and importance resampling."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendmart.llm import queries
from lendmart.llm.frames import with_running_total, deterministic_uniform
from lendmart.llm.importance import (
    NUM_BUCKETS,
    extract_hashed_features,
    fit_log_ratios,
    resample,
)
from lendmart.llm.mixing import plan_mix, explode_copies
from tests.llm.corpus import collect_by_doc_id, make_documents_df, generate_text
from tests.support import to_multiset, session_settings, collect_tuples


def make_weights_df(spark, weights):
    return spark.createDataFrame(
        [(name, float(weight)) for name, weight in weights],
        "source string, weight double",
    )


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sources
            if s not in capped and scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: scale * weight for source, weight in weights.items()
            } | capped
        capped |= newly_capped


def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS group", "id", "id % 7 AS weight"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = to_multiset(
            with_running_total(df, ["group"], [F.desc("id")], "weight")
        )
    assert actual == to_multiset(
        df.selectExpr(
            "*", "sum(weight) OVER (PARTITION BY group ORDER BY id DESC) - weight"
        )
    )


def test_each_source_is_within_half_a_document_of_its_target(spark):
    rng = random.Random(7)
    sources = ["hot"] * 9 + [None, None, "", "B", "a", "￿", "😀"]
    rows = [
        (n, "w " * int(rng.paretovariate(1.2) * 20), rng.choice(sources))
        for n in range(1500)
    ]
    corpus_df = make_documents_df(
        spark, [*rows, (-1, None, "hot"), (-2, "", "blank"), (None, "no id", "a")]
    )
    plan_df, repartitioned_plan_df = (
        plan_mix(df, queries.assign_round_robin_weights(df), 1.5, 2)
        for df in (corpus_df, corpus_df.repartition(5))
    )
    assert to_multiset(plan_df) == to_multiset(repartitioned_plan_df)

    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        assert (
            row.size == len((row.text or "").split())
            and row.taken == row.copies * row.size
            and row.copies <= 2
        )
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert explode_copies(plan_df).count() == sum(
        row.copies for source_rows in rows_by_source.values() for row in source_rows
    )


def test_sample_is_prefix_of_pareto_order(spark):
    sizes = np.array([1, 4, 16, 256] * 100)
    corpus_df = make_documents_df(spark, ["w " * size for size in sizes])
    plan_df = plan_mix(
        corpus_df, make_weights_df(spark, [("site", 1)]), 1.97, size_exponent=1, seed=3
    )
    actual = collect_by_doc_id(
        plan_df.withColumn("draw", deterministic_uniform(3, "doc_id", "text")),
        "copies",
        "draw",
    )
    copies, draws = np.array([actual[doc_id] for doc_id in range(len(sizes))]).T

    always_selected = sizes == 256
    assert (copies[always_selected] == 2).all()
    remaining_budget = 0.97 * sizes.sum() - sizes[always_selected].sum()
    sizes, copies, draws = (
        sizes[~always_selected],
        copies[~always_selected],
        draws[~always_selected],
    )
    inclusion_probs = sizes * remaining_budget / (sizes**2).sum()
    order = np.argsort(draws / (1 - draws) / (inclusion_probs / (1 - inclusion_probs)))
    selected = np.cumsum(sizes[order]) - sizes[order] / 2 <= remaining_budget
    assert (copies[order] == 1 + selected).all()


def test_unit_sizes_give_exact_document_counts_and_unweighted_sources_get_none(spark):
    corpus_df = make_documents_df(
        spark, [(n, "text", "abcd"[n % 4]) for n in range(400)]
    )
    weights_df = make_weights_df(
        spark, [("a", 1), ("a", 2), ("b", 1), ("c", float("nan")), ("absent", 9)]
    )
    plan_df = plan_mix(corpus_df, weights_df, 0.4, size=F.lit(1))
    assert dict(collect_tuples(plan_df.groupBy("source").sum("copies"))) == {
        "a": 120,
        "b": 40,
        "c": 0,
        "d": 0,
    }


def test_log_ratios_are_fitted_on_all_documents(spark):
    texts = ["Good words, good words.", "Good again", "### bad ###", None]
    counts = [
        np.bincount(
            extract_hashed_features((text or "").encode()), minlength=NUM_BUCKETS
        )
        for text in texts
    ]
    target, raw = sum(counts[:2]), sum(counts)
    expected = np.log((target + 5) / (raw * target.sum() / raw.sum() + 5))
    assert fit_log_ratios(
        make_documents_df(spark, texts), F.col("doc_id") < 2
    ) == pytest.approx(expected)


@pytest.mark.parametrize("size", ["sample", "large"])
def test_resample_separates_held_out_documents_by_quality(spark, request, size):
    folder = request.getfixturevalue(f"{size}_folder")
    labels_df = queries.read_quality_labels(spark, folder)
    is_held_out = F.xxhash64("doc_id") > 0
    scored_df = resample(
        queries.read_documents(spark, folder), labels_df.where(~is_held_out)
    )
    keep_rates = (
        scored_df.join(labels_df.where(is_held_out), "doc_id")
        .groupBy("good")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rates = dict(collect_tuples(keep_rates))
    assert keep_rates[True] > 0.99 and keep_rates[False] < 0.1


def test_resample_selects_exactly_k_and_is_deterministic_per_seed(spark):
    corpus_df = make_documents_df(spark, [generate_text(random.Random(8), 50)] * 300)
    labels_df = spark.createDataFrame(
        [(0, True), (1, None), (None, False)], "doc_id long, good boolean"
    )
    samples = [
        set(
            collect_by_doc_id(
                resample(corpus_df, labels_df, 100, seed=seed).where("kept"), "kept"
            )
        )
        for seed in (1, 1, 2)
    ]
    assert (
        len(samples[0]) == 100
        and samples[0] == samples[1]
        and len(samples[0] & samples[2]) < 60
    )


def test_resample_without_labels_drops_only_blank_texts(spark):
    corpus_df = make_documents_df(
        spark, [(0, None), (1, " "), (2, "words"), (2, "words"), (None, "more")]
    )
    scored_df = resample(
        corpus_df, spark.createDataFrame([], "doc_id long, good boolean")
    )
    assert to_multiset(scored_df, "doc_id", "kept") == to_multiset(
        [(0, False), (1, False), (2, True), (2, True), (None, True)]
    )
