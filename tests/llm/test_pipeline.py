"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendmart.llm import queries
from lendmart.session import materialise
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df
from tests.support import collect_tuples


def test_each_stage_transforms_previous_stage_output(
    spark, sample, sample_folder, rank_ids
):
    results = [sample]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == sample.dtypes
        results.append(materialise(stage(spark, results[-1], sample_folder)))
    raw, filtered, cleaned, deduplicated, mixed = (
        collect_by_doc_id(df, "text") for df in results[:-1]
    )

    labels = collect_by_doc_id(
        queries.read_quality_labels(spark, sample_folder), "good"
    )
    assert filtered.items() < raw.items() and all(
        (doc_id in filtered) is label for doc_id, label in labels.items()
    )
    assert cleaned.keys() == filtered.keys() and cleaned != filtered
    assert results[2].where("n_chars != length(text)").isEmpty()
    assert deduplicated.items() < cleaned.items() and len(
        set(deduplicated.values())
    ) == len(deduplicated)
    copies = Counter(
        doc_id for (doc_id,) in collect_tuples(results[4].select("doc_id"))
    )
    word_counts = {doc_id: len(text.split()) for doc_id, text in deduplicated.items()}
    assert mixed.items() < deduplicated.items() and set(copies.values()) == {1, 2}
    assert sum(word_counts[doc_id] for doc_id in copies.elements()) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.02
    )
    encoded = collect_tuples(results[5].select("doc_id", "token_ids", "lossless"))
    assert sorted(encoded) == sorted(
        (doc_id, rank_ids(mixed[doc_id]), True) for doc_id in copies.elements()
    )


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_TEXTS, *[(None, "a b c", None)] * 2]], ids=["empty", "odd"]
)
def test_pipeline_handles_edge_case_tables_with_conflicting_columns(
    spark, tmp_path, rows
):
    conflicting_columns = dict.fromkeys(
        ["row", "kept", "size", "copies", "token_ids"], F.lit("own")
    )
    corpus_df = make_documents_df(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long"), **conflicting_columns}
    )
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_df.select(
        "doc_id", F.nullif(F.col("doc_id") % 2, F.lit(0)).alias("quality")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    encoded = collect_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).select("n_tokens", "lossless")
    )
    assert bool(encoded) is bool(rows) and all(
        n_tokens and lossless for n_tokens, lossless in encoded
    )
