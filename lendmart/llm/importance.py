"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

Two bag-of-n-grams models are fitted on hashed features: one on the target documents (those labelled
good) and one on the raw corpus. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.frames import (
    join_document_results,
    temp_column_name,
    row_key,
    with_running_total,
    deterministic_uniform,
    with_struct_fields,
)
from lendmart.llm.text import sanitized_text
from lendmart.session import materialise

_BUCKET_BITS = 16
NUM_BUCKETS = 1 << _BUCKET_BITS
# Match runs of alphanumerics or punctuation. Case is preserved because it is a quality signal.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Additive smoothing for every bucket of both models, so features that are rare in both have little effect.
_PSEUDO_COUNT = 5.0
# Weights are normalized to this many features; otherwise document length would dominate the ranking.
_EXAMPLE_FEATURES = 256


def extract_hashed_features(text: bytes) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram in the text.

    An immediately repeated bigram maps to bucket 0 regardless of its tokens. Otherwise keyword stuffing
    would produce a separate feature per keyword, each diluted by the other features in its bucket.
    """
    token_hashes = np.fromiter(map(zlib.crc32, _TOKEN_PATTERN.findall(text)), np.uint64)
    bigrams = token_hashes[:-1] << np.uint64(32) | token_hashes[1:]
    bigrams[2:][bigrams[2:] == bigrams[:-2]] = 0
    return (
        np.concatenate([token_hashes, bigrams]) * _HASH_MULTIPLIER
        >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    other_counts, target_counts = counts = np.zeros((2, NUM_BUCKETS), np.int64)
    for batch in batches:
        for text, is_good in zip(batch["text"], batch["good"].to_pylist()):
            np.add.at(counts[int(is_good)], extract_hashed_features(text.as_py()), 1)
    used_buckets = np.flatnonzero(other_counts + target_counts)
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "raw": (other_counts + target_counts)[used_buckets],
            "target": target_counts[used_buckets],
        }
    )


def fit_log_ratios(documents: DataFrame, is_good: Column) -> np.ndarray:
    """Compute each bucket's log ratio of its probability in ``is_good`` documents to that in all documents."""
    texts_df = documents.select(
        sanitized_text().cast("binary").alias("text"),
        is_good.eqNullSafe(True).alias("good"),
    )
    partial_counts_df = texts_df.mapInArrow(
        _count_features, "bucket long, raw long, target long"
    )
    totals = partial_counts_df.groupBy("bucket").sum("raw", "target").toArrow()
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(NUM_BUCKETS)
    log_ratios[buckets] = np.log(
        (target_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT)
    )
    return log_ratios


def log_weight(log_ratios: np.ndarray) -> Column:
    """Return the log importance weight of ``text``, or null if it has no tokens."""

    @F.arrow_udf("double")
    def log_weights(texts: pa.Array) -> pa.Array:
        ratios_per_text = (
            log_ratios[extract_hashed_features(text.as_py())] for text in texts
        )
        return pa.array(
            [ratios.mean() if len(ratios) else None for ratios in ratios_per_text],
            pa.float64(),
        )

    return _EXAMPLE_FEATURES * log_weights(sanitized_text().cast("binary"))


def _find_decision_threshold(weights: np.ndarray, is_good: np.ndarray) -> float:
    """Return the weight threshold with the fewest misclassifications, breaking ties by the widest margin."""
    if is_good.all() or not is_good.any():
        return -np.inf
    unique_weights, inverse_indices = np.unique(weights, return_inverse=True)
    gains = np.cumsum(np.bincount(inverse_indices, np.where(is_good, -1, 1)))[:-1]
    if not len(gains) or gains.max() <= 0:
        return -np.inf
    best_split = np.lexsort([np.diff(unique_weights), gains])[-1]
    return float(unique_weights[best_split : best_split + 2].mean())


def _count_predicted_good(weights_df: DataFrame, labels_df: DataFrame) -> int:
    """Count the documents whose weight exceeds the decision threshold fitted on the labels."""
    labelled = (
        weights_df.join(labels_df, "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.avg("log_weight"))
        .dropna()
        .toArrow()
    )
    threshold = _find_decision_threshold(
        labelled[2].to_numpy(), labelled["good"].to_numpy()
    )
    return (
        weights_df.where(F.col("log_weight") > threshold).agg(F.sum("rows")).first()[0]
        or 0
    )


def resample(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight`` and a ``kept`` flag marking the ``k`` sampled documents.

    ``labels`` has ``doc_id`` and the boolean ``good``. At most ``max_labels`` labels are used, sampled by
    hash. The raw model and the ranking cover all documents. By default ``k`` is the number of documents
    whose weight exceeds the decision threshold between bad and good labels. If either class is missing,
    no threshold can be fitted and ``k`` covers all documents. Sampling is deterministic for the same input.

    Null labels are ignored, and conflicting labels resolve to bad. Null or empty text has a null weight and
    is never kept. Rows with the same id and text are kept or rejected together, so the sample may exceed ``k``.
    """
    resolved_labels_df = (
        labels.select("doc_id", "good")
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_and("good").alias("good"))
    )
    sampled_labels_df = resolved_labels_df.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_labels)
    broadcast_labels_df = F.broadcast(materialise(sampled_labels_df))

    texts_df = documents.select("doc_id", "text")
    log_ratios = fit_log_ratios(
        texts_df.join(broadcast_labels_df, "doc_id", "left"), F.col("good")
    )
    scored_df = texts_df.select(
        "doc_id", row_key().alias("key"), log_weight(log_ratios).alias("log_weight")
    )
    weights_df = materialise(
        scored_df.groupBy(scored_df.columns).agg(F.count("*").alias("rows"))
    ).dropna(subset="log_weight")
    if k is None:
        k = _count_predicted_good(weights_df, broadcast_labels_df)

    gumbel_noise = -F.log(-F.log(deterministic_uniform(seed, "key")))
    ranked_df = with_running_total(
        weights_df,
        [],
        [F.desc(F.col("log_weight") + gumbel_noise), F.col("key")],
        "rows",
    )
    result_col = temp_column_name()
    joined_df = join_document_results(
        documents, ranked_df.select("key", "log_weight", "before"), result_col
    )
    is_sampled = (F.col(result_col)["before"] < k).eqNullSafe(True)
    return with_struct_fields(
        joined_df, F.struct(F.col(result_col)["log_weight"], is_sampled.alias("kept"))
    ).drop(result_col)
