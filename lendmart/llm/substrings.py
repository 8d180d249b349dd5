"""Remove repeated passages using prefix-partitioned, word-level suffix trees.

The corpus's suffixes are partitioned by variable-length prefix into groups that fit in memory, and each
group is built into a subtree (Mansour et al., "ERA", VLDB 2011). Every leaf under an internal node of
depth ``window`` starts a repeat, and overlapping repeats are merged into maximal spans.

Shuffling each suffix's words would multiply the corpus size by the window. Two optimizations avoid that:

* A prefix begins with the suffix's *anchor* (minimizer), the minimum n-gram hash in its first window.
  Identical windows share an anchor. Adjacent suffixes usually do too, and are shuffled as one *passage*.
  Oversized groups are split by extending the prefix with the suffixes' first 1, 4, 16, ... words.
* Anchors are counted first. An anchor that occurs once has no repeats, so its words are not shuffled.

Hashes are used only for partitioning; the trees compare the actual words. Each stage emits the *unique*
suffixes, because each occurs only once, whereas a single repeat may cover a third of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lendmart.llm.arrays import batch_slices, expand_run_indices
from lendmart.llm.frames import (
    join_document_results,
    map_group_batches,
    temp_column_name,
    row_key,
    with_struct_fields,
    workspace,
)
from lendmart.llm.suffix_trees import SuffixForest
from lendmart.llm.text import sanitized_text
from lendmart.operators.columns import union_by_name
from lendmart.session import materialise

# A run is ``suffixes`` consecutive suffixes, starting at word ``start`` of document (``id``, ``version``).
_RUN_COLUMNS = ("id", "version", "start", "suffixes")
_RUN_SCHEMA = "id long, version long, start int, suffixes int"
_PASSAGE_SCHEMA = f"{_RUN_SCHEMA}, prefix long, passage string"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: int, stop: int>>"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_TEXT_BYTES_PER_BATCH = 1 << 20
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def _find_anchored_runs(
    words: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and anchor of each run of suffixes that share an anchor position."""
    ngram_size = window // 4 + 1
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.convolve(
        word_hashes,
        np.cumprod(np.full(ngram_size, _HASH_MULTIPLIER, np.uint64)),
        "valid",
    ).view(np.int64)
    anchor_positions = sliding_window_view(
        ngram_hashes, window - ngram_size + 1
    ).argmin(axis=1)
    anchor_positions += np.arange(len(anchor_positions))
    starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    return (
        starts,
        np.diff(starts, append=len(anchor_positions)),
        ngram_hashes[anchor_positions[starts]],
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each contiguous range of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _candidate_suffix_mask(unique_ranges: pa.ListScalar, size: int) -> np.ndarray:
    """Return a boolean mask of the document's suffixes that fall outside ``unique_ranges``."""
    boundaries = (
        unique_ranges.values.to_numpy()
        if unique_ranges.is_valid
        else np.empty(0, np.int32)
    )
    return ~_coverage_mask(boundaries[::2], boundaries[1::2], size)


def _scan_suffix_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's suffix runs. Given a ``unique`` column, skip those ranges and include passage text."""
    for input_batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(input_batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            batch = input_batch[row_slice]
            runs = []
            passages = []
            has_unique_ranges = "unique" in batch.column_names
            for row_index, text in enumerate(batch["text"].to_pylist()):
                if len(words := text.split()) < window:
                    continue
                starts, lengths, anchors = _find_anchored_runs(words, window)
                if has_unique_ranges:
                    is_candidate = _candidate_suffix_mask(
                        batch["unique"][row_index], len(words)
                    )[starts]
                    starts, lengths, anchors = (
                        starts[is_candidate],
                        lengths[is_candidate],
                        anchors[is_candidate],
                    )
                    stops = starts + lengths + window - 1
                    passages += [
                        b" ".join(words[a:b])
                        for a, b in zip(starts.tolist(), stops.tolist())
                    ]
                runs.append((np.full(len(starts), row_index), starts, lengths, anchors))
            if runs:
                rows, starts, lengths, anchors = map(np.concatenate, zip(*runs))
                words = (
                    pa.array(passages, pa.string())
                    if has_unique_ranges
                    else pa.nulls(len(rows), pa.string())
                )
                run_batch = _build_run_batch(
                    batch, rows, starts, lengths
                ).append_column("prefix", anchors)
                yield run_batch.append_column("passage", words)


def _build_run_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    columns = [
        batch["id"].take(rows),
        batch["version"].take(rows),
        starts.astype(np.int32),
        lengths.astype(np.int32),
    ]
    return pa.record_batch(columns, list(_RUN_COLUMNS))


def _deduplicate_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key with ``copies`` summed. The run location is valid only when ``copies`` is 1."""
    return runs.groupBy(*keys).agg(
        F.sum("copies").alias("copies"),
        *[F.min(name).alias(name) for name in _RUN_COLUMNS],
    )


def _extend_prefixes(passages: DataFrame, prefix_length: int, window: int) -> DataFrame:
    """Explode passages into single suffixes and hash their first ``prefix_length`` words into the prefix."""
    offset = F.explode(F.sequence(F.lit(0), F.col("suffixes") - 1))
    suffixes = passages.withColumn("words", F.split("passage", " ")).withColumn(
        "skipped", offset
    )
    suffix = F.array_join(F.slice("words", F.col("skipped") + 1, window), " ")
    column_updates = {
        "prefix": F.xxhash64("prefix", F.substring_index(suffix, " ", prefix_length)),
        "passage": suffix,
        "start": F.col("start") + F.col("skipped"),
        "suffixes": F.lit(1),
    }
    return _deduplicate_runs(suffixes.withColumns(column_updates), "prefix", "passage")


def partition_suffixes(
    passages: DataFrame,
    window: int,
    max_group_size: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Extend each ``prefix`` until at most ``max_group_size`` suffixes share it.

    A prefix that spans the full window identifies a single distinct suffix.
    """
    groups, prefix_length = [], 0
    while prefix_length < window:
        group_sizes = passages.groupBy("prefix").agg(
            F.sum("suffixes").alias("suffixes")
        )
        skewed_prefixes = checkpoint(
            group_sizes.where(F.col("suffixes") > max_group_size).select("prefix")
        )
        if skewed_prefixes.isEmpty():
            break
        groups.append(passages.join(skewed_prefixes, "prefix", "left_anti"))
        prefix_length = min(window, 4 * prefix_length or 1)
        passages = checkpoint(
            _extend_prefixes(
                passages.join(skewed_prefixes, "prefix", "left_semi"),
                prefix_length,
                window,
            )
        )
    return union_by_name([*groups, passages])


def _find_unique_leaf_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Build subtrees for complete prefix groups and return runs of leaves with parent depth under ``window``."""
    words = pc.split_pattern(batch["passage"], " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    rows, offsets = expand_run_indices(batch["suffixes"].to_numpy())
    starts = words.offsets.to_numpy()[rows] + offsets
    counts = batch["copies"].to_numpy()[rows]
    tree_ids = batch["prefix"].to_numpy()[rows]
    forest = SuffixForest.build(symbols, starts, counts, tree_ids, window)

    leaves = np.flatnonzero(forest.repeat_lengths() < window)
    run_starts = np.flatnonzero(
        (np.diff(leaves, prepend=-2) > 1) | (offsets[leaves] == 0)
    )
    rows = rows[leaves[run_starts]]
    offsets = offsets[leaves[run_starts]]
    return _build_run_batch(
        batch,
        rows,
        batch["start"].to_numpy()[rows] + offsets,
        np.diff(run_starts, append=len(leaves)),
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Merge adjacent ``unique`` ranges per ``key`` into a flat array of alternating starts and stops."""

    def is_outer_boundary(boundary: Column, index: Column) -> Column:
        return ~boundary.isin(
            F.get("borders", index - 1), F.get("borders", index + 1)
        ).eqNullSafe(True)

    boundaries = ranges.groupBy("key").agg(
        F.flatten(F.collect_list("unique")).alias("borders")
    )
    sorted_boundaries = boundaries.select(
        "key", F.explode(F.array(F.sort_array("borders"))).alias("borders")
    )
    return sorted_boundaries.select(
        "key", F.filter("borders", is_outer_boundary).alias("unique")
    )


def _runs_to_ranges(runs: DataFrame) -> DataFrame:
    boundaries = F.array("start", F.col("start") + F.col("suffixes"))
    return runs.select(
        F.struct("id", "version").alias("key"), boundaries.alias("unique")
    )


def _find_unique_suffixes(
    documents: DataFrame, window: int, max_group_size: int
) -> DataFrame:
    """For each ``key``, return the ranges of suffixes whose first window is unique in the corpus."""

    def extract_runs(df: DataFrame, *extra_columns: str) -> DataFrame:
        texts = df.select("key.*", "text", *extra_columns)
        return texts.mapInArrow(
            partial(_scan_suffix_runs, window=window), _PASSAGE_SCHEMA
        ).withColumn("copies", F.lit(1))

    texts = documents.select(
        row_key().alias("key"), sanitized_text().cast("binary").alias("text")
    )
    with workspace(documents.sparkSession) as checkpoint:
        unique_anchor_ranges = checkpoint(
            _merge_ranges_by_document(
                _runs_to_ranges(
                    _deduplicate_runs(extract_runs(texts), "prefix").where("copies = 1")
                )
            )
        )
        passages = checkpoint(
            _deduplicate_runs(
                extract_runs(texts.join(unique_anchor_ranges, "key", "left"), "unique"),
                "prefix",
                "passage",
            )
        )
        groups = partition_suffixes(passages, window, max_group_size, checkpoint)
        leaf_runs = map_group_batches(
            groups,
            "prefix",
            partial(_find_unique_leaf_runs, window=window),
            _RUN_SCHEMA,
        )
        return materialise(
            checkpoint(
                _merge_ranges_by_document(
                    unique_anchor_ranges.unionByName(_runs_to_ranges(leaf_runs))
                )
            )
        )


def _remove_repeated_spans(
    text: bytes, unique_ranges: pa.ListScalar, window: int
) -> dict:
    n_words = len(text.split())
    repeat_starts = np.flatnonzero(
        _candidate_suffix_mask(unique_ranges, max(0, n_words - window + 1))
    )
    if not len(repeat_starts):
        return {"text": text, "n_words": n_words, "n_removed": 0, "repeats": []}
    repeat_mask = _coverage_mask(repeat_starts, repeat_starts + window, n_words)
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    deduped_text = b"".join(
        b"".join(words[start:stop]) for start, stop in zip(*_ranges(~repeat_mask))
    )
    return {
        "text": deduped_text,
        "n_words": n_words,
        "n_removed": repeat_mask.sum(),
        "repeats": list(zip(*_ranges(repeat_mask))),
    }


def remove_repeats(
    documents: DataFrame, window: int = 35, group_suffixes: int = 16_384
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, along with trailing whitespace.
    Adds ``n_words``, ``n_removed`` and ``repeats``: the maximal removed spans, as zero-based word offsets.
    ``group_suffixes`` limits the number of suffixes per subtree and does not affect the result.

    Null text becomes empty, and text shorter than the window is kept. Rows are keyed by id and text,
    so ids may be null or duplicated. Duplicate rows are treated like any other repeat.
    """
    if window < 1 or group_suffixes < 1:
        raise ValueError("window and group_suffixes must be at least 1")
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "repeats": pa.list_(span_type),
        }
    )

    @F.arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_repeats_udf(texts: pa.Array, unique_ranges: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_repeated_spans(text.as_py(), ranges, window)
                for text, ranges in zip(texts, unique_ranges)
            ],
            result_type,
        )

    temp_column = temp_column_name()
    joined_df = join_document_results(
        documents, _find_unique_suffixes(documents, window, group_suffixes), temp_column
    )
    return with_struct_fields(
        joined_df,
        remove_repeats_udf(
            sanitized_text().cast("binary"), F.col(temp_column)["unique"]
        ),
    ).drop(temp_column)
