"""Near-duplicate detection with SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then

* all three segments differ in at most two bits, and so each shares a fuzzy index; or
* one segment is equal, and another shares a fuzzy index.

Distinct fingerprints are joined on exactly these conditions, using join keys of at least 33 bits, and each
match is verified, so no pair is missed. The first part of a condition is the *bucket*, used as the shuffle
key. The fuzzy indices of the last segment, the *probe*, are joined within the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, permutations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendmart.llm import golay
from lendmart.llm.frames import (
    join_document_results,
    map_group_batches,
    temp_column_name,
    row_key,
    with_struct_fields,
    workspace,
)
from lendmart.llm.text import sanitized_text
from lendmart.operators.components import connected_components
from lendmart.operators.joins import join_dimension, build_lookup_table
from lendmart.session import materialise

MAX_SUPPORTED_DISTANCE = 4
_SEED = 42
_SEGMENT_STARTS = np.array([0, 22, 43])
_SEGMENT_MASKS = (1 << np.diff(_SEGMENT_STARTS, append=64)) - 1


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a text's SimHash as a long, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased. A text shorter than a shingle forms a single shingle; one with no words hashes to 0.
    """

    def compute_simhash(data: bytes) -> bytes:
        words = data.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_simhash(text.as_py()) for text in texts), np.int64
            )
        )

    return simhash_udf(text.cast("binary"))


def _extract_segment(
    fingerprints: np.ndarray, segment_index: int | np.ndarray
) -> np.ndarray:
    return (fingerprints >> _SEGMENT_STARTS[segment_index]) & _SEGMENT_MASKS[
        segment_index
    ]


def _iter_join_conditions(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the fingerprints, their bucket values and the probe segment for each join condition."""
    rows, first_indices = golay.fuzzy_indices(_extract_segment(fingerprints, 0))
    positions, second_indices = golay.fuzzy_indices(
        _extract_segment(fingerprints[rows], 1)
    )
    yield fingerprints[rows[positions]], first_indices[
        positions
    ] << golay.INDEX_BITS | second_indices, 2
    for exact_segment, probe_segment in permutations(range(3), 2):
        yield fingerprints, _extract_segment(fingerprints, exact_segment), probe_segment


def _to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for condition_id, (fingerprints, bucket_values, probe_segment) in enumerate(
            _iter_join_conditions(batch["print"].to_numpy())
        ):
            probe_segments = np.full(len(fingerprints), probe_segment, np.int8)
            yield pa.record_batch(
                {
                    "bucket": condition_id << 32 | bucket_values,
                    "probe": probe_segments,
                    "print": fingerprints,
                }
            )


def _split_buckets_into_tiles(buckets: DataFrame, rows_per_slice: int) -> DataFrame:
    """Split each bucket into slices of about ``rows_per_slice`` rows and assign a ``tile`` to each pair of slices."""
    slice_counts = buckets.groupBy("bucket").agg(
        F.ceil(F.count("*") / rows_per_slice).alias("slices")
    )
    sliced = join_dimension(
        buckets, slice_counts.where("slices > 1"), ["bucket"], "left"
    ).fillna(1, "slices")
    slice_id = F.pmod(F.xxhash64("print"), "slices")
    paired_slice_id = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    tile = F.col("bucket") + F.shiftleft(
        F.least(slice_id, "other") * F.col("slices") + F.greatest(slice_id, "other"), 35
    )
    return sliced.withColumn("other", paired_slice_id).select(
        tile.alias("tile"), "probe", "print"
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each member to its set's root, on entry and on return."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _cluster_candidates(
    keys: np.ndarray, members: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Union the ``members`` that share a key and are within ``max_distance`` bits; return each fingerprint's root.

    Members of a key's largest set need not be compared with each other, so that set is sorted last. The
    others are compared with a window of trailing members that grows each round. A large cluster of near
    duplicates merges in the first rounds, and only the unmerged remainder is compared with all members.
    """
    roots = np.arange(len(fingerprints))
    window_size = 16
    while len(keys):
        _, set_ids, set_sizes = np.unique(
            keys * len(fingerprints) + roots[members],
            return_inverse=True,
            return_counts=True,
        )
        order = np.lexsort([set_sizes[set_ids] * len(set_sizes) + set_ids, keys])
        keys = keys[order]
        members = members[order]
        set_ids = set_ids[order]
        last_index = np.searchsorted(keys, keys, "right") - 1
        pending = np.flatnonzero(set_ids != set_ids[last_index])
        for offset in range(window_size):
            if not len(pending):
                break
            left = members[pending]
            right = members[last_index[pending] - offset]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            _union_sets(roots, left[is_match], right[is_match])
            pending = pending[pending < last_index[pending] - offset - 1]
        key_has_pending = np.isin(last_index, last_index[pending])
        keys = keys[key_has_pending]
        members = members[key_has_pending]
        window_size = 8 * window_size
    return roots


def _link_tiles(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Join and verify candidates within complete tiles. Return a spanning forest, which has fewer edges than rows."""
    fingerprints = batch["print"].to_numpy()
    distinct_fingerprints, members = np.unique(fingerprints, return_inverse=True)
    rows, indices = golay.fuzzy_indices(
        _extract_segment(fingerprints, batch["probe"].to_numpy())
    )
    keys = (
        np.unique(batch["tile"].to_numpy(), return_inverse=True)[1][rows]
        << golay.INDEX_BITS
        | indices
    )
    _, keys, counts = np.unique(keys, return_inverse=True, return_counts=True)
    has_shared_key = counts[keys] > 1
    roots = _cluster_candidates(
        keys[has_shared_key],
        members[rows[has_shared_key]],
        distinct_fingerprints.view(np.uint64),
        max_distance,
    )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "one": distinct_fingerprints[non_roots],
            "other": distinct_fingerprints[roots[non_roots]],
        }
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 50_000
) -> DataFrame:
    """Return edges (``one``, ``other``) that transitively connect all ``print`` pairs within ``max_distance`` bits.

    ``bucket_rows`` bounds how much of one bucket a task holds. It does not affect connectivity.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}, not {max_distance}"
        )
    # Use a fixed partition count, since Spark cannot predict the roughly 30x row fan-out.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = (
        fingerprints.select("print")
        .distinct()
        .repartition(n_partitions, F.hash("print"))
    )
    buckets = distinct_fingerprints.mapInArrow(
        _to_buckets, "bucket long, probe byte, print long"
    )
    link_batch = partial(_link_tiles, max_distance=max_distance)
    return map_group_batches(
        _split_buckets_into_tiles(buckets, bucket_rows),
        "tile",
        link_batch,
        "one long, other long",
    )


def _find_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row ``key`` with its ``print`` and the ``doc_id`` and ``key`` of its group's representative (``first``)."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")
    with workspace(documents.sparkSession) as store:
        fingerprint_col = fingerprint(sanitized_text(), shingle_words).alias("print")
        fingerprints = store(
            documents.select(
                "doc_id", row_key().alias("key"), fingerprint_col
            ).distinct()
        )
        components = connected_components(
            link_fingerprints(fingerprints, max_distance), "one", "other"
        )
        clustered = fingerprints.join(
            components, F.col("print") == F.col("node"), "left"
        )
        clustered = store(
            clustered.select(
                *fingerprints.columns, F.coalesce("root", "print").alias("root")
            )
        )
        representatives = build_lookup_table(
            clustered,
            ["root"],
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first"),
        )
        return materialise(
            clustered.join(representatives, "root").select("key", "print", "first")
        )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add a hex ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Fingerprints match at a Hamming distance of up to ``max_distance``. Null and empty texts have fingerprint 0
    and match like any other. Identical fingerprints are deduplicated before any join. Null ids are
    ignored, so ``component_id`` is null only if every id in the group is null.
    """
    output_cols = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col(
        "first.doc_id"
    ).alias("component_id")
    results = _find_duplicate_groups(documents, shingle_words, max_distance).select(
        "key", *output_cols
    )
    result_col = temp_column_name()
    return with_struct_fields(
        join_document_results(documents, results, result_col), F.col(result_col)
    ).drop(result_col)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` group, choosing one with the minimum ``doc_id``."""
    join_key = temp_column_name()
    representatives = (
        _find_duplicate_groups(documents, shingle_words, max_distance)
        .where("key = first.key")
        .select(F.col("key").alias(join_key))
    )
    return (
        documents.withColumn(join_key, row_key())
        .dropDuplicates([join_key])
        .join(representatives, join_key, "left_semi")
        .drop(join_key)
    )
