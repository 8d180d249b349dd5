"""Tests for SimHash fingerprints, Golay indices and near-duplicate clusters against brute-force references."""

import random
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from lendmart.llm import golay, queries
from lendmart.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset, collect_tuples


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_clusters(texts: dict) -> dict:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    }


def test_words_within_hamming_distance_two_share_a_golay_index():
    flip_masks = [
        0,
        *(1 << a | 1 << b for a, b in combinations_with_replacement(range(23), 2)),
    ]
    # The Golay code is linear, so testing one word per syndrome covers all words.
    for word in range(1 << 11):
        positions, indices = golay.fuzzy_indices(word ^ np.array(flip_masks))
        assert set(np.bincount(positions)) <= {1, 6}
        assert len(set(positions[np.isin(indices, indices[positions == 0])])) == len(
            flip_masks
        )


def test_clusters_match_brute_force_on_sample(spark, sample_folder, sample_texts):
    actual = collect_by_doc_id(
        queries.simhash_groups(spark, sample_folder), "fingerprint", "component_id"
    )
    assert actual == brute_force_clusters(sample_texts)


def test_clusters_match_brute_force_on_edge_cases_and_many_near_duplicates(spark):
    rng = random.Random(5)
    base = generate_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "É",
        "é",
        generate_text(rng, 30_000),
        *(f"{base} edit{n % 150}" for n in range(200)),
    ]
    actual = collect_by_doc_id(
        near_duplicates(make_documents_df(spark, texts)), "fingerprint", "component_id"
    )
    assert actual == brute_force_clusters(dict(enumerate(texts)))


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(4, 50_000), (4, 60), (2, 50_000)]
)
def test_connected_components_match_brute_force_even_with_oversized_buckets(
    spark, distance, bucket_rows
):
    rng = random.Random(6)

    def flip_random_bits(centre, n_bits):
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(700)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, rng.choice([2, 3, 4, 4, 4, 5]))
            for centre in centres
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 6)) for _ in range(700)
    }
    df = spark.createDataFrame(
        pa.table({"print": np.array(list(fingerprints), np.uint64).view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_tuples(link_fingerprints(df, distance, bucket_rows))
    ]
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_dense_cluster_yields_few_edges_per_fingerprint(spark):
    cluster_df = spark.range(1 << 14).toDF("print")
    edges = collect_tuples(link_fingerprints(cluster_df, 4).distinct())
    assert len(edges) < 40 << 14 and set(
        reference_connected_components(range(1 << 14), edges).values()
    ) == {0}


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 200) for seed in range(3)
    )
    rows = [
        (7, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(3, text_a), (3, text_b), (None, text_c), (8, None)]
    )


def test_rejects_max_distance_beyond_segment_guarantee(spark):
    with pytest.raises(ValueError, match="max_distance"):
        link_fingerprints(spark.range(1).toDF("print"), 5)
