"""Inner-product nearest neighbour search using randomly rotated one-bit codes (Gao and Long, "RaBitQ", 2024).

Each vector is mean-centred, randomly rotated and quantized to its sign bits, with two scalars that
correct for norm and angle. Popcounts then estimate inner products with a known error bound. Only
vectors whose upper bound reaches a query's k-th best exact score are scored exactly.

Queries and the index are cogrouped in blocks of bounded size, and each block pair returns k rows per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.llm.frames import with_struct_fields
from lendmart.session import materialise

_QUERY_BITS = 4
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(list_array)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_array), -1)
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a centroid and a random rotation into one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int) -> Quantizer:
        n_bits = 64 * math.ceil(len(centre) / 64)
        return cls(
            centre,
            np.linalg.qr(
                np.random.default_rng(seed).normal(size=(n_bits, len(centre)))
            )[0].T,
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, and the ``scale`` and standard ``error`` of its estimates."""
        rotated = (vectors - self.centre) @ self.rotation
        n_bits = rotated.shape[1]
        squared_norm = np.square(rotated).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros(len(vectors)), where=l1_norm > 0
        )
        return (
            _pack_bits(rotated > 0),
            scale,
            np.sqrt(np.maximum(n_bits * scale**2 - squared_norm, 0) / (n_bits - 1)),
        )

    def estimate(
        self, query: np.ndarray, codes: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Estimate the query's inner products with the encoded vectors using popcounts of shared bits."""
        rotated = query @ self.rotation
        min_value = rotated.min()
        step = np.ptp(rotated) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - min_value) / step).astype(np.uint8)
        code_dot_query = min_value * np.bitwise_count(codes).sum(axis=1)
        for bit in range(_QUERY_BITS):
            code_dot_query += (
                step
                * 2**bit
                * np.bitwise_count(codes & _pack_bits(levels >> bit & 1)).sum(axis=1)
            )
        return query @ self.centre + scale * (
            2 * code_dot_query - (min_value + step * levels).sum()
        )


def _get_valid_embeddings(vectors: DataFrame) -> DataFrame:
    """Filter to finite, non-zero embeddings and deduplicate by ``vec_id``, keeping the minimum ``embedding``."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


@dataclass(frozen=True)
class QuantizedIndex:
    """Vector index whose ``rows`` hold ``vec_id``, ``embedding``, the packed ``code``, ``scale`` and ``error``."""

    quantizer: Quantizer
    rows: DataFrame
    size: int

    @classmethod
    def build(cls, vectors: DataFrame, seed: int = 0) -> QuantizedIndex:
        """Build an index from the ``vec_id`` and ``embedding`` columns. Other columns are ignored.

        Rows are excluded if their id is null, or their vector is null, zero, has non-finite values or does
        not have the most common dimension. For duplicate ids, the lexicographically smallest vector is kept.
        """
        valid_vectors = materialise(_get_valid_embeddings(vectors))
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        dimension, n_vectors = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.where(F.size("embedding") == dimension)
        means = (
            valid_vectors.select(F.posexplode("embedding"))
            .groupBy("pos")
            .avg("col")
            .collect()
        )
        quantizer = Quantizer.around(
            np.array([mean for _, mean in sorted(means)] or [0.0]), seed
        )

        @F.arrow_udf("code array<long>, scale double, error double")
        def encode_embeddings(embeddings: pa.Array) -> pa.Array:
            codes, scale, error = quantizer.encode(_to_matrix(embeddings))
            packed_codes = pa.array(list(codes.view(np.int64)), pa.list_(pa.int64()))
            return pa.StructArray.from_arrays(
                [packed_codes, scale, error], ["code", "scale", "error"]
            )

        return cls(
            quantizer,
            with_struct_fields(valid_vectors, encode_embeddings("embedding")),
            n_vectors,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 2.0,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        ``queries`` has ``vec_id`` and ``embedding`` columns, validated as in :meth:`build`. A query never
        matches its own id and returns all candidates if there are fewer than ``k``. Ties go to the smaller id.
        Upper bounds are ``confidence`` standard errors above the estimates: higher values improve recall but
        take longer. The result is empty if there are no queries or no candidates.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        quantizer = self.quantizer
        queries = materialise(
            _get_valid_embeddings(queries).where(
                F.size("embedding") == len(quantizer.centre)
            )
        )
        n_query_blocks, n_index_blocks = (
            max(1, math.ceil(n_rows / block_rows))
            for n_rows in (queries.count(), self.size)
        )

        def search_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            if not (len(query_block) and len(index_block)):
                return _SEARCH_RESULT_SCHEMA.empty_table()
            return _search_block(quantizer, query_block, index_block, k, confidence)

        query_blocks = queries.withColumn(
            "across", _block_id(n_query_blocks)
        ).withColumn("down", _explode_block_ids(n_index_blocks))
        index_blocks = self.rows.withColumn(
            "across", _explode_block_ids(n_query_blocks)
        ).withColumn("down", _block_id(n_index_blocks))
        block_pairs = query_blocks.groupBy("across", "down").cogroup(
            index_blocks.groupBy("across", "down")
        )
        candidates = block_pairs.applyInArrow(
            search_block_pair, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


def _search_block(
    quantizer: Quantizer,
    query_block: pa.Table,
    index_block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    ids, scale, error = (
        index_block[name].to_numpy() for name in ("vec_id", "scale", "error")
    )
    vectors = _to_matrix(index_block["embedding"])
    codes = _to_matrix(index_block["code"]).view(np.uint64)
    results = []
    for query_id, query in zip(
        query_block["vec_id"].to_numpy(),
        _to_matrix(query_block["embedding"]).astype(np.float64),
    ):
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > 2 * k:
            estimates = quantizer.estimate(query, codes, scale)[candidates]
            shortlist = np.argpartition(estimates, -2 * k)[-2 * k :]
            threshold = np.sort((vectors[candidates[shortlist]] * query).sum(axis=1))[
                -k
            ]
            rerank_mask = estimates + confidence * np.linalg.norm(query) * error[
                candidates
            ] >= threshold - 1e-9 * abs(threshold)
            rerank_mask[estimates >= estimates[shortlist].min()] = True
            candidates = candidates[rerank_mask]
        # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort([ids[candidates], -scores])[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _SEARCH_RESULT_SCHEMA
    )
