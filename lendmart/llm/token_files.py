"""Read and write a tokenized corpus as ORC files.

``<path>/tokens`` holds one file per shard, range-partitioned by ascending ``doc_id``. ORC stores the
token ids with integer run-length encoding, in stripes that tasks read in parallel.
Row indexes and Bloom filters on ``doc_id`` let a lookup skip files, stripes and row groups.
``<path>/shards`` is the manifest. It is written last, so a corpus without one is incomplete.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendmart.llm.arrays import gather_and_concat_lists, batch_slices
from lendmart.llm.phrases import PHRASE_START_CHARS, PhraseBatch
from lendmart.llm.text import sanitized_text
from lendmart.llm.vocabulary import is_plain_byte_level

TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"

_BYTES_PER_CALL = 1 << 18
_REMEMBERED_BYTES = 32 << 20


class _Encoder:
    """Encodes batches of texts with the tokenizers library.

    For plain byte-level tokenizers, texts are split into phrases and only cache misses are encoded. Other
    tokenizers encode each text whole.
    """

    def __init__(self, config: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(config)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        self._may_cut = is_plain_byte_level(
            json.loads(config)
        ) and PHRASE_START_CHARS.isdisjoint("".join(special_tokens))
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._widths[list(vocabulary.values())] = [
            len(t.encode() if t in special_tokens else t) for t in vocabulary
        ]
        self._known_phrases = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Return the token ids of each text, in batches that preserve input order."""
        if not self._may_cut:
            return self._encode_each(texts)
        phrases = PhraseBatch.cut(texts)
        return gather_and_concat_lists(
            self._recall(phrases.distinct), phrases.picks, phrases.borders
        )

    def _recall(self, distinct_phrases: pa.Array) -> pa.ListArray:
        """Look up the token ids of each phrase, encoding and caching any misses.

        A full cache evicts its newer half, since frequent phrases tend to appear early.
        """
        while self._known_phrases.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            older_half = slice(len(self._known_ids) // 2)
            self._known_phrases, self._known_ids = (
                self._known_phrases[older_half],
                self._known_ids[older_half],
            )
        input_indices = (
            pc.index_in(self._known_phrases, distinct_phrases).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_phrases), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(input_indices) + np.arange(len(cache_misses))
        new_phrases = distinct_phrases.take(cache_misses)
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_phrases(PhraseBatch.whole(new_phrases))]
        )
        self._known_phrases, self._known_ids = (
            pa.concat_arrays([self._known_phrases, new_phrases]),
            ids,
        )
        return ids.take(cache_indices)

    def _encode_phrases(self, phrases: PhraseBatch) -> pa.ListArray:
        chunks = [
            id_lists.values for id_lists in self._encode_each(phrases.sequences())
        ]
        ids = pa.chunked_array(chunks, pa.int32()).combine_chunks()
        return pa.ListArray.from_arrays(
            phrases.locate(self._widths[ids.to_numpy()]), ids
        )

    def _encode_each(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for row_slice in batch_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )


@lru_cache(maxsize=1)
def _get_cached_encoder(config: str) -> _Encoder:
    """Return the worker's encoder, reusing its tokenizer and phrase cache across tasks."""
    return _Encoder(config)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    stripe_bytes: int = 64 << 20,
    index_stride: int = 1000,
) -> None:
    """Encode each text with a ``tokenizer.json``, append ``end_id`` and write the corpus to ``path``.

    Null or empty text is stored as just ``end_id``, and text is never truncated. Null document ids sort
    first. Rows with duplicate ids are all written, ordered by text hash. Other columns are dropped,
    and empty input produces an empty corpus. An existing corpus is never overwritten.
    """
    spark = documents.sparkSession
    config = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(config.value)
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for ids in encoder.encode(batch["text"]):
                rows = batch.slice(row_offset, len(ids))
                raw_offsets = ids.offsets.to_numpy()
                offsets = raw_offsets + np.arange(len(raw_offsets))
                ids_with_eos = pa.ListArray.from_arrays(
                    offsets, np.insert(ids.values.to_numpy(), raw_offsets[1:], end_id)
                )
                columns = [
                    rows["doc_id"],
                    rows["shard"],
                    token_offset + offsets[:-1],
                    np.diff(offsets),
                    ids_with_eos,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens", "token_ids"]
                )
                row_offset = row_offset + len(ids)
                token_offset = token_offset + offsets[-1]

    # Include the input partition id in the sort key so that even identical rows can spread across shards.
    texts = documents.select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        F.spark_partition_id(),
    )
    sort_keys = "doc_id", F.xxhash64("text"), texts[2]
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.size.check.ratio": 1,
        "orc.write.format": "0.12",
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = shards.select(
        "doc_id", "text", F.spark_partition_id().alias("shard")
    ).mapInArrow(encode_shard, TOKENS_SCHEMA)
    tokens.write.options(**orc_options).orc(f"{path}/tokens", compression="zstd")
    _build_manifest(spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")).write.orc(
        f"{path}/shards"
    )


def _build_manifest(tokens: DataFrame) -> DataFrame:
    shard_stats = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shard_stats.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. The manifest is safe to broadcast: it has
    one row per shard, and there are no more shards than shuffle partitions.
    """
    shard_offsets = (
        spark.read.schema(MANIFEST_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "start")
    )
    tokens = (
        spark.read.schema(TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .join(F.broadcast(shard_offsets), "shard")
    )
    return tokens.select(
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        "n_tokens",
        "token_ids",
    )
