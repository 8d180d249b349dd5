"""Run the corpus operators with production parameters on the full tables in a folder."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lendmart.llm import (
    boilerplate,
    byte_pairs,
    importance,
    line_rules,
    mixing,
    simhash,
    substrings,
)
from lendmart.llm.frames import with_running_total
from lendmart.llm.neighbours import QuantizedIndex
from lendmart.llm.text import split_words
from lendmart.llm.token_counts import count_tokens
from lendmart.llm.token_files import read_tokens, write_tokens
from lendmart.llm.vocabulary import resolve_tokenizer_path
from lendmart.session import make_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
EOS_TOKEN_ID = 0
MIN_REPEAT_WORDS = 35
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
QUERY_ID_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels as ``doc_id`` and a boolean ``good`` column."""
    return spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )


def assign_round_robin_weights(documents: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct().withColumn("one", F.lit(1))
    indexed_sources = with_running_total(
        sources, [], [F.asc_nulls_last("source")], "one"
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("before") % len(SOURCE_WEIGHTS)]
    return indexed_sources.select("source", weight.alias("weight"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's target."""
    documents = read_documents(spark, folder)
    mix_plan = mixing.plan_mix(
        documents, assign_round_robin_weights(documents), MIX_SHARE, MAX_COPIES
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    encoded = byte_pairs.round_trip(
        read_documents(spark, folder), resolve_tokenizer_path(RANKS_FILE)
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_documents(spark, folder), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the lines of each document that are boilerplate on its source site."""
    cleaned = boilerplate.drop_boilerplate(read_documents(spark, folder), "source")
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages and return each document's removed word count and a checksum of the remaining words."""
    deduplicated = substrings.remove_repeats(
        read_documents(spark, folder), MIN_REPEAT_WORDS
    )
    checksum = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", checksum.alias("kept_sha256")
    )


@F.arrow_udf(LongType())
def _ids_crc32(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().astype("<i4", copy=False)
    offsets = lists.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)], pa.int64()
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokenized corpus, read it back and return each document's offset, length and checksum."""
    path = make_scratch_path(spark, "tokens")
    write_tokens(
        read_documents(spark, folder),
        path,
        resolve_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_crc32("token_ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its failing lines per rule and whether it is kept."""
    return line_rules.clean_lines(
        read_documents(spark, folder).select("doc_id", "text")
    ).drop("text")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of ``QUERY_ID_STRIDE``."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return QuantizedIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % QUERY_ID_STRIDE == 0), NUM_NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    grouped = simhash.near_duplicates(
        read_documents(spark, folder), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log importance weight relative to those labelled good, and whether it is kept."""
    scored = importance.resample(
        read_documents(spark, folder), read_quality_labels(spark, folder)
    )
    return scored.select("doc_id", "log_weight", "kept")
