"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm import boilerplate, byte_pairs, importance, mixing, queries, simhash
from lendmart.llm.vocabulary import resolve_tokenizer_path
from lendmart.session import make_scratch_path


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling. Null and empty texts are dropped."""
    scored_df = importance.resample(
        _wrap_documents(docs), queries.read_quality_labels(spark, sf_dir)
    )
    return scored_df.where("kept").select("row.*")


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    cleaned_df = boilerplate.drop_boilerplate(_wrap_documents(docs), "source")
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """The first document of each group of near duplicates. Texts without words form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate each document according to the mix plan, keeping its id. Texts without words are dropped."""
    mix_plan_df = mixing.plan_mix(
        _wrap_documents(docs),
        queries.assign_round_robin_weights(docs),
        queries.MIX_SHARE,
        queries.MAX_COPIES,
    )
    return mixing.explode_copies(mix_plan_df).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and flag whether it decodes losslessly. A null text yields no token ids."""
    encoded_df = byte_pairs.round_trip(docs, resolve_tokenizer_path(queries.RANKS_FILE))
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "source",
        n_tokens.alias("n_tokens"),
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_pair_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared scratch storage."""
    docs = queries.read_documents(spark, sf_dir)
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
