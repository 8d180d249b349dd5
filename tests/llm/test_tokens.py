"""Tests for token encoding, counting and storage against the reference tokenizer libraries."""

import hashlib
import random
import zlib
from base64 import b64encode
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendmart.llm import byte_pairs, queries, token_counts
from lendmart.llm.splitting import WordSplitter, recent_characters
from lendmart.llm.token_counts import count_tokens, merge_pairs
from lendmart.llm.token_files import read_tokens, write_tokens
from lendmart.llm.vocabulary import SPLIT_PATTERN, MergeList, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import count_scanned_rows, session_settings, collect_tuples


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fragments = [*"ab's.,  \n\t1é中  !", "ll", " the", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
    ]
    limit = byte_pairs.MAX_SQL_WORD_LENGTH
    long_words = [
        "a" * limit,
        " " + "a" * limit,
        "=" * 201,
        "".join(rng.choices("etaoinshr", k=50_000)),
    ]
    recent_unicode_text = "".join(
        f"a{char}'s 1{char}2 {char}!" for char in sorted(recent_characters())[::40]
    )
    return [
        *EDGE_CASE_TEXTS,
        recent_unicode_text,
        *random_texts,
        *long_words,
        " " * 20_000 + "x",
        generate_text(rng, 200_000),
    ]


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
    )
    matched = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert not set(WordSplitter(pattern).split(all_chars)).symmetric_difference(matched)


def test_splitting_is_lossless(texts):
    splitter = WordSplitter(SPLIT_PATTERN)
    assert all("".join(splitter.split(text)) == text for text in filter(None, texts))


def test_encoding_matches_tiktoken_and_round_trips(spark, texts, ranks_path, rank_ids):
    decoded_df = byte_pairs.decode(
        byte_pairs.encode(make_documents_df(spark, texts), ranks_path), ranks_path
    )
    expected = {
        doc_id: (rank_ids(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded") == expected


def test_leftmost_lowest_rank_pair_merges_first_unless_word_is_in_vocabulary(
    spark, tmp_path
):
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa", b"xyz"]
    path = tmp_path / "tiny.tiktoken"
    path.write_bytes(
        b"\n".join(
            b"%s %d" % (b64encode(token), rank) for rank, token in enumerate(tokens)
        )
    )
    actual_ids = collect_by_doc_id(
        byte_pairs.encode(
            make_documents_df(spark, ["abc", "aaa", "xyz", "xyzz"], 1), path
        ),
        "token_ids",
    )
    actual_tokens = [
        [tokens[token] for token in actual_ids[doc_id]] for doc_id in range(4)
    ]
    assert actual_tokens == [
        [b"a", b"bc"],
        [b"aa", b"a"],
        [b"xyz"],
        [b"x", b"y", b"z", b"z"],
    ]


def test_unknown_ids_decode_to_null(spark, ranks_path, rank_ids):
    id_lists = [rank_ids("fine"), None, [], [0, 99_999], [0, None]]
    df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    assert collect_by_doc_id(byte_pairs.decode(df, ranks_path), "decoded") == {
        0: b"fine",
        1: b"",
        2: b"",
        3: None,
        4: None,
    }


def test_round_trip_checksums_on_sample(spark, sample_folder, sample_texts, rank_ids):
    actual = collect_by_doc_id(
        queries.byte_pair_round_trip(spark, sample_folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_texts.items()
        for ids in [rank_ids(text)]
    }


def test_merge_pairs_skips_stale_heap_entries():
    symbols = [1, 1, 1, 2]
    assert merge_pairs(symbols, {(1, 1): (0, 3), (1, 2): (1, 4), (3, 1): (2, 5)}) == 2
    assert symbols == [3, None, 4, None]


def test_token_counts_match_reference_tokenizer(
    spark, texts, tokenizer_path, library_ids
):
    actual = collect_by_doc_id(
        count_tokens(make_documents_df(spark, texts), tokenizer_path),
        "n_bytes",
        "n_tokens",
    )
    assert actual == {
        doc_id: (len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in enumerate(texts)
    }


def test_repeated_words_next_to_very_long_word_are_merged_only_once(
    tokenizer_path, library_ids
):
    text = "x" * 500 + " again" * 1000
    with patch.object(token_counts, "merge_pairs", wraps=merge_pairs) as merge_spy:
        counts = token_counts._TokenCounter(MergeList.read(tokenizer_path)).count(
            pa.array([text])
        )
    assert counts.tolist() == [len(library_ids(text))]
    assert merge_spy.call_count == 2


def test_token_counts_on_sample(spark, sample_folder, sample_texts, library_ids):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    actual = collect_by_doc_id(
        queries.token_counts(spark, sample_folder), "n_tokens", "over_limit"
    )
    assert actual == {doc_id: (count, count > 512) for doc_id, count in counts.items()}


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stored_ids_match_reference_tokenizer_and_are_contiguous(
    spark, tmp_path, texts, name
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((3 * n, text) for n, text in enumerate(texts)),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_tokens(
            make_documents_df(spark, rows),
            str(tmp_path),
            resolve_tokenizer_path(name),
            end_id=7,
        )
    expected, start = [], 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert (
        collect_tuples(read_tokens(spark, str(tmp_path)).orderBy("start")) == expected
    )
    files = sorted(tmp_path.glob("tokens/*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in pyarrow.orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]


def test_ids_stay_aligned_with_documents_when_batch_output_is_chunked(
    spark, tmp_path, ranks_path, rank_ids, tokenizer_path, library_ids
):
    texts = [" one" * 150_000, None, " two" * 150_000, "short", " three" * 300_000, ""]
    corpus_df = make_documents_df(spark, texts, 1)
    actual = collect_by_doc_id(
        byte_pairs.round_trip(corpus_df, ranks_path), "token_ids", "decoded"
    )
    assert actual == {
        doc_id: (rank_ids(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        write_tokens(corpus_df, str(tmp_path), tokenizer_path, 0)
    id_lists = [[*library_ids(text), 0] for text in texts]
    stored = collect_by_doc_id(read_tokens(spark, str(tmp_path)), "start", "token_ids")
    assert stored == {
        doc_id: (sum(map(len, id_lists[:doc_id])), ids)
        for doc_id, ids in enumerate(id_lists)
    }


def test_token_files_on_sample(spark, sample_folder, sample_texts, library_ids):
    expected, start = {}, 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = [*library_ids(text), 0]
        expected[doc_id] = (start, len(ids), zlib.crc32(pack_token_ids(ids)))
        start += len(ids)
    assert (
        collect_by_doc_id(
            queries.token_files(spark, sample_folder), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, tmp_path, tokenizer_path
):
    even_ids_df = spark.range(0, 40_000, 2, 1).select(
        F.col("id").alias("doc_id"), F.sha1(F.hex("id")).alias("text")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        write_tokens(
            even_ids_df, str(tmp_path), tokenizer_path, 0, stripe_bytes=1 << 16
        )
    (file,) = Path(tmp_path).glob("tokens/*.orc")
    assert pyarrow.orc.ORCFile(file).nstripes > 2
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        assert (
            read_tokens(spark, str(tmp_path))
            .groupBy(F.spark_partition_id())
            .count()
            .count()
            > 2
        )
    stored_df = read_tokens(spark, str(tmp_path))
    assert count_scanned_rows(stored_df.where("doc_id = 20500"), "tokens") <= 1000
    # An odd id falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(stored_df.where("doc_id = 20501"), "tokens") == 0


def test_empty_corpus_is_written_and_not_overwritten(spark, tmp_path, tokenizer_path):
    write_tokens(make_documents_df(spark, []), str(tmp_path), tokenizer_path, 0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_documents_df(spark, ["more"]), str(tmp_path), tokenizer_path, 0
        )
    assert read_tokens(spark, str(tmp_path)).isEmpty()
