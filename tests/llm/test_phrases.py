"""Tests that processing a batch's distinct phrases matches processing each full text."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendmart.llm import token_counts, token_files
from lendmart.llm.splitting import WordSplitter
from lendmart.llm.vocabulary import SPLIT_PATTERN, MergeList, is_plain_byte_level

TEXT_FRAGMENTS = [
    *"azZ's1,.:;!? \n\r\té×中 \u0085 ",
    "ll",
    " the",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=8
)
THOROUGH_SETTINGS = settings(max_examples=300, deadline=None, database=None)


def flatten_chunks(chunks) -> list:
    return [items for chunk in chunks for items in chunk.to_pylist()]


@pytest.fixture(
    scope="module", params=[SPLIT_PATTERN, r"\p{L}+[ ,.]*"], ids=["usual", "reaching"]
)
def splitter(request):
    return WordSplitter(request.param)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return token_files._Encoder(Path(tokenizer_path).read_text("utf-8"))


@pytest.fixture(scope="module")
def counter(tokenizer_path):
    return token_counts._TokenCounter(MergeList.read(tokenizer_path))


@THOROUGH_SETTINGS
@given(texts=BATCHES)
@example(texts=["", ""])
def test_batch_split_matches_per_text_split(splitter, texts):
    words = splitter.split_batch(pa.array(texts, pa.string()))
    expected = list(map(splitter.split, texts))
    identity_lookup = pa.array(
        [[word] for word in words.distinct.to_pylist()], pa.list_(pa.string())
    )
    assert flatten_chunks(words.join(identity_lookup)) == expected
    assert words.total(np.ones(len(identity_lookup), np.int64)).tolist() == list(
        map(len, expected)
    )


@THOROUGH_SETTINGS
@given(texts=BATCHES)
@example(texts=["", ""])
def test_batch_token_ids_and_counts_match_per_text_encoding(
    encoder, counter, library_ids, texts
):
    batch = pa.array(texts, pa.string())
    expected = list(map(library_ids, texts))
    assert flatten_chunks(encoder.encode(batch)) == expected
    assert counter.count(batch).tolist() == list(map(len, expected))


def test_token_ids_are_correct_after_phrase_cache_eviction(
    encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(token_files, "_REMEMBERED_BYTES", 500)
    for start in range(0, 200, 10):
        text = " ".join(f"word{i}" for i in range(start, start + 30))
        assert flatten_chunks(encoder.encode(pa.array([text]))) == [library_ids(text)]
        assert len(encoder._known_phrases) < 60


def test_special_token_with_punctuation_is_not_split(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    texts = ["<role", "<role:user> speaks"]
    tokenizer.add_special_tokens(["<role:user>"])
    assert is_plain_byte_level(json.loads(tokenizer.to_str()))
    actual = flatten_chunks(
        token_files._Encoder(tokenizer.to_str()).encode(pa.array(texts))
    )
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
