"""Fixtures for the corpus tests."""

import pytest
import tiktoken
from tokenizers import Tokenizer

from lendmart.llm import queries
from lendmart.llm.vocabulary import SPLIT_PATTERN, read_ranks, resolve_tokenizer_path
from tests.llm.corpus import collect_by_doc_id


@pytest.fixture(scope="session")
def sample(spark, sample_folder):
    return queries.read_documents(spark, sample_folder)


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return collect_by_doc_id(sample, "text")


@pytest.fixture(scope="session")
def ranks_path():
    return resolve_tokenizer_path(queries.RANKS_FILE)


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def rank_ids(ranks_path):
    """Return a reference encoder that maps text to token IDs using tiktoken."""
    ranks = read_ranks(ranks_path)
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a reference encoder that maps text to token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
