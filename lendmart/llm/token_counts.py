"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list of bytes. A heap yields adjacent pairs by rank and each merge unlinks
one symbol, so the token count is the byte count minus the merge count. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import lengths_to_offsets
from lendmart.llm.splitting import WordSplitter
from lendmart.llm.text import sanitized_text
from lendmart.llm.vocabulary import SPLIT_PATTERN, MergeList, Merges

_WORD_CACHE_SIZE = 400_000
# Longer words are not cached, which also bounds the cache size in bytes.
_MAX_CACHED_WORD_LENGTH = 64


def merge_pairs(symbols: list[int | None], merges: Merges) -> int:
    """Merge the leftmost lowest-rank pair until none remain, and return the number of merges.

    Runs in O(n log n) and modifies ``symbols`` in place: the right symbol of a merged pair becomes ``None``.
    """
    end = len(symbols)
    prev_indices = list(range(-1, end))
    next_indices = list(range(1, end + 1))
    heap = [
        (merge, left)
        for left, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        merge, left = heappop(heap)
        right = next_indices[left]
        if right == end or merges.get((symbols[left], symbols[right])) != merge:
            continue
        token = symbols[left] = merge[1]
        symbols[right] = None
        predecessor = prev_indices[left]
        successor = next_indices[right]
        next_indices[left], prev_indices[successor] = successor, left
        n_merges += 1
        if predecessor >= 0 and (merge := merges.get((symbols[predecessor], token))):
            heappush(heap, (merge, predecessor))
        if successor < end and (merge := merges.get((token, symbols[successor]))):
            heappush(heap, (merge, left))
    return n_merges


class _TokenCounter:
    """Per-task token counter with an LRU cache keyed by word."""

    def __init__(self, vocabulary: MergeList) -> None:
        def count_word_tokens(word: bytes) -> int:
            symbols = [vocabulary.byte_tokens[byte] for byte in word]
            return len(symbols) - merge_pairs(symbols, vocabulary.merges)

        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._splitter = WordSplitter(SPLIT_PATTERN)
        self._count_word = count_word_tokens
        self._recall_word = lru_cache(_WORD_CACHE_SIZE)(count_word_tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count: one per special token, plus the tokens of the remaining segments."""
        segments = pa.array(
            (self._special.split(text.as_py()) for text in texts),
            pa.list_(pa.large_string()),
        )
        words = self._splitter.split_batch(segments.values)
        offsets = segments.offsets.to_numpy()
        counts = words.total(
            np.fromiter(map(self._count_any_word, words.distinct.to_pylist()), np.int64)
        )
        return np.diff(lengths_to_offsets(counts + 1)[offsets]) - 1

    def _count_any_word(self, word: bytes) -> int:
        return (
            self._recall_word(word)
            if len(word) <= _MAX_CACHED_WORD_LENGTH
            else self._count_word(word)
        )


def count_tokens(documents: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (token count for a byte-level ``tokenizer.json``).

    No BOS or EOS token is added, and each special token in the text counts as one. Both columns are 0
    for null or empty text. There is no limit on text or word length. Rows are processed independently,
    so nulls and duplicates in other columns have no effect.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        MergeList.read(tokenizer_path)
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(vocabulary.value)
        for texts in batches:
            yield pa.array(counter.count(texts))

    text = sanitized_text()
    return documents.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": count_tokens_udf(text),
        }
    )
