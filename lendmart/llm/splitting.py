"""Pre-tokenize text into the words that a byte-level tokenizer encodes independently.

The ``regex`` package may use a newer Unicode version than the tokenizer libraries. They still treat a recently
assigned letter or digit as a symbol, so it must be split as a symbol for the token ids to match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

from lendmart.llm.arrays import (
    gather_and_concat_lists,
    lengths_to_offsets,
    batch_slices,
)
from lendmart.llm.phrases import PhraseBatch
from lendmart.llm.vocabulary import SPLIT_PATTERN

_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"
_SYMBOL = "\N{REPLACEMENT CHARACTER}"
_BYTES_PER_BATCH = 1 << 20


@lru_cache(maxsize=1)
def recent_characters() -> frozenset[str]:
    """Return the letters and digits recognized by ``regex`` but not by the installed tokenizers library."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumeric_chars = "".join(regex.findall(_LETTERS_AND_DIGITS, all_chars))
    return frozenset(
        Replace(Regex(_LETTERS_AND_DIGITS), "").normalize_str(alphanumeric_chars)
    )


@dataclass(frozen=True)
class WordBatch:
    """Pre-tokenized texts: ``picks`` indexes the ``distinct`` words; ``borders`` holds per-phrase offsets into ``picks``."""

    phrases: PhraseBatch
    distinct: pa.Array
    picks: np.ndarray
    borders: np.ndarray

    def join(self, lists_by_word: pa.ListArray) -> Iterator[pa.ListArray]:
        """Given one list per distinct word, concatenate the lists for each text and yield consecutive chunks."""
        lists_by_phrase = pa.chunked_array(
            list(gather_and_concat_lists(lists_by_word, self.picks, self.borders)),
            lists_by_word.type,
        )
        return gather_and_concat_lists(
            lists_by_phrase.combine_chunks(), self.phrases.picks, self.phrases.borders
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Given one value per distinct word, return the sum for each text."""
        phrase_totals = np.diff(
            lengths_to_offsets(word_values[self.picks])[self.borders]
        )
        return np.diff(
            lengths_to_offsets(phrase_totals[self.phrases.picks])[self.phrases.borders]
        )


class WordSplitter:
    """Pre-tokenizer that matches a split pattern the same way as the tokenizer libraries."""

    def __init__(self, pattern: str) -> None:
        self._words = regex.compile(pattern)
        self._recent = recent_characters()
        self._as_symbols = dict.fromkeys(map(ord, self._recent), _SYMBOL)
        # Prefilter on one character range: it is much faster to search for than the set and rules out most texts.
        self._suspect = re.compile(
            f"[{min(self._recent)}-{max(self._recent)}]" if self._recent else "(?!)"
        )

    def split(self, text: str) -> list[str]:
        if (
            text.isascii()
            or not self._suspect.search(text)
            or self._recent.isdisjoint(text)
        ):
            return self._words.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._words.finditer(text.translate(self._as_symbols))
        ]

    def split_batch(self, texts: pa.Array) -> WordBatch:
        """Split a batch of texts into words, as bytes. With the standard pattern, each distinct phrase is scanned once."""
        if self._words.pattern == SPLIT_PATTERN:
            phrases = PhraseBatch.cut(texts)
            word_lists = self._split_each(phrases.sequences())
            phrase_offsets = phrases.locate(
                pc.binary_length(word_lists.values).to_numpy()
            )
        else:
            phrases = PhraseBatch.whole(texts)
            word_lists = self._split_each(texts)
            phrase_offsets = word_lists.offsets.to_numpy()
        encoded_words = word_lists.values.dictionary_encode()
        del word_lists
        pa.default_memory_pool().release_unused()
        return WordBatch(
            phrases,
            encoded_words.dictionary,
            encoded_words.indices.to_numpy(),
            phrase_offsets,
        )

    def _split_each(self, texts: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.large_binary())
        chunks = batch_slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH)
        word_lists = [
            pa.array(map(self.split, texts[chunk].to_pylist()), list_type)
            for chunk in chunks
        ]
        return pa.chunked_array(word_lists, list_type).combine_chunks()
