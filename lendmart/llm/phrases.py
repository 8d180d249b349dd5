"""Dictionary-encode a batch of texts by phrase, so that each distinct phrase is tokenized only once.

With the standard byte-level split pattern, no token spans the boundary between a word and the whitespace
after it, or a letter and the punctuation mark after it. A *phrase* is the text between two such boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendmart.llm.arrays import lengths_to_offsets, batch_slices

_BLANKS, _MARKS = " \n", ",.:;!?"
# Characters before which a text may be split.
PHRASE_START_CHARS = frozenset(_BLANKS + _MARKS)
_PHRASES_PER_SEQUENCE = 256
_BYTES_PER_BATCH = 1 << 20


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the strings' contiguous bytes and their offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for byte in characters.encode():
        mask |= data == byte
    return mask


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag offsets where punctuation follows a-z, or a space or newline follows a known non-whitespace character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    # UTF-8 lead bytes of U+00C0 to U+07FF.
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= _character_mask(data, _BLANKS)
    is_boundary[1:-1] |= (
        (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
        & _character_mask(data[1:], _MARKS)
    )
    return is_boundary


def _split_phrases(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of phrases."""
    data, text_offsets = _get_string_buffers(texts)
    boundaries = _find_safe_boundaries(data)
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets),
        _strings_from_buffers(data, boundaries),
    )


@dataclass(frozen=True)
class PhraseBatch:
    """Dictionary-encoded texts: ``picks`` indexes the ``distinct`` phrases; ``borders`` holds per-text offsets into ``picks``."""

    distinct: pa.Array
    picks: np.ndarray
    borders: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array) -> PhraseBatch:
        """Split texts into phrases, in chunks to keep the masks small. ``texts`` must not contain nulls."""
        chunks = batch_slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH)
        phrase_lists = pa.chunked_array(
            [_split_phrases(texts[chunk]) for chunk in chunks], pa.list_(pa.string())
        )
        text_offsets = lengths_to_offsets(pc.list_value_length(phrase_lists).to_numpy())
        encoded = pc.list_flatten(phrase_lists).dictionary_encode()
        del phrase_lists
        encoded = encoded.combine_chunks()
        pa.default_memory_pool().release_unused()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)

    @classmethod
    def whole(cls, texts: pa.Array) -> PhraseBatch:
        """Treat each text as a single phrase, which is safe with any split pattern."""
        return cls(texts, np.arange(len(texts)), np.arange(len(texts) + 1))

    def sequences(self) -> pa.Array:
        """Concatenate the distinct phrases into fewer strings wherever no token could span adjacent phrases."""
        data, offsets = _get_string_buffers(self.distinct)
        split_mask = ~_find_safe_boundaries(data)[offsets]
        split_mask[::_PHRASES_PER_SEQUENCE] = split_mask[-1] = True
        return _strings_from_buffers(data, offsets[split_mask])

    def locate(self, byte_lengths: np.ndarray) -> np.ndarray:
        """Return the distinct phrases' offsets into the pieces of :meth:`sequences`, given each piece's byte length."""
        return np.searchsorted(
            lengths_to_offsets(byte_lengths),
            lengths_to_offsets(pc.binary_length(self.distinct).to_numpy()),
        )
