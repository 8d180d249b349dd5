"""Fuzzy hashing of 23-bit words with the perfect (23, 12) Golay code.

Every word is within Hamming distance 3 of exactly one codeword, whose 12 data bits are the word's *index*.
A word's fuzzy indices are its own index and those of its 23 one-bit neighbours: one or six distinct values.
Two words within Hamming distance 2 share a neighbour, and therefore a fuzzy index.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_INDICES = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return patterns[np.argsort(_compute_syndromes(patterns))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of each word's nearest codeword."""
    return (words ^ _build_error_patterns()[_compute_syndromes(words)]) >> _CHECK_BITS


@cache
def _build_index_masks() -> np.ndarray:
    """Build the per-syndrome XOR masks that map a word's data bits to its fuzzy indices, padded with -1."""
    bit_flips = np.array([0, *(1 << bit for bit in range(WORD_BITS))])
    masks = np.full((1 << _CHECK_BITS, _MAX_INDICES), -1)
    errors = _build_error_patterns()[:, None]
    for row, unique_masks in zip(
        masks, map(np.unique, decode(errors ^ bit_flips) ^ (errors >> _CHECK_BITS))
    ):
        row[: len(unique_masks)] = unique_masks
    return masks


def fuzzy_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every word's fuzzy indices as two parallel arrays: positions in ``words`` and indices."""
    masks = _build_index_masks()[_compute_syndromes(words)]
    positions, columns = np.nonzero(masks >= 0)
    return positions, (words[positions] >> _CHECK_BITS) ^ masks[positions, columns]
