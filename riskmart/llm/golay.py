"""Fuzzy keys for 64-bit fingerprints using the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word that differs by one bit is
within distance 4 of that codeword. Keying each word by the indices of all codewords within distance 4 (either one or
six) therefore guarantees that the two words share a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_SEGMENTS = 3
MAX_DISTANCE = 2 * _SEGMENTS - 1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_error_patterns() -> np.ndarray:
    """Build a syndrome lookup table of error patterns of up to 4 bits, sorted by Hamming weight and padded with -1."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    table = np.full((1 << _CHECK_BITS, 6), -1)
    counts = [0] * (1 << _CHECK_BITS)
    for error, syndrome in zip(errors, _compute_syndromes(np.array(errors)).tolist()):
        table[syndrome, counts[syndrome]] = error
        counts[syndrome] += 1
    return table


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within distance 4 of each 23-bit word, nearest first and padded with -1."""
    errors = _build_error_patterns()[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of keys per fingerprint, padded with -1. Fingerprints within ``max_distance`` bits share a key.

    Fingerprints are split into segments of 23, 23 and 18 bits. For its keys to be disjoint, a segment must differ in at
    least two bits if it uses all nearby codewords, or one bit if it uses only the nearest. Just enough segments use all
    nearby codewords for the total to exceed ``max_distance``.
    """
    keys = []
    for segment in range(_SEGMENTS):
        words = fingerprints.view(np.uint64) >> np.uint64(
            segment * _WORD_BITS
        ) & np.uint64((1 << _WORD_BITS) - 1)
        indices = find_nearby_codewords(words.astype(np.int64))[
            :, : None if segment <= max_distance - _SEGMENTS else 1
        ]
        keys.append(indices | segment << _INDEX_BITS)
    return np.hstack(keys)
