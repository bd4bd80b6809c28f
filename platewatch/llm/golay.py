"""Fuzzy hashing with the binary Golay code (23, 12, 7).

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. Decoding
a word and its 23 neighbours gives one codeword, or six if the word is at distance 3 from its nearest codeword. Two
words that differ in at most two bits share a neighbour, and therefore a codeword.

Based on Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing", 2000.
"""

from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS, CORRECTED_BITS = 23, 11, 3
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# Words within Hamming distance TOLERATED_BITS always share a codeword. Each word maps to at most MAX_INDICES codewords.
TOLERATED_BITS, MAX_INDICES = 2, 6


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits
        for weight in range(CORRECTED_BITS + 1)
        for bits in combinations(range(WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(compute_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()
_SINGLE_BIT_MASKS = 1 << np.arange(WORD_BITS)


def find_neighbor_indices(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the 12-bit indices of the codewords its neighbours decode to, padded with -1."""
    codewords = (
        words[:, None]
        ^ _SINGLE_BIT_MASKS
        ^ _SYNDROME_TABLE[
            compute_syndromes(words)[:, None] ^ compute_syndromes(_SINGLE_BIT_MASKS)
        ]
    )
    indices = np.sort(codewords >> CHECK_BITS)
    distinct_indices = np.where(np.diff(indices, prepend=-1) > 0, indices, -1)
    return np.sort(distinct_indices)[:, -MAX_INDICES:]
