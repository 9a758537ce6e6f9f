"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Flipping one
bit leaves it within distance 4 of that codeword. Each word has either one or six codewords within
distance 4, and two words that differ in at most one bit always share at least one of them.
"""

from itertools import combinations

import numpy as np

from shoplens.execution import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_BITS = 23
INDEX_BITS = 12
MAX_NEARBY_CODEWORDS = 6

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for a codeword)."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, padded with -1."""
    patterns = np.array(
        [
            sum(1 << b for b in bits)
            for n in range(5)
            for bits in combinations(range(WORD_BITS), n)
        ]
    )
    table = np.full((2**_CHECK_BITS, MAX_NEARBY_CODEWORDS), -1, np.int32)
    next_slot = np.zeros(len(table), int)
    for pattern, syndrome in zip(patterns, _compute_syndromes(patterns)):
        table[syndrome, next_slot[syndrome]] = pattern
        next_slot[syndrome] += 1
    return table


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word and codeword indices for pairs within Hamming distance 4."""
    errors = _SYNDROME_TABLE[_compute_syndromes(words)]
    rows, slots = np.nonzero(errors >= 0)
    return rows, (words[rows] ^ errors[rows, slots]) >> _CHECK_BITS
