"""Generate fuzzy blocking keys for 64-bit fingerprints using the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, and within
distance 4 of either one or six. Two words at distance 2 or less have a common neighbour, whose
codeword is within distance 4 of both, so they share a key.

A fingerprint is split into four 16-bit blocks, each paired with the 23-bit segment that cyclically
follows it. With three differing bits, at least one block is unchanged. If all three fall in that
block's segment, one of the two preceding blocks is also unchanged and has at most two in its own
segment. Fingerprints within distance 3 therefore always share a key composed of a block and a
codeword near its segment. This gives a 28-bit key, whereas the codeword index alone would partition
the corpus into only 4,096 buckets.
"""

from itertools import combinations

import numpy as np

GUARANTEED_DISTANCE = 3

_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_BLOCK_BITS = 16

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word's remainder modulo the generator polynomial (0 for codewords)."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def error_patterns() -> np.ndarray:
    """Build a lookup table of each syndrome's one or six error patterns of weight <= 4, padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    errors = errors[np.argsort(syndromes(errors), kind="stable")]
    rows = syndromes(errors)
    table = np.full((1 << _CHECK_BITS, 6), -1, np.int32)
    table[rows, np.arange(len(rows)) - np.searchsorted(rows, rows)] = errors
    return table


def nearby_codewords(words: np.ndarray, syndrome_table: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within distance 4 of each word, nearest first, padded with -1."""
    errors = syndrome_table[syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray, syndrome_table: np.ndarray) -> np.ndarray:
    """Return up to 24 blocking keys per fingerprint (21 on average), padded with -1."""
    bits, keys = fingerprints.view(np.uint64), []
    for block_index, shift in enumerate(range(0, 64, _BLOCK_BITS)):
        rotated = (bits >> shift | bits << (-shift % 64)).view(np.int64)
        block_key = block_index << _BLOCK_BITS | rotated % (1 << _BLOCK_BITS)
        indices = nearby_codewords(
            (rotated >> _BLOCK_BITS) % (1 << _WORD_BITS), syndrome_table
        )
        keys.append(
            np.where(indices < 0, -1, block_key[:, None] << _INDEX_BITS | indices)
        )
    return np.hstack(keys)
