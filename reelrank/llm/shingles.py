"""Sets of hashed word shingles, computed over whole texts in NumPy."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Words in a shingle.
SHINGLE_WORDS = 5
_WORD_FACTORS = np.random.default_rng(5).integers(0, 2 ** 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text with fewer words than a shingle is one shingle of its own
    length; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(SHINGLE_WORDS, len(found))
    if not width:
        return hashes
    total = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        total += hashes[i:len(found) - width + 1 + i] * _WORD_FACTORS[i]
    return np.unique(mixed(total))
