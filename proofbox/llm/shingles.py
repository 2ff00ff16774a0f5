"""64-bit hashing of word shingles (n-grams)."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The golden ratio as a 64-bit fraction: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: Sequence[str | bytes], width: int) -> np.ndarray:
    """Return an int64 hash per ``width``-word shingle, in order; empty if there are fewer words."""
    if not 0 < width <= len(words):
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.convolve(
        word_hashes, HASH_MULTIPLIER ** np.arange(width, dtype=np.uint64), "valid"
    )
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)
