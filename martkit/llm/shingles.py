"""Word shingles of whole texts as 64-bit hashes, computed with numpy inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd multipliers, one for each place in a shingle or line, from a fixed seed.
_PLACES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` spread over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(31))) * _PLACES[0]
    values = (values ^ (values >> np.uint64(29))) * _PLACES[1]
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash per word; words are what ASCII white space parts."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` consecutive words; none if there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    total = hashes[:n] * _PLACES[0]
    for i in range(1, width):
        total += hashes[i:i + n] * _PLACES[i]
    return mixed(total)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of a text, sorted, A-Z in lower case.

    A text with fewer words has one shingle, the whole sequence; one without
    words, or NULL, has none.
    """
    hashes = word_hashes((text or b"").lower())
    return np.unique(windows(hashes, min(width, max(1, len(hashes)))))
