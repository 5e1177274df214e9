"""Word-shingle sets and their one-permutation MinHash signatures.

One hash function serves all bins: the hash range is cut into equal bins and
each bin keeps its smallest value.  Empty bins borrow from a filled bin
picked by a fixed random probe sequence of their own (optimal
densification), so any two sets that agree on the filled bins borrow alike
and the share of equal bins still estimates the Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import xxhash

ROWS, BANDS = 6, 54
BINS = ROWS * BANDS
PROBES = 2048

_random = np.random.default_rng(20_240_501)
_PROBE = _random.integers(0, BINS, size=(PROBES, BINS))
_ODD = _random.integers(1, 1 << 62, size=(ROWS + 1, BANDS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, size: int = 2) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words, A-Z lower-cased.

    Words are parted by ASCII blanks.  A text with fewer words is one shingle;
    a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for n in range(size):
        runs = mix(runs) + hashed[n:len(words) - size + 1 + n]
    return np.unique(mix(runs))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, empty bins filled by densification; ``found`` is sorted and not empty."""
    bins = ((found >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values = np.zeros(BINS, np.uint64)
    values[bins[first]] = found[first]
    if len(first) < BINS:
        filled = np.zeros(BINS, bool)
        filled[bins[first]] = True
        empty = np.flatnonzero(~filled)
        for probes in (_PROBE[:16], _PROBE):
            hits = filled[probes[:, empty]]
            turn = hits.argmax(axis=0)
            found_one = hits[turn, np.arange(len(empty))]
            values[empty[found_one]] = values[probes[turn, empty]][found_one]
            empty = empty[~found_one]
            if not len(empty):
                break
        values[empty] = found[0]
    return values


def bands(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ``ROWS`` bins; equal bands give equal keys."""
    rows = values.reshape(BANDS, ROWS).T
    return mix((mix(rows) * _ODD[:ROWS]).sum(axis=0, dtype=np.uint64) + _ODD[ROWS]).view(np.int64)
