"""Content-chosen anchor positions in byte strings.

Every window of ``length`` bytes holds an anchor, and which one depends on
the window's bytes alone.  So wherever the same ``length`` bytes occur twice,
both places have an anchor at the same offset with the same hash, and rows
need to meet only by anchor hash to find every repeat of that length.
"""

from __future__ import annotations

import numpy as np

GRAM = 160
PIECE = 1 << 18

_random = np.random.default_rng(77)
_BYTE = _random.integers(1, 1 << 63, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP: np.ndarray = np.zeros(0, np.uint64)
_DOWN: np.ndarray = np.zeros(0, np.uint64)


class Rolling:
    """Hashes of any substring of one byte string in constant time each."""

    def __init__(self, data: bytes):
        global _UP, _DOWN
        if len(_UP) <= len(data):
            size = max(PIECE, 2 * len(data)) + 1
            _UP, _DOWN = _powers(_BASE, size), _powers(_INVERSE, size)
        values = _BYTE[np.frombuffer(data, np.uint8)] * _UP[:len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _DOWN[start] + (end - start).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes."""
        last = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:last]) * _DOWN[:last])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, reduce: np.ufunc, fill: int) -> np.ndarray:
    """``reduce`` over every window of ``width`` values, from prefixes and suffixes of blocks of that width."""
    count = len(values)
    padded = np.full(-(-count // width) * width, fill, values.dtype)
    padded[:count] = values
    blocks = padded.reshape(-1, width)
    ahead = reduce.accumulate(blocks, axis=1).ravel()
    back = reduce.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return reduce(back[:count - width + 1], ahead[width - 1:count])


def anchors(rolling: Rolling, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a string of at least ``length`` bytes."""
    grams = rolling.grams(GRAM)
    width = length - GRAM + 1
    # The last of equal smallest hashes in a window is its anchor: low bits count down with the position.
    place = np.arange(len(grams), dtype=np.uint64)
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - place)
    least = _sliding(ranked, width, np.minimum, np.iinfo(np.uint64).max)
    chosen = np.unique(np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    return chosen, grams[chosen]
