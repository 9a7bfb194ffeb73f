"""Words and word shingles of whole texts as 64-bit hashes.

A word is a run of characters other than ASCII white space; only A-Z are
lower-cased.  A text's shingles are its distinct runs of ``SIZE`` words; a
shorter text is one shingle, a text without words has none.  The hash of a run
of words is a polynomial over its bytes, taken from prefix sums, so a text is
hashed in a few array operations whatever its length.
"""

from __future__ import annotations

import numpy as np

SIZE = 5

_GROWTH = np.uint64(0x9E3779B97F4A7C15)
_SHRINK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            up, down = np.full(size, _GROWTH), np.full(size, _SHRINK)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def run_hashes(text: str | None, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words in order; a shorter text gives one run, no words none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    data = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up, out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    first, last = starts[: len(words) - size + 1], ends[size - 1 :]
    return mix((sums[last] - sums[first]) * down[first])


def shingle_set(text: str | None, size: int = SIZE) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(run_hashes(text, size))
