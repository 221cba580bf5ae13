"""Word shingles of texts as 64-bit numbers."""

from __future__ import annotations

import numpy as np

#: ASCII letters in lower case; the white space that parts words becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


#: Powers that a process keeps; more are worked out each time.
KEPT = 1 << 20


class Powers:
    """Powers of an odd base and of its inverse modulo 2^64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = self.up, self.down
        if len(up) < n:
            both = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(max(n, min(KEPT, 2 * len(up), 1 << 16)), base, np.uint64)
                steps[0] = 1
                both.append(np.multiply.accumulate(steps))
            up, down = both
            if len(up) <= KEPT:
                self.up, self.down = up, down
        return up[:n], down[:n]


_POWERS = Powers()


def running_hash(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(sums, inverse powers): bytes a to b hash to (sums[b] - sums[a]) * inverse[a], wherever they stand."""
    n = len(data)
    up, down = _POWERS.upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * up[:n], out=sums[1:])
    return sums, down


def word_hashes(text: bytes) -> np.ndarray:
    """One number per word: words are parted by white space, A-Z counts as a-z."""
    clean = b" " + text.translate(WORD_BYTES) + b" "
    sums, down = running_hash(clean)
    space = np.frombuffer(clean, np.uint8) == 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct shingles of a text, sorted; a text with fewer words is one shingle, one without words none."""
    w = word_hashes(text)
    if not len(w):
        return w
    n = min(words, len(w))
    total = np.full(len(w) - n + 1, n, np.uint64)
    for i in range(n):
        total = mix(total + w[i : len(w) - n + 1 + i])
    return np.unique(total)
