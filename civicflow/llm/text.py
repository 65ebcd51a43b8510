"""Word and shingle arithmetic on the bytes of a text, shared by the operators whose
work runs in Arrow batches."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash factor and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 2 * _powers.shape[1], 1 << 16)
        grown = np.ones((2, size), np.uint64)
        for row, factor in enumerate((_FACTOR, _INVERSE)):
            grown[row, 1:] = np.cumprod(np.full(size - 1, factor, np.uint64))
        _powers = grown
    return _powers[0, :n], _powers[1, :n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range of ``data``; equal bytes give equal hashes
    wherever they stand."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word (a run without ASCII white space), in order."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    edge = np.diff(np.concatenate(([True], _SPACE[data], [True])).astype(np.int8))
    return range_hashes(data, np.flatnonzero(edge == -1), np.flatnonzero(edge == 1))


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of each run of ``words`` words, ASCII letters in lower case. A text with
    fewer words has one shingle, of all of them; one without words has none."""
    each = word_hashes(text.lower())
    k = min(words, len(each))
    if not k:
        return each
    out = np.zeros(len(each) - k + 1, np.uint64)
    for i in range(k):
        out = out * np.uint64(_FACTOR) + each[i:len(each) - k + 1 + i]
    return mix(out)
