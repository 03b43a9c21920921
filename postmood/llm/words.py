"""Hashes of words and of runs of words, for whole texts at once.

Words are the parts of a UTF-8 text between ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return)."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Odd multipliers of two independent polynomial hashes modulo 2**64.
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, dtype=np.uint64)]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the word base and of its inverse, as long as needed so far."""

    inverse = np.uint64(pow(int(_WORD_BASE), -1, 1 << 64))

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            self.up, self.down = _powers(_WORD_BASE, size), _powers(self.inverse, size)
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``text``."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * up[: len(data)])])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def run_hashes(words: np.ndarray, n: int, base: np.uint64 = BASES[0]) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words; none if there are fewer."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        out = out * base + words[k : k + len(out)]
    return mixed(out)
