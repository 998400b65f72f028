"""Words of a text as 64-bit hashes, computed over whole arrays of bytes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  Hashes depend on the word alone, so they agree between machines and
runs.  Two different words share one with a chance of about 1 in 2^64.
"""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash's multiplier and of its inverse, longer as texts need it."""

    forth = back = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.forth) < n:
            size = 1 << (n - 1).bit_length()
            series = lambda step: np.cumprod(
                np.concatenate([np.ones(1, np.uint64), np.full(size - 1, step, np.uint64)]))
            cls.forth, cls.back = series(_STEP), series(_STEP_BACK)
        return cls.forth, cls.back


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(text, np.uint8)]
    turns = np.diff(inside)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch of bytes, from differences of one running sum."""
    forth, back = _Powers.upto(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(text, np.uint8)] * forth[: len(text)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word, in order."""
    return span_hashes(text, *word_spans(text))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; none where there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + words[k:k + count]
    return mixed(total)
