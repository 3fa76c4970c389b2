"""Hashes of all words of a text at once, without a Python step for each word."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 16    # characters whose words are hashed at once, but for longer words
FACTOR, HALF = np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def _powers(base: int, number: int) -> np.ndarray:
    return np.cumprod(np.full(number, base, np.uint64))


# the powers by which codes are multiplied, and those that undo it
POWERS, INVERSES = _powers(BASE, PIECE), _powers(pow(BASE, -1, 1 << 64), PIECE)


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with its digits spread over all 64 bits; 0 stays 0."""
    h = (h ^ (h >> HALF)) * FACTOR
    h = (h ^ (h >> HALF)) * FACTOR
    return h ^ (h >> HALF)


def hashed_words(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, hash`` of each word in ``codes``.

    ``values`` has a number for each code, and 0 for those that separate words. Words hash
    alike if their codes have the same numbers.
    """
    numbers = np.zeros(len(codes) + 2, np.uint64)
    values.take(codes, out=numbers[1:-1], mode="clip")
    inside = numbers != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + PIECE, "right")))
        piece = numbers[at + 1:ends[last - 1] + 1]
        powers = POWERS if len(piece) <= PIECE else _powers(BASE, len(piece))
        # a word's sum of numbers times powers, brought back to the power at its start
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * powers[:len(piece)], out=sums[1:])
        begin = starts[first:last] - at
        hashes[first:last] = (sums[ends[first:last] - at] - sums[begin]) * INVERSES[begin]
        first = last
    return starts, ends, mixed(hashes)
