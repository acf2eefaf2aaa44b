"""64-bit hashes of words and of runs of consecutive words, over arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, by the place of the first."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(length):
        runs ^= runs >> np.uint64(32)
        runs *= _MIX
        runs += words[k : k + n]
    runs ^= runs >> np.uint64(32)
    runs *= _MIX
    return runs ^ (runs >> np.uint64(29))


def slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows whose sizes sum to about ``most``, one row at least."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield slice(start, len(sizes))
