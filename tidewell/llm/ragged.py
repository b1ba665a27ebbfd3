"""NumPy helpers for columns of variable-length runs inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Characters that one vectorised step handles; bounds the memory of a task.
STEP_CHARS = 1 << 20


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s+n]`` for every start and length."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Run boundaries: 0, then the running total of the lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def random_words(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers that depend on the seed alone."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_PLACES = random_words(17, 4096)


def hash_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each run; runs lie end to end and none is empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    if lengths.max() > 4096:
        terms = _PLACES[place & 4095] * (2 * (place >> 12) + 1).astype(np.uint64)
    else:
        terms = _PLACES[place]
    terms *= values + np.uint64(1)
    return mix(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))


def steps(sizes: Sequence[int], most: int = STEP_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows whose sizes add up to ``most`` at most (one row at least)."""
    first = total = 0
    for i, n in enumerate(sizes):
        if i > first and total + n > most:
            yield first, i
            first, total = i, 0
        total += n
    if first < len(sizes):
        yield first, len(sizes)
