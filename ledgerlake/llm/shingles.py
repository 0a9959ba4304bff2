"""Word shingles of whole texts as sets of 64-bit hashes, computed over a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
PLACES = np.random.default_rng(5).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A random number per byte; A-Z have those of a-z."""
    values = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
    values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``data``; it must begin and end with a space."""
    blank = SPACES[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    powers = np.multiply.accumulate(np.full(len(data), STEP))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(byte_values()[data] * powers)))
    back = np.multiply.accumulate(np.full(len(data), STEP_BACK))
    return starts, mix((sums[ends] - sums[starts]) * back[starts])


def shingle_sets(texts: Iterable[bytes | None], words: int = 5, chunk_bytes: int = 1 << 18) -> Iterator[np.ndarray]:
    """For each UTF-8 text the sorted distinct hashes of its ``words``-word shingles.

    Words are parted by ASCII white space and A-Z count as a-z.  A text with fewer
    words has one shingle, all of them; one without words, or null, has none.
    Texts are taken and hashed about ``chunk_bytes`` at a time.
    """
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append(text or b"")
        size += len(chunk[-1]) + 1
        if size >= chunk_bytes:
            yield from _chunk_sets(chunk, words)
            chunk, size = [], 0
    yield from _chunk_sets(chunk, words)


def _chunk_sets(chunk: list[bytes], words: int) -> Iterator[np.ndarray]:
    if not chunk:
        return
    with np.errstate(over="ignore"):
        starts, hashes = word_hashes(np.frombuffer(b" " + b" ".join(chunk) + b" ", np.uint8))
        ends = np.cumsum([len(text) + 1 for text in chunk])
        last = np.searchsorted(starts, ends, "right")
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for place in range(words):
            runs += hashes[place:place + len(runs)] * PLACES[place]
        runs = mix(runs)
        first = 0
        for end in last:
            if end - first >= words:
                yield np.unique(runs[first:end - words + 1])
            elif end > first:
                yield mix((hashes[first:end] * PLACES[:end - first]).sum(keepdims=True) + np.uint64(end - first))
            else:
                yield np.empty(0, np.uint64)
            first = end
