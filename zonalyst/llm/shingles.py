"""Sets of word shingles as 64-bit numbers, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 5  # odd, so powers can be undone
SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(size, np.uint64(base))
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _byte_values() -> np.ndarray:
    """A number per byte; A-Z count as a-z."""
    lower = np.arange(256)
    lower[65:91] += 32
    return mix(lower.astype(np.uint64) + np.uint64(0x1234567))


BYTE_VALUES = _byte_values()
IS_SPACE = np.isin(np.arange(256), SPACES)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``words`` words of each text.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with fewer
    words is one shingle; a text without words has none.
    """
    buffer = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    forward, backward = _powers(1 << max(21, len(buffer).bit_length()))
    space = IS_SPACE[buffer]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, stops = edge[::2], edge[1::2]
    sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[buffer] * forward[: len(buffer)], out=sums[1:])
    word = mix((sums[stops] - sums[starts]) * backward[starts])
    ends = np.cumsum([len(t) + 1 for t in texts]) + 1
    upto = np.searchsorted(starts, ends, side="left")
    partial = {1: word}
    for n in range(2, words + 1):
        partial[n] = mix(partial[n - 1][: len(word) - n + 1] * np.uint64(3) + word[n - 1 :]) if len(word) >= n else word[:0]
    sets, begin = [], 0
    for end in upto.tolist():
        n = end - begin
        if n >= words:
            grams = np.unique(partial[words][begin : end - words + 1])
        else:
            grams = partial[n][begin : begin + 1] + np.uint64(n) if n else word[:0]
        sets.append(grams)
        begin = end
    return sets
