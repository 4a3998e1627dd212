"""Rabin-Karp hashes of words and of windows of words, for whole texts at once in numpy."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import xxhash

SPACE = re.compile(rb"[\x20\x09-\x0d]")
#: Bytes handled at a time, and the length from which a word is hashed on its own.
CHUNK, LONG_WORD = 1 << 20, 1000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Is each byte white space, its random value, and the powers of the base and of its inverse."""
    space = np.isin(np.arange(256), [32, *range(9, 14)])
    powers = [np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(CHUNK, b)])) for b in (BASE, INVERSE)]
    return space, mix(np.arange(1, 257, dtype="u8")), *powers


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each run of bytes without ASCII white space."""
    if len(text) > CHUNK:
        cut = SPACE.search(text, len(text) // 2)
        parts = [text[: cut.start()], text[cut.end() :]] if cut else text.rsplit(None, 1)
        if len(parts) == 1:
            return np.array([xxhash.xxh64_intdigest(parts[0])], "u8")
        return np.concatenate([word_hashes(x) for x in parts])
    space, value, powers, inverses = _tables()
    letters = np.frombuffer(text, "u1")
    edges = np.flatnonzero(np.diff(space[letters], prepend=True, append=True))
    first, last = edges[::2], edges[1::2]
    sums = np.zeros(len(letters) + 1, "u8")
    np.cumsum(value[letters] * powers[: len(letters)], out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * inverses[first])
    for i in np.flatnonzero(last - first > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(text[first[i] : last[i]])
    return hashes


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, "u8")
    rolled = words[:n].copy()
    for i in range(1, width):
        rolled *= BASE
        rolled += words[i : n + i]
    return mix(rolled)
