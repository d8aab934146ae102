"""Hashes of words and of word sequences, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes], at_once: int = 1 << 20) -> Iterator[np.ndarray]:
    """64-bit hashes of each text's words: runs of bytes other than ASCII white space.

    Texts are taken together up to ``at_once`` bytes, which bounds the memory.
    """
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > at_once:
            yield from _word_hashes(texts[first:i])
            first, size = i, 0
        size += len(text) + 1
    yield from _word_hashes(texts[first:])


def _word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]), "u1")
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data), _BASE, "u8")
    powers[:1] = 1
    shifts = np.full(len(data), _INVERSE, "u8")
    shifts[:1] = 1
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum((data.astype("u8") + np.uint64(1)) * np.cumprod(powers), out=sums[1:])
    words = scramble((sums[ends] - sums[starts]) * np.cumprod(shifts)[starts])
    bounds = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])[:-1]) if texts else []
    return np.split(words, bounds)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words; of all words when there are fewer."""
    if len(words) < length:
        length = len(words)
    if not length:
        return np.zeros(0, "u8")
    total = np.zeros(len(words) - length + 1, "u8")
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i:len(words) - length + 1 + i]
    return scramble(total + np.uint64(length))


def piece_hashes(text: bytes, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive bytes."""
    data = np.frombuffer(text, "u1")
    powers, shifts = np.full(len(data), _BASE, "u8"), np.full(len(data) - length + 1, _INVERSE, "u8")
    powers[0] = shifts[0] = 1
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum((data.astype("u8") + np.uint64(1)) * np.cumprod(powers), out=sums[1:])
    return scramble((sums[length:] - sums[:-length]) * np.cumprod(shifts))
