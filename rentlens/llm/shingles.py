"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A text of fewer words than a shingle holds is one shingle of all its words.
"""

from __future__ import annotations

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x5DEECE66D9B4A1C5  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SLICE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, and where each text's words begin (and end).

    Works through about a megabyte at a time, whatever the length of a text.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    starts_of_texts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SLICE)))
        base, n = starts[i], int(ends[j - 1] - starts[i])
        # Prefix sums of byte * BASE**position; a word's own sum is a difference of
        # two of them, shifted back by the inverse power of its start.
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((_LOWER[data[base : base + n]].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - base] - sums[starts[i:j] - base]) * _powers(_INVERSE, n)[starts[i:j] - base]
        i = j
    return mix(hashes + (ends - starts).astype(np.uint64) * _GOLDEN), np.searchsorted(starts, starts_of_texts)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, end to end; and where each text's begin."""
    hashes, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    last = np.repeat(bounds[1:], counts)
    first = np.repeat(bounds[:-1], counts)
    at = np.arange(len(hashes))
    padded = np.concatenate((hashes, np.zeros(words, dtype=np.uint64)))
    combined = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        combined = combined * np.uint64(_BASE) + np.where(at + k < last, padded[k : k + len(hashes)], np.uint64(k))
    whole = (at + words <= last) | (at == first)
    shingles = mix(combined[whole])
    ends = np.concatenate(([0], np.cumsum(whole)))[bounds]
    for a, b in zip(ends[:-1], ends[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[ends[:-1][ends[:-1] < len(shingles)]] = True
    return shingles[new], np.concatenate(([0], np.cumsum(new)))[ends]
