"""Hashes of word shingles, computed for a whole text at a time."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and turns the white space of ASCII (space and 0x09 to 0x0D) into spaces.
_FOLD = bytes(32 if b in (9, 10, 11, 12, 13) else b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_KEYS = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, so that their order says nothing about the input."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word, in order; words are parted by ASCII white space, A-Z are lower-cased."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_FOLD), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], data != 32, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    weighted = _BYTE_KEYS[data] * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1))
    weighted[data == 32] = 0
    return mixed(np.add.reduceat(weighted, starts) + (ends - starts).astype(np.uint64) * _ODD)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole sequence if there are fewer."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    n = len(hashes) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * _ODD + hashes[k : k + n]
    return np.unique(mixed(total))


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many members two sorted distinct arrays have in common."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())
