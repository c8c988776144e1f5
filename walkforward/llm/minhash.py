"""Word shingles of a text and their SuperMinHash signature, in NumPy.

Everything works on the UTF-8 bytes of one text at a time, so memory follows
the longest text.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20_011))
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
# A-Z hash as a-z; the other letters keep their case.
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_PLACE = np.uint64(0x9E3779B97F4A7C15)
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS = np.cumprod(np.full(4096, _PLACE, dtype=np.uint64))


def _powers(n: int) -> np.ndarray:
    """The first n powers of the place value; the table grows to the longest word met."""
    global _POWERS
    if n > len(_POWERS):
        _POWERS = np.cumprod(np.full(2 * n, _PLACE, dtype=np.uint64))
    return _POWERS


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word (run of bytes that are not white space), in order."""
    raw = np.frombuffer(text, dtype=np.uint8)
    if not len(raw):
        return np.empty(0, dtype=np.uint64)
    inside = ~_IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    at = np.flatnonzero(inside)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(at)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_CODES[raw[at]] * _powers(int(lengths.max()))[place], first))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words.

    A text of fewer words gives its whole sequence as one shingle; a text
    without words, or no text, gives an empty set.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    width = min(size, len(words))
    joined = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        joined = joined * _NEXT_WORD + words[k: len(words) - width + 1 + k]
    return np.unique(mix(joined + np.uint64(width)))


def signature(elements: np.ndarray, length: int) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes, as 64-bit integers.

    Every element walks through a random permutation of the signature's
    places, and its j-th value lies between j and j + 1.  A place keeps the
    smallest value it is given, so once every place holds a value below j the
    remaining steps can change nothing and the walk stops: after one step for
    a large set, after at most ``length`` for a tiny one.
    Values are fixed-point: step in the high bits, 40 random bits below.
    """
    kept = np.full(length, np.iinfo(np.int64).max, dtype=np.int64)
    if not len(elements):
        return kept
    order = None
    state = elements
    rows = np.arange(len(elements))
    for step in range(length):
        state = mix(state + _PLACE)
        swap = step + ((state >> np.uint64(40)) % np.uint64(length - step)).astype(np.int64)
        value = (np.int64(step) << 40) + (state & np.uint64((1 << 40) - 1)).astype(np.int64)
        if step == 0:
            place = first_swap = swap
        else:
            if order is None:
                order = np.tile(np.arange(length, dtype=np.int16), (len(elements), 1))
                order[rows, first_swap] = 0
            place = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[rows, step]
        np.minimum.at(kept, place, value)
        if kept.max() < np.int64(step + 1) << 40:
            break
    return kept


def band_keys(signature_values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` places; equal bands of two signatures have equal keys."""
    bands = signature_values.reshape(-1, rows).view(np.uint64)
    keys = mix(np.arange(1, len(bands) + 1, dtype=np.uint64))
    for k in range(rows):
        keys = mix(keys + bands[:, k])
    return keys.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` per cent of their union, in whole numbers."""
    most, least = max(len(a), len(b)), min(len(a), len(b))
    if 100 * least < percent * most:
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
