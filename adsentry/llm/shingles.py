"""Words and word shingles of Arrow text columns, hashed in numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased; every other character
stays as it is. A shingle is five consecutive words. A text with one to four
words has its whole word sequence as its only shingle; a text without words
(or a null) has none. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_PER_SHINGLE = 5
# Texts are hashed together in blocks of about this many bytes.
BLOCK_BYTES = 1 << 21

_U64 = np.uint64
_ODD = _U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finalizer)."""
    x = x + _ODD
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


@lru_cache(maxsize=2)
def _byte_values(fold: bool = True) -> np.ndarray:
    """A random value per byte; with ``fold``, A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=_U64))
    if fold:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    inverse = pow(base, -1, 1 << 64)
    out = []
    for factor in (base, inverse):
        steps = np.full(n, factor, _U64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=_U64))
    return out[0], out[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def blocks(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``BLOCK_BYTES`` bytes each."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = int(np.searchsorted(starts, starts[first] + BLOCK_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def words(
    data: np.ndarray, starts: np.ndarray, fold: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and each text's first word."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    shuts = inside.copy()
    shuts[:-1] &= ~inside[1:]
    edges = starts[:-1][np.diff(starts) > 0]
    opens[edges] = inside[edges]
    shuts[edges[1:] - 1] = inside[edges[1:] - 1]
    first, end = np.flatnonzero(opens), np.flatnonzero(shuts) + 1
    power, inverse = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_byte_values(fold)[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[first]) * inverse[first])
    return hashes, first, end, np.searchsorted(first, starts)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, _U64)
    out = np.zeros(n, _U64)
    for k in range(length):
        out = mix(out + hashes[k : k + n])
    return out


def span_hashes(hashes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash for each run of values from ``first`` up to, but without, ``stop``."""
    power, inverse = _powers(1 << max(21, int(len(hashes)).bit_length()))
    sums = np.zeros(len(hashes) + 1, _U64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[stop] - sums[first]) * inverse[first])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles' hashes in ascending order."""
    data, starts = utf8(texts)
    for a, b in blocks(starts):
        hashes, _, _, at = words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        grams = runs(hashes, WORDS_PER_SHINGLE)
        for i in range(b - a):
            n = at[i + 1] - at[i]
            if n >= WORDS_PER_SHINGLE:
                yield np.unique(grams[at[i] : at[i + 1] - WORDS_PER_SHINGLE + 1])
            elif n:
                yield runs(hashes[at[i] : at[i + 1]], int(n)) + _U64(n)
            else:
                yield np.zeros(0, _U64)
