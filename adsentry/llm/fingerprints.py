"""Compact document fingerprints by one-permutation MinHash.

All word shingles of a text (see :mod:`adsentry.llm.shingles`) are hashed
once. The top bits of a hash choose one of 512 bins, and each bin keeps its
smallest hash. An empty bin borrows from the first non-empty bin in its own
fixed random order (optimal densification), so equal bins keep the right
chance of agreeing. Of every bin only the four lowest bits are stored: 256
bytes a text, written as hexadecimal digits.

Two fingerprints agree in a bin with chance J + (1 - J) / 16, where J is the
Jaccard index of the shingle sets; :func:`likeness` solves this for J. Its
standard error is at most 0.024.

Equal texts have equal fingerprints. A null or wordless text has the
fingerprint "", which is like another "" (1) and unlike all else (0).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsentry.llm.shingles import mix, shingle_sets
from adsentry.llm.tables import unused_name

BIN_BITS = 9
BINS = 1 << BIN_BITS
LOW_BITS = 4
_TRIES = 16
# Texts hashed at a time, to keep few copies of them in memory.
_ROWS = 256


@lru_cache(maxsize=4096)
def _borrow_order(step: int) -> np.ndarray:
    """The next few bins that each bin tries to borrow from."""
    tries = np.arange(step * _TRIES, (step + 1) * _TRIES, dtype=np.uint64)[:, None]
    return (mix(tries * np.uint64(BINS) + np.arange(BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64)


def bin_minima(hashes: np.ndarray) -> np.ndarray:
    """The densified bins of one non-empty, ascending set of shingle hashes."""
    bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.ones(len(bins), bool)
    first[1:] = bins[1:] != bins[:-1]
    minima = np.zeros(BINS, np.uint64)
    full = np.zeros(BINS, bool)
    minima[bins[first]] = hashes[first]
    full[bins[first]] = True
    empty = np.flatnonzero(~full)
    step = 0
    while len(empty):
        order = _borrow_order(step)[:, empty]
        hit = full[order]
        found = hit.any(axis=0)
        minima[empty[found]] = minima[order[hit.argmax(axis=0), np.arange(len(empty))][found]]
        empty = empty[~found]
        step += 1
    return minima


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """A fingerprint for every text."""
    out = []
    for hashes in (h for i in range(0, len(texts), _ROWS) for h in shingle_sets(texts.slice(i, _ROWS))):
        if len(hashes):
            low = (bin_minima(hashes) & np.uint64((1 << LOW_BITS) - 1)).astype(np.uint8)
            out.append((low[0::2] << LOW_BITS | low[1::2]).tobytes().hex())
        else:
            out.append("")
    return out


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard index of the texts behind two fingerprints, from 0 to 1."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    same = np.count_nonzero(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)) / BINS
    chance = 0.5**LOW_BITS
    return max(0.0, (same - chance) / (1 - chance))


def likeness_between(a: str, b: str) -> Column:
    """:func:`likeness` of two columns of fingerprints; a null is like the fingerprint of no words."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([likeness(x or "", y or "") for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return F.arrow_udf(compare, "double")(F.col(a), F.col(b))


def with_fingerprints(df: DataFrame, text: str, others: list[str] | None = None) -> DataFrame:
    """Add ``<text>_fingerprint``, and for each other text column its fingerprint and ``<other>_likeness`` to ``text``.

    Rows stay where they are; nothing is shuffled. All other columns are kept.
    """
    columns = [text, *(others or [])]
    fields = [(f"{c}_fingerprint", pa.string()) for c in columns] + [(f"{c}_likeness", pa.float64()) for c in columns[1:]]

    def compare(*texts: pa.Array) -> pa.Array:
        first, *rest = found = [fingerprint_texts(t) for t in texts]
        near = [[likeness(a, b) for a, b in zip(first, other)] for other in rest]
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, (_, kind) in zip([*found, *near], fields)], [name for name, _ in fields]
        )

    kinds = ", ".join(f"{name} {'string' if kind == pa.string() else 'double'}" for name, kind in fields)
    compared = F.arrow_udf(compare, kinds)(*[F.col(c).cast("string") for c in columns])
    kept = [f"`{c}`" for c in df.columns if c not in dict(fields)]
    made = unused_name(df, "compared")
    return df.select(*kept, compared.alias(made)).select(*kept, f"{made}.*")
