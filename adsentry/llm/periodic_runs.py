"""Stretches of text that repeat themselves, such as stuck generators or spam.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, for the smallest such period, and which no neighbouring word extends.
Runs of at least ``MIN_LENGTH`` words and ``MIN_REPEATS`` periods count.

They are found with a suffix automaton. Its suffix links form a tree, and the
path from the root to a prefix of the text holds all suffixes of that prefix.
Each word appended gives its path a new colour, the word's number. Before, the
path consists of segments, each of one colour: the number of the word where
these suffixes ended last. A suffix of length ``l`` that ended ``q`` words ago
makes a stretch of ``l + q`` words with period ``q``. Segments are kept as
splay trees (the access operation of link-cut trees), so a word costs
logarithmic time, whatever the text.

Only words whose neighbour stands beside them three times in the text can lie
in a run. The automaton reads the stretches of such words; for most texts there
are none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adsentry.llm.shingles import blocks, mix, utf8, words as word_hashes

MIN_LENGTH = 6
MIN_REPEATS = 4
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix."""
    links, lengths, after, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(links)
        links.append(0)
        lengths.append(lengths[last] + 1)
        after.append({})
        state = last
        while state != -1 and word not in after[state]:
            after[state][word] = new
            state = links[state]
        if state != -1:
            target = after[state][word]
            if lengths[target] != lengths[state] + 1:
                # Only the shorter strings of the target end here, too.
                clone = len(links)
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                after.append(after[target].copy())
                links[target] = clone
                while state != -1 and after[state].get(word) == target:
                    after[state][word] = clone
                    state = links[state]
                target = clone
            links[new] = target
        prefixes.append(new)
        last = new
    return links, lengths, prefixes


def find_runs(words: list[int], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in order of start and period."""
    parent, lengths, prefixes = suffix_automaton(words)
    # Splay trees over the segments: the nearer a state is to the root, the further left.
    # A segment's colour is kept at the root of its tree.
    left, right, colour = [-1] * len(parent), [-1] * len(parent), [-1] * len(parent)
    ends: dict[tuple[int, int], int] = {}

    def lift(x: int) -> None:
        """Make a state the root of its segment's tree."""
        while True:
            p = parent[x]
            if p == -1 or left[p] != x and right[p] != x:
                return
            g = parent[p]
            top = g == -1 or left[g] != p and right[g] != p
            if not top and (left[g] == p) == (left[p] == x):
                rotate(p)
            elif not top:
                rotate(x)
                p = parent[x]
            rotate(x)

    def rotate(x: int) -> None:
        p = parent[x]
        g = parent[p]
        if g != -1:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
            else:
                colour[x] = colour[p]
        else:
            colour[x] = colour[p]
        if left[p] == x:
            left[p] = inner = right[x]
            right[x] = p
        else:
            right[p] = inner = left[x]
            left[x] = p
        if inner != -1:
            parent[inner] = p
        parent[p] = x
        parent[x] = g

    for i, state in enumerate(prefixes):
        below, x = -1, state
        while x != -1:
            lift(x)
            before = colour[x]
            if before >= 0:
                period, length = i - before, lengths[x]
                if length >= (min_repeats - 1) * period and length + period >= min_length:
                    ends[i - length - period + 1, period] = i
            if right[x] != -1:
                colour[right[x]] = before
            right[x] = below
            below, x = x, parent[x]
        colour[below] = i
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def _stretches(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every stretch that may hold a run."""
    if len(hashes) < MIN_LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    pairs = mix(hashes[:-1] + mix(hashes[1:] + text[1:].astype(np.uint64)))
    order = np.argsort(pairs, kind="stable")
    ordered = pairs[order]
    often = np.zeros(len(pairs), bool)
    third = ordered[2:] == ordered[:-2]
    for k in range(3):
        often[order[k : len(order) - 2 + k][third]] = True
    often &= text[1:] == text[:-1]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]])))
    first, stop = edges[::2], edges[1::2] + 1
    long = stop - first >= MIN_LENGTH
    return first[long], stop[long]


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words, each run cut down to its first period, joined by one space."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return " ".join(w for w, k in zip(words, keep.tolist()) if k)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        column = batch.column("text")
        data, starts = utf8(column)
        for a, b in blocks(starts):
            hashes, _, _, at = word_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], fold=False)
            found: dict[int, list[tuple[int, int, int]]] = {}
            for first, stop in zip(*(x.tolist() for x in _stretches(hashes, at))):
                row = int(np.searchsorted(at, first, side="right")) - 1
                shift = first - int(at[row])
                words = np.unique(hashes[first:stop], return_inverse=True)[1].tolist()
                found.setdefault(row, []).extend((s + shift, n, p) for s, n, p in find_runs(words))
            runs, texts = [], []
            for row in range(b - a):
                here = found.get(row, [])
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in here])
                texts.append(collapse(_WORD.findall(column[a + row].as_py() or ""), here))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[a:b], pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"]
            )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, its runs, and the text without the repeats.

    Words are runs of characters other than ASCII white space, numbered from 0
    and compared exactly. ``runs`` is ordered by start and period. In
    ``collapsed`` every run keeps its first period, and words are joined by one
    space. Null and empty texts have no runs and collapse to an empty text;
    repeated rows are reported each; other columns are ignored.
    """
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(_runs, RUNS)
