"""Search for benchmark passages in training texts by greedy string tiling.

A benchmark item and a document are compared as word sequences. Case,
punctuation and symbols do not count, so a copy that lost them is found too;
spans are still those of the original text. Runs of five equal words are the seeds, found
by running hashes. For each document and item that share a seed, the longest
match is marked first, then the longest that is still free on both sides, and
so on until no free match of five words is left. Texts that repeat themselves
share seeds in very many ways; for them, the longest match is searched by
running hashes of the whole length, so memory grows with the texts only. The marked share of the
item's words is its coverage. Tiles may lie in any order, so a reordered
passage is found too.

The benchmark is read in blocks of bounded size, each of which goes to all
tasks; documents are never shuffled.
"""

from __future__ import annotations

import heapq
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.shingles import WORDS_PER_SHINGLE, blocks, runs, span_hashes, utf8, words
from adsentry.llm.tables import PIECE_ROWS
from adsentry.sources.tables import read_table

MIN_COVERAGE = 0.5
# Text bytes of the benchmark that one pass over the documents looks for.
BENCHMARK_BYTES = 16 << 20
_FILTER_BITS = 22
# Pairs of common seeds for each word of a text, up to which they are listed.
PAIRS_PER_WORD = 16
# Characters from here on have neither case nor punctuation, but for invisible tags.
_PLAIN_FROM = 0x20000


@lru_cache(maxsize=1)
def _plain() -> np.ndarray:
    """For each character its lower case, a space for any white space, and 0 for punctuation, symbols and invisible ones."""
    out = np.zeros(_PLAIN_FROM, np.uint32)
    for c in range(_PLAIN_FROM):
        char = chr(c)
        if char.isspace():
            out[c] = 32
        elif unicodedata.category(char)[0] not in "PS" and unicodedata.category(char) not in ("Cf", "Cs"):
            # Folding also joins the two small sigmas, of which lower case picks one by its place in the word.
            folded = char.casefold()
            out[c] = ord(folded if len(folded) == 1 else char.lower()[0])
    return out


def plain_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first character and end of every word without case and punctuation, and each text's first word.

    Characters are counted from the start of ``data``.
    """
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    plain = np.where(codes < _PLAIN_FROM, _plain()[np.minimum(codes, _PLAIN_FROM - 1)], codes)
    kept = np.flatnonzero(plain)
    plain = plain[kept]
    # Byte offsets of the kept characters, and of the texts among them.
    byte_at = np.zeros(len(plain) + 1, np.int64)
    np.cumsum(1 + (plain >= 0x80) + (plain >= 0x800) + (plain >= 0x10000), out=byte_at[1:])
    text_at = byte_at[np.searchsorted(kept, characters(data, starts))]
    hashes, first, end, at = words(np.frombuffer(plain.tobytes().decode("utf-32-le").encode(), np.uint8), text_at)
    return hashes, kept[np.searchsorted(byte_at, first)], kept[np.searchsorted(byte_at, end) - 1] + 1, at


def characters(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Number of characters before each byte offset."""
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return before[places]


class SeedIndex:
    """All five-word runs of some benchmark items."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None]):
        data, starts = utf8(pa.array(texts, pa.string()))
        hashes, _, _, at = plain_words(data, starts)
        self.item_ids = item_ids
        self.words, self.at = hashes, at
        self.lengths = np.diff(at)
        grams = runs(hashes, WORDS_PER_SHINGLE)
        rows = [np.arange(a, b - WORDS_PER_SHINGLE + 1) for a, b in zip(at, at[1:]) if b - a >= WORDS_PER_SHINGLE]
        places = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        order = np.argsort(grams[places], kind="stable")
        self.places = places[order]
        self.seeds = grams[self.places]
        self.item = np.searchsorted(at, self.places, side="right") - 1
        self.word = self.places - at[self.item]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position in ``grams`` of every common seed, and where its places start and how many they are."""
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.seeds, grams[at], side="left")
        n = np.searchsorted(self.seeds, grams[at], side="right") - low
        return at[n > 0], low[n > 0], n[n > 0]


def ranges(low: np.ndarray, n: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` on, ``n`` of them."""
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


def tiles(item_at: np.ndarray, doc_at: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling of one item and one document from their common seeds.

    Returns (word in the item, word in the document, length) of each tile.
    """
    order = np.lexsort((item_at, doc_at - item_at))
    i, j = item_at[order], doc_at[order]
    breaks = np.flatnonzero((np.diff(j - i) != 0) | (np.diff(i) != 1)) + 1
    heap = []
    for a, b in zip([0, *breaks.tolist()], [*breaks.tolist(), len(i)]):
        heap.append((-(b - a + WORDS_PER_SHINGLE - 1), int(j[a]), int(i[a])))
    heapq.heapify(heap)
    used_item: set[int] = set()
    used_doc: set[int] = set()
    out = []
    while heap:
        length, at, start = heapq.heappop(heap)
        free = [k for k in range(-length) if start + k not in used_item and at + k not in used_doc]
        if len(free) == -length:
            out.append((start, at, -length))
            used_item.update(range(start, start - length))
            used_doc.update(range(at, at - length))
            continue
        # Part of it is taken by now: its free runs compete again.
        first = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - first >= WORDS_PER_SHINGLE:
                    heapq.heappush(heap, (first - k, at + free[first], start + free[first]))
                first = k
    return out


def _free_windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` free words."""
    taken = np.zeros(len(words) + 1, np.int64)
    np.cumsum(~free, out=taken[1:])
    start = np.flatnonzero(taken[length:] == taken[: len(taken) - length])
    return start, span_hashes(words, start, start + length)


def tiles_by_search(item: np.ndarray, doc: np.ndarray) -> list[tuple[int, int, int]]:
    """The same tiling as :func:`tiles`, from the hashed words of both texts."""
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    out = []
    high = min(len(item), len(doc))
    while True:
        # If runs of some length match, so do shorter ones.
        low = WORDS_PER_SHINGLE - 1
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(_free_windows(item, free_item, middle)[1], _free_windows(doc, free_doc, middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < WORDS_PER_SHINGLE:
            return out
        places: dict[int, list[int]] = {}
        for start, value in zip(*(x[::-1].tolist() for x in _free_windows(item, free_item, low))):
            places.setdefault(value, []).append(start)
        done = 0
        for at, value in zip(*(x.tolist() for x in _free_windows(doc, free_doc, low))):
            if at < done or value not in places:
                continue
            starts = places[value]
            while starts and not free_item[starts[-1] : starts[-1] + low].all():
                starts.pop()
            if starts:
                start = starts.pop()
                free_item[start : start + low] = False
                free_doc[at : at + low] = False
                out.append((start, at, low))
                done = at + low
            else:
                del places[value]
                if not places:
                    break
        high = low - 1


_LEAKS = (
    "doc_id long, item_id long, coverage double, matched_words long, "
    "tiles array<struct<item_word:long,start:long,end:long>>"
)


def _leaks(texts: pa.Array, index: SeedIndex, min_coverage: float) -> Iterator[tuple[int, dict]]:
    """Row number and findings of every text and item with enough coverage."""
    data, starts = utf8(texts)
    for a, b in blocks(starts):
        text = data[starts[a] : starts[b]]
        hashes, first, end, at = plain_words(text, starts[a : b + 1] - starts[a])
        begins = characters(text, starts[a : b + 1] - starts[a])
        place, low, n = index.matches(runs(hashes, WORDS_PER_SHINGLE))
        doc = np.searchsorted(at, place, side="right") - 1
        inside = place + WORDS_PER_SHINGLE <= at[doc + 1]
        place, low, n, doc = place[inside], low[inside], n[inside], doc[inside]
        often = np.bincount(doc, n, b - a) > PAIRS_PER_WORD * np.diff(at)
        found: list[tuple[int, int, list[tuple[int, int, int]]]] = []
        for row in np.flatnonzero(often).tolist():
            seeds = np.unique(low[doc == row], return_index=True)
            for item in np.unique(index.item[ranges(seeds[0], n[doc == row][seeds[1]])]).tolist():
                item_words = index.words[index.at[item] : index.at[item + 1]]
                found.append((row, item, tiles_by_search(item_words, hashes[at[row] : at[row + 1]])))
        few = ~often[doc]
        hit, place, doc = ranges(low[few], n[few]), np.repeat(place[few], n[few]), np.repeat(doc[few], n[few])
        item, word = index.item[hit], index.word[hit]
        order = np.lexsort((item, doc))
        item, word, place, doc = item[order], word[order], place[order], doc[order]
        cuts = np.flatnonzero((np.diff(item) != 0) | (np.diff(doc) != 0)) + 1
        for x, y in zip([0, *cuts.tolist()], [*cuts.tolist(), len(item)]) if len(item) else ():
            found.append((int(doc[x]), int(item[x]), tiles(word[x:y], place[x:y] - at[doc[x]])))
        for row, item, tiling in found:
            matched = sum(length for _, _, length in tiling)
            coverage = matched / int(index.lengths[item])
            if coverage >= min_coverage:
                begin, words_at = begins[row], at[row]
                yield a + row, {
                    "item_id": index.item_ids[item], "coverage": coverage, "matched_words": matched,
                    "tiles": [
                        {"item_word": i, "start": int(first[words_at + j] - begin), "end": int(end[words_at + j + k - 1] - begin)}
                        for i, j, k in sorted(tiling)
                    ],
                }


def _findings(batches: Iterable[pa.RecordBatch], index: SeedIndex, min_coverage: float) -> Iterator[pa.RecordBatch]:
    tile = pa.struct([("item_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([
        ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("matched_words", pa.int64()),
        ("tiles", pa.list_(tile)),
    ])
    for batch in batches:
        ids = batch.column("doc_id")
        found = [{"doc_id": ids[row].as_py(), **leak} for row, leak in _leaks(batch.column("text"), index, min_coverage)]
        yield pa.RecordBatch.from_pylist(found, schema)


def _clean(batches: Iterable[pa.RecordBatch], at: int, index: SeedIndex, min_coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, PIECE_ROWS):
            piece = batch.slice(row, PIECE_ROWS)
            keep = np.ones(piece.num_rows, bool)
            keep[[row for row, _ in _leaks(piece.column(at), index, min_coverage)]] = False
            yield piece.filter(pa.array(keep))


def indexes(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes of the whole benchmark, each over a bounded block of it."""
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    volume = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(volume // BENCHMARK_BYTES) + 1
    for k in range(parts):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        index = SeedIndex([r["item_id"] for r in items], [r["text"] for r in items])
        if len(index.seeds):
            yield index


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold at least ``min_coverage`` of a benchmark item's words.

    One row per document and item: doc_id, item_id, coverage, matched_words,
    and tiles with their first word in the item and their characters in the
    text. Repeated rows are reported each. Null texts match nothing, nor do
    items of fewer than five words, which prove nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [
        texts.mapInArrow(lambda batches, index=index: _findings(batches, index, min_coverage), _LEAKS)
        for index in indexes(benchmark)
    ]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], _LEAKS)


def without_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``documents`` without those that :func:`benchmark_leaks` finds; columns stay as they are."""
    at = documents.columns.index("text")
    for index in indexes(benchmark):
        documents = documents.mapInArrow(
            lambda batches, index=index: _clean(batches, at, index, min_coverage), documents.schema
        )
    return documents


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that leaked into ``documents``, with its coverage."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
