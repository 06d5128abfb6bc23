"""Removal of passages that repeat across a corpus.

A text is compared in units, as sequences of words without case, punctuation
and symbols. Units are whole lines of at least ``min_words`` words, and pieces
of ``min_words`` words, which start where the text itself says so: at the
words (with their successor) whose hash is the smallest within ``WINDOW``
neighbours. A copied passage is therefore cut the same way wherever it stands,
also in the middle of a line, and each passage of ``min_words + WINDOW`` words
holds at least one whole piece.

Of all units with the same words, the first by doc_id and position stays, and
the others are repeats. Repeats that touch form a passage, which is cut out of
its text. A word next to a passage may stay when its piece reaches into text
of its own; shorter repeats, such as common phrases, always stay.

Only digests and positions are grouped, so a passage that a third of all
documents share costs one running minimum per task. Spans are counted in
characters of the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsentry.llm.decontamination import characters, plain_words
from adsentry.llm.shingles import blocks, mix, runs, span_hashes, utf8
from adsentry.llm.tables import materialize
from adsentry.sources.tables import read_table

# Shorter repeats stay.
MIN_WORDS = 25
# Of so many neighbouring places, at least one starts a piece.
WINDOW = 18

_UNITS = "doc_id long, text_key int, start int, end int, digest long, check int"


def _starts(hashes: np.ndarray, at: np.ndarray, min_words: int) -> np.ndarray:
    """Words that start a piece: local minima, and the ends of each text."""
    pairs = runs(hashes, 2)
    minima = np.zeros(0, np.int64)
    if len(pairs) >= WINDOW:
        window = np.arange(len(pairs) - WINDOW + 1)
        least, step = pairs[: len(window)].copy(), np.zeros(len(window), np.int8)
        for k in range(1, WINDOW):
            later = pairs[k : k + len(window)]
            step[later < least] = k
            np.minimum(least, later, out=least)
        minima = (window + step)[window + WINDOW + 1 <= at[np.searchsorted(at, window, side="right")]]
    long = np.diff(at) >= min_words
    found = np.unique(np.concatenate([minima, at[:-1][long], at[1:][long] - min_words]))
    return found[found + min_words <= at[np.searchsorted(at, found, side="right")]] if len(found) else found


def _text_units(data: np.ndarray, starts: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Text number, start, end and two digests of every unit of some texts."""
    hashes, first, _, at = plain_words(data, starts)
    edges = characters(data, starts)
    breaks = characters(data, np.flatnonzero(data == 10)) + 1
    cuts = _starts(hashes, at, min_words)
    stops = cuts + min_words
    digest = span_hashes(hashes, cuts, stops)
    # A text that repeats itself, such as one word over and over, gives one piece
    # many times in a row; all but the first are kept as one span.
    text = np.searchsorted(at, cuts, side="right") - 1
    new = np.ones(len(cuts), bool)
    new[1:] = (digest[1:] != digest[:-1]) | (text[1:] != text[:-1])
    opens = np.flatnonzero(new)
    second = np.zeros(len(cuts) + 1, bool)
    second[opens + 1] = True
    keep = np.flatnonzero(new | second[:-1])
    last = np.append(opens[1:], len(cuts)) - 1
    stop_at = np.where(new[keep], keep, last[np.searchsorted(opens, keep, side="right") - 1] if len(opens) else keep)
    cuts, stops, sample = cuts[keep], stops[stop_at], stops[keep]
    # Whole lines.
    line_at = np.union1d(np.searchsorted(first, breaks), at)
    long = np.flatnonzero(np.diff(line_at) >= min_words)
    line_from, line_to = line_at[long], line_at[long + 1]

    begin = np.concatenate([cuts, line_from])
    until = np.concatenate([sample, line_to])
    text = np.searchsorted(at, begin, side="right") - 1
    # A span reaches to the next word, or to the end of its text.
    after = np.concatenate([stops, line_to])
    end = np.where(after < at[text + 1], first[np.minimum(after, len(first) - 1)] if len(first) else after, edges[text + 1])
    digests = span_hashes(hashes, begin, until), span_hashes(mix(hashes), begin, until)
    return text, (first[begin] if len(first) else begin) - edges[text], end - edges[text], *digests


def _units(batches: Iterable[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = utf8(batch.column("text"))
        for a, b in blocks(starts):
            text, start, end, digest, check = _text_units(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], min_words)
            at = pa.array(text + a)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(start.astype(np.int32)),
                    pa.array(end.astype(np.int32)), pa.array(digest.view(np.int64)),
                    pa.array((check >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                ],
                ["doc_id", "text_key", "start", "end", "digest", "check"],
            )


def _text_key(text: Column) -> Column:
    """Tells apart texts with the same doc_id; short, because every unit carries it."""
    return F.shiftrightunsigned(F.xxhash64(text), 40).cast("int")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), _text_key(F.col("text").cast("string")).alias("text_key"),
        F.col("text").cast("string").alias("text"),
    )


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages to remove: doc_id, text_key, start, end, kept_doc_id, kept_start.

    ``text_key`` tells apart rows with the same doc_id and different texts.
    Rows with the same doc_id and text are one document. Texts of fewer than
    ``min_words`` words, null and empty ones among them, have no passages.
    ``kept_doc_id`` and ``kept_start`` tell where the beginning of the passage
    stands first.
    """
    units = materialize(_keyed(documents).mapInArrow(lambda batches: _units(batches, min_words), _UNITS), "units")
    doc = F.coalesce("doc_id", F.lit(-(1 << 63)))
    place = F.struct(doc.alias("doc"), F.col("start"), F.col("text_key"), F.col("end"))
    first = units.groupBy("digest", "check").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # A repeat that overlaps its own first occurrence starts after it.
    same = (doc == F.col("first.doc")) & (F.col("text_key") == F.col("first.text_key"))
    start = F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start"))
    repeats = (
        units.join(first.drop("n"), ["digest", "check"])
        .where(place != F.col("first"))
        .select(
            "doc_id", "text_key", start.alias("start"), "end",
            F.when(F.col("first.doc") != -(1 << 63), F.col("first.doc")).alias("kept_doc_id"),
            F.col("first.start").alias("kept_start"),
        )
        .where("start < end")
        .distinct()
    )
    text = Window.partitionBy("doc_id", "text_key").orderBy("start", "end", "kept_doc_id", "kept_start")
    reached = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats.withColumn("opens", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
        .withColumn("passage", F.sum("opens").over(text))
        .groupBy("doc_id", "text_key", "passage")
        .agg(F.min(F.struct("start", "kept_doc_id", "kept_start")).alias("kept"), F.max("end").alias("end"))
        .select(
            "doc_id", "text_key", F.col("kept.start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
            "kept.kept_doc_id", F.col("kept.kept_start").cast("long").alias("kept_start"),
        )
    )


def without_spans(text: Column, spans: Column) -> Column:
    """A text without the given spans (ascending, apart; start and end)."""
    opens = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    shuts = F.concat(spans["start"], F.array(F.length(text).cast("long")))
    piece = lambda a, b: F.substr(text, (a + 1).cast("int"), (b - a).cast("int"))
    return F.array_join(F.zip_with(opens, shuts, piece), "")


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; all rows and columns stay.

    A text without repeats is unchanged; one made only of repeats becomes
    empty.
    """
    spans = repeated_passages(documents, min_words).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    d, s = documents.alias("d"), spans.alias("s")
    text = F.col("d.text").cast("string")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (_text_key(text) == F.col("s.text_key"))
    cut = F.when(F.col("s.spans").isNull(), text).otherwise(without_spans(text, F.col("s.spans")))
    return d.join(s, same, "left").select(
        *[cut.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns]
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated passage to remove from ``documents``, and where it stands first."""
    return repeated_passages(read_table(spark, data_dir, "documents")).drop("text_key")
