"""Similarity join of texts on the Jaccard index of their word shingles.

Two documents link when their sets of five-word shingles (see
:mod:`adsentry.llm.shingles`) overlap by at least 80 % of their union. The
result names, per document, the connected component of those links.

The join is a T-occurrence search: two linked sets share at least T shingles,
so a linked partner stands in at least T of a set's inverted lists. Inside a
task, :func:`occurrence_links` merges the short lists, keeps the members that
occur often enough, and looks those up in the long lists by binary search (the
DivideSkip division of the lists). Spark brings the sets that can link
together:

1. One pass over the texts gives each document the digest of its shingle set
   and a sketch, its 32 smallest shingle hashes. Equal sets go on as one.
2. Sets of whose sketch too little occurs in any other set are done.
3. The others meet in the lists of their 16 smallest hashes, where the search
   runs on sketches; its links form families of loosely similar sets.
4. Within each family the search runs on the whole shingle sets and the exact
   threshold, and its links form the components.

Steps 2 and 3 rely on the random order of hashes. A pair at the threshold
shares each of the smallest hashes with a chance of 0.8, so it is missed with
a chance below 1e-9; pairs of sets with up to 16 shingles are never missed.
Large lists and families are cut into blocks, and every two blocks meet in a
task of their own, so no task holds an unbounded group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.components import components
from adsentry.llm.shingles import shingle_sets
from adsentry.llm.tables import groups, materialize, unused_name
from adsentry.sources.tables import read_table

SKETCH = 32
LISTS = 16
# Common sketch values that two linked sets have, but for a chance of 1e-10.
SKETCH_OVERLAP = 9
# Cost of one step of a binary probe against merging one list entry; it decides
# how many lists count as long.
PROBE_COST = 1.0
# Shingle hashes held by one block of a list or family (8 bytes each).
BLOCK_VALUES = 1_000_000


def required_overlap(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    """Least intersection of sets of sizes a and b with 100 * i >= 80 * union."""
    return (4 * (a + b) + 8) // 9


def _loose_overlap(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | int:
    return np.minimum(SKETCH_OVERLAP, (4 * np.maximum(a, b) + 4) // 5)


def occurrence_links(
    values: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    overlap: Callable[[np.ndarray | int, np.ndarray | int], np.ndarray | int],
) -> np.ndarray:
    """The first member of each set's component under links of enough overlap.

    ``values`` holds the sets one after another (ascending, distinct), set i
    from ``starts[i]``; ``sizes`` are the sizes that ``overlap`` judges. A set
    is searched only for partners outside its component so far, which keeps a
    large group of near copies almost linear.
    """
    m = len(starts) - 1
    owner = np.repeat(np.arange(m), np.diff(starts))
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    list_at = np.flatnonzero(new)
    list_of = np.empty(len(values), np.int64)
    list_of[order] = np.cumsum(new) - 1
    length = np.diff(np.append(list_at, len(values)))
    members = owner[order]
    postings = (np.cumsum(new) - 1) * m + members  # ascending: list, then set
    root = np.arange(m)
    for x in range(1, m):
        lists = list_of[starts[x] : starts[x + 1]]
        lists = lists[length[lists] > 1]
        # No partner is smaller than 80 % of this set.
        least = int(overlap(sizes[x], (4 * sizes[x] + 4) // 5))
        if len(lists) < least:
            continue
        lists = lists[np.argsort(length[lists], kind="stable")]
        n_long = min(least - 1, int(least / (PROBE_COST * np.log2(length[lists[-1]]) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        counts = length[short]
        skip = np.repeat(list_at[short] - np.cumsum(counts) + counts, counts)
        seen = np.bincount(members[skip + np.arange(len(skip))], minlength=m)[:x]
        found = np.flatnonzero((seen + n_long >= overlap(sizes[x], sizes[:x])) & (root[:x] != root[x]))
        if not len(found):
            continue
        hits = seen[found]
        if n_long:
            wanted = long[None, :] * m + found[:, None]
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            hits = hits + (postings[at] == wanted).sum(axis=1)
        for r in np.unique(root[found[hits >= overlap(sizes[x], sizes[found])]]):
            low, high = sorted((int(r), int(root[x])))
            root[root == high] = low
    return root


def _block_links(
    batches: Iterable[pa.RecordBatch], overlap: Callable[[np.ndarray | int, np.ndarray | int], np.ndarray | int]
) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of each block's sets to the first set of their component."""
    for block in groups(batches, "block"):
        if block.num_rows < 2:
            continue
        sets = block.column("hashes").combine_chunks()
        starts = sets.offsets.to_numpy()
        values = sets.values.to_numpy()[: starts[-1]].view(np.uint64)
        root = occurrence_links(values[starts[0] :], starts - starts[0], block.column("size").to_numpy(), overlap)
        linked = np.flatnonzero(root != np.arange(len(root)))
        if len(linked):
            keys = block.column("set_key").combine_chunks()
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(linked)), keys.take(pa.array(root[linked]))], ["a", "b"])


def links_within(members: DataFrame, overlap: Callable[..., np.ndarray | int]) -> DataFrame:
    """Links between sets of the same ``meeting``; columns as in ``members``.

    ``members``: meeting, set_key, size, hashes. A meeting larger than a block
    is cut into c parts, and each two parts meet in one block.
    """
    parts = members.groupBy("meeting").agg(
        F.count("*").alias("n"), F.ceil(F.sum(F.size("hashes")) / BLOCK_VALUES).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("set_key"), "parts").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (
        members.join(parts.where("n > 1").drop("n"), "meeting")
        .withColumn("part", part)
        .withColumn("other", other)
        .select(
            F.xxhash64("meeting", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
            "set_key", F.col("size").cast("long").alias("size"), "hashes",
        )
    )
    return (
        blocks.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(lambda batches: _block_links(batches, overlap), "a binary, b binary")
    )


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            sketches.append(found[:SKETCH].view(np.int64))
        starts = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
        flat = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(pa.array(starts), pa.array(flat)),
            ],
            ["doc_id", "n_shingles", "set_key", "sketch"],
        )


def _whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows' shingle sets; rows whose text is not the wanted set are left out."""
    for batch in batches:
        keep, sets = [], []
        wanted = batch.column("set_key").to_pylist()
        for i, found in enumerate(shingle_sets(batch.column("text"))):
            if hashlib.blake2b(found.tobytes(), digest_size=16).digest() == wanted[i]:
                keep.append(i)
                sets.append(found.view(np.int64))
        starts = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        rows = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("meeting"), rows.column("set_key"), pa.array(np.diff(starts).astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64))),
            ],
            ["meeting", "set_key", "size", "hashes"],
        )


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach, itself included.
    A null or wordless text has no shingles and is its own component. Rows
    with the same doc_id are judged each by its own text; other columns are
    ignored. An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = materialize(
        documents.mapInArrow(_sketches, "doc_id long, n_shingles long, set_key binary, sketch array<long>"), "sketches"
    )
    sets = features.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")
    )
    values = sets.select("set_key", "size", F.explode("sketch").alias("value"))
    common = values.groupBy("value").count().where("count > 1").select("value")
    enough = F.least(F.lit(SKETCH_OVERLAP), F.ceil(F.col("size") * 4 / 5))
    resembling = (
        values.join(common, "value").groupBy("set_key", "size").count().where(F.col("count") >= enough).select("set_key")
    )
    candidates = materialize(sets.join(resembling, "set_key"), "candidates")

    meetings = candidates.select(
        F.explode(F.slice("sketch", 1, LISTS)).alias("meeting"), "set_key", "size", F.col("sketch").alias("hashes")
    )
    families = components(links_within(meetings, _loose_overlap)).select(
        F.col("node").alias("set_key"), F.xxhash64("root").alias("meeting")
    )
    members = candidates.select("set_key", "doc_id").join(families, "set_key")
    whole = documents.join(members.withColumnRenamed("doc_id", "first_id"), F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "meeting", "set_key", "text"
    ).mapInArrow(
        _whole_sets, "meeting long, set_key binary, size long, hashes array<long>"
    )
    linked = components(links_within(materialize(whole.dropDuplicates(["set_key"]), "family_sets"), required_overlap))

    placed = features.join(linked.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_key")).alias("root")
    )
    lowest = placed.where("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("n")
    )
    return placed.join(lowest.where("n > 1").drop("n"), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each component: that with the smallest doc_id.

    Exact repeats of a row count once. Texts without words have no duplicates
    and all stay. Columns stay as they are.
    """
    name = unused_name(documents, "kept")
    keep = near_duplicate_components(documents).where("component_id <=> doc_id").select(F.col("doc_id").alias(name))
    kept = documents.join(keep.distinct(), F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: doc_id, n_shingles, component_id."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))
