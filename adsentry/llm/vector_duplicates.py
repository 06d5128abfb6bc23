"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

Two vectors link when their cosine is at least ``threshold``. Each vector is
rotated at random and kept as the signs of its components, its code, with a
correction factor: the cosine between the vector and its code. Divided by that
factor, the product of a code with another rotated vector estimates their
cosine without bias, and the factor also bounds the error. Only pairs that can
reach the threshold within that bound are computed again from the full vectors
in double precision, so no reported link is below it.

Spark brings together the vectors to compare. In each of several tables they
are dealt into buckets by the signs of a few random projections; the number of
projections grows with the logarithm of the number of vectors, so buckets stay
small, and the number of tables follows from it: a pair right at the threshold
shares a bucket with a chance of at least ``1 - MISS``, a closer pair with a
higher one. Up to ``BUCKET`` vectors, all meet in one bucket and none is missed.

Equal vectors go as one. Large buckets are cut into parts, and each two parts
meet in a task of their own, which sends on a count per vector and one link per
member of a group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.components import components
from adsentry.llm.tables import groups, materialize
from adsentry.sources.tables import read_table

THRESHOLD = 0.95
# Chance to miss a pair right at the threshold.
MISS = 1e-3
# Vectors in a bucket of unrelated vectors, and in one part of a larger bucket.
BUCKET = 4096
# Standard deviations of the estimate that count as possible.
DEVIATIONS = 5.0
# Shorter vectors are padded: their codes would be too coarse.
CODE_BITS = 64
# Vectors compared at once with those of a part.
ROWS = 512


@lru_cache(maxsize=8)
def _directions(count: int, size: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((count, size))


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors with ``size`` components into those of a code."""
    bits = max(CODE_BITS, size)
    return np.linalg.qr(_directions(bits, bits, 1))[0][:size].astype(np.float32)


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and small ones in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def n_tables(projections: int, threshold: float) -> int:
    """Tables in which a pair at the threshold shares a bucket but for a chance of ``MISS``."""
    same_side = 1 - np.arccos(min(1.0, threshold)) / np.pi
    together = same_side**projections
    return 1 if together > 1 - MISS else int(np.ceil(np.log(MISS) / np.log1p(-together)))


def _coded(batches: Iterable[pa.RecordBatch], projections: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Code, correction factor and buckets of every vector."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            rows = batch.filter(pa.array(sizes == size))
            vectors = unit_vectors(rows.column("vector"))
            turned = vectors.astype(np.float32) @ rotation(size)
            factors = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
            sides = (vectors @ _directions(projections * tables, size, 2).T > 0).reshape(len(vectors), tables, projections)
            buckets = (sides @ (1 << np.arange(projections))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("key"), rows.column("vector"), rows.column("copies"),
                    pa.array([code.tobytes() for code in np.packbits(turned > 0, axis=1)], pa.binary()),
                    pa.array(factors.astype(np.float32)), pa.array(list(buckets), pa.list_(pa.int32())),
                ],
                ["key", "vector", "copies", "code", "factor", "buckets"],
            )


class _Part:
    """Vectors of one part of a bucket, with all that comparing them takes."""

    def __init__(self, rows: pa.Table):
        self.vectors = unit_vectors(rows.column("vector").combine_chunks())
        bits = max(CODE_BITS, self.vectors.shape[1])
        codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(self.vectors), -1)
        signs = np.unpackbits(codes, axis=1)[:, :bits].astype(np.float32) * 2 - 1
        factor = rows.column("factor").to_numpy().astype(np.float32)
        self.estimators = (signs / (np.sqrt(bits) * factor[:, None])).T
        self.spread = np.sqrt(np.maximum(0, 1 - factor**2)) / (factor * np.sqrt(bits - 1))
        self.keys = rows.column("key").combine_chunks()
        self.copies = rows.column("copies").to_numpy()
        self.buckets = np.array(rows.column("buckets").to_pylist(), np.int32)


def linked_pairs(a: _Part, b: _Part, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in both parts of all pairs with a cosine of at least ``threshold``."""
    # A pair at the threshold differs by this much from the code's own vector.
    least = threshold - DEVIATIONS * b.spread * np.sqrt(1 - threshold**2) - 1e-4
    turn = rotation(a.vectors.shape[1])
    for first in range(0, len(a.vectors), ROWS):
        rows = a.vectors[first : first + ROWS]
        possible = rows.astype(np.float32) @ turn @ b.estimators >= least
        if a is b:
            possible &= np.arange(len(b.vectors)) > np.arange(first, first + len(rows))[:, None]
        i, j = np.nonzero(possible)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            near = np.einsum("ij,ij->i", rows[x], b.vectors[y]) >= threshold
            yield x[near] + first, y[near]


def _found(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Per block and vector with links: how many, and one vector of its group."""
    for block in groups(batches, "block"):
        part = block.column("part").to_numpy()
        low, high = int(part.min()), int(part.max())
        if low == high and block.column("alone")[0].as_py() is False:
            continue
        table = block.column("table")[0].as_py()
        a = _Part(block.filter(pa.array(part == low)))
        b = a if low == high else _Part(block.filter(pa.array(part == high)))
        shift = 0 if a is b else len(a.keys)
        total = shift + len(b.keys)
        count, root = np.zeros(total, np.int64), np.arange(total)
        for i, j in linked_pairs(a, b, threshold):
            # A pair that met in an earlier table has been counted there.
            new = ~(a.buckets[i, :table] == b.buckets[j, :table]).any(axis=1)
            count += np.bincount(i[new], b.copies[j[new]], total).astype(np.int64)
            count += np.bincount(j[new] + shift, a.copies[i[new]], total).astype(np.int64)
            _join(root, i, j + shift)
        linked = np.flatnonzero((count > 0) | (root != np.arange(total)))
        keys = a.keys if a is b else pa.concat_arrays([a.keys, b.keys])
        if len(linked):
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(linked)), keys.take(pa.array(root[linked])), pa.array(count[linked])], ["a", "b", "n"]
            )


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions the smallest position of their group."""
    while len(i):
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low != high
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id that links reach, itself included, and ``kept`` marks the
    row with that id. Vectors that are null, empty, zero or hold nulls or
    non-finite numbers link with nothing, nor do vectors of different lengths.
    Repeated rows count as rows of their own; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.coalesce(F.forall("vector", number) & F.exists("vector", lambda x: x != 0), F.lit(False))
    # 0.0 and -0.0 are equal, but not their bytes.
    vector = F.when(sound, F.transform("vector", lambda x: x + F.lit(0).cast("float")))
    rows = materialize(rows.select("vec_id", vector.alias("vector")).withColumn(
        "key", F.when(F.col("vector").isNotNull(), F.sha2(F.to_json("vector"), 256))
    ), "vectors")
    distinct = rows.where("vector is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    projections = max(0, int(np.ceil(np.log2(max(1, rows.count()) / BUCKET))))
    tables = n_tables(projections, threshold)
    coded = materialize(
        distinct.select("key", "vector", "copies").mapInArrow(
            lambda batches: _coded(batches, projections, tables),
            f"key string, vector {rows.schema['vector'].dataType.simpleString()}, copies long, code binary, factor float, buckets array<int>",
        ),
        "codes",
    )
    members = coded.select("*", F.posexplode("buckets").alias("table", "bucket")).withColumn("size", F.size("vector"))
    place = ["table", "bucket", "size"]
    parts = coded.select(F.posexplode("buckets").alias("table", "bucket"), F.size("vector").alias("size")).groupBy(*place).agg(
        F.count("*").alias("n")
    ).where("n > 1").select(*place, F.ceil(F.col("n") / BUCKET).cast("int").alias("parts"))
    blocks = (
        members.join(parts, place)
        .withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64(*place, F.least("part", "other"), F.greatest("part", "other")).alias("block"), "table", "part",
            (F.col("part") == F.col("other")).alias("alone"), "key", "vector", "copies", "code", "factor", "buckets",
        )
    )
    found = materialize(
        blocks.repartition("block").sortWithinPartitions("block").mapInArrow(
            lambda batches: _found(batches, threshold), "a string, b string, n long"
        ),
        "vector_links",
    )
    groups_of = components(found.select("a", "b")).select(F.col("node").alias("key"), "root")
    linked = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    classes = distinct.select("key", "copies").join(linked, "key", "left").join(groups_of, "key", "left").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "key").alias("root")
    )
    placed = rows.join(classes, "key", "left").select("vec_id", "n_links", F.when(F.col("n_links") > 0, F.col("root")).alias("root"))
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("lowest"))
    component = F.coalesce("lowest", "vec_id")
    return placed.join(lowest, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings``: vec_id, n_links, component_id, kept."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
