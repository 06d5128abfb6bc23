"""Uniform shuffle of a table into shards of exact size.

Rows first fall into cells by a hash. A communication matrix then says how
many rows of each cell go to each shard; it is drawn from the multivariate
hypergeometric distribution, as if all rows were dealt from one well-shuffled
deck, so every way to fill the shards is equally likely and the shard sizes are
exact. Each cell deals its rows out in a random order of its own, and each
shard puts what it receives into a new random order.

Only DataFrame functions touch the rows. The driver sees one count per cell
and draws the matrix. No step gathers a whole shard: the order inside a shard
comes from random ranges, numbered range by range.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsentry.llm.tables import materialize
from adsentry.sources.tables import read_table

SHARDS = 24
# Rows that one task orders at a time, about.
ROWS_PER_CELL = 20_000
# Rows of the communication matrix; beyond, cells take more rows.
MAX_CELLS = 10_000


def communication_matrix(cells: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that go from each cell to each shard; shard sizes differ by at most one."""
    total = sum(cells)
    room = np.full(shards, total // shards, np.int64)
    room[: total % shards] += 1
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(cells), shards), np.int64)
    for i, n in enumerate(cells):
        matrix[i] = draw.multivariate_hypergeometric(room, n, method="marginals")
        room -= matrix[i]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard).

    The placement depends on the rows' values, their number and the seed, not
    on how the table is stored. Repeated rows are dealt like any others; nulls
    are values like any others. An empty table stays empty. An existing column
    ``shard`` or ``slot`` is replaced.
    """
    rows = rows.drop("shard", "slot")
    own = rows.columns
    spark = rows.sparkSession
    cells = min(MAX_CELLS, max(1, -(-rows.count() // ROWS_PER_CELL)))
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in own])
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), key.alias("key")).withColumn(
        "cell", F.pmod("key", F.lit(cells)).cast("int")
    )
    counts = {r["cell"]: r["count"] for r in keyed.groupBy("cell").count().collect()}
    order = sorted(counts)
    ends = np.cumsum(communication_matrix([counts[c] for c in order], shards, seed), axis=1).tolist()
    matrix = spark.range(1).select(
        F.inline(F.from_json(
            F.lit(json.dumps([{"cell": c, "ends": e} for c, e in zip(order, ends)])),
            "array<struct<cell:int,ends:array<bigint>>>",
        ))
    )
    dealt = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("key", F.lit(seed + 1)), "key"))
    placed = materialize(
        keyed.withColumn("dealt", dealt)
        .join(matrix, "cell")
        .select(
            "row", "key",
            F.size(F.filter("ends", lambda end: end < F.col("dealt"))).alias("shard"),
            F.xxhash64("key", F.lit(seed + 2)).alias("place"),
        )
        .withColumn("range", F.shiftrightunsigned("place", 40) * max(1, cells // shards + 1) / (1 << 24))
        .withColumn("range", F.col("range").cast("int")),
        "shards",
    )
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "range").agg(F.count("*").alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    # The place is ordered as an unsigned number, as the ranges are.
    inside = Window.partitionBy("shard", "range").orderBy(F.shiftrightunsigned("place", 1), "key")
    return (
        placed.withColumn("number", F.row_number().over(inside))
        .join(offsets, ["shard", "range"])
        .select("row.*", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document into 24 shards whose row counts differ by at most one.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law,
    shard, slot and grown_shard (always null: this law has no stable growth).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return shuffle_into_shards(materialize(sized, "document_sizes")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
