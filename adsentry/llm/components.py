"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.llm.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``root``) per node of ``links`` (``a``, ``b``).

    Every round merges each node into the neighbour (or itself) that comes
    first in a fresh random order, which shrinks chains and stars alike by a
    constant factor, until no link is left. Nodes move only as aggregates and
    joins; no neighbour list is ever gathered.
    """
    links = materialize(links.where("a <> b").distinct(), "links")
    found = None
    step = 0
    while not links.isEmpty():
        step += 1
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(step)).alias("h"), F.col(c).alias("to"))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = ends.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            F.col("a").alias("node"), F.least("best", rank("a"))["to"].alias("to")
        )
        moves = materialize(moves, "moves")
        links = materialize(
            links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
            .where("c <> d")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
            .distinct(),
            "links",
        )
        if found is None:
            found = moves.select("node", F.col("to").alias("root"))
        else:
            found = found.join(moves.select(F.col("node").alias("root"), "to"), "root", "left").select(
                "node", F.coalesce("to", "root").alias("root")
            )
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if found is None else found
