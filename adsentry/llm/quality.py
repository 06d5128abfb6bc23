"""Quality filter by importance resampling.

Two generative models over hashed words and word pairs are compared: one of
target text (labelled good and not toxic), one of all raw text. Each says how
likely a text is to hold an n-gram. The log ratio of the two, summed over a
text's distinct n-grams, is the log importance weight of the text; n-grams
whose ratio could be chance count as equal in both. Adding Gumbel noise to the
weights and keeping the largest sums draws texts without replacement in
proportion to their weights.

The raw model covers all texts. The target model is fitted on at most about
``TARGET_ROWS`` labelled rows, whose ids are the only thing that is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.shingles import blocks, runs, utf8, words
from adsentry.llm.tables import materialize
from adsentry.sources.tables import read_table

FEATURE_BITS = 20
TARGET_ROWS = 20_000
# Standard deviations from equal use at which a ratio counts as real.
MIN_DEVIATION = 4.0


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, its distinct hashed words and word pairs."""
    data, starts = utf8(texts)
    shift = np.uint64(64 - FEATURE_BITS)
    for a, b in blocks(starts):
        single, _, _, at = words(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        pairs = runs(single, 2)
        for i in range(b - a):
            found = (single[at[i] : at[i + 1]], pairs[at[i] : max(at[i], at[i + 1] - 1)])
            yield np.unique((np.concatenate(found) >> shift).astype(np.int64))


def _usage(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of this task's texts, and of its target texts, hold each feature."""
    raw, target = np.zeros(1 << FEATURE_BITS, np.int64), np.zeros(1 << FEATURE_BITS, np.int64)
    for batch in batches:
        wanted = batch.column("target").to_pylist()
        for i, found in enumerate(text_features(batch.column("text"))):
            raw[found] += 1
            if wanted[i]:
                target[found] += 1
    at = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(raw[at]), pa.array(target[at])], ["feature", "raw", "target"])


def log_ratios(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of target to raw use for every feature; ``target`` holds doc_id."""
    chosen = target.select(F.col("doc_id").alias("_target")).where("_target is not null").distinct()
    n = chosen.count()
    sample = F.pmod(F.xxhash64("_target"), F.lit(1_000_003)) < int(1_000_003 * min(1.0, TARGET_ROWS / max(1, n)))
    marked = materialize(
        documents.join(F.broadcast(chosen.where(sample)), documents["doc_id"] == F.col("_target"), "left")
        .select("text", F.col("_target").isNotNull().alias("target"))
        .mapInArrow(_usage, "feature long, raw long, target long")
        .groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")),
        "usage",
    )
    totals = documents.join(F.broadcast(chosen.where(sample)), documents["doc_id"] == F.col("_target"), "left").agg(
        F.count("*").alias("raw"), F.count("_target").alias("target")
    ).first()
    out = np.zeros(1 << FEATURE_BITS)
    expected = F.col("raw") * (totals["target"] / max(1, totals["raw"]))
    real = F.pow(F.col("target") - expected, F.lit(2)) >= MIN_DEVIATION**2 * (expected + 1)
    for r in marked.where(real).select("feature", F.log((F.col("target") + 1) / (expected + 1)).alias("ratio")).collect():
        out[r["feature"]] = r["ratio"]
    return out


def with_log_weight(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``; a null or wordless text has weight 0 on the log scale."""
    at = np.flatnonzero(ratios)
    values = ratios[at]

    def weigh(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << FEATURE_BITS)
        table[at] = values
        return pa.array([float(table[found].sum()) for found in text_features(texts)], pa.float64())

    return documents.withColumn("log_weight", F.arrow_udf(weigh, "double")(F.col("text").cast("string")))


def largest(rows: DataFrame, column: str, share: float) -> DataFrame:
    """Exactly the given share of rows with the largest values.

    A quantile sketch brackets the border; only rows inside the bracket, a few
    in a thousand, are ranked one by one.
    """
    total = rows.count()
    keep = round(total * share)
    if keep >= total or not total:
        return rows
    below = 1 - share
    low, high = rows.approxQuantile(column, [max(0.0, below - 0.002), min(1.0, below + 0.002)], 0.001)
    above = rows.where(F.col(column) > high)
    border = rows.where(F.col(column).between(low, high))
    return above.unionByName(border.orderBy(F.desc(column)).limit(max(0, keep - above.count())))


def resample(documents: DataFrame, target: DataFrame, share: float, seed: int = 7) -> DataFrame:
    """Draw a share of ``documents`` (doc_id, text) by importance: doc_id and log_weight of those kept.

    The noise depends on doc_id, text and seed, so a rerun draws the same rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = materialize(
        with_log_weight(documents.withColumn("noise", -F.log(-F.log(uniform))), log_ratios(documents, target))
        .select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("key")),
        "weights",
    )
    return largest(weighed, "key", share).select("doc_id", "log_weight")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ``documents`` towards labelled good text; the share kept is that of good labels."""
    labels = read_table(spark, data_dir, "labels")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    share = labels.where("quality is not null").agg(F.avg(good.cast("double"))).first()[0]
    return resample(read_table(spark, data_dir, "documents"), labels.where(good), 1.0 if share is None else share)
