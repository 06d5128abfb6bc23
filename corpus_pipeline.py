"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, data_dir), works on all that the stage before
it kept, and is written as Parquet before the next one reads it:

1. language: documents in no known language go.
2. near duplicates: one document of each group of near copies stays.
3. repeated passages: all but the first occurrence are cut out of the texts.
4. benchmark leaks: documents that hold a benchmark item go.
5. tokens: texts are encoded, and decoded again for a check by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm import bpe, decontamination, jaccard_join, language_id, line_dedup
from adsentry.llm.tables import materialize
from adsentry.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language_id.in_known_language(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The column n_chars follows the shortened text."""
    cut = line_dedup.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encode_and_decode(docs, bpe.read_spec())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns them with token_ids and decoded."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
