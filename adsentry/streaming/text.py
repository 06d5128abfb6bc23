"""Running word counts over a text stream.

Both jobs keep one count per word in the state store (update mode) and commit
each micro-batch's changed counts under its batch id. The current count of a
word is its value in the latest batch that changed it, which is how a keyed
upsert replaces a retraction followed by an addition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.operators.wordcount import register_split_words, space_words
from adsentry.sinks.tables import commit_batch, read_commits


def _run_updates(counts: DataFrame, root: str, bounded: bool):
    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch id comes back as a partition column of the updates folder.
        commit_batch(batch, f"{root}/updates/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if not bounded:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return f"{root}/updates"


def current_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The latest committed count of every word (none before the first batch)."""
    updates = read_commits(spark, updates_dir, "word STRING, count BIGINT, batch_id INT")
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def run_word_count_stream(lines_stream: DataFrame, root: str, value_col: str = "value", bounded: bool = True):
    """Space-separated word count over a stream of lines."""
    counts = space_words(lines_stream, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _run_updates(counts, root, bounded)


def run_sql_word_count_stream(
    spark: SparkSession, lines_stream: DataFrame, root: str, view: str = "text_line_stream",
    value_col: str = "value", bounded: bool = True,
):
    """The SQL word count with the registered ``split_words`` table function."""
    lines_stream.createOrReplaceTempView(view)
    name = register_split_words(spark)
    counts = spark.sql(
        f"SELECT w.word AS word, count(*) AS count FROM {view} t, LATERAL {name}(t.{value_col}) w GROUP BY w.word"
    )
    return _run_updates(counts, root, bounded)
