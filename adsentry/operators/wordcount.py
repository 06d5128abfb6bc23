"""Word counts over lines of text: split on single spaces (case and
punctuation kept), or through the registered ``split_words`` table function
(lower-cased, split on non-word characters).

Counting is one aggregation on the token; its partial stage folds the heavy
head of a skewed word distribution before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.functions import space_tokens, word_tokens
from adsentry.functions.text import word_tokens_sql

# Name under which the word-splitting table function is registered.
SPLIT_WORDS_FUNCTION = "split_words"


def space_words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per space-separated token; empty lines give none."""
    return lines.where(F.length(value_col) > 0).select(F.explode(space_tokens(value_col)).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of each space-separated token over all lines."""
    return space_words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def split_words(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per lower-cased word token: line id, 0-based position, word."""
    return lines.select(
        id_col, F.posexplode(word_tokens(value_col)).alias("position", "word")
    ).select(id_col, F.col("position").cast("int").alias("position"), "word")


def register_split_words(spark: SparkSession, name: str = SPLIT_WORDS_FUNCTION) -> str:
    """Register the word splitter as a SQL table function and return its name.

    The function is defined in SQL, so calls stay JVM-side:
    ``SELECT w.word FROM t, LATERAL split_words(t.value) w``.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING)
        RETURNS TABLE (position INT, word STRING)
        RETURN SELECT CAST(pos AS INT) AS position, col AS word
               FROM (SELECT posexplode({word_tokens_sql('line')}))
        """
    )
    return name


def sql_word_count(spark: SparkSession, lines_view: str, value_col: str = "value") -> DataFrame:
    """Word count in SQL through the registered table function."""
    name = register_split_words(spark)
    return spark.sql(
        f"SELECT w.word AS word, count(*) AS count FROM {lines_view} t, LATERAL {name}(t.{value_col}) w GROUP BY w.word"
    )


# Reference SQL (DuckDB, over a view named ``text_lines``) for the tests.
# DuckDB's string_split keeps trailing empty tokens, so they are trimmed first.
WORD_COUNT_SQL = r"""
WITH t AS (SELECT value, regexp_replace(value, ' +$', '') AS s FROM text_lines WHERE length(value) > 0)
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(s, ' ')) AS word FROM t WHERE s <> '')
GROUP BY word
"""

SPLIT_WORDS_SQL = r"""
WITH t AS (SELECT line_id, lower(value) AS v FROM text_lines),
s AS (SELECT line_id, v, regexp_replace(v, '[^a-zA-Z0-9_]+$', '') AS st FROM t),
tok AS (
  SELECT line_id, CASE WHEN v = '' THEN [''] WHEN st = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(st, '[^a-zA-Z0-9_]+') END AS words
  FROM s
)
SELECT line_id, (i - 1)::INTEGER AS position, words[i] AS word
FROM tok, range(1, len(words) + 1) r(i)
"""

WORD_COUNT_SQL_FUNCTION_SQL = f"""
SELECT word, count(*) AS count FROM ({SPLIT_WORDS_SQL}) GROUP BY word
"""
