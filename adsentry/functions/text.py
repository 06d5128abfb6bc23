"""Tokenizers with the splitting rules of the word-count jobs.

Both tokenizers split the way Java's ``String.split`` does: trailing empty
tokens are dropped, a leading empty token is kept, an empty input gives one
empty token, and a non-empty input made only of separators gives none.
Spark's ``split`` keeps trailing empty strings, so trailing separators are
trimmed before splitting (by ``rtrim``: a pattern anchored at the end would try
every separator of a long run anew).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single space (U+0020): the separator of the batch and streaming word counts.
SPACE = " "
# A run of anything but an ASCII letter, digit or underscore: the separator of
# the registered word-splitting table function.
WORD_SEPARATORS = "[^a-zA-Z0-9_]+"


def split_dropping_trailing_empty(text: Column, separator: str) -> Column:
    """``ARRAY<STRING>`` of the tokens of ``text`` between single characters
    ``separator`` (a space or a comma), under Java split rules."""
    stripped = F.rtrim(text, F.lit(separator))
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def space_tokens(text: str | Column) -> Column:
    """Tokens split at every single space; case and punctuation kept."""
    column = F.col(text) if isinstance(text, str) else text
    return split_dropping_trailing_empty(column, SPACE)


def word_tokens(text: str | Column) -> Column:
    """Lower-cased tokens split at every run of non-word characters.

    Each run becomes one space first, which takes time in proportion to the
    text however long its runs are.
    """
    column = F.col(text) if isinstance(text, str) else text
    return space_tokens(F.regexp_replace(F.lower(column), WORD_SEPARATORS, SPACE))


def word_tokens_sql(text_sql: str) -> str:
    """The SQL form of :func:`word_tokens` over a SQL expression."""
    spaced = f"regexp_replace(lower({text_sql}), '{WORD_SEPARATORS}', ' ')"
    return (
        f"CASE WHEN {spaced} = '' THEN array('') "
        f"WHEN rtrim({spaced}) = '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split(rtrim({spaced}), ' ', -1) END"
    )
