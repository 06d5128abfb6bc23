"""Number formatting for the alert log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fraction digits tried when looking for the shortest decimal form.
_MAX_FRACTION_DIGITS = 30


def shortest_double_text(value: Column) -> Column:
    """The shortest plain decimal that reads back to the same double.

    At least one fractional digit is printed (``2.0``, ``1.3333333333333333``,
    ``0.0005``). The form with the fewest fraction digits whose half-even
    rounding equals the value is the shortest round-tripping decimal, so each
    candidate width is tried in turn; values needing more digits than that
    (or infinities and NaN) fall back to Spark's own text.
    """
    candidates = []
    for digits in range(_MAX_FRACTION_DIGITS + 1):
        rounded = F.bround(value, digits)
        text = rounded.cast(f"decimal(38,{digits})").cast("string")
        if digits == 0:
            text = F.concat(text, F.lit(".0"))
        candidates.append(F.when(rounded == value, text))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(*candidates, value.cast("string"))
    )
