"""Event predicates and the arithmetic of rates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types are matched exactly: other spellings, case variants and nulls
# are neither clicks nor displays.
CLICK = "click"
DISPLAY = "display"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_click(event_type: str | Column = "event_type") -> Column:
    return _col(event_type) == F.lit(CLICK)


def is_display(event_type: str | Column = "event_type") -> Column:
    return _col(event_type) == F.lit(DISPLAY)


def filter_event_type(df, event_type: str, column: str = "event_type"):
    """Rows whose event type is exactly ``event_type`` (case-sensitive)."""
    return df.where(F.col(column) == F.lit(event_type))


def count_clicks(event_type: str | Column = "event_type") -> Column:
    return F.count_if(is_click(event_type))


def count_displays(event_type: str | Column = "event_type") -> Column:
    return F.count_if(is_display(event_type))


def ctr_percent(clicks: str | Column, displays: str | Column) -> Column:
    """Clicks per hundred displays, rounded half-even to 4 places; null without displays."""
    return F.bround(F.try_divide(_col(clicks) * F.lit(100.0), _col(displays)), 4)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """A plain fraction, null when the denominator is zero."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, microseconds kept, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def int_div(numerator: Column, denominator: int) -> Column:
    """Floor division of a whole number by a positive constant."""
    return F.floor(numerator / F.lit(float(denominator))).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000.0)).cast("int")
    return F.date_from_unix_date(days)
