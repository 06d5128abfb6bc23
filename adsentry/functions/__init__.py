"""Column expressions shared across the package. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from adsentry.functions.events import (
    CLICK,
    DISPLAY,
    count_clicks,
    count_displays,
    ctr_percent,
    filter_event_type,
    int_div,
    is_click,
    is_display,
    ratio,
    seconds_between,
    utc_date,
)
from adsentry.functions.formatting import shortest_double_text
from adsentry.functions.text import (
    SPACE,
    WORD_SEPARATORS,
    space_tokens,
    split_dropping_trailing_empty,
    word_tokens,
)

__all__ = [
    "CLICK",
    "DISPLAY",
    "SPACE",
    "WORD_SEPARATORS",
    "count_clicks",
    "count_displays",
    "ctr_percent",
    "filter_event_type",
    "int_div",
    "is_click",
    "is_display",
    "ratio",
    "seconds_between",
    "shortest_double_text",
    "space_tokens",
    "split_dropping_trailing_empty",
    "utc_date",
    "word_tokens",
]
