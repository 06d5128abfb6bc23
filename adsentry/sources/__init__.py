"""Table readers, the broker-message decoder and the activity-log loader."""

from adsentry.sources.activity_log import load_activity_log, read_activity_log
from adsentry.sources.tables import (
    ACTIVITY_COLUMNS,
    read_activities,
    read_raw_messages,
    read_stat_documents,
    read_table,
    read_text_lines,
    stream_table,
)

__all__ = [
    "ACTIVITY_COLUMNS",
    "load_activity_log",
    "read_activities",
    "read_activity_log",
    "read_raw_messages",
    "read_stat_documents",
    "read_table",
    "read_text_lines",
    "stream_table",
]
