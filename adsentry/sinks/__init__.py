"""Table writers: new tables, idempotent per-batch commits and keyed upserts."""

from adsentry.sinks.tables import append_text_log, commit_batch, upsert_by_key, write_new_table

__all__ = ["append_text_log", "commit_batch", "upsert_by_key", "write_new_table"]
