"""Jobs over the broker records (``raw_messages``) and the text lines
(``text_lines``), batch and streaming.

Streaming jobs replay the stored table as a file stream. Their state, sinks
and checkpoint live in a folder keyed by the input and the code, so running a
job again resumes from its checkpoint and returns the same final result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from adsentry.operators import dedupe, lateness, wordcount
from adsentry.operators.detector import detector_sql
from adsentry.operators.documents import message_document_id, stat_documents
from adsentry.sources import wire
from adsentry.sources.activity_log import load_activity_log
from adsentry.sinks.tables import commit_batch, read_commits, write_new_table
from adsentry.sources.tables import read_raw_messages, read_text_lines, stream_table, table_path
from adsentry.storage import input_digest, run_dir, state_dir
from adsentry.streaming import detector as stream_detector
from adsentry.streaming import slices
from adsentry.streaming.blocking import read_judged_messages, run_blocking_stream
from adsentry.streaming.raw import (
    read_archive_ledger,
    read_raw_index,
    run_activity_log_archive,
    run_console_echo,
    run_raw_event_indexing,
)
from adsentry.streaming.text import current_counts, run_sql_word_count_stream, run_word_count_stream

log = logging.getLogger(__name__)

# Whether raw values are also printed.
ECHO_SETTING = "spark.adsentry.echo"
# Files that jobs without windows read in one micro-batch.
MICRO_BATCH_BYTES = 64 << 30

STREAM_DOCUMENT_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, doc_id STRING, timestamp TIMESTAMP, eventType STRING, uid STRING, "
    "ip STRING, impressionId STRING, numIpByUid INT, reactionTime DOUBLE, numClicks INT"
)
LOADED_COLUMNS = ["topic", "partition", "offset", "event_type", "uid", "event_time", "ip", "impression_id"]


def decode_activity_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records decoded into typed activities, with broker coordinates.

    The refused records are written to a new quarantine table (with their
    first reason) before the accepted rows are returned.
    """
    parsed = wire.parse_messages(read_raw_messages(spark, data_dir))
    quarantine = write_new_table(wire.rejected_messages(parsed), run_dir(spark, "quarantine", data_dir))
    log.info("quarantined records written to %s", quarantine)
    return wire.accepted_messages(parsed)


def rejected_activity_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records that break the wire format, with the first reason."""
    return wire.rejected_activity_messages(read_raw_messages(spark, data_dir))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused broker records per topic and reason."""
    return wire.rejection_summary(wire.parse_messages(read_raw_messages(spark, data_dir)))


def partition_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker lag of accepted messages per topic partition."""
    return lateness.partition_lag_profile(wire.decode_activity_messages(read_raw_messages(spark, data_dir)))


def _load_log(spark: SparkSession, data_dir: str, strict: bool) -> DataFrame:
    raw = read_raw_messages(spark, data_dir).select("topic", "partition", "offset", "value")
    observation = Observation("activity_log_load")
    loaded = load_activity_log(raw, strict=strict, observation=observation)
    folder = write_new_table(loaded, run_dir(spark, "activity_log", data_dir))
    log.info("activity log loaded to %s; %d lines not loaded", folder, observation.get["lines_not_loaded"])
    return spark.read.parquet(folder).select(*LOADED_COLUMNS)


def activity_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic values loaded as an activity log into a new event table.

    The number of lines not loaded is observed on the same pass that writes
    the table, then logged.
    """
    return _load_log(spark, data_dir, strict=False)


def activity_log_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``activity_log_load``, but the first line that does not load fails the job."""
    return _load_log(spark, data_dir, strict=True)


def dedupe_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arrival of each distinct topic value, with its number of copies."""
    return dedupe.dedupe_raw_messages(read_raw_messages(spark, data_dir))


def _replay(spark: SparkSession, data_dir: str) -> dict:
    """The stored topics as a stream in broker-time order, as arguments of the windowed jobs."""
    stream, in_one_batch = slices.replay_table(spark, data_dir, "raw_messages", "record_time")
    return {"raw_stream": stream, "input_in_one_batch": in_one_batch}


def _capture_dir(spark: SparkSession, job: str, data_dir: str, name: str = "raw_messages") -> str:
    """State folder of a replay; a capture that changed, or that is read in other slices, gets a new one."""
    return state_dir(spark, job, data_dir, input_digest(spark, table_path(data_dir, name)), slices.SLICE_ROWS)


def _detector_paths(spark: SparkSession, data_dir: str) -> stream_detector.DetectorStreamPaths:
    """Run the detector over the capture, or resume it.

    Each closed micro-batch is also committed as the dashboard's documents,
    under ids made from the messages' broker coordinates, so a restart repeats
    no document.
    """
    root = _capture_dir(spark, "fraud_detection_stream", data_dir)

    def write_documents(stats: DataFrame, batch_id: int) -> None:
        documents = stat_documents(
            stats.withColumn("doc_id", message_document_id()), "doc_id", keep=["topic", "partition", "offset"]
        )
        commit_batch(documents, f"{root}/documents/batch_id={batch_id}")

    return stream_detector.run_detector_stream(spark, root=root, document_writer=write_documents, **_replay(spark, data_dir))


def fraud_detection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming detector over a replay of the topics; returns its alerts."""
    return stream_detector.read_stream_alerts(spark, _detector_paths(spark, data_dir))


def activity_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming detector's enriched stats table."""
    return stream_detector.read_stream_stats(spark, _detector_paths(spark, data_dir))


def dashboard_documents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming detector's events as the documents the dashboard reads."""
    return read_commits(spark, f"{_detector_paths(spark, data_dir).root}/documents", STREAM_DOCUMENT_SCHEMA)


def detector_stream_watermark_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the streaming detector: input rows and rows its
    watermark dropped because their window had already closed."""
    return stream_detector.watermark_drops(spark, _detector_paths(spark, data_dir))


def ip_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address alerts of the topic stream, appended as windows close."""
    root = _capture_dir(spark, "ip_alerts_stream", data_dir)
    out = stream_detector.run_ip_alerts_stream(spark, root=root, **_replay(spark, data_dir))
    return spark.read.parquet(out).select("window_start", "window_end", "ip", "ip_event_count", "pattern")


def click_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click alerts of the topic stream, appended as windows close."""
    root = _capture_dir(spark, "click_alerts_stream", data_dir)
    out = stream_detector.run_click_alerts_stream(spark, root=root, **_replay(spark, data_dir))
    return spark.read.parquet(out).select("window_start", "window_end", "uid", "num_clicks", "pattern")


def user_click_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final click count per user and closed window of the topic stream."""
    root = _capture_dir(spark, "user_click_counts_stream", data_dir)
    out = stream_detector.run_user_click_counts_stream(spark, root=root, **_replay(spark, data_dir))
    return spark.read.parquet(out).select("window_start", "window_end", "uid", "num_clicks")


def live_traffic_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted message, and since when its user or address was blocked by an alert."""
    root = _capture_dir(spark, "live_traffic_blocking", data_dir)
    return read_judged_messages(spark, run_blocking_stream(spark, root=root, **_replay(spark, data_dir)))


def raw_event_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic values as comma-fragment documents, resumable, with a reject count.

    A query of its own also prints every value, unless the setting
    ``spark.adsentry.echo`` is ``false``.
    """
    root = _capture_dir(spark, "raw_event_indexing", data_dir)
    read = lambda: stream_table(spark, data_dir, "raw_messages", max_bytes_per_trigger=MICRO_BATCH_BYTES)
    run_raw_event_indexing(read(), root)
    if spark.conf.get(ECHO_SETTING, "true") == "true":
        run_console_echo(read(), root)
    return read_raw_index(spark, root)


def activity_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the non-null raw topic values of a capture as text lines, resumable."""
    root = _capture_dir(spark, "activity_log_archive", data_dir)
    run_activity_log_archive(stream_table(spark, data_dir, "raw_messages", max_bytes_per_trigger=MICRO_BATCH_BYTES), root)
    return read_archive_ledger(spark, root)


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token of the text lines."""
    return wordcount.word_count(read_text_lines(spark, data_dir))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of every line, with their positions."""
    return wordcount.split_words(read_text_lines(spark, data_dir))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of space-separated tokens over a text stream."""
    root = _capture_dir(spark, "word_count_stream", data_dir, "text_lines")
    lines = stream_table(spark, data_dir, "text_lines", max_bytes_per_trigger=MICRO_BATCH_BYTES)
    updates = run_word_count_stream(lines, root)
    return current_counts(spark, updates)


def word_count_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running SQL word count with the registered word-splitting table function."""
    root = _capture_dir(spark, "word_count_sql", data_dir, "text_lines")
    lines = stream_table(spark, data_dir, "text_lines", max_bytes_per_trigger=MICRO_BATCH_BYTES)
    updates = run_sql_word_count_stream(spark, lines, root)
    return current_counts(spark, updates)


def word_count_sql_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same SQL over the stored lines, without a stream."""
    read_text_lines(spark, data_dir).createOrReplaceTempView("text_lines")
    return wordcount.sql_word_count(spark, "text_lines")



# Reference SQL (DuckDB, over views named after the tables) for the tests.
_WIRE_KEY_LIST = "['eventType', 'uid', 'timestamp', 'ip', 'impressionId']"
_PARSED_MESSAGES_SQL = f"""
SELECT *,
  CASE
    WHEN value IS NULL OR NOT json_valid(value) THEN 'malformed'
    WHEN json_type(value) <> 'OBJECT' THEN 'malformed'
    WHEN len(list_filter(json_keys(value), lambda k: NOT list_contains({_WIRE_KEY_LIST}, k))) > 0 THEN 'unknown_key'
    WHEN coalesce(json_type(value, '$.eventType'), 'NULL') = 'NULL' THEN 'missing_event_type'
    WHEN NOT (json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              OR (json_type(value, '$.timestamp') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]+'))) THEN 'bad_timestamp'
  END AS reason
FROM raw_messages
"""
_DECODED_SQL = f"""
SELECT topic, partition, "offset", record_time,
       json_extract_string(value, '$.eventType') AS event_type, json_extract_string(value, '$.uid') AS uid,
       to_timestamp(CAST(json_extract_string(value, '$.timestamp') AS BIGINT)) AS event_time,
       json_extract_string(value, '$.ip') AS ip, json_extract_string(value, '$.impressionId') AS impression_id
FROM ({_PARSED_MESSAGES_SQL}) WHERE reason IS NULL
"""
DECODE_ACTIVITY_MESSAGES_SQL = _DECODED_SQL
REJECTED_ACTIVITY_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", record_time, value, reason FROM ({_PARSED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""
ACTIVITY_LOG_LOAD_SQL = f"""
SELECT topic, partition, "offset",
       json_extract_string(value, '$.eventType') AS event_type, json_extract_string(value, '$.uid') AS uid,
       to_timestamp(CAST(json_extract_string(value, '$.timestamp') AS BIGINT)) AS event_time,
       json_extract_string(value, '$.ip') AS ip, json_extract_string(value, '$.impressionId') AS impression_id
FROM raw_messages
WHERE value IS NOT NULL AND json_valid(value)
  AND CASE WHEN json_type(value) = 'OBJECT' THEN
        list_has_all(json_keys(value), {_WIRE_KEY_LIST})
        AND (json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
             OR (json_type(value, '$.timestamp') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]+')))
      ELSE false END
"""
DEDUPE_RAW_MESSAGES_SQL = dedupe.DEDUPE_RAW_MESSAGES_SQL
REJECTION_SUMMARY_SQL = f"""
SELECT topic, reason, count(*) AS num_records, min(record_time) AS first_record_time,
       max(record_time) AS last_record_time
FROM ({_PARSED_MESSAGES_SQL}) WHERE reason IS NOT NULL GROUP BY topic, reason
"""
PARTITION_LAG_PROFILE_SQL = f"""
WITH d AS (SELECT *, (epoch_us(record_time) - epoch_us(event_time)) / 1e6 AS lag FROM ({_DECODED_SQL}))
SELECT topic, partition, count(*) AS num_messages, count(*) FILTER (WHERE lag > 1) AS num_over_1s,
       count(*) FILTER (WHERE lag > 600) AS num_over_10min, count(*) FILTER (WHERE lag < 0) AS num_negative,
       max(lag) AS max_lag_seconds
FROM d GROUP BY topic, partition
"""

# The streams' arrival order replaces seq: broker time, clicks after other
# events, then topic, partition and offset.
_ARRIVALS_SQL = f"""
SELECT row_number() OVER (ORDER BY record_time, event_type = 'click', topic, partition, "offset") AS seq, *
FROM ({_DECODED_SQL})
"""
_STREAM_SQL = detector_sql("arrivals", "record_time", keep='topic, a.partition, a."offset"')
FRAUD_DETECTION_STREAM_SQL = f"WITH arrivals AS ({_ARRIVALS_SQL}) SELECT * FROM ({_STREAM_SQL['fraud_alerts']})"
ACTIVITY_STATS_STREAM_SQL = f"WITH arrivals AS ({_ARRIVALS_SQL}) SELECT * FROM ({_STREAM_SQL['activity_stats']})"
DASHBOARD_DOCUMENTS_STREAM_SQL = f"""
SELECT topic, partition, "offset", topic || '-' || partition || '-' || "offset" AS doc_id, event_time AS "timestamp",
       event_type AS "eventType", uid, ip, impression_id AS "impressionId", CAST(ip_event_count AS INTEGER) AS "numIpByUid",
       reaction_time AS "reactionTime", CAST(num_clicks AS INTEGER) AS "numClicks"
FROM ({ACTIVITY_STATS_STREAM_SQL})
"""
LIVE_TRAFFIC_BLOCKING_SQL = f"""
WITH decoded AS ({_DECODED_SQL}), alerts AS ({FRAUD_DETECTION_STREAM_SQL}),
u AS (SELECT uid, min(window_end) AS t FROM alerts WHERE uid IS NOT NULL GROUP BY uid),
i AS (SELECT ip, min(window_end) AS t FROM alerts WHERE ip IS NOT NULL GROUP BY ip),
j AS (SELECT d.*, least(u.t, i.t) AS since FROM decoded d LEFT JOIN u USING (uid) LEFT JOIN i USING (ip))
SELECT topic, partition, "offset", record_time, event_type, uid, event_time, ip, impression_id,
       coalesce(since <= record_time, false) AS blocked, CASE WHEN since <= record_time THEN since END AS blocked_since
FROM j
"""
IP_ALERTS_STREAM_SQL = f"WITH arrivals AS ({_ARRIVALS_SQL}) SELECT * FROM ({_STREAM_SQL['ip_alerts']})"
CLICK_ALERTS_STREAM_SQL = f"WITH arrivals AS ({_ARRIVALS_SQL}) SELECT * FROM ({_STREAM_SQL['click_alerts']})"
USER_CLICK_COUNTS_STREAM_SQL = f"WITH arrivals AS ({_ARRIVALS_SQL}) SELECT * FROM ({_STREAM_SQL['user_click_counts']})"
RAW_EVENT_INDEXING_SQL = """
WITH r AS (
  SELECT topic, partition, "offset", substring(value, 2, greatest(length(value) - 2, 0)) AS inner_text
  FROM raw_messages WHERE value IS NOT NULL
),
s AS (SELECT *, regexp_replace(inner_text, ',+$', '') AS stripped FROM r),
f AS (
  SELECT topic, partition, "offset",
         CASE WHEN inner_text = '' THEN [''] WHEN stripped = '' THEN []::VARCHAR[]
              ELSE string_split(stripped, ',') END AS data
  FROM s
)
SELECT topic, partition, "offset", data, [data[3]] AS "timestamp" FROM f WHERE len(data) >= 3
"""
ACTIVITY_LOG_ARCHIVE_SQL = """
SELECT topic, partition, "offset", value FROM raw_messages WHERE value IS NOT NULL
"""
WORD_COUNT_BATCH_SQL = wordcount.WORD_COUNT_SQL
WORD_COUNT_STREAM_SQL = wordcount.WORD_COUNT_SQL
SPLIT_WORDS_SQL = wordcount.SPLIT_WORDS_SQL
WORD_COUNT_SQL_SQL = wordcount.WORD_COUNT_SQL_FUNCTION_SQL
