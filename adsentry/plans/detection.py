"""Detector jobs over a decoded capture (``activities`` in ``data_dir``).

Each job takes ``(spark, data_dir)``, reads the tables it needs and returns a
DataFrame. Jobs whose purpose is to write a table write it under the shared
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from adsentry.operators import alerts as alert_ops
from adsentry.operators import detector as det
from adsentry.operators import buckets, distributions, impressions, lateness, profiles, rings
from adsentry.operators.documents import STAT_DOCUMENT_WIRE_COLUMNS, stat_documents
from adsentry.sinks.tables import append_text_log, read_commits, upsert_by_key, write_new_table
from adsentry.sources.tables import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, read_activities, table_path
from adsentry.storage import input_digest, run_dir, shared_dir, state_dir
from adsentry.streaming import replay
from adsentry.streaming.slices import replay_table

log = logging.getLogger(__name__)

ENRICHED_COLUMNS = [
    "seq", "event_type", "uid", "event_time", "ip", "impression_id",
    "window_start", "ip_event_count", "reaction_time", "num_clicks",
]


def ip_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per address in each 10-minute broker-time window."""
    return det.ip_event_counts(read_activities(spark, data_dir))


def user_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in each 10-minute broker-time window."""
    return det.user_click_counts(read_activities(spark, data_dir))


def user_reaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean display-to-click delay per user and broker-time window."""
    return det.user_reaction_times(read_activities(spark, data_dir))


def click_delays_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the first earlier-arriving matching display and the delay."""
    return det.click_delays_by_arrival(read_activities(spark, data_dir))


def ip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with at least 10 events in a 10-minute broker-time window."""
    return det.ip_alerts(read_activities(spark, data_dir)).select(
        "window_start", "window_end", "ip", "ip_event_count", "pattern"
    )


def reaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose mean reaction in a broker-time window is below 3 seconds."""
    return det.reaction_alerts(read_activities(spark, data_dir))


def click_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than 15 clicks in a 10-minute broker-time window."""
    return det.click_alerts(read_activities(spark, data_dir))


def fraud_detection_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert of the three patterns over the decoded capture."""
    return det.fraud_alerts(read_activities(spark, data_dir))


def activity_stats_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its window metrics, as the detector's stats output."""
    return det.enrich_activity_stats(read_activities(spark, data_dir)).select(*ENRICHED_COLUMNS)


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert log lines, also appended to the alert text log.

    The log is one folder that grows with every capture; running the job again
    on the same capture adds nothing. The lines are materialized once (a
    reliable checkpoint), so writing the log and returning the rows do not run
    the detector twice.
    """
    lines = alert_ops.alert_messages(det.fraud_alerts(read_activities(spark, data_dir))).checkpoint(eager=True)
    folder = f"{shared_dir(spark)}/adsentry/alert_text_log"
    run = input_digest(spark, table_path(data_dir, "activities"))
    if append_text_log(lines, "message", folder, run):
        log.info("alerts appended to %s", folder)
    return lines


def alert_log_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert log over two detector runs: the development capture's alerts,
    then the held-out capture's; returns each message with its recurrences."""
    log_dir = run_dir(spark, "accumulated_alert_log", data_dir)
    for capture in ("activities", "holdout_activities"):
        alerts = det.fraud_alerts(read_activities(spark, data_dir, capture))
        alert_ops.append_to_alert_log(alerts, log_dir, capture)
    return alert_ops.recurring_messages(read_commits(spark, log_dir, "run STRING, message STRING"))


def alert_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of each pattern per 10-minute window, to monitor alert volume."""
    return alert_ops.alert_counts_by_window(det.fraud_alerts(read_activities(spark, data_dir)))


def user_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerted user: windows per pattern, first and last alert, extreme values."""
    return alert_ops.user_alert_summary(det.fraud_alerts(read_activities(spark, data_dir)))


def ip_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerted address: alerted windows, total and peak events, first and last alert."""
    return alert_ops.ip_alert_summary(det.fraud_alerts(read_activities(spark, data_dir)))


def alert_pattern_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """User alert patterns that fire together in one window, and how often."""
    return alert_ops.alert_pattern_overlap(det.fraud_alerts(read_activities(spark, data_dir)))


def ip_alert_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerted address, its longest run of consecutive alerted windows."""
    return alert_ops.ip_alert_persistence(det.fraud_alerts(read_activities(spark, data_dir)))


def impression_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displays, clicks, delay and unexplained clicks of every ad impression."""
    return impressions.impression_outcomes(read_activities(spark, data_dir))


def linked_suspicious_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious users in rings that share addresses, directly or through others."""
    activities = read_activities(spark, data_dir)
    return rings.linked_users(activities, rings.suspicious_users(activities))


def remove_alerted_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture without the traffic the detector flagged, written as a table."""
    activities = read_activities(spark, data_dir)
    kept = alert_ops.remove_alerted_traffic(activities, det.fraud_alerts(activities))
    folder = write_new_table(kept, run_dir(spark, "remove_alerted_traffic", data_dir))
    return spark.read.parquet(folder).select(*ACTIVITY_COLUMNS)


def stat_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert enriched-event documents by ``seq`` into a date-partitioned table.

    The target folder is stable per capture, so running the job again on the
    same or overlapping input updates documents instead of duplicating them.
    """
    stats = det.enrich_activity_stats(read_activities(spark, data_dir))
    target = f"{state_dir(spark, 'stat_documents_upsert', data_dir)}/table"
    upsert_by_key(stat_documents(stats), target, key="doc_id", partition_col="event_date")
    return spark.read.parquet(target).select(*STAT_DOCUMENT_WIRE_COLUMNS)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time window, rows a one-second watermark would drop on replay."""
    return lateness.late_event_audit(read_activities(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker lag per event-time window: late, far-behind and early arrivals."""
    return lateness.arrival_lag_profile(read_activities(spark, data_dir))


def replay_detection_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector alerts on payload-time windows of a capture replayed as a
    stream in arrival order, rows a one-second watermark would drop removed
    first; the number of dropped rows is logged."""
    root = state_dir(spark, "replay_detection_backfill", data_dir, input_digest(spark, table_path(data_dir, "activities")))
    archive, _ = replay_table(spark, data_dir, "activities", "seq")
    replay.run_replay_backfill(spark, archive, root)
    log.info("replay dropped %d late rows", replay.late_rows_dropped(spark, root))
    return replay.backfill_alerts(spark, root, ACTIVITY_SCHEMA)


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watermark delay from one second to three hours, the rows a replay
    drops as late and the alerts it misses or invents."""
    return lateness.watermark_delay_tuning(read_activities(spark, data_dir))


def approx_distinct_users_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and estimated distinct users per address and window (HyperLogLog)."""
    return distributions.approx_distinct_users_per_ip(read_activities(spark, data_dir))


# Reference SQL (DuckDB, over views named after the tables) for the tests.
IP_EVENT_COUNTS_SQL = det.IP_EVENT_COUNTS_SQL
USER_CLICK_COUNTS_SQL = det.USER_CLICK_COUNTS_SQL
USER_REACTION_TIMES_SQL = det.USER_REACTION_TIMES_SQL
CLICK_DELAYS_BY_ARRIVAL_SQL = det.CLICK_DELAYS_BY_ARRIVAL_SQL
IP_ALERTS_SQL = det.IP_ALERTS_SQL
REACTION_ALERTS_SQL = det.REACTION_ALERTS_SQL
CLICK_ALERTS_SQL = det.CLICK_ALERTS_SQL
FRAUD_DETECTION_BATCH_SQL = det.FRAUD_ALERTS_SQL
ACTIVITY_STATS_ENRICHMENT_SQL = det.ACTIVITY_STATS_SQL


def _over_alerts(sql: str) -> str:
    return f"WITH alerts AS ({det.FRAUD_ALERTS_SQL}) SELECT * FROM ({sql})"


_MESSAGES_SQL = f"""
    SELECT window_start, pattern, uid, ip,
      CASE pattern
        WHEN 'LOW_REACTION_TIME' THEN '{alert_ops.MESSAGE_PREFIX} uid : ' || uid || ' average time reaction :'
             || CAST(reaction_time AS VARCHAR) || 'secs with a LOW_REACTION_TIME pattern'
        WHEN 'MANY_CLICKS' THEN '{alert_ops.MESSAGE_PREFIX} uid : ' || uid || ' num clicks : '
             || CAST(num_clicks AS VARCHAR) || ' with a MANY_CLICKS pattern'
        WHEN 'MANY_EVENTS_FOR_IP' THEN '{alert_ops.MESSAGE_PREFIX} ip : ' || ip || ' with a MANY_EVENTS_FOR_IP pattern'
      END AS message
    FROM alerts
"""
ALERT_MESSAGES_SQL = _over_alerts(_MESSAGES_SQL)
ALERT_LOG_ACCUMULATION_SQL = f"""
WITH alerts AS (
  SELECT 1 AS run, * FROM ({det.FRAUD_ALERTS_SQL})
  UNION ALL SELECT 2, * FROM ({det.detector_sql("holdout_activities")["fraud_alerts"]})
)
SELECT message, count(*) AS num_alerts, CAST(count(DISTINCT run) AS INTEGER) AS num_runs
FROM ({_MESSAGES_SQL.replace("SELECT window_start", "SELECT run, window_start", 1)}) GROUP BY message
"""
IMPRESSION_OUTCOMES_SQL = impressions.IMPRESSION_OUTCOMES_SQL
LINKED_SUSPICIOUS_USERS_SQL = f"""
WITH b AS ({buckets.COMPLETE_BUCKETS_SQL}),
suspects AS (
  SELECT uid FROM ({det.FRAUD_ALERTS_SQL}) WHERE uid IS NOT NULL
  UNION SELECT uid FROM ({profiles.USER_ACTIVITY_PROFILES_SQL}) WHERE num_ip >= 40
)
SELECT * FROM ({rings.LINKED_USERS_SQL})
"""
ALERT_COUNTS_BY_WINDOW_SQL = _over_alerts(alert_ops.ALERT_COUNTS_BY_WINDOW_SQL)
USER_ALERT_SUMMARY_SQL = _over_alerts(alert_ops.USER_ALERT_SUMMARY_SQL)
IP_ALERT_SUMMARY_SQL = _over_alerts(alert_ops.IP_ALERT_SUMMARY_SQL)
ALERT_PATTERN_OVERLAP_SQL = _over_alerts(alert_ops.ALERT_PATTERN_OVERLAP_SQL)
IP_ALERT_PERSISTENCE_SQL = _over_alerts(alert_ops.IP_ALERT_PERSISTENCE_SQL)
REMOVE_ALERTED_TRAFFIC_SQL = _over_alerts(
    """
    SELECT seq, event_type, uid, event_time, ip, impression_id, record_time
    FROM (SELECT *, to_timestamp(floor(epoch_us(record_time) / 600000000) * 600) AS ws FROM activities) a
    WHERE NOT EXISTS (SELECT 1 FROM alerts x WHERE x.pattern = 'MANY_EVENTS_FOR_IP'
                      AND x.window_start = a.ws AND x.ip = a.ip)
      AND NOT EXISTS (SELECT 1 FROM alerts x WHERE x.pattern IN ('LOW_REACTION_TIME', 'MANY_CLICKS')
                      AND x.window_start = a.ws AND x.uid = a.uid)
    """
)
STAT_DOCUMENTS_UPSERT_SQL = f"""
SELECT DISTINCT ON (seq) seq AS doc_id, event_time AS "timestamp", event_type AS "eventType", uid, ip,
       impression_id AS "impressionId", CAST(ip_event_count AS INTEGER) AS "numIpByUid",
       reaction_time AS "reactionTime", CAST(num_clicks AS INTEGER) AS "numClicks",
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM ({det.ACTIVITY_STATS_SQL})
"""
LATE_EVENT_AUDIT_SQL = lateness.LATE_EVENT_AUDIT_SQL
ARRIVAL_LAG_PROFILE_SQL = lateness.ARRIVAL_LAG_PROFILE_SQL


def _replayed_sql(delay_seconds: int) -> str:
    """The detector over the rows that a watermark with this delay keeps."""
    return f"""
WITH s AS (SELECT seq, max(event_time) AS mx FROM activities GROUP BY seq),
w AS (SELECT seq, max(mx) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM s),
on_time AS (
  SELECT a.* FROM activities a JOIN w USING (seq)
  WHERE NOT coalesce(epoch_us(a.event_time) // 600000000 * 600000000 + 600000000
                     <= epoch_us(w.seen) - {delay_seconds}000000, false)
)
SELECT * FROM ({det.detector_sql("on_time", "event_time")["fraud_alerts"]})
"""


REPLAY_DETECTION_BACKFILL_SQL = _replayed_sql(1)
_KEY = "window_start, pattern, uid, ip"
WATERMARK_DELAY_TUNING_SQL = f"WITH full_alerts AS (SELECT {_KEY} FROM ({det.detector_sql(time_col='event_time')['fraud_alerts']}))" + " UNION ALL ".join(
    f"""
SELECT {delay} AS delay_seconds,
  (SELECT count(*) FROM activities) - (SELECT count(*) FROM ({_replayed_sql(delay).rsplit("SELECT * FROM (", 1)[0]} SELECT * FROM on_time)) AS late_rows,
  (SELECT count(*) FROM ({_replayed_sql(delay)})) AS num_alerts,
  (SELECT count(*) FROM (FROM full_alerts EXCEPT SELECT {_KEY} FROM ({_replayed_sql(delay)}))) AS missed_alerts,
  (SELECT count(*) FROM (SELECT {_KEY} FROM ({_replayed_sql(delay)}) EXCEPT FROM full_alerts)) AS false_alerts
""" for delay in lateness.TRIED_DELAYS
)
