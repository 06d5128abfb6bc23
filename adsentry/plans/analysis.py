"""Offline-analysis jobs: buckets, profiles, CTR, distributions and the
traffic cleaner, over ``activities`` (and ``holdout_activities``) in
``data_dir``."""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.operators import buckets, cleaning, ctr as ctr_ops, distributions as dist, profiles
from adsentry.operators import comparison, pseudonyms, rings, spikes, tuning
from adsentry.operators.detector import FRAUD_ALERTS_SQL
from adsentry.sinks.tables import write_new_table
from adsentry.sources.tables import read_activities
from adsentry.storage import run_dir

log = logging.getLogger(__name__)

# Environment variable with the secret behind the pseudonyms of shared captures.
SECRET_VARIABLE = "ADSENTRY_SECRET"


SHARED_COLUMNS = ["seq", "event_type", "uid", "event_time", "ip", "impression_id", "record_time"]


def _complete_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.complete_buckets(read_activities(spark, data_dir))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its 10-minute bucket counted from the first event."""
    return buckets.time_buckets(read_activities(spark, data_dir)).select(*buckets.BUCKETED_COLUMNS)


def drop_last_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed rows without the last (incomplete) bucket."""
    return buckets.drop_last_bucket(buckets.time_buckets(read_activities(spark, data_dir))).select(
        *buckets.BUCKETED_COLUMNS
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, first and last event time and span of the capture."""
    return ctr_ops.dataset_summary(read_activities(spark, data_dir))


def ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per hundred displays over the whole capture."""
    return ctr_ops.ctr(read_activities(spark, data_dir))


def ctr_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTR per 10-minute window counted from the capture's first event."""
    return ctr_ops.ctr_by_window(read_activities(spark, data_dir))


def ctr_spike_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest addresses, and the fewest users, that explain each bucket's abnormal click-through."""
    return spikes.ctr_spike_sources(_complete_buckets(spark, data_dir))


def shareable_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both captures with pseudonyms for users, addresses and impressions, written as a table.

    The secret comes from the environment variable ``ADSENTRY_SECRET``. Without
    it a new one is made up and forgotten, so that nobody can link this run's
    pseudonyms with another's.
    """
    secret = os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    captures = [
        pseudonyms.with_pseudonyms(read_activities(spark, data_dir, table), secret).select(F.lit(name).alias("capture"), *SHARED_COLUMNS)
        for name, table in (("development", "activities"), ("holdout", "holdout_activities"))
    ]
    folder = write_new_table(captures[0].unionByName(captures[1]), run_dir(spark, "shareable_captures", data_dir))
    log.info("captures to share written to %s", folder)
    return spark.read.parquet(folder)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each stored type per time bucket."""
    return ctr_ops.event_type_counts(_complete_buckets(spark, data_dir))


def ip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct users and clicks per address and time bucket."""
    return profiles.ip_profiles(_complete_buckets(spark, data_dir))


def top_ip_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 busiest (address, bucket) profiles."""
    return profiles.top_ip_buckets(profiles.ip_profiles(_complete_buckets(spark, data_dir)))


def click_delays_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the earliest strictly earlier matching display of its bucket."""
    return profiles.click_delays_by_time(_complete_buckets(spark, data_dir)).select(
        "seq", "uid", "time_bucket", "delay_seconds"
    )


def user_reaction_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction delays per user and bucket, in click order, with minimum and mean."""
    return profiles.user_reaction_profiles(_complete_buckets(spark, data_dir))


def fast_user_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose mean reaction is 3 seconds or less in some bucket."""
    return profiles.fast_user_set(_complete_buckets(spark, data_dir))


def user_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, clicks, displays, click ratio and distinct addresses per user and bucket."""
    return profiles.user_activity_profiles(_complete_buckets(spark, data_dir))


def remove_busy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning stage one: drop busy (address, bucket) traffic."""
    return cleaning.remove_busy_ips(_complete_buckets(spark, data_dir))


def remove_fast_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning stage two: drop every row of fast-reacting users."""
    return cleaning.remove_fast_users(_complete_buckets(spark, data_dir))


def remove_multi_ip_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning stage three: drop user buckets spread over 40 or more addresses."""
    return cleaning.remove_multi_ip_users(_complete_buckets(spark, data_dir))


def traffic_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned capture, written as a table and read back."""
    cleaned = cleaning.traffic_cleaning(read_activities(spark, data_dir))
    folder = write_new_table(cleaned, run_dir(spark, "traffic_cleaning", data_dir))
    return spark.read.parquet(folder).select(*buckets.BUCKETED_COLUMNS)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTR before and after each cleaning stage, for the development and held-out captures."""
    captures = {
        "development": read_activities(spark, data_dir, "activities"),
        "holdout": read_activities(spark, data_dir, "holdout_activities"),
    }
    return cleaning.cleaning_report(captures)


def ctr_by_window_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTR over time of the cleaned capture."""
    return ctr_ops.ctr_by_window(cleaning.traffic_cleaning(read_activities(spark, data_dir)))


def holdout_ctr_by_window_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTR over time of the cleaned held-out capture, the series the cleaning
    rules are validated against."""
    holdout = read_activities(spark, data_dir, "holdout_activities")
    return ctr_ops.ctr_by_window(cleaning.traffic_cleaning(holdout))


def user_reaction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' mean reaction delay in the development and held-out captures."""
    development = buckets.complete_buckets(read_activities(spark, data_dir, "activities"))
    holdout = buckets.complete_buckets(read_activities(spark, data_dir, "holdout_activities"))
    return profiles.user_reaction_drift(development, holdout)


def ip_event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of events per address for each time bucket."""
    return dist.ip_event_distribution(profiles.ip_profiles(_complete_buckets(spark, data_dir)))


def reaction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of users' mean reaction delays for each time bucket."""
    return dist.reaction_distribution(profiles.user_reaction_means(_complete_buckets(spark, data_dir)))


def reaction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of users' mean reaction delays in one-second bins from 0 to 29."""
    return dist.reaction_histogram(profiles.user_reaction_means(_complete_buckets(spark, data_dir)))


def ip_click_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint and marginal counts of user profiles by distinct addresses and clicks."""
    return dist.ip_click_distribution(profiles.user_activity_profiles(_complete_buckets(spark, data_dir)))


def approx_ip_event_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of events per address for each time bucket."""
    return dist.approx_ip_event_quantiles(profiles.ip_profiles(_complete_buckets(spark, data_dir)))


def approx_reaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail quantiles of users' mean reaction per bucket."""
    return dist.approx_reaction_quantiles(profiles.user_reaction_means(_complete_buckets(spark, data_dir)))


def detector_cleaner_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and users flagged by the detector, the cleaner, or both."""
    return comparison.detector_cleaner_disagreement(read_activities(spark, data_dir))


def cleaning_limit_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """All combinations of halved, usual and doubled cleaning limits, ranked on
    the development capture and checked on the held-out capture."""
    return tuning.cleaning_limit_tuning(
        read_activities(spark, data_dir), read_activities(spark, data_dir, "holdout_activities")
    )


def alert_precision_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users the detector flags in the development capture that
    the cleaner removes from the held-out capture."""
    flagged = rings.alerted_users(read_activities(spark, data_dir))
    return tuning.alert_precision(flagged, read_activities(spark, data_dir, "holdout_activities"))


# Reference SQL (DuckDB, over views named after the tables) for the tests.
def _over_complete_buckets(sql: str, src: str = "activities") -> str:
    return f"WITH b AS ({buckets.COMPLETE_BUCKETS_SQL.replace('activities', src)}) SELECT * FROM ({sql})"


def _box_stats_over(values_sql: str, value_col: str) -> str:
    return (
        f"WITH v AS (SELECT time_bucket AS g, {value_col} AS x FROM ({values_sql})) "
        f"SELECT g AS time_bucket, n, q1, median, q3, whisker_low, whisker_high, num_outliers "
        f"FROM ({dist.BOX_STATS_SQL})"
    )


TIME_BUCKETS_SQL = buckets.TIME_BUCKETS_SQL
DROP_LAST_BUCKET_SQL = buckets.COMPLETE_BUCKETS_SQL
DATASET_SUMMARY_SQL = ctr_ops.DATASET_SUMMARY_SQL
CTR_SQL = ctr_ops.CTR_SQL
CTR_BY_WINDOW_SQL = ctr_ops.CTR_BY_WINDOW_SQL.format(src="activities")
EVENT_TYPE_COUNTS_SQL = _over_complete_buckets(ctr_ops.EVENT_TYPE_COUNTS_SQL)
IP_PROFILES_SQL = _over_complete_buckets(profiles.IP_PROFILES_SQL)
TOP_IP_BUCKETS_SQL = _over_complete_buckets(profiles.TOP_IP_BUCKETS_SQL)
CLICK_DELAYS_BY_TIME_SQL = _over_complete_buckets(profiles.CLICK_DELAYS_BY_TIME_SQL)
USER_REACTION_PROFILES_SQL = _over_complete_buckets(profiles.USER_REACTION_PROFILES_SQL)
FAST_USER_SET_SQL = _over_complete_buckets(profiles.FAST_USER_SET_SQL)
USER_ACTIVITY_PROFILES_SQL = _over_complete_buckets(profiles.USER_ACTIVITY_PROFILES_SQL)
REMOVE_BUSY_IPS_SQL = _over_complete_buckets(cleaning.REMOVE_BUSY_IPS_SQL)
REMOVE_FAST_USERS_SQL = _over_complete_buckets(cleaning.REMOVE_FAST_USERS_SQL)
REMOVE_MULTI_IP_USERS_SQL = _over_complete_buckets(cleaning.REMOVE_MULTI_IP_USERS_SQL)
TRAFFIC_CLEANING_SQL = _over_complete_buckets(cleaning.TRAFFIC_CLEANING_SQL)
CTR_BY_WINDOW_AFTER_CLEANING_SQL = (
    f"WITH cleaned AS ({TRAFFIC_CLEANING_SQL}) SELECT * FROM ({ctr_ops.CTR_BY_WINDOW_SQL.format(src='cleaned')})"
)
HOLDOUT_CTR_BY_WINDOW_AFTER_CLEANING_SQL = (
    f"WITH cleaned AS ({_over_complete_buckets(cleaning.TRAFFIC_CLEANING_SQL, 'holdout_activities')}) "
    f"SELECT * FROM ({ctr_ops.CTR_BY_WINDOW_SQL.format(src='cleaned')})"
)
USER_REACTION_DRIFT_SQL = profiles.USER_REACTION_DRIFT_SQL.format(
    dev=_over_complete_buckets(profiles.CLICK_DELAYS_BY_TIME_SQL),
    holdout=_over_complete_buckets(profiles.CLICK_DELAYS_BY_TIME_SQL, "holdout_activities"),
)
CTR_SPIKE_SOURCES_SQL = _over_complete_buckets(spikes.CTR_SPIKE_SOURCES_SQL)
IP_EVENT_DISTRIBUTION_SQL = _box_stats_over(IP_PROFILES_SQL, "num_events")
REACTION_DISTRIBUTION_SQL = _box_stats_over(USER_REACTION_PROFILES_SQL, "avg_reaction_time")
REACTION_HISTOGRAM_SQL = (
    f"WITH v AS (SELECT avg_reaction_time AS x FROM ({USER_REACTION_PROFILES_SQL})) "
    f"SELECT * FROM ({dist.REACTION_HISTOGRAM_SQL})"
)
IP_CLICK_DISTRIBUTION_SQL = (
    f"WITH p AS ({USER_ACTIVITY_PROFILES_SQL}) SELECT * FROM ({dist.IP_CLICK_DISTRIBUTION_SQL})"
)


def _stage_counts_sql(src: str, capture: str) -> str:
    stage_sql = {
        1: "SELECT * FROM b",
        2: "SELECT * FROM s2",
        3: "SELECT * FROM s3",
        4: "SELECT * FROM s4",
    }
    parts = []
    for number, name in cleaning.STAGES:
        parts.append(
            f"SELECT '{capture}' AS capture, {number} AS stage_no, '{name}' AS stage, count(*) AS num_rows, "
            f"count(*) FILTER (WHERE event_type = 'click') AS clicks, "
            f"count(*) FILTER (WHERE event_type = 'display') AS displays FROM ({stage_sql[number]})"
        )
    body = " UNION ALL ".join(parts)
    return _over_complete_buckets(f"WITH {cleaning.CLEANING_STAGES_CTE} {body}", src)


CLEANING_REPORT_SQL = (
    f"SELECT capture, stage_no, stage, num_rows, clicks, displays, "
    f"round_even(100.0 * clicks / nullif(displays, 0), 4) AS ctr FROM ("
    f"SELECT * FROM ({_stage_counts_sql('activities', 'development')}) UNION ALL "
    f"SELECT * FROM ({_stage_counts_sql('holdout_activities', 'holdout')}))"
)
CLEANING_LIMIT_TUNING_SQL = f"""
WITH dev AS ({_over_complete_buckets(tuning.LIMIT_TRIALS_SQL)}),
holdout AS ({_over_complete_buckets(tuning.LIMIT_TRIALS_SQL, "holdout_activities")}),
tried AS (
  SELECT ip_limit, reaction_limit, multi_ip_limit, coalesce(dev.num_rows, 0) AS dev_rows, dev.ctr AS dev_ctr,
         round(abs(dev.ctr - 10), 4) AS distance, coalesce(holdout.num_rows, 0) AS holdout_rows, holdout.ctr AS holdout_ctr
  FROM (VALUES (5), (10), (20)) i(ip_limit) CROSS JOIN (VALUES (1.5), (3.0), (6.0)) r(reaction_limit)
  CROSS JOIN (VALUES (20), (40), (80)) m(multi_ip_limit)
  LEFT JOIN dev USING (ip_limit, reaction_limit, multi_ip_limit)
  LEFT JOIN holdout USING (ip_limit, reaction_limit, multi_ip_limit)
)
SELECT row_number() OVER (ORDER BY distance NULLS LAST, dev_rows DESC, ip_limit, reaction_limit, multi_ip_limit) AS rank,
       ip_limit, CAST(reaction_limit AS DOUBLE) AS reaction_limit, multi_ip_limit,
       dev_rows, dev_ctr, distance, holdout_rows, holdout_ctr
FROM tried
"""
ALERT_PRECISION_ON_HOLDOUT_SQL = f"""
WITH flagged AS (SELECT DISTINCT uid FROM ({FRAUD_ALERTS_SQL}) WHERE uid IS NOT NULL),
present AS (SELECT DISTINCT uid FROM ({buckets.COMPLETE_BUCKETS_SQL.replace("activities", "holdout_activities")})),
kept AS (SELECT DISTINCT uid FROM ({_over_complete_buckets(cleaning.TRAFFIC_CLEANING_SQL, "holdout_activities")}))
SELECT count(*) AS flagged_users, count(present.uid) AS present_users,
       count(present.uid) FILTER (WHERE kept.uid IS NULL) AS removed_users,
       count(present.uid) FILTER (WHERE kept.uid IS NULL) / nullif(count(*), 0) AS share_removed
FROM flagged LEFT JOIN present USING (uid) LEFT JOIN kept USING (uid)
"""
