"""Dashboard jobs over the enriched-event documents (``stat_documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsentry.operators import dashboard as panels
from adsentry.operators import dedupe
from adsentry.operators.documents import INDEX_GAPS_SQL, index_gaps
from adsentry.sources.tables import read_stat_documents

# The time range the dashboard's time picker is saved with (UTC, inclusive).
SAVED_TIME_RANGE = ("2026-04-09 09:00:00", "2026-04-09 10:59:59")


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.metric_filter(read_stat_documents(spark, data_dir))


def dashboard_metric_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents inside the saved ranges of the three detector metrics."""
    return _filtered(spark, data_dir)


def dashboard_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents inside the saved time range."""
    return panels.time_filter(read_stat_documents(spark, data_dir), *SAVED_TIME_RANGE)


def dashboard_exclude_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose reaction time is not the no-match sentinel."""
    return panels.exclude_unmatched(read_stat_documents(spark, data_dir))


def dashboard_ctr_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks over displays per minute of the filtered documents."""
    return panels.ctr_timeseries(_filtered(spark, data_dir))


def dashboard_ctr_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline clicks over displays of the filtered documents."""
    return panels.ctr_headline(_filtered(spark, data_dir))


def dashboard_top_users_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the highest mean click count over their documents."""
    return panels.top_users_by_clicks(_filtered(spark, data_dir))


def dashboard_fastest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the lowest mean reaction time."""
    return panels.fastest_users(_filtered(spark, data_dir))


def dashboard_event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent event types of the filtered documents and their shares."""
    return panels.event_type_shares(_filtered(spark, data_dir))


def dashboard_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five addresses with the most documents."""
    return panels.top_ips(_filtered(spark, data_dir))


def dedupe_stat_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct enriched document once, with its number of copies."""
    return dedupe.dedupe_stat_documents(read_stat_documents(spark, data_dir))


def stats_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents the index lost or holds twice, per 10-minute window."""
    return index_gaps(read_stat_documents(spark, data_dir))


# Reference SQL (DuckDB, over a view named ``stat_documents``) for the tests.
DASHBOARD_METRIC_FILTER_SQL = panels.METRIC_FILTER_SQL
DASHBOARD_TIME_FILTER_SQL = panels.TIME_FILTER_SQL
DASHBOARD_EXCLUDE_UNMATCHED_SQL = panels.EXCLUDE_UNMATCHED_SQL
DASHBOARD_CTR_TIMESERIES_SQL = panels.CTR_TIMESERIES_SQL
DASHBOARD_CTR_HEADLINE_SQL = panels.CTR_HEADLINE_SQL
DASHBOARD_TOP_USERS_BY_CLICKS_SQL = panels.TOP_USERS_BY_CLICKS_SQL
DASHBOARD_FASTEST_USERS_SQL = panels.FASTEST_USERS_SQL
DASHBOARD_EVENT_TYPE_SHARES_SQL = panels.EVENT_TYPE_SHARES_SQL
DASHBOARD_TOP_IPS_SQL = panels.TOP_IPS_SQL
DEDUPE_STAT_DOCUMENTS_SQL = dedupe.DEDUPE_STAT_DOCUMENTS_SQL
STATS_INDEX_AUDIT_SQL = INDEX_GAPS_SQL
