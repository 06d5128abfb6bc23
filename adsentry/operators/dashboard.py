"""The dashboard's filters and panels over the enriched-event documents.

Every panel first applies the saved metric range filter. Top-k panels rank
with a distributed top-k (TakeOrderedAndProject) and number the k survivors.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsentry.functions import count_clicks, count_displays, ratio

# The saved panel filter: inclusive ranges on the three detector metrics.
SAVED_METRIC_RANGES = {
    "ip_event_count": (1, 10),
    "reaction_time": (0, 10000),
    "num_clicks": (0, 15),
}
NO_MATCH_SENTINEL = 10000.0


def metric_filter(documents: DataFrame, ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Keep documents whose metrics all lie in their inclusive ranges."""
    condition = F.lit(True)
    for column, (low, high) in (ranges or SAVED_METRIC_RANGES).items():
        condition = condition & F.col(column).between(low, high)
    return documents.where(condition)


def _in_utc(moment: datetime | str) -> datetime:
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.replace(tzinfo=timezone.utc) if moment.tzinfo is None else moment.astimezone(timezone.utc)


def _utc_literal(moment: datetime) -> Column:
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def time_filter(documents: DataFrame, start: datetime | str, end: datetime | str, time_col: str = "event_time") -> DataFrame:
    """Documents with ``start <= time <= end`` (naive datetimes are UTC).

    The written index is partitioned by ``event_date``, the UTC date of the
    time; where that column exists, only the days in range are read.
    """
    start, end = _in_utc(start), _in_utc(end)
    if "event_date" in documents.columns:
        documents = documents.where(F.col("event_date").between(F.lit(start.date()), F.lit(end.date())))
    return documents.where(F.col(time_col).between(_utc_literal(start), _utc_literal(end)))


def exclude_unmatched(documents: DataFrame, sentinel: float = NO_MATCH_SENTINEL) -> DataFrame:
    """Hide documents whose reaction time is the no-match sentinel."""
    return documents.where(F.col("reaction_time") != F.lit(sentinel))


def ctr_timeseries(documents: DataFrame, interval_seconds: int = 60, time_col: str = "event_time") -> DataFrame:
    """Clicks over displays per epoch-aligned interval; the latest interval
    present is dropped, as the panel drops its incomplete last bucket."""
    per_minute = (
        documents.groupBy(F.window(time_col, f"{interval_seconds} seconds").start.alias("minute_start"))
        .agg(count_clicks().alias("clicks"), count_displays().alias("displays"))
    )
    latest = per_minute.select(F.max("minute_start")).scalar()
    return per_minute.where(F.col("minute_start") < latest).select(
        "minute_start", "clicks", "displays", ratio("clicks", "displays").alias("ratio")
    )


def ctr_headline(
    documents: DataFrame, mode: str = "range", interval_seconds: int = 600, time_col: str = "event_time"
) -> DataFrame:
    """One row: clicks, displays and their ratio.

    ``mode="range"`` covers the whole selected range; ``mode="latest"`` shows
    only the latest ``interval_seconds`` bucket, as a metric panel with an
    interval but no range setting does.
    """
    if mode == "latest":
        bucket = F.window(time_col, f"{interval_seconds} seconds").start
        documents = documents.where(bucket == documents.select(F.max(bucket)).scalar())
    elif mode != "range":
        raise ValueError(f"unknown mode {mode!r}")
    return documents.agg(count_clicks().alias("clicks"), count_displays().alias("displays")).select(
        "clicks", "displays", ratio("clicks", "displays").alias("ratio")
    )


def _ranked(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_users_by_clicks(documents: DataFrame, k: int = 5) -> DataFrame:
    """Users with the highest mean click count over their documents."""
    per_user = documents.groupBy("uid").agg(
        F.avg("num_clicks").alias("avg_num_clicks"), F.count(F.lit(1)).alias("num_documents")
    )
    order = [F.col("avg_num_clicks").desc(), F.col("uid").asc()]
    return _ranked(per_user, order, k, ["uid", "avg_num_clicks", "num_documents"])


def fastest_users(documents: DataFrame, k: int = 5, sentinel: float = NO_MATCH_SENTINEL) -> DataFrame:
    """Users with the lowest mean reaction time, unmatched documents excluded."""
    per_user = exclude_unmatched(documents, sentinel).groupBy("uid").agg(
        F.avg("reaction_time").alias("avg_reaction_time"), F.count(F.lit(1)).alias("num_documents")
    )
    order = [F.col("avg_reaction_time").asc(), F.col("uid").asc()]
    return _ranked(per_user, order, k, ["uid", "avg_reaction_time", "num_documents"])


def event_type_shares(documents: DataFrame, k: int = 5) -> DataFrame:
    """The most frequent event types and their share of the types shown."""
    per_type = documents.groupBy("event_type").agg(F.count(F.lit(1)).alias("num_documents"))
    order = [F.col("num_documents").desc(), F.col("event_type").asc()]
    top = _ranked(per_type, order, k, ["event_type", "num_documents"])
    return top.select(
        "rank", "event_type", "num_documents",
        (F.col("num_documents") / F.sum("num_documents").over(Window.partitionBy())).alias("share"),
    )


def top_ips(documents: DataFrame, k: int = 5) -> DataFrame:
    """Addresses with the most documents."""
    per_ip = documents.groupBy("ip").agg(F.count(F.lit(1)).alias("num_documents"))
    order = [F.col("num_documents").desc(), F.col("ip").asc()]
    return _ranked(per_ip, order, k, ["ip", "num_documents"])


# Reference SQL (DuckDB, over a view named ``stat_documents``) for the tests.
_FILTERED_SQL = """
SELECT * FROM stat_documents
WHERE ip_event_count BETWEEN 1 AND 10 AND reaction_time BETWEEN 0 AND 10000 AND num_clicks BETWEEN 0 AND 15
"""

METRIC_FILTER_SQL = _FILTERED_SQL

TIME_FILTER_SQL = """
SELECT * FROM stat_documents
WHERE event_time BETWEEN TIMESTAMPTZ '2026-04-09 09:00:00+00' AND TIMESTAMPTZ '2026-04-09 10:59:59+00'
"""

EXCLUDE_UNMATCHED_SQL = "SELECT * FROM stat_documents WHERE reaction_time <> 10000"

CTR_TIMESERIES_SQL = f"""
WITH m AS (
  SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS minute_start,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'display') AS displays
  FROM ({_FILTERED_SQL}) GROUP BY 1
)
SELECT minute_start, clicks, displays, clicks::DOUBLE / nullif(displays, 0) AS ratio
FROM m WHERE minute_start < (SELECT max(minute_start) FROM m)
"""

CTR_HEADLINE_SQL = f"""
SELECT count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'display') AS displays,
       (count(*) FILTER (WHERE event_type = 'click'))::DOUBLE
         / nullif(count(*) FILTER (WHERE event_type = 'display'), 0) AS ratio
FROM ({_FILTERED_SQL})
"""

TOP_USERS_BY_CLICKS_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_num_clicks DESC, uid) AS rank, uid, avg_num_clicks, num_documents
FROM (SELECT uid, avg(num_clicks) AS avg_num_clicks, count(*) AS num_documents FROM ({_FILTERED_SQL}) GROUP BY uid)
ORDER BY rank LIMIT 5
"""

FASTEST_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_reaction_time, uid) AS rank, uid, avg_reaction_time, num_documents
FROM (SELECT uid, avg(reaction_time) AS avg_reaction_time, count(*) AS num_documents
      FROM ({_FILTERED_SQL}) WHERE reaction_time <> 10000 GROUP BY uid)
ORDER BY rank LIMIT 5
"""

EVENT_TYPE_SHARES_SQL = f"""
WITH t AS (
  SELECT row_number() OVER (ORDER BY num_documents DESC, event_type) AS rank, event_type, num_documents
  FROM (SELECT event_type, count(*) AS num_documents FROM ({_FILTERED_SQL}) GROUP BY event_type)
  ORDER BY rank LIMIT 5
)
SELECT rank, event_type, num_documents, num_documents / sum(num_documents) OVER () AS share FROM t
"""

TOP_IPS_SQL = f"""
SELECT row_number() OVER (ORDER BY num_documents DESC, ip) AS rank, ip, num_documents
FROM (SELECT ip, count(*) AS num_documents FROM ({_FILTERED_SQL}) GROUP BY ip)
ORDER BY rank LIMIT 5
"""
