"""What became of each ad impression over a whole capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.functions import count_clicks, count_displays, is_click, is_display, seconds_between


def impression_outcomes(activities: DataFrame) -> DataFrame:
    """Per impression: displays, clicks, first time of each, the delay between
    them, and clicks that no display of the same user and address explains.

    Copies of one event (equal ``seq``) count once. Events are counted per
    (impression, user, address) first, so a click is judged by the displays in
    its own group and even one hot impression moves as a few counted rows. A
    click without a user or an address is never explained.
    """
    events = activities.where(
        F.col("impression_id").isNotNull() & (is_click() | is_display())
    ).select("seq", "impression_id", "uid", "ip", "event_type", "event_time").dropDuplicates(["seq"])
    viewers = events.groupBy("impression_id", "uid", "ip").agg(
        count_displays().alias("_displays"),
        count_clicks().alias("_clicks"),
        F.min(F.when(is_display(), F.col("event_time"))).alias("_display_time"),
        F.min(F.when(is_click(), F.col("event_time"))).alias("_click_time"),
    )
    explained = F.col("uid").isNotNull() & F.col("ip").isNotNull() & (F.col("_displays") > 0)
    return (
        viewers.groupBy("impression_id")
        .agg(
            F.sum("_displays").alias("num_displays"),
            F.sum("_clicks").alias("num_clicks"),
            F.min("_display_time").alias("first_display_time"),
            F.min("_click_time").alias("first_click_time"),
            F.sum(F.when(explained, F.lit(0)).otherwise(F.col("_clicks"))).alias("unexplained_clicks"),
        )
        .select(
            "impression_id", "num_displays", "num_clicks", "first_display_time", "first_click_time",
            seconds_between("first_click_time", "first_display_time").alias("delay_seconds"),
            "unexplained_clicks",
        )
    )


# Reference SQL (DuckDB, over a view ``activities``) for the tests.
IMPRESSION_OUTCOMES_SQL = """
WITH e AS (
  SELECT DISTINCT ON (seq) * FROM activities
  WHERE impression_id IS NOT NULL AND event_type IN ('display', 'click')
)
SELECT impression_id, count(*) FILTER (WHERE event_type = 'display') AS num_displays,
       count(*) FILTER (WHERE event_type = 'click') AS num_clicks,
       min(event_time) FILTER (WHERE event_type = 'display') AS first_display_time,
       min(event_time) FILTER (WHERE event_type = 'click') AS first_click_time,
       (epoch_us(min(event_time) FILTER (WHERE event_type = 'click'))
        - epoch_us(min(event_time) FILTER (WHERE event_type = 'display'))) / 1e6 AS delay_seconds,
       count(*) FILTER (WHERE event_type = 'click' AND NOT EXISTS (
         SELECT 1 FROM e d WHERE d.event_type = 'display' AND d.impression_id = e.impression_id
                             AND d.uid = e.uid AND d.ip = e.ip)) AS unexplained_clicks
FROM e GROUP BY impression_id
"""
