"""Who is behind an abnormal rise in click-through.

A time bucket has a spike when its clicks exceed ``MAX_PERCENT`` of its
displays. Taking out actors, those with the most clicks beyond that share
first, brings it back to normal; the actors taken out explain the spike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsentry.functions import count_clicks, count_displays

# Clicks per hundred displays at the top of the normal range.
MAX_PERCENT = 15


def ctr_spike_sources(bucketed: DataFrame, max_percent: int = MAX_PERCENT) -> DataFrame:
    """The fewest addresses, and the fewest users, that explain each bucket's spike.

    All sums are whole numbers: an actor's excess is 100 * clicks -
    ``max_percent`` * displays, and a bucket is normal again once the excess
    left in it is not above zero. Actors are not ranked one by one through a
    whole bucket: running sums go over the few distinct excess values, and only
    actors of equal excess are put in order.
    """
    events = bucketed.where("ip is not null and uid is not null")
    excess = (100 * F.col("clicks") - max_percent * F.col("displays")).alias("excess")
    counts = [count_clicks().alias("clicks"), count_displays().alias("displays")]
    totals = events.groupBy("time_bucket").agg(*counts).select(
        "time_bucket", F.col("clicks").alias("all_clicks"), F.col("displays").alias("all_displays"), excess.alias("to_remove")
    ).where("to_remove > 0")
    by_actor = [
        events.groupBy("time_bucket", F.lit(source).alias("source"), F.col(source).alias("actor")).agg(*counts) for source in ("ip", "uid")
    ]
    actors = by_actor[0].unionByName(by_actor[1]).select("*", excess).where("excess > 0")
    level = ["time_bucket", "source", "excess"]
    higher = Window.partitionBy("time_bucket", "source").orderBy(F.desc("excess")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(higher), F.lit(0)).alias(f"{column}_before")
    levels = (
        actors.groupBy(*level)
        .agg(F.count(F.lit(1)).alias("actors"), F.sum("clicks").alias("clicks"), F.sum("displays").alias("displays"))
        .withColumn("removed", F.col("excess") * F.col("actors"))
        .select(*level, *map(before, ("actors", "clicks", "displays", "removed")))
        .join(totals, "time_bucket")
        .where("removed_before < to_remove")
    )
    order = Window.partitionBy(*level).orderBy("actor")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = lambda column: F.col(f"all_{column}") - F.col(f"{column}_before") - F.sum(column).over(running)
    return (
        actors.join(levels, level)
        .select("*", F.row_number().over(order).alias("place"), left("clicks").alias("clicks_left"), left("displays").alias("displays_left"))
        .where("removed_before + (place - 1) * excess < to_remove")
        .select(
            "time_bucket", "source", (F.col("actors_before") + F.col("place")).cast("int").alias("rank"), "actor", "clicks", "displays",
            F.when(F.col("displays_left") > 0, 100.0 * F.col("clicks_left") / F.col("displays_left")).alias("ctr_left"),
        )
    )


# Reference SQL (DuckDB, over a view ``b`` of bucketed activities) for the tests.
CTR_SPIKE_SOURCES_SQL = """
WITH e AS (SELECT *, (event_type = 'click')::INT AS c, (event_type = 'display')::INT AS d FROM b WHERE ip IS NOT NULL AND uid IS NOT NULL),
t AS (SELECT time_bucket, sum(coalesce(c, 0)) AS tc, sum(coalesce(d, 0)) AS td FROM e GROUP BY time_bucket HAVING 100 * tc > 15 * td),
a AS (
  SELECT time_bucket, 'ip' AS source, ip AS actor, sum(coalesce(c, 0)) AS clicks, sum(coalesce(d, 0)) AS displays FROM e GROUP BY ALL
  UNION ALL
  SELECT time_bucket, 'uid', uid, sum(coalesce(c, 0)), sum(coalesce(d, 0)) FROM e GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER w AS rank, tc - sum(clicks) OVER w AS cl, td - sum(displays) OVER w AS dl
  FROM a JOIN t USING (time_bucket)
  WINDOW w AS (PARTITION BY time_bucket, source ORDER BY 100 * clicks - 15 * displays DESC, actor ROWS UNBOUNDED PRECEDING)
)
SELECT time_bucket, source, CAST(rank AS INTEGER) AS rank, actor, CAST(clicks AS BIGINT) AS clicks, CAST(displays AS BIGINT) AS displays,
       100.0 * cl / nullif(dl, 0) AS ctr_left
FROM r WHERE 100 * (cl + clicks) > 15 * (dl + displays)
"""
