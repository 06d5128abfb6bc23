"""The offline three-stage traffic cleaner and its click-through report.

Stages, each recomputing its view on the survivors of the stage before:

1. bucket the capture and drop its last bucket,
2. remove the rows of every (address, bucket) with too many events,
3. remove every row of users who reacted too fast in any bucket,
4. remove a user's rows in buckets where the user used too many addresses.

:func:`cleaning_stages` marks every bucketed row with the stage that removed
it instead of filtering, so one pass yields both the cleaned capture and the
per-stage report. Each stage's verdict is a key set joined back to the rows;
adaptive execution broadcasts it when small and splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.functions import count_clicks, count_displays, ctr_percent
from adsentry.operators.buckets import BUCKETED_COLUMNS, apply_bucket_bounds, bucket_bounds
from adsentry.operators.profiles import fast_user_set, ip_profiles, user_activity_profiles
from adsentry.rules import CLEANING, CleaningRules

# Stage numbers and names of the cleaning report.
STAGES = [
    (1, "bucketed"),
    (2, "busy_ips_removed"),
    (3, "fast_users_removed"),
    (4, "multi_ip_users_removed"),
]


def remove_busy_ips(bucketed: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Keep rows whose (address, bucket) has fewer events than the limit.

    Adds ``num_events``. Rows without an address have no count and go.
    """
    counts = ip_profiles(bucketed).select("ip", "time_bucket", "num_events")
    return bucketed.join(counts, ["ip", "time_bucket"], "inner").where(
        F.col("num_events") < rules.busy_ip_limit
    ).select(*bucketed.columns, "num_events")


def remove_fast_users(bucketed: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Drop every row, in every bucket, of users in :func:`fast_user_set`.
    Rows without a user are kept."""
    return bucketed.join(fast_user_set(bucketed, rules), "uid", "left_anti").select(*bucketed.columns)


def remove_multi_ip_users(bucketed: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Keep rows whose (bucket, user) used fewer addresses than the limit.

    Adds ``num_ip`` and ``num_clicks``; clicks never filter. Rows without a
    user have no profile and go.
    """
    profiles = user_activity_profiles(bucketed).select("time_bucket", "uid", "num_ip", "num_clicks")
    return bucketed.join(profiles, ["time_bucket", "uid"], "inner").where(
        F.col("num_ip") < rules.multi_ip_limit
    ).select(*bucketed.columns, "num_ip", "num_clicks")


def cleaning_stages(
    activities: DataFrame,
    rules: CleaningRules = CLEANING,
    time_col: str = "event_time",
    materialize: bool = True,
) -> DataFrame:
    """Bucketed rows (last bucket dropped) with ``removed_at``: 2, 3 or 4 for
    the stage that removed the row, null for survivors.

    Each stage's verdict is a small key set computed on the survivors of the
    stages before: busy (address, bucket) pairs, fast users, and (bucket,
    user) pairs with too many addresses. Survivors are the bucketed rows
    anti-joined with the earlier key sets, so no stage re-derives the ones
    before it from scratch. With ``materialize`` the bucket bounds and each
    key set are written once with a reliable checkpoint (to
    ``spark.checkpoint.dir``): the plan stays linear, the event rows are only
    scanned, never copied, and a lost executor costs one small stage.
    """

    def settle(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if materialize else df

    bounds = settle(bucket_bounds(activities, rules, time_col))
    bucketed = apply_bucket_bounds(activities, bounds, rules, time_col)

    busy = settle(
        ip_profiles(bucketed).where(F.col("num_events") >= rules.busy_ip_limit).select("ip", "time_bucket")
    )
    after_busy = bucketed.where(F.col("ip").isNotNull()).join(busy, ["ip", "time_bucket"], "left_anti")
    fast = settle(fast_user_set(after_busy, rules))
    after_fast = after_busy.join(fast, "uid", "left_anti")
    spread = settle(
        user_activity_profiles(after_fast).where(F.col("num_ip") >= rules.multi_ip_limit).select("time_bucket", "uid")
    )

    flagged = (
        bucketed.join(busy.withColumn("_busy", F.lit(True)), ["ip", "time_bucket"], "left")
        .join(fast.withColumn("_fast", F.lit(True)), "uid", "left")
        .join(spread.withColumn("_spread", F.lit(True)), ["time_bucket", "uid"], "left")
    )
    removed_at = (
        F.when(F.col("ip").isNull() | F.col("_busy").isNotNull(), F.lit(2))
        .when(F.col("_fast").isNotNull(), F.lit(3))
        .when(F.col("uid").isNull() | F.col("_spread").isNotNull(), F.lit(4))
    )
    return flagged.select(*BUCKETED_COLUMNS, removed_at.alias("removed_at"))


def traffic_cleaning(
    activities: DataFrame, rules: CleaningRules = CLEANING, time_col: str = "event_time", materialize: bool = True
) -> DataFrame:
    """The surviving bucketed rows of all three cleaning stages."""
    staged = cleaning_stages(activities, rules, time_col, materialize)
    return staged.where(F.col("removed_at").isNull()).select(*BUCKETED_COLUMNS)


def cleaning_report(
    captures: dict[str, DataFrame], rules: CleaningRules = CLEANING, materialize: bool = True
) -> DataFrame:
    """Rows, clicks, displays and CTR before and after each stage, per capture.

    Each capture is cleaned on its own (its own bucket anchor). One aggregate
    per capture by removal stage is expanded to cumulative stage counts; the
    expansion works on at most a handful of rows per capture.
    """
    parts = []
    for name, activities in captures.items():
        parts.append(
            cleaning_stages(activities, rules, materialize=materialize)
            .groupBy(F.coalesce(F.col("removed_at"), F.lit(5)).alias("_until"))
            .agg(
                F.count(F.lit(1)).alias("_rows"),
                count_clicks().alias("_clicks"),
                count_displays().alias("_displays"),
            )
            .withColumn("capture", F.lit(name))
        )
    by_stage = parts[0]
    for part in parts[1:]:
        by_stage = by_stage.unionByName(part)
    grid = by_stage.sparkSession.createDataFrame(
        [(name, number, stage) for name in captures for number, stage in STAGES],
        "capture STRING, stage_no INT, stage STRING",
    )
    joined = grid.join(by_stage, "capture", "left")
    survives = F.col("_until") > F.col("stage_no")
    return (
        joined.groupBy("capture", "stage_no", "stage")
        .agg(
            F.coalesce(F.sum(F.when(survives, F.col("_rows"))), F.lit(0)).cast("bigint").alias("num_rows"),
            F.coalesce(F.sum(F.when(survives, F.col("_clicks"))), F.lit(0)).cast("bigint").alias("clicks"),
            F.coalesce(F.sum(F.when(survives, F.col("_displays"))), F.lit(0)).cast("bigint").alias("displays"),
        )
        .select("capture", "stage_no", "stage", "num_rows", "clicks", "displays",
                ctr_percent("clicks", "displays").alias("ctr"))
    )


# Reference SQL (DuckDB, over a view ``b`` of bucketed rows after the last
# bucket is dropped), written as plain filters, stage by stage.
REMOVE_BUSY_IPS_SQL = """
SELECT b.*, c.num_events FROM b JOIN (
  SELECT ip, time_bucket, count(*) AS num_events FROM b WHERE ip IS NOT NULL GROUP BY ALL
) c USING (ip, time_bucket) WHERE c.num_events < 10
"""

_FAST_USERS_SQL = """
SELECT DISTINCT uid FROM (
  SELECT c.uid, c.time_bucket, avg(c.delay) AS mean_delay FROM (
    SELECT c.uid, c.time_bucket, (epoch_us(c.event_time) - min(epoch_us(d.event_time))) / 1e6 AS delay
    FROM (SELECT *, row_number() OVER () AS rid FROM {src} WHERE event_type = 'click') c
    JOIN {src} d ON d.event_type = 'display' AND d.uid = c.uid AND d.time_bucket = c.time_bucket
     AND d.ip = c.ip AND d.impression_id = c.impression_id AND d.event_time < c.event_time
    GROUP BY c.rid, c.uid, c.time_bucket, c.event_time
  ) c GROUP BY ALL
) WHERE mean_delay <= 3
"""

REMOVE_FAST_USERS_SQL = f"""
SELECT * FROM b WHERE uid IS NULL OR uid NOT IN ({_FAST_USERS_SQL.format(src='b')})
"""

REMOVE_MULTI_IP_USERS_SQL = """
SELECT b.*, p.num_ip, p.num_clicks FROM b JOIN (
  SELECT time_bucket, uid, count(DISTINCT ip) AS num_ip,
         count(*) FILTER (WHERE event_type = 'click') AS num_clicks
  FROM b WHERE uid IS NOT NULL GROUP BY ALL
) p USING (time_bucket, uid) WHERE p.num_ip < 40
"""

# The three stages as common table expressions s2, s3 and s4 over ``b``.
CLEANING_STAGES_CTE = f"""
s2 AS (
  SELECT b.* FROM b JOIN (SELECT ip, time_bucket, count(*) AS n FROM b WHERE ip IS NOT NULL GROUP BY ALL) c
  USING (ip, time_bucket) WHERE c.n < 10
),
s3 AS (SELECT * FROM s2 WHERE uid IS NULL OR uid NOT IN ({_FAST_USERS_SQL.format(src='s2')})),
s4 AS (
  SELECT s3.* FROM s3 JOIN (
    SELECT time_bucket, uid, count(DISTINCT ip) AS num_ip FROM s3 WHERE uid IS NOT NULL GROUP BY ALL
  ) p USING (time_bucket, uid) WHERE p.num_ip < 40
)
"""

TRAFFIC_CLEANING_SQL = f"""
WITH {CLEANING_STAGES_CTE}
SELECT seq, event_type, uid, event_time, ip, impression_id, record_time, time_bucket FROM s4
"""
