"""Where the two rule sets disagree.

The streaming detector (windows of broker time, arrival-order matching,
exclusive reaction limit, click counts) and the offline cleaner (buckets from
the first event, event-time matching, inclusive limits, distinct addresses)
look for the same kinds of fraud. This compares their verdicts per address and
per user over one capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.operators.cleaning import cleaning_stages
from adsentry.operators.detector import LOW_REACTION_TIME, MANY_CLICKS, MANY_EVENTS_FOR_IP, fraud_alerts
from adsentry.rules import CLEANING, DETECTOR, CleaningRules, DetectorRules


def detector_cleaner_disagreement(
    activities: DataFrame, detector: DetectorRules = DETECTOR, cleaning: CleaningRules = CLEANING
) -> DataFrame:
    """One row per address or user flagged by either side.

    Columns: ``entity_type`` ('ip' or 'uid'), ``entity``, ``detector_windows``
    (alerted windows), ``detector_patterns`` (sorted distinct patterns),
    ``cleaner_rows_removed`` (rows the cleaner removed for this entity's own
    rule), ``cleaner_buckets`` (buckets it removed them from) and ``verdict``
    ('both', 'detector_only' or 'cleaner_only').
    """
    alerts = fraud_alerts(activities, detector)
    ip_alerts = (
        alerts.where(F.col("pattern") == MANY_EVENTS_FOR_IP)
        .groupBy(F.col("ip").alias("entity"))
        .agg(F.count(F.lit(1)).alias("detector_windows"), F.sort_array(F.collect_set("pattern")).alias("detector_patterns"))
        .withColumn("entity_type", F.lit("ip"))
    )
    user_alerts = (
        alerts.where(F.col("pattern").isin(LOW_REACTION_TIME, MANY_CLICKS))
        .groupBy(F.col("uid").alias("entity"))
        .agg(
            F.count_distinct("window_start").alias("detector_windows"),
            F.sort_array(F.collect_set("pattern")).alias("detector_patterns"),
        )
        .withColumn("entity_type", F.lit("uid"))
    )
    staged = cleaning_stages(activities, cleaning)
    ip_removed = (
        staged.where((F.col("removed_at") == 2) & F.col("ip").isNotNull())
        .groupBy(F.col("ip").alias("entity"))
        .agg(F.count(F.lit(1)).alias("cleaner_rows_removed"), F.count_distinct("time_bucket").alias("cleaner_buckets"))
        .withColumn("entity_type", F.lit("ip"))
    )
    user_removed = (
        staged.where(F.col("removed_at").isin(3, 4) & F.col("uid").isNotNull())
        .groupBy(F.col("uid").alias("entity"))
        .agg(F.count(F.lit(1)).alias("cleaner_rows_removed"), F.count_distinct("time_bucket").alias("cleaner_buckets"))
        .withColumn("entity_type", F.lit("uid"))
    )
    detector_side = ip_alerts.unionByName(user_alerts)
    cleaner_side = ip_removed.unionByName(user_removed)
    joined = detector_side.join(cleaner_side, ["entity_type", "entity"], "full_outer")
    verdict = (
        F.when(F.col("detector_windows").isNotNull() & F.col("cleaner_rows_removed").isNotNull(), F.lit("both"))
        .when(F.col("detector_windows").isNotNull(), F.lit("detector_only"))
        .otherwise(F.lit("cleaner_only"))
    )
    return joined.select(
        "entity_type",
        "entity",
        F.coalesce("detector_windows", F.lit(0)).cast("bigint").alias("detector_windows"),
        F.coalesce("detector_patterns", F.array().cast("array<string>")).alias("detector_patterns"),
        F.coalesce("cleaner_rows_removed", F.lit(0)).cast("bigint").alias("cleaner_rows_removed"),
        F.coalesce("cleaner_buckets", F.lit(0)).cast("bigint").alias("cleaner_buckets"),
        verdict.alias("verdict"),
    )
