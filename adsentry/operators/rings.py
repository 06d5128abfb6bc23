"""Suspicious users grouped into rings that share addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsentry.operators.buckets import complete_buckets
from adsentry.operators.detector import LOW_REACTION_TIME, MANY_CLICKS, fraud_alerts
from adsentry.operators.profiles import user_activity_profiles
from adsentry.rules import CLEANING, DETECTOR, CleaningRules, DetectorRules


def alerted_users(activities: DataFrame, rules: DetectorRules = DETECTOR) -> DataFrame:
    """Distinct users with at least one user alert; address alerts flag no user."""
    alerts = fraud_alerts(activities, rules)
    return alerts.where(F.col("pattern").isin(LOW_REACTION_TIME, MANY_CLICKS)).select("uid").distinct()


def suspicious_users(
    activities: DataFrame, detector: DetectorRules = DETECTOR, cleaning: CleaningRules = CLEANING
) -> DataFrame:
    """Users the detector alerted on, or spread over too many addresses in a bucket."""
    spread = user_activity_profiles(complete_buckets(activities, cleaning)).where(
        F.col("num_ip") >= cleaning.multi_ip_limit
    )
    return alerted_users(activities, detector).unionByName(spread.select("uid")).distinct()


def shared_address_groups(user_ips: DataFrame) -> DataFrame:
    """Map each ``uid`` of distinct (``uid``, ``ip``) pairs to one user of its group.

    Users are connected through addresses, never paired with each other, so an
    address with many users costs one row a user. In every round each user
    merges into the user that comes first in a fresh random order among all
    who share an address with it; chains and stars shrink alike, and
    addresses left with a single user drop out. Each round is written with a
    reliable checkpoint, which keeps plans short and survives lost executors.
    """
    groups = user_ips.select("uid", F.col("uid").alias("root")).distinct().checkpoint()
    links = user_ips.select(F.col("uid").alias("root"), "ip")
    step = 0
    while True:
        shared = links.groupBy("ip").agg(F.count(F.lit(1)).alias("_users")).where("_users > 1").select("ip")
        links = links.join(shared, "ip", "left_semi").checkpoint()
        if links.isEmpty():
            return groups
        step += 1
        order = F.struct(F.xxhash64("root", F.lit(step)).alias("_hash"), F.col("root").alias("to"))
        first_of_ip = links.groupBy("ip").agg(F.min(order).alias("_first"))
        moves = links.join(first_of_ip, "ip").groupBy("root").agg(F.min("_first")["to"].alias("to")).checkpoint()
        links = links.join(moves, "root").select(F.col("to").alias("root"), "ip").distinct()
        groups = groups.join(moves, "root", "left").select("uid", F.coalesce("to", "root").alias("root")).checkpoint()


def linked_users(activities: DataFrame, suspects: DataFrame) -> DataFrame:
    """One row per suspect: its ring (named by the smallest user id), the ring's
    users and distinct addresses, and the user's own distinct addresses.

    Two suspects are linked when they share an address anywhere in the
    capture; a ring holds all that links connect over any number of steps.
    """
    suspects = suspects.checkpoint()
    user_ips = (
        activities.where(F.col("ip").isNotNull()).select("uid", "ip").join(suspects, "uid", "left_semi").distinct()
    ).checkpoint()
    own = user_ips.groupBy("uid").agg(F.count(F.lit(1)).alias("num_ips"))
    members = (
        suspects.join(shared_address_groups(user_ips), "uid", "left")
        .join(own, "uid", "left")
        .select("uid", F.coalesce("root", "uid").alias("root"), F.coalesce("num_ips", F.lit(0)).alias("num_ips"))
    )
    rings = members.groupBy("root").agg(F.min("uid").alias("ring_id"), F.count(F.lit(1)).alias("ring_users"))
    ring_ips = user_ips.join(members, "uid").groupBy("root").agg(F.count_distinct("ip").alias("ring_ips"))
    return (
        members.join(rings, "root")
        .join(ring_ips, "root", "left")
        .select("uid", "ring_id", "ring_users", F.coalesce("ring_ips", F.lit(0)).alias("ring_ips"), "num_ips")
    )


# Reference SQL (DuckDB, over views ``activities`` and ``suspects``) for the tests.
LINKED_USERS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT uid, ip FROM activities JOIN suspects USING (uid) WHERE ip IS NOT NULL),
link AS MATERIALIZED (SELECT DISTINCT x.uid AS a, y.uid AS b FROM p x JOIN p y USING (ip)),
reach AS (SELECT uid AS a, uid AS b FROM suspects UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a)
SELECT a AS uid, min(b) AS ring_id, count(DISTINCT b) AS ring_users, count(DISTINCT p.ip) AS ring_ips,
       count(DISTINCT p.ip) FILTER (WHERE a = b) AS num_ips
FROM reach LEFT JOIN p ON p.uid = b GROUP BY a
"""
