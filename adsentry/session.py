"""A Spark session with the settings the jobs are designed for.

Jobs do not change session settings themselves; a deployment passes these
through ``spark-submit --conf`` or builds its session here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Timestamps are epoch instants; render and parse them in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, turn joins whose
    # runtime side is small into broadcasts, and split skewed join partitions
    # (a shared address can hold a third of all rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Prune the display side of click matching with a runtime Bloom filter
    # built from the (much smaller) click side.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Remove reliable-checkpoint files (cleaning key sets, merged upserts) once
    # the DataFrames that used them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream state (open windows) in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "adsentry", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    ``spark.checkpoint.dir`` must name a folder every executor can reach;
    jobs keep checkpoints, stream state and written tables there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
