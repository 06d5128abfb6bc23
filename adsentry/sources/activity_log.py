"""Loading an activity log of JSON lines, as the offline analysis does.

Unlike broker decoding, the log loader ignores unknown keys but requires all
five wire keys to be present. Any value but the timestamp may be JSON null.
Lines that fail are counted through an :class:`~pyspark.sql.Observation`, so
the count comes from the same pass that loads the rows; in strict mode the
first failing line fails the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from adsentry.sources.wire import WIRE_KEYS, _epoch_seconds, is_single_object

_TEXT_SCHEMA = "eventType STRING, uid STRING, ip STRING, impressionId STRING"

LOG_COLUMNS = ["event_type", "uid", "event_time", "ip", "impression_id"]


def load_activity_log(
    lines: DataFrame,
    value_col: str = "value",
    strict: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Rows of the lines that load, with every input column but the value kept.

    ``observation``, when given, receives ``lines_not_loaded`` once the result
    is consumed by an action.
    """
    value = F.col(value_col)
    keys = F.json_object_keys(value)
    fields = F.from_json(value, _TEXT_SCHEMA)
    seconds, timestamp_ok = _epoch_seconds(value)
    has_all_keys = F.size(F.array_except(F.array(*[F.lit(k) for k in WIRE_KEYS]), keys)) == 0
    loads = F.coalesce(is_single_object(value) & has_all_keys & timestamp_ok, F.lit(False))
    checked = lines.withColumn("_loads", loads)
    if strict:
        checked = checked.withColumn(
            "_loads",
            F.when(
                F.col("_loads"), F.lit(True)
            ).otherwise(
                F.raise_error(F.concat(F.lit("activity log line not loaded: "), F.coalesce(value, F.lit("null"))))
            ),
        )
    if observation is not None:
        checked = checked.observe(observation, F.count_if(~F.col("_loads")).alias("lines_not_loaded"))
    keep = [c for c in lines.columns if c != value_col]
    return checked.where(F.col("_loads")).select(
        *keep,
        fields["eventType"].alias("event_type"),
        fields["uid"].alias("uid"),
        F.timestamp_seconds(seconds).alias("event_time"),
        fields["ip"].alias("ip"),
        fields["impressionId"].alias("impression_id"),
    )


def read_activity_log(spark, path: str, strict: bool = False, observation: Observation | None = None) -> DataFrame:
    """Load a folder or file of JSON lines (one activity per line)."""
    return load_activity_log(spark.read.text(path), strict=strict, observation=observation)
