"""Writers with the guarantees the jobs rely on.

- :func:`write_new_table` writes a table to a folder that must not exist yet.
- :func:`commit_batch` makes a micro-batch write idempotent: after a batch's
  rows are written, a ``_COMMITTED`` marker is created in its folder; a batch
  whose folder holds the marker was fully written by an earlier attempt and
  is skipped, so a replayed batch after a restart neither loses nor repeats
  rows. (The marker is the package's own, so it does not depend on the file
  committer writing ``_SUCCESS`` files.)
- :func:`append_text_log` adds the lines of one run to a text log that grows.
- :func:`upsert_by_key` merges rows into a partitioned Parquet table:
  only the partitions that hold or get one of the keys are rewritten (dynamic partition
  overwrite), the merged partitions are first materialized with a reliable
  checkpoint so that the write never reads the files it replaces, and running
  it again with the same rows leaves the table unchanged.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsentry.storage import path_exists, touch


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


COMMIT_MARKER = "_COMMITTED"


def commit_batch(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch's rows to ``path`` unless an earlier attempt did.

    ``path`` belongs to this batch alone. Rows that an attempt left there
    without its marker are replaced, so a retry repeats none. Returns whether
    rows were written now.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/{COMMIT_MARKER}"):
        return False
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    touch(spark, f"{path}/{COMMIT_MARKER}")
    return True


def append_text_log(lines: DataFrame, column: str, log_dir: str, run: str) -> bool:
    """Append one text line per row to the log at ``log_dir``; returns whether lines were written.

    Each run has a folder of its own in the log, which stands for all of them:
    no run touches another's lines, and a repeated ``run`` adds nothing. Line
    breaks inside a value are written as ``\\n``.
    """
    line = F.replace(F.replace(F.col(column), F.lit("\r"), F.lit(r"\r")), F.lit("\n"), F.lit(r"\n"))
    return commit_batch(lines.select(line.alias("value")), f"{log_dir}/run={run}", fmt="text")


def _same(a: str, b: str, column: str) -> Column:
    return F.col(f"{a}.{column}").eqNullSafe(F.col(f"{b}.{column}"))


def upsert_by_key(rows: DataFrame, target: str, key: str, partition_col: str) -> None:
    """Insert or replace ``rows`` in the Parquet table at ``target`` by ``key``.

    Rows are assumed unique per key (callers deduplicate). Where a key has
    moved to another partition, its old row goes. The merged rows stay spread
    by key across tasks (no repartition by the partition column), so one large
    day is written by many tasks. An upsert that was cut short is completed by
    running it again.
    """
    spark = rows.sparkSession
    if not path_exists(spark, target):
        rows.write.mode("errorifexists").partitionBy(partition_col).parquet(target)
        return
    rows = rows.checkpoint(eager=True)  # used several times below
    stored = spark.read.parquet(target)
    existing, new = stored.select(*rows.columns).alias("e"), rows.alias("r")
    held = existing.join(new, _same("e", "r", key), "left_semi").select(partition_col)
    touched = rows.select(partition_col).union(held).distinct().checkpoint(eager=True).alias("t")
    kept = existing.join(touched, _same("e", "t", partition_col), "left_semi").join(new, _same("e", "r", key), "left_anti")
    merged = kept.unionByName(rows).checkpoint(eager=True)
    # Overwriting by partition leaves alone those that have no rows any more.
    filled = merged.select(partition_col).distinct().alias("f")
    emptied = touched.join(filled, _same("t", "f", partition_col), "left_anti").alias("x")
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    files = stored.select(partition_col, folder.alias("folder")).alias("s")
    folders = [r[0] for r in files.join(emptied, _same("s", "x", partition_col), "left_semi").select("folder").distinct().collect()]
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target)
    )
    for path in folders:
        nothing = spark.createDataFrame([], rows.drop(partition_col).schema)
        nothing.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(unquote(path))


def read_commits(spark, folder: str, schema: str) -> DataFrame:
    """Rows committed under ``folder`` (per-batch sub-folders), in ``schema``'s
    columns; empty when no batch has committed yet."""
    columns = [part.split()[0] for part in schema.split(", ")]
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).select(*columns)
