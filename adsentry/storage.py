"""Where jobs keep their outputs, checkpoints and stream state.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``; no job falls back to a machine-local folder.

- Stream state is keyed by the job, its input, its parameters and a fingerprint
  of this package's code, so that a restart of the same job resumes from its
  checkpoint while a changed job starts clean instead of resuming from
  incompatible state.
- One-shot batch outputs go to a fresh run folder, so a job never deletes
  files that an earlier run wrote.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir() adds a per-application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """A short hash of this package's source files."""
    digest = hashlib.sha1()
    for root, dirs, files in os.walk(_PACKAGE_DIR):
        dirs.sort()
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                path = os.path.join(root, name)
                digest.update(os.path.relpath(path, _PACKAGE_DIR).encode())
                with open(path, "rb") as handle:
                    digest.update(handle.read())
    return digest.hexdigest()[:12]


def job_key(*parts: object) -> str:
    """A stable folder name for a job over one input with one set of parameters."""
    digest = hashlib.sha1()
    for part in parts:
        digest.update(repr(part).encode())
        digest.update(b"\0")
    digest.update(code_fingerprint().encode())
    return digest.hexdigest()[:16]


def state_dir(spark: SparkSession, job: str, *parts: object) -> str:
    """The stable folder of a streaming job: checkpoint, control input and sinks."""
    return f"{shared_dir(spark)}/adsentry/{job}/{job_key(*parts)}"


def run_dir(spark: SparkSession, job: str, *parts: object) -> str:
    """A new, empty folder for one run of a batch job."""
    return f"{state_dir(spark, job, *parts)}/run-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def input_digest(spark: SparkSession, path: str) -> str:
    """A hash of a table's files (path, size, modification time): it changes when the table does."""
    fs, hadoop_path = _hadoop_path(spark, path)
    files, found = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (kept if it already exists)."""
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if it exists."""
    fs, hadoop_path = _hadoop_path(spark, path)
    out = fs.create(hadoop_path, True)
    out.write(bytearray(text.encode()))
    out.close()


def order_files(spark: SparkSession, folder: str) -> bool:
    """Give the files of a folder modification times in the order of their names.

    Returns whether the file system keeps them (object stores may not).
    """
    fs, hadoop_path = _hadoop_path(spark, folder)
    files = {status.getPath().getName(): status for status in fs.listStatus(hadoop_path)}
    names = sorted(name for name in files if not name.startswith(("_", ".")))
    if not names:
        return True
    # Whole seconds, the last one not after the newest file.
    newest = max(files[name].getModificationTime() for name in names) // 1000
    times = {name: (newest - len(names) + 1 + i) * 1000 for i, name in enumerate(names)}
    for name, time in times.items():
        fs.setTimes(files[name].getPath(), time, -1)
    return all(fs.getFileStatus(files[name].getPath()).getModificationTime() == times[name] for name in {names[0], names[-1]})
