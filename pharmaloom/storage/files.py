"""Directory operations on any Hadoop-compatible file system.

These functions never overwrite or delete data. Crash-safe output is written to a hidden staging
path and renamed once complete. Like Spark's streaming checkpoints, this requires a file system
with atomic renames.
"""

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark's readers ignore names that start with an underscore and contain no equals sign.
REPORT_FILE = "_report.json"
ATTEMPT_PREFIX = "_attempt-"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified path for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(fs_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = resolve_hadoop_path(spark, path)
    return fs.exists(fs_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already and won't be replaced")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, fs_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(fs_path)


def list_visible_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it doesn't exist."""
    fs, fs_path = resolve_hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(fs_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], object]) -> str:
    """Atomically publish a directory at ``path`` and return ``path``.

    ``write_fn`` receives a hidden staging path to create. It isn't called if ``path`` already
    exists, so a restarted job skips completed output and never sees partial writes.
    """
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target):
        log.info("%s is already there", path)
        return path
    staging_name = (
        f"{ATTEMPT_PREFIX}{target.getName().replace('=', '-')}-{uuid.uuid4().hex}"
    )
    staging_path = f"{target.getParent().toString()}/{staging_name}"
    write_fn(staging_path)
    renamed = fs.rename(resolve_hadoop_path(spark, staging_path)[1], target)
    # If the target was created concurrently, the rename moves the staging directory inside it.
    if not renamed or exists(spark, f"{path}/{staging_name}"):
        raise FileExistsError(f"{path} was written by another job in the meantime")
    return path


def write_report(spark: SparkSession, folder: str, **metrics: object) -> None:
    """Log a table's metrics and save them as a JSON report in its directory."""
    log.info("%s: %s", folder, metrics)
    fs, fs_path = resolve_hadoop_path(spark, f"{folder}/{REPORT_FILE}")
    stream = fs.create(fs_path, False)
    try:
        stream.write(json.dumps(metrics).encode())
    finally:
        stream.close()


def read_report(spark: SparkSession, folder: str) -> dict:
    """Read the metrics that :func:`write_report` saved in ``folder``."""
    fs, fs_path = resolve_hadoop_path(spark, f"{folder}/{REPORT_FILE}")
    stream = fs.open(fs_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
