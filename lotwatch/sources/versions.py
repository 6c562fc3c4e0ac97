"""A listings table kept as immutable versions in one folder.

Each version is a Parquet folder ``<root>/batch=<id>-<attempt>`` named after the last
raw batch it includes (``0`` for a table loaded before any batch). A version counts only
once Spark has written its ``_SUCCESS`` marker, so a run that dies half-way leaves
nothing that a reader would pick up, and the previous version stays readable
throughout. Every attempt writes a folder of its own, so a rerun never trips over the
leftovers of a failed one. Versions are never overwritten: a job writes the next one
beside the last.

Listing the folder goes through Hadoop's FileSystem API, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^batch=(\d+)(?:-[0-9a-f]+)?$")


@dataclass(frozen=True)
class Version:
    path: str
    last_batch: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def disk_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None if it lies in another kind of store."""
    fs, p, _ = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_versions(spark: SparkSession, root: str) -> list[Version]:
    """Complete versions under ``root``, oldest first."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(Version(status.getPath().toString(), int(m.group(1))))
    return sorted(found, key=lambda v: v.last_batch)


def latest_version(spark: SparkSession, root: str) -> Version | None:
    versions = list_versions(spark, root)
    return versions[-1] if versions else None


def complete_version(spark: SparkSession, root: str, last_batch: int) -> Version | None:
    """The complete version for ``last_batch`` under ``root``, if one was written."""
    return next((v for v in list_versions(spark, root) if v.last_batch == last_batch), None)


def attempt_path(root: str, last_batch: int) -> str:
    """A fresh folder for one attempt at writing the version for ``last_batch``."""
    return f"{root.rstrip('/')}/batch={int(last_batch)}-{uuid.uuid4().hex[:12]}"


def write_attempt(df: DataFrame, root: str, last_batch: int) -> str | None:
    """Write the version for ``last_batch`` unless a complete one exists; None if it did.

    Each attempt gets a folder of its own, so a retry after a failure never touches the
    files of the failed attempt, and readers only ever see complete versions.
    """
    if complete_version(df.sparkSession, root, last_batch) is not None:
        return None
    path = attempt_path(root, last_batch)
    df.write.mode("errorifexists").parquet(path)
    return path


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    ``DataFrame.checkpoint`` writes to the context's checkpoint folder; when the context
    has none yet but the session names one, the context is pointed at it.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name shared storage")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def publish(df: DataFrame, root: str, last_batch: int) -> str:
    """Path of the complete version for ``last_batch``, writing it first if there is none."""
    written = write_attempt(df, root, last_batch)
    return written or complete_version(df.sparkSession, root, last_batch).path


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the cluster's shared checkpoint directory.

    ``spark.checkpoint.dir`` must name storage every executor can reach; each call
    returns a fresh path, so runs never share or clean up each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/lotwatch/{purpose}-{uuid.uuid4().hex}"
