"""Filesystem helpers: the shared work folder and directory listing.

Durable intermediate data goes to the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Listing uses the
Hadoop FileSystem of the session, so the same code serves local paths, HDFS
and object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured and Spark runs in local mode, a fresh folder is
    created and registered, as tests do. On a cluster an unset folder is an
    error, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="stratocast-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/stratocast/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents; a folder that exists stays as it is."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)
