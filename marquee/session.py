"""Session helpers: where a job may write its intermediate and published data."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder for lineage cuts and scratch tables.

    The folder comes from the session (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh temporary folder, so that
    tests and single-machine runs work; a cluster session must name it.
    """
    d = _checkpoint_dir(spark)
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        d = tempfile.mkdtemp(prefix="marquee-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one job's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/marquee/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python code."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
