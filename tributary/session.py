"""Session settings the jobs rely on, and the shared folder they write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so dates and timestamp text are read and written in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by the whole cluster for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. A local session without one gets a private folder;
    a cluster session without one is an error, because a machine-local folder would lose data
    when an executor is lost.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tributary-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder; nothing else writes there."""
    return f"{shared_dir(spark)}/tributary/{job}/{uuid.uuid4().hex}"
