"""Helpers shared by the jobs: input tables, the run folder and the load time of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import run_dir, use_utc
from tributary.sources.topics import Topic, read_topic


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def landed_topic(tables_dir: str, name: str, table_name: str) -> Topic:
    """The topic ``name`` whose messages are the landed table ``table_name`` of the folder."""
    return Topic(name=name, path=f"{tables_dir}/{table_name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores over all cores.

    A landed table of one small file is read by one or two tasks; the decoding after it is the
    expensive part, so the rows are dealt out round-robin first. A scan of many files already has
    enough partitions and is left as it is.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:  # a remote session exposes no partition counts; leave it
        return df
    return df.repartition(cores) if partitions < cores else df


def topic_messages(spark: SparkSession, tables_dir: str, name: str, table_name: str) -> DataFrame:
    """The messages of a topic landed in the folder, spread over the cores when the scan is narrow."""
    return spread(read_topic(spark, landed_topic(tables_dir, name, table_name)))


def start_run(spark: SparkSession, job: str) -> tuple[str, Column]:
    """Prepare the session for a job and return its new run folder and its load time ``insert_ts``."""
    use_utc(spark)
    as_of = dt.datetime.now(dt.timezone.utc)
    return run_dir(spark, job), F.lit(as_of).cast("timestamp")
