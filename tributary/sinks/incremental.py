"""Incremental loads: append only rows whose key the target does not hold yet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sources.relational import RelationalStore


def incremental_load(df: DataFrame, store: RelationalStore, table: str, key: str, staging: str) -> int:
    """Append the rows of ``df`` whose ``key`` is not in ``table`` before this load (null matches null).

    Rows of one load are not checked against each other. The new rows are staged under ``staging``
    before the append, so the target is never read and written by the same job. Returns the number
    of rows added; loading the same rows again adds none.
    """
    spark = df.sparkSession
    existing = store.read_if_there(spark, table)
    new = df
    if existing is not None:
        # Rows without a key are all new or all known. In the join they would meet in one task.
        known = existing.select(key)
        new = df.where(F.col(key).isNotNull()).join(known, key, "left_anti").select(*df.columns)
        if known.where(F.col(key).isNull()).isEmpty():
            new = new.unionByName(df.where(F.col(key).isNull()))
    folder = f"{staging}/{uuid.uuid4().hex}"
    new.write.parquet(folder)
    staged = spark.read.parquet(folder)
    added = staged.count()
    store.write(staged, table, "append")
    return added


def append_once(df: DataFrame, store: RelationalStore, table: str, load_time: str = "insert_ts") -> None:
    """Append the rows of one load to ``table``, also when part of them got there before a failure.

    All rows have the same ``load_time``, which no other load has. Rows of the table with that time are what
    an earlier attempt at this load has written, so only the others are added.
    """
    existing = store.read_if_there(df.sparkSession, table)
    first = df.select(load_time).first()
    if first is None:
        return
    if existing is not None:
        written = existing.where(F.col(load_time) == F.lit(first[0])).select(*df.columns)
        if not written.isEmpty():
            df = df.exceptAll(written)
    store.write(df, table, "append")
