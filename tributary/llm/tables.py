"""Helpers of the text jobs: intermediate tables, the key of a document row, and bit tables of hashes.

A bit table has a fixed size, so it can be sent to all workers whatever the number of hashes in it. It
lets through every hash that is in it and a few others; what passes is then joined exactly.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.session import run_dir

__all__ = ["bit_table", "in_bit_table", "is_listed", "join_few", "new_folder", "row_key", "small_batches", "stored"]

_TABLE_BITS = 24  # 2 MB
_PAGE_BITS = 15  # Spark's bitmap functions build pages of 32,768 bits


def small_batches(spark: SparkSession) -> None:
    """Send at most 1,000 rows or 16 MB at a time to Python, since a row can hold a long text."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def new_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the tables of one run of a text job, in the folder that the cluster shares."""
    small_batches(spark)
    return run_dir(spark, job)


def stored(df: DataFrame, folder: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under ``folder`` and read it back.

    Later steps start from the files, so they neither repeat the work nor need the executors that
    did it.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A hash of a row's id and text. Rows that agree in both count as one document, repeated."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def bit_table(hashes: DataFrame) -> np.ndarray:
    """One bit per slot, set where a value of the only column of ``hashes`` falls."""
    slot = F.shiftrightunsigned(hashes.columns[0], 64 - _TABLE_BITS) + 1
    pages = hashes.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    table = np.zeros((1 << (_TABLE_BITS - _PAGE_BITS), 1 << (_PAGE_BITS - 3)), np.uint8)
    for row in pages.collect():
        table[row["page"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def is_listed(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether the bit of each unsigned 64-bit hash is set."""
    slot = hashes >> np.uint64(64 - _TABLE_BITS)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def in_bit_table(column: Column, table: np.ndarray) -> Column:
    """Whether the bit of each value of a column of 64-bit hashes is set."""

    @pandas_udf("boolean")
    def check(values: pd.Series) -> pd.Series:
        return pd.Series(is_listed(values.to_numpy(np.int64).view(np.uint64), table))

    return check(column)


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``few``, a stored table with one row for each of some keys.

    Only rows whose key may be in ``few`` are moved for the join; the others stay where they are.
    """
    marked = rows.withColumn("listed", in_bit_table(F.col(key), bit_table(few.select(key))))
    joined = marked.where("listed").join(few, key, "left").drop("listed")
    return joined.unionByName(marked.where(~F.col("listed")).drop("listed"), allowMissingColumns=True)
