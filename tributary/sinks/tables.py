"""Writing a DataFrame to files and continuing from what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written data.

    Later steps then read stored files instead of recomputing the plan, which cuts the lineage and
    lets a lost executor's work be recovered from the shared folder.
    """
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.mode("errorifexists").parquet(path)
    # The types are known; a partition column without any value would be read as void otherwise.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "errorifexists") -> None:
    """Write Parquet laid out in one folder per value of ``by`` (null in its own folder), so readers
    filtering on those columns read only the matching folders.

    Rows of one value are brought together first, so that it gets few files; a value with very many rows
    is split.
    """
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)
