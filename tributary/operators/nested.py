"""Nested warehouse tables: nested columns to JSON text, schema reports and staging before writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# JSON text options: timestamps in UTC with milliseconds, null struct fields omitted.
JSON_TEXT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"}

_NESTED = (ArrayType, StructType, MapType)


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def complex_to_json(df: DataFrame) -> DataFrame:
    """Replace each array, struct or map column ``c`` by JSON text ``c_json`` in the same position.

    Scalars are untouched and a null value stays null. JSON text has no white space, keeps struct
    fields in schema order (omitted when null), writes null array elements and keeps non-ASCII text.
    A converted name that is already a column is an error rather than an overwrite.
    """
    names = set(df.columns)
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, _NESTED):
            target = f"{field.name}_json"
            if target in names:
                raise ValueError(f"column {target!r} exists; cannot convert {field.name!r}")
            out.append(F.to_json(_quoted(field.name), JSON_TEXT_OPTIONS).alias(target))
        else:
            out.append(_quoted(field.name).alias(field.name))
    return df.select(*out)


def schema_rows(df: DataFrame) -> list[tuple[int, str, str, bool]]:
    """``(position, name, type, nullable)`` per top-level column, type in SQL form."""
    return [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields, start=1)]


def inspect_table(df: DataFrame, n: int = 5) -> tuple[DataFrame, DataFrame]:
    """The column report ``position, name, type, nullable`` and a sample of ``n`` rows of ``df``."""
    spark = df.sparkSession
    report = spark.createDataFrame(schema_rows(df), "position int, name string, type string, nullable boolean")
    return report, df.limit(n)


@contextmanager
def stage_for_write(df: DataFrame, partitions: int | None = 10, writers: int | None = 5) -> Iterator[DataFrame]:
    """Rebalance ``df`` into ``partitions`` and keep it cached while it is written by ``writers`` tasks.

    The cache (memory, spilling to disk) lets a preview, a row count and the write share one read of
    the source; it is released when the block ends, also when the write fails. Rows are unchanged.
    ``partitions=None`` keeps the source partitioning (no shuffle); ``writers=None`` sets no cap. With a
    cap the cache is filled first, so that all tasks read the source and only the write has fewer.
    """
    staged = (df.repartition(partitions) if partitions else df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if writers:
            staged.count()
        yield staged.coalesce(writers) if writers else staged
    finally:
        staged.unpersist()


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows of ``df``, or the first ``n`` in ``order_by`` order (a bounded top-k)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
