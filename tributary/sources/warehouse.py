"""Warehouse tables, read whole by name."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Warehouse:
    """Where warehouse tables are found.

    With ``fmt`` (a connector such as ``bigquery``) a table is loaded as ``project.dataset.table``
    through that connector, views enabled. With ``folder`` a table is the Parquet data at
    ``{folder}/{table}.parquet``. Otherwise the table is looked up in the Spark catalog.
    """

    project: str | None = None
    dataset: str | None = None
    fmt: str | None = None
    folder: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def qualified(self, table: str) -> str:
        return ".".join(p for p in (self.project, self.dataset, table) if p)


def warehouse_scan(spark: SparkSession, table: str, warehouse: Warehouse) -> DataFrame:
    """Read a whole warehouse table by name."""
    if warehouse.fmt:
        return (
            spark.read.format(warehouse.fmt)
            .option("viewsEnabled", "true")
            .options(**warehouse.options)
            .option("table", warehouse.qualified(table))
            .load()
        )
    if warehouse.folder:
        return spark.read.parquet(f"{warehouse.folder}/{table}.parquet")
    return spark.table(warehouse.qualified(table))
