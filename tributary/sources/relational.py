"""Relational tables: a JDBC database, or a folder of Parquet tables standing in for one."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass
class RelationalStore:
    """A relational database reached by JDBC (``url``), or a folder of Parquet tables (``folder``).

    The folder form keeps the same append and overwrite semantics, so loads and read-backs can be
    checked where no database server runs.
    """

    url: str | None = None
    folder: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.url is None) == (self.folder is None):
            raise ValueError("give exactly one of url and folder")

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, df: DataFrame, table: str, mode: str, batch_size: int = 1000) -> None:
        """Write ``df`` into ``table`` with ``mode`` ``append`` or ``overwrite``."""
        if mode not in ("append", "overwrite"):
            raise ValueError("mode must be 'append' or 'overwrite'")
        if self.url:
            (
                df.write.format("jdbc")
                .option("url", self.url)
                .option("dbtable", table)
                .option("batchsize", batch_size)
                .options(**self.properties)
                .mode(mode)
                .save()
            )
        else:
            df.write.mode(mode).parquet(self.location(table))

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        bounds: tuple[int, int] | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Read ``table`` back; with a numeric ``partition_column`` and ``bounds`` JDBC reads run in parallel ranges."""
        if self.url:
            reader = (
                spark.read.format("jdbc").option("url", self.url).option("dbtable", table).options(**self.properties)
            )
            if partition_column and bounds and num_partitions:
                reader = (
                    reader.option("partitionColumn", partition_column)
                    .option("lowerBound", bounds[0])
                    .option("upperBound", bounds[1])
                    .option("numPartitions", num_partitions)
                )
            return reader.load()
        return spark.read.parquet(self.location(table))

    def read_if_there(self, spark: SparkSession, table: str) -> DataFrame | None:
        """``table``, or None while the folder has no such table."""
        try:
            return self.read(spark, table)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run SQL statements in the database, all in one transaction."""
        jvm = spark._jvm
        settings = jvm.java.util.Properties()
        for name, value in self.properties.items():
            settings.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, settings)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.close()
