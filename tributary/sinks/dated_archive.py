"""An archive of messages by date whose many small files are merged from time to time.

A stream adds a folder of files with every micro-batch. ``compact`` merges those of each date that got new
ones into few large files and then records which folders hold the dates now, so readers see either all or
nothing of a compaction. Files that were merged are no longer read. They stay in place for readers that had
started before, and can be deleted later.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sinks.tables import write_partitioned

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a date


def _day() -> Column:
    return F.coalesce(F.col("order_date").cast("string"), F.lit(_NO_DATE)).alias("day")


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # the latter: a write that failed
            raise
        return None


@dataclass
class DatedArchive:
    """Rows of ``json_str`` and ``order_date`` under ``path``. One stream adds to it, and one compaction runs at a time."""

    path: str

    def add_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch. One that failed half-way is written anew, and one that is complete stays as it is."""
        if _read_if_there(rows.sparkSession, f"{self.path}/written/batch={batch_id}") is not None:
            return
        write_partitioned(rows.select("json_str", "order_date"), f"{self.path}/batches/batch={batch_id}", ["order_date"], mode="overwrite")
        # Only now the batch counts: the files above appear one by one.
        done = rows.sparkSession.range(batch_id, batch_id + 1, numPartitions=1)
        done.write.mode("overwrite").parquet(f"{self.path}/written/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every archived message once: ``json_str, order_date``."""
        return self._rows(spark).select("json_str", "order_date")

    def files(self, spark: SparkSession) -> DataFrame:
        """Per ``order_date``, the number of ``messages`` and of the ``files`` that hold them."""
        by_file = self._rows(spark).groupBy("order_date", "file").agg(F.count("*").alias("n"))
        return by_file.groupBy("order_date").agg(F.sum("n").alias("messages"), F.count("*").alias("files"))

    def compact(self, spark: SparkSession, file_bytes: int = 128 << 20) -> None:
        """Merge the files of every date that got new ones, into files of about one to two times ``file_bytes``.

        Without new files nothing happens. A compaction that fails leaves the archive as it was.
        """
        upto, holders = self._compacted(spark)
        last = self._last_batch(spark)
        if last == upto:
            return
        new = self._batches(spark, upto, last)
        days = {r[0] for r in new.select(_day()).distinct().collect()}
        rows = new.unionByName(self._merged(spark, {d: run for d, run in holders.items() if d in days}))
        sizes = rows.groupBy(_day(), "file").agg(F.first("size").alias("size")).groupBy("day").agg(F.sum("size").alias("size"))
        pieces = sizes.select("day", F.ceil(F.col("size") / (2 * file_bytes)).alias("pieces"))
        tasks = int(pieces.agg(F.sum("pieces")).first()[0] or 1)
        dealt = rows.withColumn("day", _day()).join(F.broadcast(pieces), "day")  # a row per day
        piece = F.pmod(F.xxhash64("file", "row"), F.col("pieces"))
        run = uuid.uuid4().hex
        merged = dealt.repartition(tasks, "day", piece).select("json_str", "order_date")
        merged.write.partitionBy("order_date").parquet(f"{self.path}/merged/run={run}")
        now = [(day, holder, last) for day, holder in (holders | dict.fromkeys(days, run)).items()]
        spark.createDataFrame(now, "day string, run string, upto bigint").coalesce(1).write.mode("append").parquet(f"{self.path}/compactions")

    def _compacted(self, spark: SparkSession) -> tuple[int, dict[str, str]]:
        # The last batch that was merged, and the run whose files hold each day.
        records = _read_if_there(spark, f"{self.path}/compactions")
        if records is None:
            return -1, {}
        upto = records.agg(F.max("upto")).first()[0]
        return upto, {r["day"]: r["run"] for r in records.where(F.col("upto") == upto).collect()}

    def _last_batch(self, spark: SparkSession) -> int:
        written = _read_if_there(spark, f"{self.path}/written")
        return -1 if written is None else written.agg(F.max("id")).first()[0]

    def _rows(self, spark: SparkSession) -> DataFrame:
        upto, holders = self._compacted(spark)
        return self._merged(spark, holders).unionByName(self._batches(spark, upto, self._last_batch(spark)))

    def _batches(self, spark: SparkSession, after: int, last: int) -> DataFrame:
        return self._scan(spark, "batches", [f"batch={i}" for i in range(after + 1, last + 1)])

    def _merged(self, spark: SparkSession, holders: dict[str, str]) -> DataFrame:
        return self._scan(spark, "merged", [f"run={run}/order_date={day}" for day, run in holders.items()])

    def _scan(self, spark: SparkSession, kind: str, folders: list[str]) -> DataFrame:
        base = f"{self.path}/{kind}"
        if not folders:
            return spark.createDataFrame([], "json_str string, order_date date, file string, size bigint, row bigint")
        reader = spark.read.schema("json_str string, order_date date, batch string, run string").option("basePath", base)
        place = [F.col(f"_metadata.{field}").alias(name) for field, name in (("file_path", "file"), ("file_size", "size"), ("row_index", "row"))]
        return reader.parquet(*[f"{base}/{f}" for f in folders]).select("json_str", "order_date", *place)
