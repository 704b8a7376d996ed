"""An archive by date that keeps every message while its files are merged."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.test_loads_and_alerts import _forget_last_commit, _land, _messages
from tributary.plans.order_streams import dated_archive_stream
from tributary.sinks.dated_archive import DatedArchive
from tributary.sources.topics import Topic, stream_topic
from tributary.streaming import drain


def test_compaction_keeps_every_message(spark, scratch):
    rows, archive = _messages(), DatedArchive(f"{scratch}/archive")
    for i, (a, b) in enumerate([(0, 100), (100, 200), (200, 590), (590, 600)]):
        _land(spark, rows[a:b], f"{scratch}/topic")
        messages = stream_topic(spark, Topic("ecommerce", path=f"{scratch}/topic"), max_files_per_trigger=1)
        drain(dated_archive_stream(messages, archive, f"{scratch}/progress", bounded=True))
        expected = Counter(None if r[1] is None else r[1].decode() for r in rows[:b])
        assert Counter(r["json_str"] for r in archive.read(spark).collect()) == expected
        if i == 1:  # the next run archives the last batch again, after it was merged
            _forget_last_commit(spark, f"{scratch}/progress")
        if i > 0:
            archive.compact(spark)
            merged = {r["order_date"]: (r["messages"], r["files"]) for r in archive.files(spark).collect()}
            assert None in merged and {files for _, files in merged.values()} == {1}
            names = set(archive._rows(spark).select("file").distinct().collect())
            archive.compact(spark)
            assert set(archive._rows(spark).select("file").distinct().collect()) == names
            assert Counter(r["json_str"] for r in archive.read(spark).collect()) == expected


def test_large_dates_get_several_files_and_failures_change_nothing(spark, scratch, monkeypatch):
    archive = DatedArchive(f"{scratch}/archive")
    day = F.when(F.col("id") % 3 > 0, F.lit("2026-03-01").cast("date"))
    rows = spark.range(30_000).select(F.sha2(F.col("id").cast("string"), 256).alias("json_str"), day.alias("order_date"))
    archive.compact(spark)
    assert archive.read(spark).isEmpty()
    archive.add_batch(rows.where("json_str < '8'"), 0)
    archive.add_batch(rows.where("json_str >= '8'"), 1)
    # A batch whose files are there but which was not finished does not count.
    rows.write.partitionBy("order_date").parquet(f"{scratch}/archive/batches/batch=2")
    Path(f"{scratch}/archive/written/batch=2/_temporary").mkdir(parents=True)
    create = type(spark).createDataFrame
    with monkeypatch.context() as failing:  # after the merged files are written, before they are recorded
        failing.setattr(type(spark), "createDataFrame", lambda self, rows, schema: 1 / 0 if rows else create(self, rows, schema))
        with pytest.raises(ZeroDivisionError):
            archive.compact(spark)
    assert archive.read(spark).count() == 30_000
    archive.compact(spark, file_bytes=200_000)
    files = {r["order_date"]: r["files"] for r in archive.files(spark).collect()}
    assert archive.read(spark).distinct().count() == archive.read(spark).count() == 30_000
    assert 1 < max(files.values()) <= 8
    for _ in range(2):
        archive.add_batch(rows.limit(5), 2)
        assert archive.read(spark).count() == 30_005
