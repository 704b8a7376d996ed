import glob
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tributary.plans import fleet
from tributary.sources.topics import Topic


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def _split(spark, tables, name, tmp_path_factory, topic_name):
    """Land a message table as three files by arrival order, one file per micro-batch, newest first
    so that older events arrive in later batches."""
    folder = str(tmp_path_factory.mktemp(name))
    messages = spark.read.parquet(f"{tables}/{name}.parquet")
    parts = messages.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/p{i}")
        (src,) = glob.glob(f"{folder}/p{i}/*.parquet")
        shutil.copy(src, f"{folder}/landed-{i}.parquet")
    return Topic(topic_name, path=folder, glob="landed-*.parquet", max_files_per_trigger=1)


def test_live_positions_equal_batch_for_any_split(spark, tables, con, tmp_path_factory):
    topic = _split(spark, tables, "position_messages", tmp_path_factory, "busLine")
    assert_same_rows(fleet.live_positions_stream(spark, tables, topic=topic), con, fleet.LATEST_POSITIONS_SQL)
    tracked = fleet.fleet_live_positions(spark, tables, topic=topic)
    assert_same_rows(tracked, con, f"SELECT * FROM ({fleet.LATEST_POSITIONS_SQL}) WHERE busId IN ('001', '002', '003')")


def test_published_positions_round_trip(spark, tables, con):
    published = fleet.fleet_position_publish(spark, tables)
    assert_same_rows(published, con, fleet.ROUTE_POSITIONS_SQL, ["busId", "timestamp", "latitude", "longitude"])
    live = {r["busId"]: r for r in fleet.fleet_ticks_to_live_positions(spark, tables).collect()}
    assert set(live) <= {"001", "002", "003"}
    placed = published.where(F.col("busId").isin("001", "002", "003") & F.col("latitude").isNotNull())
    for bus, row in live.items():
        newest = placed.where(F.col("busId") == bus).orderBy(F.desc("timestamp"), F.desc("key")).first()
        assert row["key"] == newest["key"]
