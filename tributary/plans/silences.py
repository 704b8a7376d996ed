"""Silence alerts: vehicles of the live map that stopped sending, and when they are heard again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.columns import position_time, position_time_text
from tributary.operators.fleet import decode_positions
from tributary.operators.silences import contact_spans, silences
from tributary.plans.common import landed_topic, start_run
from tributary.plans.fleet import POSITION_TABLE, POSITION_TOPIC
from tributary.sinks.keyed import KeyedTable
from tributary.sinks.topics import publish, to_messages
from tributary.sources.topics import Topic, read_topic, stream_topic
from tributary.streaming import checkpointed_stream, drain

SILENCE_TOPIC = "vehicle_silences"
SILENCE_FIELDS = ["busId", "silent_since", "heard_again"]


def silence_stream(
    messages: DataFrame, alerts: Topic, folder: str, limit_seconds: int = 3600, bounded: bool = False, compact_every: int = 100
) -> StreamingQuery:
    """Publish an alert, keyed by vehicle, when it has sent nothing for the limit, and another when it is heard again.

    Time is the arrival time of messages: those of other vehicles, readable or not, show that the limit has
    passed. A silence that begins and ends between two micro-batches gets only the second alert.

    The last contact with every vehicle is a keyed table under ``folder``, beside the checkpoint. A batch that
    is run again after a failure reads what the batches before it left and replaces its own alerts.
    """
    vehicles = KeyedTable(f"{folder}/vehicles", "busId", ["busId", "last", "reported"], ["batch_id"])

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{folder}/contacts/batch_id={batch_id}"
        decoded = decode_positions(batch.withColumnRenamed("timestamp", "arrived_at"), keep=["arrived_at"])
        contact_spans(decoded, "arrived_at", limit_seconds).write.mode("overwrite").parquet(path)
        known = vehicles.read(spark, until=batch_id - 1) if batch_id else None
        new, latest = silences(spark.read.parquet(path), known, limit_seconds)
        texts = new.withColumns({c: position_time_text(F.col(c)) for c in SILENCE_FIELDS[1:]})
        publish(to_messages(texts, SILENCE_FIELDS, key=F.col("busId")), alerts, batch_id)
        vehicles.upsert(latest.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        if (batch_id + 1) % compact_every == 0:
            vehicles.compact(spark, batch_id)

    return checkpointed_stream(messages, f"{folder}/checkpoints/silences", foreach_batch=watch, available_now=bounded)


def read_silences(spark: SparkSession, alerts: Topic) -> DataFrame:
    """One row per silence from the alerts on a topic; ``heard_again`` is null while it lasts."""
    fields = F.from_json(F.col("value").cast("string"), ", ".join(f"{c} string" for c in SILENCE_FIELDS)).alias("a")
    alert = read_topic(spark, alerts).select(fields).select("a.*")
    times = alert.withColumns({c: position_time(F.col(c)) for c in SILENCE_FIELDS[1:]})
    return times.groupBy("busId", "silent_since").agg(F.max("heard_again").alias("heard_again"))


def vehicle_silence_alerts(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Times of more than an hour in which a vehicle sent nothing."""
    folder, _ = start_run(spark, "vehicle_silence_alerts")
    alerts = Topic(SILENCE_TOPIC, path=f"{folder}/topic")
    drain(silence_stream(stream_topic(spark, topic or landed_topic(tables_dir, POSITION_TOPIC, POSITION_TABLE)), alerts, folder, bounded=True))
    return read_silences(spark, alerts)
