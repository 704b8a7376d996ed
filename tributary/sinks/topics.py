"""Publishing rows to a topic as UTF-8 JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.columns import row_to_json
from tributary.sources.topics import Topic


def to_messages(df: DataFrame, fields: list[str], key: Column | None = None) -> DataFrame:
    """``key, value`` columns: each row as UTF-8 JSON of ``fields`` (nulls written out), keyed or not."""
    key_col = F.encode(key.cast("string"), "UTF-8") if key is not None else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), row_to_json(*[F.col(f) for f in fields]).alias("value"))


def _landed(messages: DataFrame, topic: Topic, first_offset: int) -> DataFrame:
    # Keyed messages go to the partition of their key; others are spread by task.
    partition = F.when(
        F.col("key").isNotNull(), F.pmod(F.hash("key"), F.lit(topic.partitions))
    ).otherwise(F.pmod(F.spark_partition_id(), F.lit(topic.partitions)))
    return messages.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        partition.cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(messages: DataFrame, topic: Topic, batch_id: int | None = None) -> None:
    """Write ``key, value`` messages to the topic.

    To Kafka, topic settings such as ``acks`` and ``retries`` are passed to the producer. To a folder,
    messages are written as Parquet with the message columns; offsets rise within each partition.

    A stream passes its ``batch_id``. In a folder topic each batch has a folder of its own, so one that is
    published again after a failure replaces itself, with the same offsets. Kafka has no such key: there a
    batch that is retried is published again.
    """
    if topic.is_kafka:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .options(**topic.kafka_options())
            .option("topic", topic.name)
            .save()
        )
    elif batch_id is None:
        _landed(messages, topic, 0).write.mode("append").parquet(topic.path)
    else:
        _landed(messages, topic, batch_id << 40).write.mode("overwrite").parquet(f"{topic.path}/batch-{batch_id}")
