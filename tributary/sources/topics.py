"""Message topics.

A ``Topic`` is a Kafka topic when bootstrap servers are given. Without them it is a folder of landed
message files (Parquet with the message-source columns ``key, value, topic, partition, offset,
timestamp, timestampType``), read as a file stream. Both give the same DataFrame, so every decoder and
pipeline runs unchanged on either.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.schemas import MESSAGE

# Options of Spark's Kafka source and sink themselves; any other option is a Kafka client setting.
SPARK_KAFKA_OPTIONS = {
    "minPartitions",
    "maxOffsetsPerTrigger",
    "minOffsetsPerTrigger",
    "failOnDataLoss",
    "includeHeaders",
    "kafkaConsumer.pollTimeoutMs",
    "fetchOffset.numRetries",
    "groupIdPrefix",
}


@dataclass
class Topic:
    """A named topic, backed by Kafka (``bootstrap_servers``) or by a folder of message files (``path``).

    ``glob`` narrows a folder to matching file names, so one landed table in a shared folder can serve
    as the topic. ``options`` are passed to the Kafka source or sink as ``kafka.*`` settings.
    """

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None
    glob: str | None = None
    partitions: int = 3
    max_files_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def kafka_options(self) -> dict[str, str]:
        """Options for the Kafka source or sink: client settings (``acks``, ``retries`` ...) get the
        ``kafka.`` prefix, Spark's own options (``minPartitions`` ...) are passed as they are."""
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        for k, v in self.options.items():
            opts[k if k.startswith("kafka.") or k in SPARK_KAFKA_OPTIONS else f"kafka.{k}"] = v
        return opts


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message of the topic as a batch DataFrame."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .options(**topic.kafka_options())
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .load()
        )
    reader = spark.read.schema(MESSAGE).option("recursiveFileLookup", True)  # a batch can have a folder of its own
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.parquet(topic.path)


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    started_at: str | None = None,
) -> DataFrame:
    """Subscribe to the topic as a stream, from the ``earliest`` or the ``latest`` offset.

    For a folder, ``latest`` keeps only messages that arrive after the subscription starts, and
    ``max_files_per_trigger`` bounds each micro-batch. ``started_at`` is a folder, beside the stream's
    checkpoint, that remembers when the subscription first started: with it a restarted stream also
    gets the messages that arrived while it was down, as it does from Kafka.
    """
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError("starting_offsets must be 'earliest' or 'latest'")
    if topic.is_kafka:
        return (
            spark.readStream.format("kafka")
            .options(**topic.kafka_options())
            .option("subscribe", topic.name)
            .option("startingOffsets", starting_offsets)
            .load()
        )
    reader = spark.readStream.schema(MESSAGE).option("recursiveFileLookup", True)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    max_files = max_files_per_trigger or topic.max_files_per_trigger
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A file stream takes a single file only where a pattern matches it; a folder matches as well.
    stream = reader.parquet(re.sub(r"\.parquet$", ".parque[t]", topic.path))
    if starting_offsets == "latest":
        started = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
        if started_at:
            now = spark.range(1).select(F.lit(started).alias("micros"))
            now.write.mode("ignore").parquet(started_at)  # kept from the first start on
            started = spark.read.parquet(started_at).first()["micros"]
        stream = stream.where(F.col("timestamp") > F.timestamp_micros(F.lit(started)))
    return stream
