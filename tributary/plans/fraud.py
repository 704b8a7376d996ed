"""Fraud alerts: each order on the stream against the earlier orders of its user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import fraud as ops
from tributary.plans.common import landed_topic, start_run
from tributary.plans.orders import ORDER_TABLE, ORDER_TOPIC
from tributary.sinks.keyed import KeyedTable
from tributary.sinks.topics import publish, to_messages
from tributary.sources.topics import Topic, read_topic, stream_topic
from tributary.streaming import checkpointed_stream, drain

ALERT_TOPIC = "order_alerts"
ALERT_SCHEMA = (
    "partition int, offset bigint, orderId string, userId string, amount double, prior_orders bigint, prior_mean double"
)
ALERT_FIELDS = [field.split()[0] for field in ALERT_SCHEMA.split(", ")]


def alert_stream(messages: DataFrame, alerts: Topic, folder: str, bounded: bool = False, compact_every: int = 100) -> StreamingQuery:
    """Publish an alert for every order far above its user's earlier spending, keyed by user.

    Spark's streaming state keeps the first message of each order id, so a re-sent order counts once however
    long after. What each user spent so far is a keyed table under ``folder``, as is the last offset counted
    in each partition, by which new orders are told from re-sent ones. All of it belongs to the checkpoint,
    which is in ``folder`` too. A batch that is run again after a failure reads what the batches before it
    left and replaces what it wrote itself, alerts included.
    """
    users = KeyedTable(f"{folder}/spending", "userId", ["userId", *ops.SPENDING], ["batch_id"])
    counted = KeyedTable(f"{folder}/counted", "partition", ["partition", "last_offset"], ["batch_id"])

    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, earlier = batch_id == 0, batch_id - 1
        if not first:
            marks = counted.read(spark, until=earlier)
            batch = batch.join(marks, "partition", "left").where(F.coalesce(F.col("offset") > F.col("last_offset"), F.lit(True)))
        path = f"{folder}/orders/batch_id={batch_id}"
        batch.select("orderId", "userId", "amount", *ops.ARRIVAL).write.mode("overwrite").parquet(path)
        orders = spark.read.parquet(path)
        known = None if first else users.read(spark, until=earlier)
        publish(to_messages(ops.alerts(ops.with_spending_before(orders, known)), ALERT_FIELDS, key=F.col("userId")), alerts, batch_id)
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        users.upsert(ops.spending(orders, known).select("*", number), batch_id)
        counted.upsert(orders.groupBy("partition").agg(F.max("offset").alias("last_offset")).select("*", number), batch_id)
        if (batch_id + 1) % compact_every == 0:
            users.compact(spark, batch_id)
            counted.compact(spark, batch_id)

    checkpoint = f"{folder}/checkpoints/alerts"
    return checkpointed_stream(ops.first_arrivals(messages), checkpoint, output_mode="update", foreach_batch=score, available_now=bounded)


def read_alerts(spark: SparkSession, alerts: Topic) -> DataFrame:
    """The alerts on a topic, decoded."""
    return read_topic(spark, alerts).select(F.from_json(F.col("value").cast("string"), ALERT_SCHEMA).alias("a")).select("a.*")


def order_fraud_alerts(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Alerts on orders of more than five times the mean of the user's earlier ones, of which there are five or more."""
    folder, _ = start_run(spark, "order_fraud_alerts")
    alerts = Topic(ALERT_TOPIC, path=f"{folder}/topic")
    drain(alert_stream(stream_topic(spark, topic or landed_topic(tables_dir, ORDER_TOPIC, ORDER_TABLE)), alerts, folder, bounded=True))
    return read_alerts(spark, alerts)
