"""Order stream jobs: the ``ecommerce`` topic into a raw archive and a document store, streaming
aggregates, keyed republishing, polled pages, and replays of the archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.columns import epoch_millis_date, payload_text
from tributary.functions.jsonfields import json_bigint, parse_json
from tributary.operators import orders as ops
from tributary.operators import pages as page_ops
from tributary.operators.resends import resend_report
from tributary.plans.common import landed_topic, start_run, table
from tributary.plans.fleet import position_messages
from tributary.plans.orders import DECODED_ORDERS_SQL, ORDER_TABLE, ORDER_TOPIC, order_messages, star_schema
from tributary.plans.users import user_messages
from tributary.schemas import ORDER_EVENT
from tributary.sinks.dated_archive import DatedArchive
from tributary.sinks.incremental import incremental_load
from tributary.sinks.keyed import KeyedTable
from tributary.sinks.tables import write_and_read, write_partitioned
from tributary.sinks.topics import publish, to_messages
from tributary.sources.files import archive_scan as read_archive
from tributary.sources.relational import RelationalStore
from tributary.sources.topics import Topic, read_topic, stream_topic
from tributary.streaming import (
    archive_stream,
    checkpointed_stream,
    document_stream,
    drain,
    keyed_state_stream,
    serve,
    stream_fanout,
)
from tributary.streaming.queries import ARCHIVE_INTERVAL

# Every message's payload as text with its partition and offset.
TOPIC_SCAN_SQL = """
SELECT "partition", "offset", decode(value) AS json_str FROM order_messages
"""

# Columns of a parsed order document in the store.
STORE_COLUMNS = [f.name for f in ORDER_EVENT.fields] + ["event_time", "order_date"]
STORE_SCHEMA = (
    "orderId string, userId string, productId string, amount double, timestamp bigint, "
    "event_time timestamp, order_date date"
)
DOCUMENT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
PRODUCER_SETTINGS = {"acks": "all", "retries": "3"}  # every replica acknowledges; three retries


def stream_orders(
    spark: SparkSession, tables_dir: str, starting_offsets: str = "earliest", topic: Topic | None = None
) -> DataFrame:
    """The ``ecommerce`` topic as a stream: ``topic`` when given, else the messages landed in the folder."""
    return stream_topic(spark, topic or landed_topic(tables_dir, ORDER_TOPIC, ORDER_TABLE), starting_offsets)


def parsed_documents(messages: DataFrame) -> DataFrame:
    """Order documents as the store holds them: decoded fields, event time and date."""
    return ops.decode_orders(messages, keep=[]).select(*STORE_COLUMNS)


def start_archive(messages: DataFrame, folder: str, bounded: bool = True):
    """The raw archive branch: ``{folder}/archive``, checkpointed in ``{folder}/checkpoints/archive``."""
    return archive_stream(messages, f"{folder}/archive", f"{folder}/checkpoints/archive", bounded=bounded)


def start_store(messages: DataFrame, folder: str, bounded: bool = True):
    """The parsed store branch: ``{folder}/store``, checkpointed in ``{folder}/checkpoints/store``."""
    return document_stream(
        parsed_documents(messages).select(*STORE_COLUMNS),
        f"{folder}/store",
        f"{folder}/checkpoints/store",
        bounded=bounded,
        options=DOCUMENT_OPTIONS,
    )


def serve_order_ingest(spark: SparkSession, topic: Topic, folder: str) -> None:
    """The continuous order service: archive every 30 seconds and store as soon as possible, each
    with its own checkpoint under ``folder``, until either query ends."""
    messages = stream_topic(spark, topic)
    branches = [
        lambda: start_archive(messages, folder, bounded=False),
        lambda: start_store(messages, folder, bounded=False),
    ]
    serve(spark, *stream_fanout(branches))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The document store read back with its declared schema."""
    return spark.read.schema(STORE_SCHEMA).options(**DOCUMENT_OPTIONS).json(path)


def order_stream_ingest(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Stream the topic into the raw archive and the parsed store, each with its own checkpoint, as a
    bounded run over what has landed; returns the store once every message is consumed. The
    continuous form is ``serve_order_ingest``."""
    folder, _ = start_run(spark, "order_stream_ingest")
    messages = stream_orders(spark, tables_dir, topic=topic)
    queries = stream_fanout([lambda: start_archive(messages, folder), lambda: start_store(messages, folder)])
    drain(*queries)
    return read_store(spark, f"{folder}/store")


def stream_fanout_counts(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Run the archive and store branches over one source; rows each sink holds afterwards."""
    folder, _ = start_run(spark, "stream_fanout")
    messages = stream_orders(spark, tables_dir, topic=topic)
    drain(*stream_fanout([lambda: start_archive(messages, folder), lambda: start_store(messages, folder)]))
    archived = read_archive(spark, f"{folder}/archive").groupBy().count()
    stored = read_store(spark, f"{folder}/store").groupBy().count()
    return archived.select(F.lit("archive").alias("sink"), F.col("count").alias("rows")).unionByName(
        stored.select(F.lit("store").alias("sink"), F.col("count").alias("rows"))
    )


def order_raw_archive(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Archive every message unparsed; returns the archive contents."""
    folder, _ = start_run(spark, "order_raw_archive")
    drain(start_archive(stream_orders(spark, tables_dir, topic=topic), folder))
    return read_archive(spark, f"{folder}/archive")


def order_document_store(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Append decoded orders to the document store; returns the collection read back."""
    folder, _ = start_run(spark, "order_document_store")
    drain(start_store(stream_orders(spark, tables_dir, topic=topic), folder))
    return read_store(spark, f"{folder}/store")


def order_document_scan(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Build the document store, then read it whole with fields inferred from the documents."""
    folder, _ = start_run(spark, "order_document_scan")
    drain(start_store(stream_orders(spark, tables_dir, topic=topic), folder))
    return spark.read.json(f"{folder}/store")


def topic_scan(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Subscribe from the earliest offset and keep ``partition, offset, json_str`` of every message."""
    folder, _ = start_run(spark, "topic_scan")
    payloads = stream_orders(spark, tables_dir, "earliest", topic=topic).select(
        "partition", "offset", payload_text(F.col("value")).alias("json_str")
    )
    scan = checkpointed_stream(
        payloads, f"{folder}/checkpoints/scan", fmt="parquet", path=f"{folder}/payloads", available_now=True
    )
    drain(scan)
    return spark.read.parquet(f"{folder}/payloads")


def _aggregate_stream(spark: SparkSession, tables_dir: str, job: str, aggregate, topic: Topic | None) -> DataFrame:
    folder, _ = start_run(spark, job)
    decoded = ops.decode_orders(stream_orders(spark, tables_dir, topic=topic), keep=[])
    updates = aggregate(decoded)
    columns = updates.columns
    state = KeyedTable(f"{folder}/state", "order_date", columns + ["batch_id"], ["batch_id"])
    drain(keyed_state_stream(updates, state, f"{folder}/checkpoints/state", bounded=True))
    return state.read(spark).select(*columns)


def streaming_daily_revenue(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Daily orders and revenue kept current from the stream; a late order updates its own day."""

    def aggregate(decoded: DataFrame) -> DataFrame:
        return decoded.groupBy("order_date").agg(
            F.count("orderId").alias("total_orders"), ops.money_sum(F.col("amount")).alias("total_revenue")
        )

    return _aggregate_stream(spark, tables_dir, "streaming_daily_revenue", aggregate, topic)


def streaming_active_users_approx(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Approximate distinct users per order date kept current from the stream (HyperLogLog++ state)."""

    def aggregate(decoded: DataFrame) -> DataFrame:
        return (
            decoded.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.approx_count_distinct("userId", 0.01).alias("active_users"))
        )

    return _aggregate_stream(spark, tables_dir, "streaming_active_users_approx", aggregate, topic)


def dated_payloads(messages: DataFrame) -> DataFrame:
    """Each message's payload as ``json_str`` with its ``order_date``, null for unreadable ones."""
    text = payload_text(F.col("value"))
    raw = messages.select(text.alias("json_str"), parse_json(text).alias("doc"))
    return raw.select("json_str", epoch_millis_date(json_bigint(F.col("doc"), "timestamp")).alias("order_date"))


def dated_archive_stream(messages: DataFrame, archive: DatedArchive, checkpoint: str, bounded: bool = False) -> StreamingQuery:
    """Append every message to an archive by date, every 30 seconds, or once in a ``bounded`` run."""
    timing = {"available_now": True} if bounded else {"interval": ARCHIVE_INTERVAL}
    return checkpointed_stream(dated_payloads(messages), checkpoint, foreach_batch=archive.add_batch, **timing)


def order_archive_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw archive partitioned by the payload's order date (unreadable ones in the null
    folder) so readers prune by day; returns the archive read back."""
    folder, _ = start_run(spark, "order_archive_by_date")
    write_partitioned(dated_payloads(order_messages(spark, tables_dir)), f"{folder}/archive_by_date", ["order_date"])
    return spark.read.parquet(f"{folder}/archive_by_date")


def valid_orders(messages: DataFrame, folder: str) -> DataFrame:
    """Decoded orders with every required field present.

    The checked messages are written under ``folder`` first, so the filter reads a stored reason
    instead of being pushed under the decoding.
    """
    checked = write_and_read(ops.order_rejects(messages, keep=[]), f"{folder}/checked_orders")
    return checked.where(F.col("reason").isNull()).select(*STORE_COLUMNS)


def order_topic_publish_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish valid orders keyed by order id with acks=all and three retries; returns the topic
    decoded."""
    folder, _ = start_run(spark, "order_topic_publish_keyed")
    topic = Topic(ORDER_TOPIC, path=f"{folder}/topic", options=PRODUCER_SETTINGS)
    orders = valid_orders(order_messages(spark, tables_dir), folder)
    publish(to_messages(orders, [f.name for f in ORDER_EVENT.fields], key=F.col("orderId")), topic)
    published = read_topic(spark, topic)
    decoded = ops.decode_orders(published, keep=["key"])
    return decoded.select("key", *[f.name for f in ORDER_EVENT.fields])


def order_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the four star tables from the parsed store and replace them; returns daily revenue."""
    folder, insert_ts = start_run(spark, "order_star_schema")
    parsed_documents(order_messages(spark, tables_dir)).write.options(**DOCUMENT_OPTIONS).json(f"{folder}/store")
    store = RelationalStore(folder=f"{folder}/relational")
    tables = star_schema(read_store(spark, f"{folder}/store"), store, insert_ts, f"{folder}/staging")
    return tables["daily_revenue"]


def order_star_schema_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the star tables by replaying the raw archive; returns the fact table."""
    folder, insert_ts = start_run(spark, "order_star_schema_replay")
    order_messages(spark, tables_dir).select(payload_text(F.col("value")).alias("json_str")).write.parquet(
        f"{folder}/archive"
    )
    replayed = ops.decode_order_text(read_archive(spark, f"{folder}/archive"), F.col("json_str"))
    tables = star_schema(replayed, RelationalStore(folder=f"{folder}/relational"), insert_ts, f"{folder}/staging")
    return tables["fact_orders"]


INCREMENTAL_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)

# The fact table after loading the messages that arrived before the cutoff, then all messages,
# adding only order ids (null matching null) not loaded before each load, for DuckDB.
FACT_ORDERS_INCREMENTAL_SQL = f"""
WITH f AS (
  SELECT d.orderId AS order_id, d.userId AS user_id, d.productId AS product_id, d.amount AS order_amount,
         d.event_time AS order_ts, d.order_date, m."timestamp" AS arrived_at
  FROM ({DECODED_ORDERS_SQL}) d JOIN order_messages m USING ("partition", "offset")
), a AS (SELECT * FROM f WHERE arrived_at < TIMESTAMPTZ '2026-03-16 00:00:00+00')
SELECT order_id, user_id, product_id, order_amount, order_ts, order_date FROM a
UNION ALL
SELECT order_id, user_id, product_id, order_amount, order_ts, order_date FROM f
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.order_id IS NOT DISTINCT FROM f.order_id)
"""


def fact_orders_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load facts of messages that arrived before the cutoff, then all facts, appending only order ids
    not yet loaded; returns the target without its load time."""
    folder, insert_ts = start_run(spark, "fact_orders_incremental")
    store = RelationalStore(folder=f"{folder}/relational")
    messages = order_messages(spark, tables_dir)
    first = messages.where(F.col("timestamp") < F.lit(INCREMENTAL_CUTOFF))
    for batch in (first, messages):
        fact = ops.fact_orders(ops.decode_orders(batch, keep=[]), insert_ts)
        incremental_load(fact, store, "fact_orders", "order_id", f"{folder}/staging")
    return store.read(spark, "fact_orders").select(*ops.FACT_COLUMNS)


def _page_orders(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    checked = page_ops.checked_pages(table(spark, tables_dir, "order_pages"))
    written = write_and_read(checked.drop("body"), f"{folder}/checked_pages")
    page_ops.rejected_pages(written).write.parquet(f"{folder}/rejected_pages")
    orders = page_ops.page_orders(written)
    orders.write.parquet(f"{folder}/page_orders")
    return spark.read.parquet(f"{folder}/page_orders")


def _publish_page_orders(orders: DataFrame, topic: Topic) -> None:
    event = orders.select(
        F.col("order_id").alias("orderId"),
        F.col("user_id").alias("userId"),
        F.col("product_id").alias("productId"),
        "amount",
        F.col("ts_ms").alias("timestamp"),
    )
    publish(to_messages(event, [f.name for f in ORDER_EVENT.fields], key=F.col("orderId")), topic)


def order_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate polled pages all-or-nothing, publish each order of a valid page keyed by order id,
    quarantine rejected pages; returns the orders of the valid pages."""
    folder, _ = start_run(spark, "order_page_ingest")
    orders = _page_orders(spark, tables_dir, folder)
    _publish_page_orders(orders, Topic(ORDER_TOPIC, path=f"{folder}/topic", options=PRODUCER_SETTINGS))
    return orders


def order_poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls that did not overlap with earlier ones, and the time between them in which orders may be missing."""
    folder, _ = start_run(spark, "order_poll_gaps")
    checked = page_ops.checked_pages(table(spark, tables_dir, "order_pages"))
    return page_ops.poll_gaps(write_and_read(checked.drop("body"), f"{folder}/checked_pages"))


def order_pages_to_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages to daily revenue: validate, publish, archive the messages, build the star tables."""
    folder, insert_ts = start_run(spark, "order_pages_to_revenue")
    topic = Topic(ORDER_TOPIC, path=f"{folder}/topic", options=PRODUCER_SETTINGS)
    _publish_page_orders(_page_orders(spark, tables_dir, folder), topic)
    drain(start_archive(stream_topic(spark, topic), folder))
    replayed = ops.decode_order_text(read_archive(spark, f"{folder}/archive"), F.col("json_str"))
    tables = star_schema(replayed, RelationalStore(folder=f"{folder}/relational"), insert_ts, f"{folder}/staging")
    return tables["daily_revenue"].select("order_date", "total_orders", "total_revenue")


# Re-sends per topic and first-arrival date over the three landed topics, for DuckDB.
DUPLICATE_MESSAGE_REPORT_SQL = """
WITH m AS (
  SELECT topic, "key", value, "timestamp" FROM order_messages
  UNION ALL SELECT topic, "key", value, "timestamp" FROM position_messages
  UNION ALL SELECT topic, "key", value, "timestamp" FROM user_messages
), c AS (
  SELECT topic, count(*) AS copies, min("timestamp") AS first_arrival FROM m GROUP BY topic, "key", value
)
SELECT topic, CAST(first_arrival AS DATE) AS arrival_date, CAST(sum(copies) AS BIGINT) AS messages,
       count(*) AS distinct_messages, CAST(sum(copies) - count(*) AS BIGINT) AS resent_messages
FROM c GROUP BY 1, 2
"""


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact re-sends on the order, position and user topics, per topic and first-arrival date."""
    start_run(spark, "duplicate_message_report")
    topics = order_messages(spark, tables_dir).unionByName(position_messages(spark, tables_dir)).unionByName(
        user_messages(spark, tables_dir)
    )
    return resend_report(topics)
