"""Fleet jobs: position messages on the ``busLine`` topic, current positions and route placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import fleet as ops
from tributary.operators.lateness import arrival_lag
from tributary.plans.common import landed_topic, start_run, table, topic_messages
from tributary.schemas import POSITION_EVENT
from tributary.sinks.keyed import KeyedTable
from tributary.sinks.tables import write_and_read
from tributary.sinks.topics import publish, to_messages
from tributary.sources.topics import Topic, read_topic, stream_topic
from tributary.streaming import drain, keyed_state_stream, serve

POSITION_TOPIC = "busLine"
POSITION_TABLE = "position_messages"

# Position messages decoded with strict JSON typing, one row per message.
DECODED_POSITIONS_SQL = """
WITH m AS (
  SELECT "partition", "offset", "timestamp" AS arrival,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM position_messages
), d AS (
  SELECT "partition", "offset", arrival, j,
         CASE WHEN json_type(j, '$.busId') = 'VARCHAR' THEN j ->> '$.busId' END AS busId,
         CASE WHEN json_type(j, '$.key') = 'VARCHAR' THEN j ->> '$.key' END AS "key",
         CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp' END AS ts_text,
         CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(j ->> '$.latitude' AS DOUBLE) END AS latitude,
         CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(j ->> '$.longitude' AS DOUBLE) END AS longitude
  FROM m
)
SELECT "partition", "offset", arrival, j, busId, "key",
       CASE WHEN regexp_full_match(ts_text, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
            THEN TRY_CAST(ts_text AS TIMESTAMP) END AS event_time,
       latitude, longitude
FROM d
"""

DECODE_POSITIONS_SQL = f"""
SELECT "partition", "offset", busId, "key", event_time, latitude, longitude FROM ({DECODED_POSITIONS_SQL})
"""

TRACKED_POSITIONS_SQL = f"""
SELECT * FROM ({DECODE_POSITIONS_SQL}) WHERE busId IN ('001', '002', '003')
"""

LATEST_POSITIONS_SQL = f"""
SELECT busId, "key", event_time, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY busId ORDER BY event_time DESC NULLS LAST, "key" DESC NULLS LAST,
                               latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
  FROM ({DECODE_POSITIONS_SQL}) WHERE busId IS NOT NULL
) WHERE rn = 1
"""

ARRIVAL_ORDER_POSITIONS_SQL = f"""
SELECT busId, "partition", "offset", "key", event_time, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY busId ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({DECODED_POSITIONS_SQL}) WHERE busId IS NOT NULL
) WHERE rn = 1
"""

POSITION_REJECTS_SQL = f"""
SELECT "partition", "offset",
       CASE WHEN j IS NULL THEN 'value' WHEN busId IS NULL THEN 'busId' WHEN event_time IS NULL THEN 'timestamp'
            WHEN latitude IS NULL THEN 'latitude' ELSE 'longitude' END AS reason
FROM ({DECODED_POSITIONS_SQL})
WHERE busId IS NULL OR event_time IS NULL OR latitude IS NULL OR longitude IS NULL
"""

ROUTE_POINTS_SQL = """
SELECT file_name, bus_id,
       CAST(json_extract(doc, '$.features[0].geometry.coordinates') AS DOUBLE[][]) AS points,
       CAST(json_array_length(doc, '$.features[0].geometry.coordinates') AS INTEGER) AS n_points
FROM bus_routes
"""

ROUTE_POSITIONS_SQL = f"""
WITH t AS (
  SELECT CASE WHEN user_id >= 0
              THEN lpad(CAST(user_id AS VARCHAR), CAST(greatest(3, length(CAST(user_id AS VARCHAR))) AS INTEGER), '0')
              ELSE '-' || lpad(CAST(-user_id AS VARCHAR), 2, '0') END AS busId,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) - 1 AS seq, ts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), r AS ({ROUTE_POINTS_SQL})
SELECT t.busId, t.seq,
       CASE WHEN microsecond(t.ts) % 1000000 = 0 THEN strftime(t.ts, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(t.ts, '%Y-%m-%d %H:%M:%S.%f') END AS "timestamp",
       CASE WHEN r.n_points > 0 THEN r.points[(t.seq % r.n_points) + 1][2] END AS latitude,
       CASE WHEN r.n_points > 0 THEN r.points[(t.seq % r.n_points) + 1][1] END AS longitude
FROM t JOIN r ON t.busId = r.bus_id
"""


def position_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``busLine`` topic as landed in the folder."""
    return topic_messages(spark, tables_dir, POSITION_TOPIC, POSITION_TABLE)


def decode_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position messages decoded into typed rows with a parsed event time."""
    start_run(spark, "decode_positions")
    return ops.decode_positions(position_messages(spark, tables_dir))


def tracked_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded positions of the tracked vehicles 001, 002 and 003."""
    start_run(spark, "tracked_positions")
    return ops.tracked_positions(ops.decode_positions(position_messages(spark, tables_dir)), ops.TRACKED_VEHICLES)


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every vehicle, by event time, from the whole history."""
    start_run(spark, "latest_positions")
    return ops.latest_positions(ops.decode_positions(position_messages(spark, tables_dir), keep=[]))


def vehicle_arrival_order_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-arrived position of every vehicle, for comparison with the event-time result."""
    start_run(spark, "vehicle_arrival_order_positions")
    decoded = ops.decode_positions(position_messages(spark, tables_dir), keep=["partition", "offset", "timestamp"])
    return ops.arrival_order_positions(decoded)


def position_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable position messages; returns the quarantine table."""
    folder, _ = start_run(spark, "position_rejects")
    checked = ops.position_rejects(position_messages(spark, tables_dir))
    checked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason").write.parquet(
        f"{folder}/quarantine"
    )
    return spark.read.parquet(f"{folder}/quarantine")


def route_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route files to one row per file with the points of the first feature."""
    start_run(spark, "route_points")
    return ops.route_points(table(spark, tables_dir, "bus_routes"))


def route_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle tick placed on its route as a position event."""
    start_run(spark, "route_positions")
    ticks = ops.vehicle_ticks(table(spark, tables_dir, "events"))
    return ops.route_positions(ticks, table(spark, tables_dir, "bus_routes"))


# ---- streams -------------------------------------------------------------------------------------

LATEST_ORDER = ["event_time", "key", "latitude", "longitude"]


def stream_positions(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """The ``busLine`` topic as a stream: ``topic`` when given, else the messages landed in the folder."""
    return stream_topic(spark, topic or landed_topic(tables_dir, POSITION_TOPIC, POSITION_TABLE))


def position_table(folder: str) -> KeyedTable:
    """The keyed table of current positions, one row per vehicle, the latest event winning."""
    return live_position_table(f"{folder}/positions")


def live_position_table(path: str) -> KeyedTable:
    """The same table stored at ``path``."""
    return KeyedTable(path, "busId", ops.POSITION_COLUMNS, LATEST_ORDER)


def run_live_positions(decoded: DataFrame, folder: str) -> DataFrame:
    """Keep the latest position per vehicle as streaming state and upsert the changed vehicles of
    each micro-batch into the keyed position table; returns the table once the input is drained."""
    table_ = position_table(folder)
    drain(keyed_state_stream(ops.latest_positions(decoded), table_, f"{folder}/checkpoints/positions", bounded=True))
    return table_.read(decoded.sparkSession)


def serve_live_positions(spark: SparkSession, topic: Topic, folder: str, tracked: list[str] | None = None) -> None:
    """The continuous fleet service: keep the current position of every vehicle (or of the
    ``tracked`` ones) in the keyed position table under ``folder`` until the query is stopped."""
    decoded = ops.decode_positions(stream_topic(spark, topic), keep=[])
    if tracked:
        decoded = ops.tracked_positions(decoded, tracked)
    query = keyed_state_stream(
        ops.latest_positions(decoded), position_table(folder), f"{folder}/checkpoints/positions", compact_every=100
    )
    serve(spark, query)


def live_positions_stream(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Current position of every vehicle, maintained from the stream."""
    folder, _ = start_run(spark, "live_positions_stream")
    decoded = ops.decode_positions(stream_positions(spark, tables_dir, topic), keep=[])
    return run_live_positions(decoded, folder)


def fleet_live_positions(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Current positions of the tracked vehicles, maintained from the stream in a keyed table."""
    folder, _ = start_run(spark, "fleet_live_positions")
    decoded = ops.decode_positions(stream_positions(spark, tables_dir, topic), keep=[])
    return run_live_positions(ops.tracked_positions(decoded, ops.TRACKED_VEHICLES), folder)


def publish_positions(spark: SparkSession, tables_dir: str, topic: Topic) -> None:
    """Place every tick on its route and publish it to the topic as JSON without a message key."""
    ticks = ops.vehicle_ticks(table(spark, tables_dir, "events"))
    positions = ops.route_positions(ticks, table(spark, tables_dir, "bus_routes"))
    publish(to_messages(positions, ["busId", "key", "timestamp", "latitude", "longitude"]), topic)


def fleet_position_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the route positions to ``busLine``; returns the topic's messages decoded."""
    folder, _ = start_run(spark, "fleet_position_publish")
    topic = Topic(POSITION_TOPIC, path=f"{folder}/topic")
    publish_positions(spark, tables_dir, topic)
    payload = F.from_json(F.col("value").cast("string"), POSITION_EVENT)
    return read_topic(spark, topic).select(payload.alias("p")).select("p.*")


def fleet_ticks_to_live_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks to route positions on ``busLine``, read back as a stream into the keyed table of the
    tracked vehicles' current positions."""
    folder, _ = start_run(spark, "fleet_ticks_to_live_positions")
    topic = Topic(POSITION_TOPIC, path=f"{folder}/topic")
    publish_positions(spark, tables_dir, topic)
    decoded = ops.decode_positions(stream_topic(spark, topic), keep=[])
    placed = ops.tracked_positions(decoded, ops.TRACKED_VEHICLES).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return run_live_positions(placed, folder)


def position_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: positions with a time, how many arrived over an hour late, and lag quantiles."""
    start_run(spark, "position_arrival_lag")
    messages = position_messages(spark, tables_dir).withColumnRenamed("timestamp", "arrived_at")
    return arrival_lag(ops.decode_positions(messages, keep=["arrived_at"]), "event_time", "arrived_at")


def vehicle_route_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and day: how much of its route its positions covered."""
    start_run(spark, "vehicle_route_coverage")
    decoded = ops.decode_positions(position_messages(spark, tables_dir), keep=[])
    return ops.route_coverage(decoded, table(spark, tables_dir, "bus_routes"))


def route_lap_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of every lap that a vehicle drove, and how much of the route was seen on it."""
    folder, _ = start_run(spark, "route_lap_times")
    decoded = ops.decode_positions(position_messages(spark, tables_dir), keep=[])
    laps = ops.route_laps(decoded, table(spark, tables_dir, "bus_routes"))
    return write_and_read(laps, f"{folder}/laps")
