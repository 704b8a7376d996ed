"""Vehicle positions: decoding, latest position per vehicle, routes and placing ticks on routes.

"Latest" means greatest event time, then greatest event key. A maximum over a struct of those columns
is an ordinary aggregate, so it is combined map-side before the shuffle and a vehicle that sends a
large share of the messages does not load one task, in batch and in a stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.columns import event_key, lat_lon, payload_text, position_time, position_time_text, utc_date
from tributary.functions.jsonfields import is_json_object
from tributary.operators.jsontext import decode_json_text
from tributary.operators.sequences import latest_so_far, next_in_key, row_sequence, time_bucket
from tributary.schemas import POSITION_EVENT, ROUTE_DOC

POSITION_COLUMNS = ["busId", "key", "event_time", "latitude", "longitude"]
TRACKED_VEHICLES = ["001", "002", "003"]  # the vehicles the live map follows



def decode_positions(messages: DataFrame, keep: list[str] | None = None, with_object_flag: bool = False) -> DataFrame:
    """Decode position messages: ``busId, key, event_time, latitude, longitude``, one row per message.

    ``busId`` and ``key`` must be JSON strings and the coordinates JSON numbers; ``timestamp`` is
    zone-less ``YYYY-MM-DD HH:MM:SS`` text with an optional fraction of one to six digits, read as UTC
    (the session zone of the jobs). Any other type or form is null; an unreadable value gives nulls.
    """
    keep = ["partition", "offset"] if keep is None else keep
    text = payload_text(F.col("value"))
    extra = [is_json_object(text).alias("__is_object")] if with_object_flag else []
    decoded = decode_json_text(messages, text, POSITION_EVENT, keep, extra=extra, rename={"timestamp": "__time_text"})
    return decoded.select(
        *keep,
        "busId",
        "key",
        position_time(F.col("__time_text")).alias("event_time"),
        "latitude",
        "longitude",
        *(["__is_object"] if with_object_flag else []),
    )


def position_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot place a vehicle, with the first failing check as ``reason``.

    The checks, in order: ``value`` (null, empty or not a JSON object), ``busId``, ``timestamp``
    (absent or unparseable), ``latitude``, ``longitude``. Returns every message with its reason,
    null for a usable one.
    """
    decoded = decode_positions(messages, with_object_flag=True)
    reason = (
        F.when(~F.coalesce(F.col("__is_object"), F.lit(False)), F.lit("value"))
        .when(F.col("busId").isNull(), F.lit("busId"))
        .when(F.col("event_time").isNull(), F.lit("timestamp"))
        .when(F.col("latitude").isNull(), F.lit("latitude"))
        .when(F.col("longitude").isNull(), F.lit("longitude"))
    )
    return decoded.withColumn("reason", reason).drop("__is_object")


def tracked_positions(decoded: DataFrame, bus_ids: list[str] | None = None) -> DataFrame:
    """Decoded positions of the listed vehicles only, matched exactly; re-sends included."""
    return decoded.where(F.col("busId").isin(list(bus_ids or TRACKED_VEHICLES)))


def _latest_struct() -> Column:
    # Struct order compares field by field with null lowest: event time, then key, then coordinates.
    # Rows without a vehicle are left out inside the aggregate rather than by a filter, which the
    # optimizer would push under the decoding and so parse every payload twice.
    row = F.struct("event_time", "key", "latitude", "longitude")
    return F.max(F.when(F.col("busId").isNotNull(), row)).alias("__latest")


def latest_positions(decoded: DataFrame) -> DataFrame:
    """One row per vehicle: the position with the greatest event time, then the greatest key.

    Rows without a vehicle id are dropped. The result does not depend on arrival order, and works on
    a stream too (update mode), where the state holds one row per vehicle and never expires.
    """
    latest = decoded.groupBy("busId").agg(_latest_struct()).where(F.col("__latest").isNotNull())
    return latest.select("busId", "__latest.key", "__latest.event_time", "__latest.latitude", "__latest.longitude")


def arrival_order_positions(decoded: DataFrame) -> DataFrame:
    """One row per vehicle: the last message to arrive (arrival time, then partition, then offset)."""
    row = F.struct("partition", "offset", "key", "event_time", "latitude", "longitude")
    chosen = F.max_by(F.when(F.col("busId").isNotNull(), row), F.struct("timestamp", "partition", "offset"))
    latest = decoded.groupBy("busId").agg(chosen.alias("__last")).where(F.col("__last").isNotNull())
    return latest.select(
        "busId",
        "__last.partition",
        "__last.offset",
        "__last.key",
        "__last.event_time",
        "__last.latitude",
        "__last.longitude",
    )


def route_points_from(df: DataFrame, features: Column, all_features: bool = False) -> DataFrame:
    """Add ``points`` (``[longitude, latitude]`` pairs) and ``n_points`` from parsed GeoJSON features.

    By default only the first feature's line is used; ``all_features`` joins every feature's line in
    order. No features gives null points; an empty line gives an empty array and 0.
    """
    if all_features:
        points = F.flatten(F.transform(features, lambda f: F.coalesce(f["geometry"]["coordinates"], F.array())))
        points = F.when(F.size(features) > 0, points)
    else:
        points = F.get(features, 0)["geometry"]["coordinates"]
    out = df.withColumn("points", points)
    return out.withColumn("n_points", F.when(F.col("points").isNotNull(), F.size("points")).cast("int"))


def route_points(routes: DataFrame, all_features: bool = False) -> DataFrame:
    """Route documents (``file_name, bus_id, doc``) to one row per file with the points of its line."""
    parsed = routes.select("file_name", "bus_id", F.from_json("doc", ROUTE_DOC).alias("__doc"))
    out = route_points_from(parsed, F.col("__doc.features"), all_features)
    return out.select("file_name", "bus_id", "points", "n_points")


def vehicle_ticks(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Ticks ``(busId, seq, ts)`` from user events: the vehicle is the user id as three-digit text.

    ``seq`` counts each user's events from 0 in ``(ts, event_id)`` order. Rows with a null user or
    time are ignored. Numbering is split by hour (``operators.sequences``) so a busy vehicle does
    not fall to one task.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        F.format_string("%03d", F.col("user_id")).alias("busId"), "user_id", "ts", "event_id"
    )
    seq = row_sequence(rows, "user_id", ["ts", "event_id"], time_bucket(F.col("ts"), bucket_seconds))
    return seq.select("busId", "seq", "ts")


def route_positions(ticks: DataFrame, routes: DataFrame) -> DataFrame:
    """Place each tick on its cyclic route: point ``seq mod n`` of the route's first feature.

    Ticks without a route are dropped; a route with no features or no points gives null coordinates.
    ``timestamp`` is the tick time as text and ``key`` a stable id of the tick. The routes are one
    small row per vehicle; the join is left to the planner, which broadcasts them while they stay
    under the broadcast threshold and shuffles otherwise.
    """
    lines = route_points(routes).select(F.col("bus_id").alias("busId"), "points", "n_points")
    joined = ticks.join(lines, "busId", "inner")
    n = F.nullif(F.col("n_points"), F.lit(0))
    point = F.get(F.col("points"), F.pmod(F.col("seq"), n).cast("int"))
    lat, lon = lat_lon(point)
    return joined.select(
        "busId",
        "seq",
        event_key(F.col("busId"), F.col("seq")).alias("key"),
        position_time_text(F.col("ts")).alias("timestamp"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


def nearest_vertex(points: Column, latitude: Column, longitude: Column) -> Column:
    """Index of the route point nearest to a position (planar distance in degrees; ties take the
    lower index), computed over the point array in the JVM."""
    candidates = F.transform(
        points,
        lambda p, i: F.struct(
            ((p[0] - longitude) * (p[0] - longitude) + (p[1] - latitude) * (p[1] - latitude)).alias("d"),
            i.alias("i"),
        ),
    )
    return F.array_min(candidates)["i"]


def route_coverage(decoded: DataFrame, routes: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: placed positions, distinct route vertices they were nearest to, the
    route's number of points, and the share of the route covered.

    Positions need a vehicle, a time and both coordinates; vehicles without a route with points are
    left out. Distinct vertices are counted per ``(vehicle, day)`` after a map-side pre-aggregation,
    so a busy vehicle does not load one task.
    """
    lines = route_points(routes).where(F.col("n_points") > 0).select(
        F.col("bus_id").alias("busId"), "points", "n_points"
    )
    placed = decoded.where(
        F.col("busId").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).join(lines, "busId", "inner")
    visits = placed.select(
        "busId",
        utc_date(F.col("event_time")).alias("day"),
        "n_points",
        nearest_vertex(F.col("points"), F.col("latitude"), F.col("longitude")).alias("vertex"),
    )
    per_vertex = visits.groupBy("busId", "day", "n_points", "vertex").agg(F.count(F.lit(1)).alias("n"))
    return per_vertex.groupBy("busId", "day", "n_points").agg(
        F.sum("n").alias("positions"),
        F.count(F.lit(1)).alias("vertices_visited"),
    ).withColumn("coverage", F.col("vertices_visited") / F.col("n_points"))


def route_laps(decoded: DataFrame, routes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each vehicle's history split into laps of its route.

    A lap starts whenever the vehicle is at the route's first point and ends with the next start; the time after the
    last start is no lap. ``points_seen`` counts the different route points at which the vehicle was meanwhile, out of
    ``route_points``. Vehicles whose route has fewer than two points are left out. The order in which messages arrive,
    and re-sent ones, do not matter. A busy vehicle is spread over time buckets.
    """
    lines = route_points(routes).where(F.col("n_points") > 1).select(F.col("bus_id").alias("busId"), F.array_distinct("points").alias("points"))
    points = lines.select("busId", F.size("points").alias("route_points"), F.posexplode("points").alias("point", "at"))
    places = points.select("busId", "route_points", "point", F.get("at", 0).alias("longitude"), F.get("at", 1).alias("latitude"))
    visits = decoded.where(F.col("event_time").isNotNull()).join(places, ["busId", "longitude", "latitude"])
    visits = visits.select("busId", "event_time", "point", "route_points").distinct()
    start = F.when(F.col("point") == 0, F.col("event_time"))
    of_lap = latest_so_far(visits, "busId", "event_time", start, "lap_start", bucket_seconds).where(F.col("lap_start").isNotNull())
    seen = of_lap.groupBy("busId", "lap_start", "point").agg(F.first("route_points").alias("route_points"))
    laps = seen.groupBy("busId", "lap_start").agg(F.count("*").cast("int").alias("points_seen"), F.first("route_points").alias("route_points"))
    ended = next_in_key(laps, "busId", ["lap_start"], time_bucket(F.col("lap_start"), 24 * bucket_seconds), "lap_start", "lap_end")
    return ended.where(F.col("lap_end").isNotNull()).select("busId", "lap_start", "lap_end", "points_seen", "route_points")
