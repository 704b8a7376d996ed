"""Scalar column expressions: payload text, time conversions, ids, address lines and JSON encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.jsonfields import MAX_EPOCH_MILLIS

_MILLIS_PER_DAY = 86_400_000
_MICROS_PER_DAY = 86_400_000_000

# Zone-less position time: date, time, and an optional fraction of one to six digits.
POSITION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def payload_text(value: Column) -> Column:
    """A message's binary value decoded as UTF-8 text; null stays null."""
    return value.cast("string")


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to the exact instant, fraction kept; null when out of the timestamp range."""
    return F.when(ms.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(ms))


def epoch_millis_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    day = F.floor(ms / F.lit(_MILLIS_PER_DAY)).cast("int")
    return F.when(ms.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.date_from_unix_date(day))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def load_timestamp(as_of: dt.datetime | None = None) -> Column:
    """The ``insert_ts`` audit column: a fixed instant when given, else the query start time."""
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()


def address_line(number: Column, street: Column, city: Column, state: Column, country: Column) -> Column:
    """``"{number} {street}, {city}, {state}, {country}"``; null when any part is null."""
    return F.concat(
        number.cast("string"), F.lit(" "), street, F.lit(", "), city, F.lit(", "), state, F.lit(", "), country
    )


def surrogate_id(*natural_key: Column) -> Column:
    """A UUID-formatted id derived from a natural key by MD5, so a replay yields the same id.

    The digest is laid out 8-4-4-4-12 with the name-based version (3) and RFC 4122 variant bits.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("\u0000")) for c in natural_key]
    h = F.md5(F.concat_ws("\u0001", *parts))
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def event_key(bus_id: Column, *natural_key: Column) -> Column:
    """Position event key: ``"{busId}_"`` and 32 lower-case hex digits derived from the natural key."""
    parts = [F.coalesce(c.cast("string"), F.lit("\u0000")) for c in natural_key]
    return F.concat(bus_id, F.lit("_"), F.md5(F.concat_ws("\u0001", *parts)))


def position_time(text: Column) -> Column:
    """Zone-less ``YYYY-MM-DD HH:MM:SS[.f{1,6}]`` text as a timestamp in the session zone; other forms give null."""
    return F.try_to_timestamp(text, F.lit(POSITION_TIME_FORMAT))


def position_time_text(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff``, the fraction omitted when it is zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))


def lat_lon(point: Column) -> tuple[Column, Column]:
    """Latitude and longitude of a GeoJSON ``[longitude, latitude]`` point."""
    return F.get(point, 1), F.get(point, 0)


def row_to_json(*cols: Column) -> Column:
    """A record as UTF-8 JSON bytes with null fields written out."""
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")
