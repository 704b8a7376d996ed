"""Column expressions shared by the operators. Every function returns a native ``Column``."""

from tributary.functions.columns import (
    address_line,
    epoch_millis_date,
    event_key,
    lat_lon,
    load_timestamp,
    millis_to_timestamp,
    payload_text,
    position_time,
    position_time_text,
    row_to_json,
    surrogate_id,
    utc_date,
)
from tributary.functions.jsonfields import (
    is_json_object,
    json_bigint,
    json_double,
    json_field_type,
    json_is_object,
    json_number_or_text,
    json_object_fields,
    json_path,
    json_string,
    parse_json,
    variant_bigint,
    variant_double,
    variant_string,
    variant_text,
    variant_type,
)

__all__ = [
    "address_line",
    "is_json_object",
    "json_object_fields",
    "variant_bigint",
    "variant_double",
    "variant_string",
    "variant_text",
    "variant_type",
    "epoch_millis_date",
    "event_key",
    "json_bigint",
    "json_double",
    "json_field_type",
    "json_is_object",
    "json_number_or_text",
    "json_path",
    "json_string",
    "lat_lon",
    "load_timestamp",
    "millis_to_timestamp",
    "parse_json",
    "payload_text",
    "position_time",
    "position_time_text",
    "row_to_json",
    "surrogate_id",
    "utc_date",
]
