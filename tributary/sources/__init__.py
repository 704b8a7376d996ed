"""Readers: message topics, raw archives, JSON, CSV and GeoJSON files, warehouse and relational tables."""

from tributary.sources.files import (
    api_response_scan,
    archive_scan,
    csv_scan,
    document_scan,
    json_scan,
    route_scan,
)
from tributary.sources.relational import RelationalStore
from tributary.sources.topics import Topic, read_topic, stream_topic
from tributary.sources.warehouse import Warehouse, warehouse_scan

__all__ = [
    "RelationalStore",
    "Topic",
    "Warehouse",
    "api_response_scan",
    "archive_scan",
    "csv_scan",
    "document_scan",
    "json_scan",
    "read_topic",
    "route_scan",
    "stream_topic",
    "warehouse_scan",
]
