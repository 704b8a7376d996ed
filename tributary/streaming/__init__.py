"""Structured Streaming runners: checkpointed queries, fan-out, bounded ingest and keyed state."""

from tributary.streaming.queries import (
    archive_stream,
    bounded_ingest,
    checkpointed_stream,
    document_stream,
    drain,
    serve,
    stream_fanout,
)

__all__ = [
    "archive_stream",
    "bounded_ingest",
    "checkpointed_stream",
    "document_stream",
    "drain",
    "serve",
    "stream_fanout",
]
