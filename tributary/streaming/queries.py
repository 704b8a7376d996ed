"""Starting, bounding and stopping streaming queries.

Every query records its progress in its own checkpoint folder, so a restart continues after the last
committed micro-batch: file sinks keep a log of committed files, so a batch re-run after a crash
neither loses nor repeats rows, and keyed sinks overwrite the batch they re-run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.columns import payload_text

ARCHIVE_INTERVAL = "30 seconds"


def checkpointed_stream(
    df: DataFrame,
    checkpoint: str,
    fmt: str | None = None,
    path: str | None = None,
    output_mode: str = "append",
    interval: str | None = None,
    available_now: bool = False,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    partition_by: list[str] | None = None,
    name: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query with a checkpoint.

    ``interval`` runs a micro-batch every interval (as soon as possible when None); ``available_now``
    processes what has landed and then stops by itself. The sink is a file format at ``path`` (with
    writer ``options``) or a ``foreach_batch`` function.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).options(**(options or {}))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format(fmt).start(path)


def drain(*queries: StreamingQuery) -> None:
    """Wait for bounded (``available_now``) queries to finish the input that had landed when they
    started; they stop by themselves. Every query is stopped on the way out, also on failure."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def serve(spark, *queries: StreamingQuery) -> None:
    """Run continuous queries until any of them ends, then stop the others."""
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
        for q in queries:
            if not q.isActive:
                q.awaitTermination()  # raises what ended it
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def archive_stream(messages: DataFrame, path: str, checkpoint: str, bounded: bool = False, **kwargs) -> StreamingQuery:
    """Append every message, unparsed, as ``json_str`` to a Parquet archive; malformed ones are kept.

    A continuous archive writes a micro-batch every 30 seconds; a ``bounded`` run takes what has
    landed and stops.
    """
    raw = messages.select(payload_text(F.col("value")).alias("json_str"))
    timing = {"available_now": True} if bounded else {"interval": ARCHIVE_INTERVAL}
    return checkpointed_stream(raw, checkpoint, fmt="parquet", path=path, **timing, **kwargs)


def document_stream(
    documents: DataFrame, path: str, checkpoint: str, bounded: bool = False, **kwargs
) -> StreamingQuery:
    """Append documents to a JSON-lines collection as soon as they arrive; no key is set, so repeats
    are kept. A ``bounded`` run takes what has landed and stops."""
    return checkpointed_stream(documents, checkpoint, fmt="json", path=path, available_now=bounded, **kwargs)


def stream_fanout(branches: list[Callable[[], StreamingQuery]]) -> list[StreamingQuery]:
    """Start several independent queries over one source, each with its own checkpoint.

    A service then waits with ``spark.streams.awaitAnyTermination()`` and ends when either ends; a
    bounded run calls ``drain`` so that every branch finishes its input.
    """
    return [start() for start in branches]


def bounded_ingest(
    df: DataFrame,
    checkpoint: str,
    foreach_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process everything landed since the last run, then stop by itself; the checkpoint remembers
    what was read, so the next run takes only new input."""
    query = checkpointed_stream(df, checkpoint, available_now=True, foreach_batch=foreach_batch)
    query.awaitTermination()
