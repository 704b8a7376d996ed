"""The continuous services: order archive and store, user table, and live positions.

Each service reads one topic into one target and has its own checkpoint, so it can be stopped at any time and
continues where it was. From the command line:

    python -m tributary serve --brokers HOST:PORT --targets DIR --checkpoints DIR [SERVICE ...]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tributary.operators.fleet import decode_positions, latest_positions
from tributary.operators.users import decode_users
from tributary.plans.fleet import POSITION_TOPIC, live_position_table
from tributary.plans.order_streams import DOCUMENT_OPTIONS, parsed_documents, read_store
from tributary.plans.orders import ORDER_TOPIC
from tributary.plans.users import ARRIVAL_ORDER, USER_TOPIC, created_user_table, upsert_users
from tributary.session import use_utc
from tributary.sources.files import archive_scan
from tributary.sources.topics import Topic, stream_topic
from tributary.streaming import archive_stream, checkpointed_stream, document_stream, drain, keyed_state_stream, serve


@dataclass(frozen=True)
class Service:
    """A topic's name, how to start reading its messages into a target, and how to read the target back."""

    topic: str
    start: Callable[[DataFrame, str, str, bool], StreamingQuery]  #: messages, target, checkpoint, bounded
    read: Callable[[SparkSession, str], DataFrame]


def _store(messages: DataFrame, target: str, checkpoint: str, bounded: bool) -> StreamingQuery:
    return document_stream(parsed_documents(messages), target, checkpoint, bounded, options=DOCUMENT_OPTIONS)


def _users(messages: DataFrame, target: str, checkpoint: str, bounded: bool) -> StreamingQuery:
    upsert = upsert_users(created_user_table(target), f"{target}/rejected")
    return checkpointed_stream(decode_users(messages, keep=ARRIVAL_ORDER), checkpoint, foreach_batch=upsert, available_now=bounded)


def _positions(messages: DataFrame, target: str, checkpoint: str, bounded: bool) -> StreamingQuery:
    latest = latest_positions(decode_positions(messages, keep=[]))
    return keyed_state_stream(latest, live_position_table(target), checkpoint, bounded, compact_every=100)


SERVICES = {
    "order_archive": Service(ORDER_TOPIC, archive_stream, archive_scan),
    "order_store": Service(ORDER_TOPIC, _store, read_store),
    "created_users": Service(USER_TOPIC, _users, lambda spark, target: created_user_table(target).read(spark)),
    "live_positions": Service(POSITION_TOPIC, _positions, lambda spark, target: live_position_table(target).read(spark)),
}


def run_services(
    spark: SparkSession,
    topic: Callable[[str], Topic],
    targets: str,
    checkpoints: str,
    names: Iterable[str] | None = None,
    bounded: bool = False,
) -> None:
    """Start some services, or all, and wait.

    ``topic`` gives the topic of a name. Each service writes to ``{targets}/{service}`` and keeps its progress in
    ``{checkpoints}/{service}``; started again with the same ones it continues from there. Continuous services
    run until one of them ends, which ends the others. ``bounded`` ones take what has landed and all finish.
    """
    use_utc(spark)
    queries = []
    for name in names or SERVICES:
        service = SERVICES[name]
        messages = stream_topic(spark, topic(service.topic))
        queries.append(service.start(messages, f"{targets}/{name}", f"{checkpoints}/{name}", bounded))
    drain(*queries) if bounded else serve(spark, *queries)


def main(argv: list[str]) -> None:
    """The command ``serve``."""
    parser = argparse.ArgumentParser(prog="python -m tributary serve", description="Start the continuous services.")
    parser.add_argument("services", nargs="*", metavar="SERVICE", help=f"which to start (all by default): {', '.join(SERVICES)}")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument("--topics", help="folder with a folder of landed message files per topic")
    parser.add_argument("--targets", required=True, help="folder for what the services write")
    parser.add_argument("--checkpoints", required=True, help="folder for their progress")
    parser.add_argument("--drain", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)
    if unknown := set(args.services) - set(SERVICES):
        parser.error(f"no such service: {', '.join(sorted(unknown))}")

    def topic(name: str) -> Topic:
        return Topic(name, bootstrap_servers=args.brokers) if args.brokers else Topic(name, path=f"{args.topics}/{name}")

    spark = SparkSession.builder.appName("tributary services").getOrCreate()
    run_services(spark, topic, args.targets, args.checkpoints, args.services, args.drain)
