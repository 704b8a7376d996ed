"""Times in which a vehicle sent nothing for longer than a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.sequences import time_bucket


def contact_spans(decoded: DataFrame, at: str, limit_seconds: int) -> DataFrame:
    """The first and last contact with each ``busId`` in every slice of time as long as the limit.

    Contacts within one slice are never further apart than the limit, so silences lie between the spans only.
    Messages without a vehicle have spans under a null ``busId``; they tell how late it is.
    """
    spans = decoded.groupBy("busId", time_bucket(F.col(at), limit_seconds).alias("slice"))
    return spans.agg(F.min(at).alias("first"), F.max(at).alias("last")).drop("slice")


def silences(spans: DataFrame, known: DataFrame | None, limit_seconds: int) -> tuple[DataFrame, DataFrame]:
    """New silences, and what changes in what is known of the vehicles.

    A silence is ``busId, silent_since, heard_again``, the last null while it lasts. It lasts if the contact
    before it is more than the limit older than the latest message of all. ``known`` is what the spans before
    these left: ``busId, last, reported``, where ``reported`` tells that its silence was returned already.
    """
    rows = spans.withColumn("reported", F.lit(None).cast("boolean"))
    if known is not None:
        rows = rows.unionByName(known.withColumn("first", F.col("last")))
    now = F.lit(rows.agg(F.max("last")).first()[0]).cast("timestamp")
    following = F.lead("first").over(Window.partitionBy("busId").orderBy("last", "first"))
    rows = rows.withColumn("heard_again", following)
    silent = F.coalesce("heard_again", now) > F.col("last") + F.make_interval(secs=F.lit(limit_seconds))
    new = silent & F.col("busId").isNotNull() & (F.col("heard_again").isNotNull() | ~F.coalesce("reported", F.lit(False)))
    latest = rows.where(F.col("heard_again").isNull() & ~silent.eqNullSafe(F.col("reported"))).select("busId", "last", silent.alias("reported"))
    return rows.where(new).select("busId", F.col("last").alias("silent_since"), "heard_again"), latest
