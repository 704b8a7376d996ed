"""Arrival lag: how long after their event time messages reach the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.columns import utc_date


def arrival_lag(
    events: DataFrame, event_time: str, arrival_time: str, late_seconds: int = 3600, accuracy: int = 10000
) -> DataFrame:
    """Per UTC event date: messages with an event time, how many arrived more than ``late_seconds``
    after it, and the median, 95th percentile and largest lag in seconds.

    Quantiles are approximate (relative rank error about ``1 / accuracy``); counts and the maximum are
    exact. Messages without an event time are left out inside the aggregate.
    """
    lag = (F.unix_micros(F.col(arrival_time)) - F.unix_micros(F.col(event_time))) / F.lit(1_000_000)
    dated = events.select(utc_date(F.col(event_time)).alias("event_date"), lag.alias("lag"))
    return (
        dated.groupBy("event_date")
        .agg(
            F.count("lag").alias("messages"),
            F.count(F.when(F.col("lag") > late_seconds, True)).alias("late"),
            F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag_seconds"),
            F.percentile_approx("lag", 0.95, accuracy).alias("p95_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .where(F.col("event_date").isNotNull())
    )
