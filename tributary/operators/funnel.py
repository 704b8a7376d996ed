"""Conversion funnels over a click log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.columns import utc_date

_DAY = 86_400_000_000  # microseconds


def daily_funnel(events: DataFrame, steps: tuple[str, str, str] = ("view", "click", "purchase")) -> DataFrame:
    """Per UTC date, the users who took the first step, and those who took the second and the third within 24 hours.

    Reads ``user_id``, ``event_type`` and ``ts``. A user enters the funnel of a date with their first step on it. The
    second step has to be later than the first, and the third later than the second, both at most 24 hours after
    the first; they may fall on the next date. Rows without a user or time are ignored, and repeated ones do not matter.

    An event can only belong to the entries of its own date and the one before. So it meets at most two rows, one per
    user and date, and never the other events of its user.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
    times = rows.select("user_id", "event_type", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), utc_date(F.col("ts").cast("timestamp")).alias("date"))
    first = times.where(F.col("event_type") == steps[0]).groupBy("user_id", F.col("date").alias("entry_date"))
    reached = first.agg(F.min("at").alias("start")).withColumn("last", F.col("start"))
    counts = [F.count("*").alias("viewers")]
    for step, name in zip(steps[1:], ("clickers", "buyers"), strict=True):
        dates = F.explode(F.array("date", F.date_sub("date", 1))).alias("entry_date")
        later = times.where(F.col("event_type") == step).select("user_id", dates, "at")
        joined = later.join(reached.where(F.col("last").isNotNull()), ["user_id", "entry_date"])
        within = joined.where((F.col("at") > F.col("last")) & (F.col("at") <= F.col("start") + _DAY))
        next_step = within.groupBy("user_id", "entry_date").agg(F.min("at").alias("next"))
        reached = reached.join(next_step, ["user_id", "entry_date"], "left").withColumn("last", F.col("next")).withColumnRenamed("next", name)
        counts.append(F.count(name).alias(name))
    return reached.groupBy("entry_date").agg(*counts)
