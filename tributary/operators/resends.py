"""Re-sent messages: exact copies of an earlier message (same key and value) arriving again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.columns import utc_date


def resend_report(messages: DataFrame) -> DataFrame:
    """Per topic and UTC date of first arrival: messages, distinct messages and re-sends.

    Messages are grouped by ``(topic, key, value)``; every copy after the first is a re-send and is
    counted on the date its first copy arrived. Null keys and values compare equal to each other.
    """
    copies = messages.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_arrival")
    )
    return copies.groupBy("topic", utc_date(F.col("first_arrival")).alias("arrival_date")).agg(
        F.sum("copies").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("resent_messages"),
    )
