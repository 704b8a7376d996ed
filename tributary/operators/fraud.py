"""Orders far above what their user spent on earlier ones, in the order in which they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.orders import MONEY_SUM_TYPE, decode_orders, money_added, money_parts, money_total
from tributary.operators.sequences import time_bucket, totals_before

ARRIVAL = ["arrived_at", "partition", "offset"]
SPENDING = ["orders", "exact", "large"]  # number of orders, and the two parts of their summed amount


def first_arrivals(messages: DataFrame) -> DataFrame:
    """The first message to arrive of every order id: ``orderId``, ``userId``, ``amount`` and when and where it arrived.

    Messages without an order id, a user or an amount are left out. On a stream in update mode, an id comes
    again when it is sent again, still with its first message.
    """
    orders = decode_orders(messages.withColumnRenamed("timestamp", "arrived_at"), keep=ARRIVAL)
    usable = orders.where(F.col("orderId").isNotNull() & F.col("userId").isNotNull() & F.col("amount").isNotNull())
    first = usable.groupBy("orderId").agg(F.min(F.struct(*ARRIVAL, "userId", "amount")).alias("first"))
    return first.select("orderId", "first.*")


def with_spending_before(orders: DataFrame, known: DataFrame | None, bucket_seconds: int = 600) -> DataFrame:
    """Add the ``orders`` that the same user placed before each one, and the parts of their summed amount.

    ``known`` holds the same columns per ``userId`` for orders that arrived before all of these. A user with a
    large share of the orders is spread over time buckets.
    """
    exact, large = money_parts(F.col("amount"))
    sums = {"orders": F.lit(1), "exact": exact, "large": large}
    rows = totals_before(orders, "userId", ARRIVAL, time_bucket(F.col("arrived_at"), bucket_seconds), sums)
    return rows if known is None else _added(rows, known)


def spending(orders: DataFrame, known: DataFrame | None) -> DataFrame:
    """Per ``userId`` of ``orders``, the number and the summed amount of all orders so far, ``known`` ones included."""
    exact, large = money_parts(F.col("amount"))
    rows = orders.groupBy("userId").agg(F.count("*").alias("orders"), F.sum(exact).alias("exact"), F.sum(large).alias("large"))
    return _with_sum_type(rows) if known is None else _added(rows, known)


def _with_sum_type(rows: DataFrame) -> DataFrame:
    return rows.withColumn("exact", F.col("exact").cast(MONEY_SUM_TYPE))


def _added(rows: DataFrame, known: DataFrame) -> DataFrame:
    before = known.select("userId", *[F.col(c).alias(f"__{c}") for c in SPENDING])
    joined = rows.join(before, "userId", "left")
    both = {c: F.coalesce(F.col(c) + F.col(f"__{c}"), F.col(c), F.col(f"__{c}")) for c in ("orders", "large")}
    return joined.withColumns(both | {"exact": money_added(F.col("exact"), F.col("__exact"))}).select(*rows.columns)


def alerts(orders: DataFrame, factor: float = 5.0, least_orders: int = 5) -> DataFrame:
    """Orders above ``factor`` times the mean of at least ``least_orders`` earlier ones, as ``with_spending_before`` gives them."""
    before = F.coalesce("orders", F.lit(0)).cast("bigint")
    mean = F.when(before > 0, money_total(F.col("exact"), F.col("large")) / before)
    scored = orders.withColumn("prior_orders", before).withColumn("prior_mean", mean)
    suspicious = scored.where((F.col("prior_orders") >= least_orders) & (F.col("amount") > factor * F.col("prior_mean")))
    return suspicious.select("partition", "offset", "orderId", "userId", "amount", "prior_orders", "prior_mean")
