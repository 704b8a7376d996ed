"""Order events: decoding, validation, the star schema and the reports built on it.

The star schema has two dimensions (users, products), one fact table and one daily summary. Repeated
messages are kept everywhere: an order seen twice is counted twice, as delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.columns import epoch_millis_date, load_timestamp, millis_to_timestamp, payload_text, utc_date
from tributary.functions.jsonfields import is_json_object
from tributary.operators.jsontext import decode_json_text
from tributary.schemas import ORDER_EVENT

ORDER_FIELDS = [f.name for f in ORDER_EVENT.fields]
FACT_COLUMNS = ["order_id", "user_id", "product_id", "order_amount", "order_ts", "order_date"]
REQUIRED_ORDER_FIELDS = ["orderId", "userId", "amount", "timestamp"]

# Money is summed exactly in decimal and returned as a double, so a sum does not depend on row order.
MONEY_TYPE = "decimal(25,10)"
MONEY_SUM_TYPE = "decimal(37,10)"  # one digit less than there can be, so that two of them can be added exactly
LARGEST_EXACT_AMOUNT = 1e15



def money_sum(c: Column) -> Column:
    """Sum of a double amount column, as a double; null when no value.

    The sum is exact and independent of the order of rows, except for amounts beyond any real price,
    which are added as doubles so that they cannot overflow it.
    """
    exact, large = money_parts(c)
    return money_total(F.sum(exact), F.sum(large))


def money_parts(c: Column) -> tuple[Column, Column]:
    """An amount as an exact decimal and as a double, one of them null: it is a double from 1e15 on.

    Sums of either part can be added up in any order and put together by ``money_total``.
    """
    fits = F.abs(c) < LARGEST_EXACT_AMOUNT
    return F.when(fits, c).cast(MONEY_TYPE), F.when(~fits, c)


def money_added(exact: Column, more: Column) -> Column:
    """Two sums of exact parts in one, of which either can be null."""
    both = exact.cast(MONEY_SUM_TYPE) + more.cast(MONEY_SUM_TYPE)
    return F.coalesce(both, exact, more).cast(MONEY_SUM_TYPE)


def money_total(exact: Column, large: Column) -> Column:
    """The double that two sums of ``money_parts`` make together; null when both are null."""
    total = F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(large, F.lit(0.0))
    return F.when(exact.isNotNull() | large.isNotNull(), total)


def _with_times(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("event_time", millis_to_timestamp(F.col("timestamp"))).withColumn(
        "order_date", epoch_millis_date(F.col("timestamp"))
    )


def decode_order_text(df: DataFrame, text: Column, keep: list[str] | None = None) -> DataFrame:
    """Decode order JSON text into ``orderId, userId, productId, amount, timestamp, event_time, order_date``.

    ``orderId``, ``userId`` and ``productId`` must be JSON strings, ``amount`` a JSON number (an integer
    is accepted) and ``timestamp`` a JSON integer of epoch milliseconds; anything else is null. A null,
    empty, malformed or non-object text gives all fields null. Unknown fields are ignored and names
    match case-sensitively. ``event_time`` is the exact instant and ``order_date`` its UTC date.
    """
    return _with_times(decode_json_text(df, text, ORDER_EVENT, keep or []))


def decode_orders(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode order messages: one row per message, re-sends and unreadable ones included."""
    keep = ["partition", "offset"] if keep is None else keep
    return decode_order_text(messages, payload_text(F.col("value")), keep)


def order_rejects(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message with ``reason``: null for a valid order, else the first missing requirement.

    The checks, in order: ``value`` (null, empty or not a JSON object), then ``orderId``, ``userId``,
    ``amount`` and ``timestamp``; a mistyped field counts as missing. ``productId`` is optional.
    The decoded order fields are kept, so one pass serves both the valid and the rejected output.
    """
    keep = ["partition", "offset"] if keep is None else keep
    text = payload_text(F.col("value"))
    decoded = _with_times(
        decode_json_text(messages, text, ORDER_EVENT, keep, extra=[is_json_object(text).alias("__is_object")])
    )
    reason = F.when(~F.coalesce(F.col("__is_object"), F.lit(False)), F.lit("value"))
    for name in REQUIRED_ORDER_FIELDS:
        reason = reason.when(F.col(name).isNull(), F.lit(name))
    return decoded.withColumn("reason", reason).drop("__is_object")


def fact_orders(orders: DataFrame, insert_ts: Column | None = None) -> DataFrame:
    """The fact table: one row per decoded order, columns renamed, with the load time ``insert_ts``."""
    insert_ts = load_timestamp() if insert_ts is None else insert_ts
    return orders.select(
        F.col("orderId").alias("order_id"),
        F.col("userId").alias("user_id"),
        F.col("productId").alias("product_id"),
        F.col("amount").alias("order_amount"),
        F.col("event_time").alias("order_ts"),
        utc_date(F.col("event_time")).alias("order_date"),
        insert_ts.alias("insert_ts"),
    )


def dim_users(fact: DataFrame, insert_ts: Column | None = None) -> DataFrame:
    """Distinct ordering user ids, compared exactly; null is one member when present."""
    insert_ts = load_timestamp() if insert_ts is None else insert_ts
    return fact.select("user_id").distinct().select("user_id", insert_ts.alias("insert_ts"))


def dim_products(fact: DataFrame, insert_ts: Column | None = None) -> DataFrame:
    """Distinct product ids, compared exactly; null is one member when present."""
    insert_ts = load_timestamp() if insert_ts is None else insert_ts
    return fact.select("product_id").distinct().select("product_id", insert_ts.alias("insert_ts"))


def daily_revenue(fact: DataFrame, insert_ts: Column | None = None) -> DataFrame:
    """Per order date: orders with an id (repeats counted again) and summed amounts, plus ``insert_ts``.

    A null date is one row when present; days without orders are absent.
    """
    insert_ts = load_timestamp() if insert_ts is None else insert_ts
    return fact.groupBy("order_date").agg(
        F.count("order_id").alias("total_orders"),
        money_sum(F.col("order_amount")).alias("total_revenue"),
        insert_ts.alias("insert_ts"),
    )


def order_kpis(fact: DataFrame) -> DataFrame:
    """One row: orders with an id (not distinct), total revenue, and distinct ordering users."""
    return fact.agg(
        F.count("order_id").alias("total_orders"),
        money_sum(F.col("order_amount")).alias("total_revenue"),
        F.count_distinct("user_id").alias("active_users"),
    )


def user_acquisition(fact: DataFrame) -> DataFrame:
    """New users per date of their first order (rows with null user or date ignored)."""
    # Rows with a null user or date are left out inside the aggregates rather than by a filter, which
    # the optimizer would push under the decoding and so parse every payload twice.
    dated = F.when(F.col("user_id").isNotNull(), F.col("order_date"))
    firsts = fact.groupBy("user_id").agg(F.min(dated).alias("first_order_date"))
    return (
        firsts.groupBy("first_order_date")
        .agg(F.count(F.lit(1)).alias("new_users"))
        .where(F.col("first_order_date").isNotNull())
    )


def fact_product_join(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Facts joined to the product dimension on exact product id; facts without a product drop out."""
    return fact.join(products.select("product_id"), "product_id", "inner").select(*FACT_COLUMNS)


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    # The top n rows are taken first (a bounded top-k), so the unpartitioned window only sees n rows.
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest summed amount, ties by product id, a null revenue last.

    Revenue is summed per product before the join, so the join sees one row per product.
    """
    revenue = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        money_sum(F.col("order_amount")).alias("revenue")
    )
    joined = revenue.join(products.select("product_id"), "product_id", "inner")
    ranked = _ranked(joined, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], n)
    return ranked.select("rank", "product_id", "revenue")


def latest_revenue_days(daily: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest rows of the daily summary, a null date after every real date."""
    return daily.orderBy(F.col("order_date").desc_nulls_last()).limit(n).select(
        "order_date", "total_orders", "total_revenue"
    )


def recent_orders(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest orders by ``order_ts``, ties by order id; null time and then null id last."""
    order = [
        F.col("order_ts").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("order_amount").asc_nulls_last(),
    ]
    ranked = _ranked(fact, order, n)
    return ranked.select("rank", "order_id", "user_id", "product_id", "order_amount", "order_ts")


def revenue_series(daily: DataFrame) -> DataFrame:
    """``(order_date, total_revenue)`` in date order, a null date last: the data of a revenue chart."""
    return daily.select("order_date", "total_revenue").orderBy(F.col("order_date").asc_nulls_last())


def order_lookup(orders: DataFrame, order_id: str | None = None, user_id: str | None = None) -> DataFrame:
    """Decoded orders whose ``orderId`` (or ``userId``) equals the parameter exactly; null matches nothing."""
    if order_id is not None and user_id is not None:
        raise ValueError("give an order id or a user id, not both")
    if order_id is not None:
        return orders.where(F.col("orderId") == F.lit(order_id))
    return orders.where(F.col("userId") == F.lit(user_id).cast("string"))


def revenue_for_date_range(daily: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily summary rows with ``start <= order_date <= end``; the null date never qualifies."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return daily.where(F.col("order_date").between(lo, hi)).select("order_date", "total_orders", "total_revenue")


def daily_active_users_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering users per non-null date, by HyperLogLog++ with relative error ``rsd``."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
    )


def user_order_sessions(fact: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Each user's orders grouped into sessions split by gaps longer than ``gap_seconds``.

    One row per session: first and last order time, number of orders and summed amount. Rows with a
    null user or time are ignored; repeats and equal times stay in one session. Sessions are found by
    bucketed windows (see ``operators.sequences``), so a user with a large share of orders is still
    processed by many tasks.
    """
    from tributary.operators.sequences import session_totals

    rows = fact.where(F.col("user_id").isNotNull() & F.col("order_ts").isNotNull()).select(
        "user_id", "order_ts", "order_amount"
    )
    exact, large = money_parts(F.col("order_amount"))
    money = {"exact": exact, "large": large}
    sessions = session_totals(rows, "user_id", "order_ts", gap_seconds, money, bucket_seconds)
    return sessions.select(
        "user_id",
        "session_start",
        "session_end",
        F.col("rows").alias("orders"),
        money_total(F.col("exact"), F.col("large")).alias("revenue"),
    )


def lookup_stored_facts(fact: DataFrame, order_id: str | None = None, user_id: str | None = None) -> DataFrame:
    """Fact rows (as stored by the star schema) of one order id or user id.

    On a stored Parquet fact table the equality filter reaches the scan, so row groups whose
    statistics exclude the id are skipped; a null parameter matches nothing.
    """
    if order_id is not None and user_id is not None:
        raise ValueError("give an order id or a user id, not both")
    column, value = ("order_id", order_id) if order_id is not None else ("user_id", user_id)
    return fact.where(F.col(column) == F.lit(value).cast("string"))
