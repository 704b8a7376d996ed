"""Polled order pages: all-or-nothing validation and one row per order of each valid page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.jsonfields import json_field_type, json_path, parse_json

_INTEGER = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_ELEMENTS = "__elements"


def _valid_order(e: Column) -> Column:
    """An element is an object with string ids, a numeric amount, an integer timestamp, and a
    product id that is absent, null or a string."""
    amount = json_field_type(e, "amount")
    product = F.coalesce(json_field_type(e, "productId"), F.lit("VOID"))
    return (
        F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))
        & (F.coalesce(json_field_type(e, "orderId"), F.lit("")) == "STRING")
        & (F.coalesce(json_field_type(e, "userId"), F.lit("")) == "STRING")
        & F.coalesce(amount.isin(_INTEGER + ["FLOAT", "DOUBLE"]) | amount.startswith("DECIMAL"), F.lit(False))
        & F.coalesce(json_field_type(e, "timestamp").isin(_INTEGER), F.lit(False))
        & product.isin("VOID", "STRING")
    )


def checked_pages(pages: DataFrame) -> DataFrame:
    """Every page with ``reason`` (null when valid) and its elements; a page is valid only when its
    poll succeeded, its body is a JSON array and every element is a valid order."""
    elements = F.try_variant_get(parse_json(F.col("body")), json_path(), "array<variant>")
    with_elements = pages.withColumn(_ELEMENTS, elements)
    reason = (
        F.when(~F.col("http_status").between(200, 299), F.lit("failed poll"))
        .when(F.col("body").isNull(), F.lit("no body"))
        .when(F.col(_ELEMENTS).isNull(), F.lit("body is not a JSON array"))
        .when(~F.forall(_ELEMENTS, _valid_order), F.lit("invalid order in page"))
    )
    return with_elements.withColumn("reason", reason)


def page_orders(checked: DataFrame) -> DataFrame:
    """One row per element of each valid page: ``poll_id, order_id, user_id, product_id, amount, ts_ms``."""
    valid = checked.where(F.col("reason").isNull()).select("poll_id", F.explode(_ELEMENTS).alias("e"))
    e = F.col("e")
    return valid.select(
        "poll_id",
        F.variant_get(e, json_path("orderId"), "string").alias("order_id"),
        F.variant_get(e, json_path("userId"), "string").alias("user_id"),
        F.try_variant_get(e, json_path("productId"), "string").alias("product_id"),
        F.variant_get(e, json_path("amount"), "double").alias("amount"),
        F.variant_get(e, json_path("timestamp"), "bigint").alias("ts_ms"),
    )


def rejected_pages(checked: DataFrame) -> DataFrame:
    """``poll_id, reason`` of every rejected page."""
    return checked.where(F.col("reason").isNotNull()).select("poll_id", "reason")



def poll_gaps(checked: DataFrame) -> DataFrame:
    """Where successive polls did not overlap, so that orders between them may be missing.

    A gap lies before a valid page with orders when an earlier one exists and none of the page's order ids
    is in any earlier valid page. Returns ``poll_id`` of that page, ``gap_start_ms`` (newest order before it),
    ``gap_end_ms`` (oldest order in it) and ``rejected_polls`` since the last valid page with orders. Pages are
    ordered by ``fetched_at``, then ``poll_id``; rows that agree in both are one page. ``checked`` is stored.

    Only orders are shuffled by id. What earlier pages hold is worked out within each day of polls and
    carried from day to day by a table of one row per day.
    """
    place = ["fetched_at", "poll_id"]
    orders = page_orders(checked.withColumn("poll_id", F.struct(*place))).select("poll_id", "order_id", "ts_ms")
    by_id = orders.groupBy("order_id").agg(F.min("poll_id").alias("page"))
    new = by_id.groupBy("page").agg(F.count("*").alias("new_ids"))
    held = orders.groupBy(F.col("poll_id").alias("page")).agg(
        F.countDistinct("order_id").alias("ids"), F.min("ts_ms").alias("oldest"), F.max("ts_ms").alias("newest")
    )
    rejected = checked.groupBy(F.struct(*place).alias("page")).agg(F.count("reason").alias("rejected"))
    pages = rejected.join(held, "page", "left").join(new, "page", "left").withColumn("day", F.to_date("page.fetched_at"))

    in_day = Window.partitionBy("day").orderBy("page")
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    counted = pages.withColumn("rejected_so_far", F.sum("rejected").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    at_orders = F.when(F.col("ids").isNotNull(), F.col("rejected_so_far"))
    within = counted.withColumn("newest_before", F.max("newest").over(earlier)).withColumn("rejected_at_last", F.max(at_orders).over(earlier))

    days = counted.groupBy("day").agg(F.sum("rejected").alias("rejected"), F.max("newest").alias("newest"), F.max(at_orders).alias("at_last"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    base = days.withColumn("rejected_days", F.coalesce(F.sum("rejected").over(before), F.lit(0)))
    carried = base.select(
        F.col("day").alias("of_day"),
        "rejected_days",
        F.max("newest").over(before).alias("newest_days"),
        F.max(F.col("rejected_days") + F.col("at_last")).over(before).alias("last_days"),
    )
    last = F.coalesce(F.col("rejected_days") + F.col("rejected_at_last"), "last_days")
    return (
        within.join(carried, F.col("day").eqNullSafe(F.col("of_day")))
        .withColumn("gap_start_ms", F.greatest("newest_before", "newest_days"))
        .where((F.col("new_ids") == F.col("ids")) & F.col("gap_start_ms").isNotNull())
        .select(
            "page.poll_id",
            "gap_start_ms",
            F.col("oldest").alias("gap_end_ms"),
            (F.col("rejected_days") + F.col("rejected_so_far") - last).alias("rejected_polls"),
        )
    )
