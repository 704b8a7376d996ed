"""Every decoder takes JSON only: the same bad texts, made up for the test, never give a value."""

import json

import pytest
from pyspark.sql import functions as F

from tributary.functions.jsonfields import is_json_object, parse_json
from tributary.operators import fleet, orders, pages
from tributary.schemas import ORDER_EVENT
from tributary.sources.files import api_response_scan, json_scan

ORDER = {"orderId": "1", "userId": "u", "productId": "p", "amount": 2.5, "timestamp": 1}
POSITION = {"busId": "001", "key": "k", "timestamp": "2026-03-01 00:00:00", "latitude": 1.0, "longitude": 2.0}
USER = {"id": "i", "first_name": "a"}
RESPONSE = {"results": [{"login": {"username": "a"}, "location": {"country": "b"}}]}


def _bad(good: dict) -> list[str | None]:
    text = json.dumps(good)
    after = [text + tail for tail in (" x", text, "," + text, "]", "}", "],[" + text, " //", ',"x":1')]
    return [*after, text.replace('"', "'"), text[:-1] + ', "n": NaN}', text[:-1] + ', "n": Infinity}', text[:-1] + ",}", text[:-1], f"[{text}]", "", " ", None, "null", "7"]


def _table(spark, good, column="value"):
    rows = [(i, t, 200) for i, t in enumerate([json.dumps(good), f" {json.dumps(good)}\n", *_bad(good)])]
    table = spark.createDataFrame(rows, f"offset bigint, {column} string, http_status int")
    return table.withColumn(column, F.encode(column, "UTF-8")) if column == "value" else table


@pytest.mark.parametrize(
    ("good", "decode", "field"),
    [
        (ORDER, lambda t: orders.decode_orders(t, ["offset"]), "orderId"),
        (POSITION, lambda t: fleet.decode_positions(t, ["offset"]), "busId"),
    ],
)
def test_messages(spark, good, decode, field):
    got = {r["offset"] for r in decode(_table(spark, good)).collect() if r[field] is not None}
    assert got == {0, 1}


def test_valid_and_rejected_messages_agree(spark):
    order = {r["offset"]: r["reason"] for r in orders.order_rejects(_table(spark, ORDER), ["offset"]).collect()}
    position = fleet.position_rejects(_table(spark, POSITION).withColumn("partition", F.lit(0))).collect()
    for reasons in (order, {r["offset"]: r["reason"] for r in position}):
        assert {i for i, reason in reasons.items() if reason is None} == {0, 1}
        assert {reason for i, reason in reasons.items() if i > 1} == {"value"}


def test_one_bad_message_leaves_the_revenue(spark):
    revenue = orders.daily_revenue(orders.fact_orders(orders.decode_orders(_table(spark, ORDER), [])))
    assert {str(r["order_date"]): r["total_revenue"] for r in revenue.collect()} == {"1970-01-01": 5.0, "None": None}


def test_pages(spark):
    body = json.dumps([ORDER])
    bodies = [body, f"{body}\n", f"{body} x", f"{body}]", f"{body},{body}", body.replace('"', "'"), body.replace("2.5", "NaN"), None]
    table = spark.createDataFrame([(i, b, 200) for i, b in enumerate(bodies)], "poll_id int, body string, http_status int")
    assert {r["poll_id"] for r in pages.checked_pages(table).collect() if r["reason"] is None} == {0, 1}


def test_files(spark, scratch):
    lines = [json.dumps(ORDER), *(t for t in _bad(ORDER) if t)]
    spark.createDataFrame([(t,) for t in lines], "value string").coalesce(1).write.text(f"{scratch}/lines")
    assert json_scan(spark, f"{scratch}/lines", ORDER_EVENT).where(F.col("orderId").isNotNull()).count() == 1
    spark.createDataFrame([(json.dumps(RESPONSE) + " x",)], "value string").coalesce(1).write.text(f"{scratch}/bodies")
    assert api_response_scan(spark, f"{scratch}/bodies").first()["username"] is None


def test_parsed_values(spark):
    texts = ["[1]", "7", '"a"', "[1] x", "[1],2", "{'a':1}", "{}", ""]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    got = table.select("t", parse_json(F.col("t")).isNotNull().alias("v"), is_json_object(F.col("t")).alias("o")).collect()
    assert {r["t"] for r in got if r["v"]} == {"[1]", "7", '"a"', "{}"} and {r["t"] for r in got if r["o"]} == {"{}"}
