import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.operators import fleet, orders
from tributary.operators.pages import checked_pages, page_orders
from tributary.operators.sequences import gap_sessions, row_sequence, time_bucket
from tributary.plans import orders as order_jobs
from tributary.schemas import ORDER_EVENT
from tributary.sources.files import api_response_scan, json_scan, route_scan


def _messages(spark, values):
    # Made-up topic messages for the test: (offset, payload text or None).
    rows = [(None, None if v is None else v.encode("utf-8"), "t", 0, i, dt.datetime(2026, 3, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


ORDER_VALUES = [
    '{"orderId":"1","userId":"u1","productId":"p1","amount":10.5,"timestamp":1772582399999}',
    '{"orderId":12,"userId":"u1","amount":"10.5","timestamp":1772582400000}',
    '{"orderId":"2","userId":"u2","amount":7,"timestamp":1772582400000.5}',
    '{"timestamp":1772582400000,"extra":1,"amount":1e2,"userId":"u3","orderId":"3"}',
    '{"orderId":"4","userId":"u4","amount":1',
    "",
    None,
    "[1,2]",
    '{"OrderId":"5"}',
]


def test_order_decoding_is_strict(spark):
    got = {r["offset"]: r for r in orders.decode_orders(_messages(spark, ORDER_VALUES)).collect()}
    assert got[0]["event_time"] == dt.datetime(2026, 3, 3, 23, 59, 59, 999000)
    assert got[0]["order_date"] == dt.date(2026, 3, 3)
    assert got[1]["orderId"] is None and got[1]["amount"] is None and got[1]["order_date"] == dt.date(2026, 3, 4)
    assert got[2]["amount"] == 7.0 and got[2]["timestamp"] is None and got[2]["order_date"] is None
    assert got[3]["orderId"] == "3" and got[3]["amount"] == 100.0 and got[3]["productId"] is None
    for i in (4, 5, 6, 7, 8):
        assert all(got[i][c] is None for c in ["orderId", "userId", "productId", "amount", "timestamp"])


def test_order_reject_reasons(spark):
    reasons = {r["offset"]: r["reason"] for r in orders.order_rejects(_messages(spark, ORDER_VALUES)).collect()}
    assert reasons == {0: None, 1: "orderId", 2: "timestamp", 3: None, 4: "value", 5: "value", 6: "value", 7: "value", 8: "orderId"}


def test_position_decoding_and_latest(spark):
    values = [
        '{"busId":"001","key":"001_a","timestamp":"2026-03-01 10:00:00","latitude":1,"longitude":2.5}',
        '{"busId":"001","key":"001_b","timestamp":"2026-03-01 10:00:00.5","latitude":3,"longitude":4}',
        '{"busId":"001","key":"001_c","timestamp":"2026-03-01T11:00:00","latitude":5,"longitude":6}',
        '{"busId":"001","key":"001_z","timestamp":"2026-03-01 10:00:00.500000","latitude":7,"longitude":8}',
        '{"busId":2,"key":"x","timestamp":"2026-03-01 10:00:00","latitude":1,"longitude":1}',
        '{"busId":"002","timestamp":"2026-03-01 09:00:00","latitude":null,"longitude":1}',
        "{",
    ]
    msgs = _messages(spark, values)
    decoded = {r["offset"]: r for r in fleet.decode_positions(msgs).collect()}
    assert decoded[1]["event_time"] == dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert decoded[2]["event_time"] is None and decoded[4]["busId"] is None
    latest = {r["busId"]: r["key"] for r in fleet.latest_positions(fleet.decode_positions(msgs, keep=[])).collect()}
    assert latest == {"001": "001_z", "002": None}
    reasons = {r["offset"]: r["reason"] for r in fleet.position_rejects(msgs).collect()}
    assert reasons == {0: None, 1: None, 2: "timestamp", 3: None, 4: "busId", 5: "latitude", 6: "value"}


def test_page_validation_all_or_nothing(spark):
    good = {"orderId": "1", "userId": "u", "amount": 5, "timestamp": 1}
    pages = [
        (1, 200, json.dumps([good, dict(good, productId="p")])),
        (2, 200, "[]"),
        (3, 200, json.dumps(good)),
        (4, 200, json.dumps([good, None])),
        (5, 200, json.dumps([good, dict(good, orderId=1)])),
        (6, 200, json.dumps([dict(good, amount="5")])),
        (7, 200, json.dumps([dict(good, timestamp=1.5)])),
        (8, 503, None),
        (9, 200, json.dumps([{k: v for k, v in good.items() if k != "userId"}])),
        (10, 200, '[{"orderId":"1"'),
    ]
    df = spark.createDataFrame(pages, "poll_id bigint, http_status int, body string")
    checked = checked_pages(df)
    valid = {r["poll_id"] for r in checked.where(F.col("reason").isNull()).collect()}
    assert valid == {1, 2}
    rows = sorted(tuple(r) for r in page_orders(checked).fillna("-").collect())
    assert rows == [(1, "1", "u", "-", 5.0, 1), (1, "1", "u", "p", 5.0, 1)]


def test_skew_split_numbering_and_sessions(spark):
    base = dt.datetime(2026, 3, 1)
    # One hot key spread over several hours, plus a second key; equal times included.
    times = [0, 0, 10, 50, 3590, 3600, 3601, 7300, 7300, 20000]
    rows = [("hot", base + dt.timedelta(seconds=s), i) for i, s in enumerate(times)] + [("cold", base, 99)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int")
    seq = {(r["k"], r["id"]): r["seq"] for r in row_sequence(df, "k", ["ts", "id"], time_bucket(F.col("ts"), 3600)).collect()}
    assert [seq[("hot", i)] for i in range(len(times))] == list(range(len(times)))
    starts = gap_sessions(df, "k", "ts", gap_seconds=1800, bucket_seconds=3600)
    sessions = sorted({(r["k"], r["session_start"]) for r in starts.collect()})
    hot = [s for k, s in sessions if k == "hot"]
    assert hot == [base, base + dt.timedelta(seconds=3590), base + dt.timedelta(seconds=7300), base + dt.timedelta(seconds=20000)]


def test_file_sources(spark, scratch):
    # Made-up files: JSON lines with a blank line, two GeoJSON routes, two landed response bodies.
    with open(f"{scratch}/orders.jsonl", "w") as fh:
        fh.write('{"orderId":"1","amount":2}\n\n{"orderId":3}\n{bad\n')
    rows = sorted(json_scan(spark, f"{scratch}/orders.jsonl", ORDER_EVENT).collect(), key=str)
    assert len(rows) == 3 and sum(r["orderId"] == "1" for r in rows) == 1
    import os

    os.makedirs(f"{scratch}/routes")
    line = {"type": "Feature", "geometry": {"type": "LineString", "coordinates": [[1.0, 2.0], [3.0, 4.0]]}}
    with open(f"{scratch}/routes/busLine1.json", "w") as fh:
        json.dump({"type": "FeatureCollection", "features": [line, line]}, fh, indent=2)
    with open(f"{scratch}/routes/busLine2.json", "w") as fh:
        json.dump({"type": "FeatureCollection", "features": []}, fh, indent=2)
    first = {r["file_name"]: r["n_points"] for r in route_scan(spark, f"{scratch}/routes").collect()}
    assert first == {"busLine1.json": 2, "busLine2.json": None}
    every = {r["file_name"]: r["n_points"] for r in route_scan(spark, f"{scratch}/routes", all_features=True).collect()}
    assert every["busLine1.json"] == 4
    os.makedirs(f"{scratch}/bodies")
    with open(f"{scratch}/bodies/r1", "w") as fh:
        json.dump({"results": [{"login": {"username": "a"}, "location": {"country": "X"}}, {"login": {"username": "b"}}]}, fh, indent=1)
    with open(f"{scratch}/bodies/r2", "w") as fh:
        fh.write('{"results": []}')
    scanned = {r["request_id"]: (r["result_count"], r["username"]) for r in api_response_scan(spark, f"{scratch}/bodies").collect()}
    assert scanned == {"r1": (2, "a"), "r2": (0, None)}


def test_plans_stay_in_the_jvm_and_prune_columns(spark, tables):
    plan = order_jobs.daily_revenue(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_session_totals_continue_across_buckets(spark):
    from tributary.operators.sequences import session_totals

    base = dt.datetime(2026, 3, 1)
    # Made-up orders: a session from the first hour continues into the second hour, where a new one
    # also starts; the third hour is empty; a session continues over the empty hour's edge.
    seconds = [0, 3000, 3700, 6000, 9400, 10500, 14000]
    rows = [("u", base + dt.timedelta(seconds=s), 1.0) for s in seconds]
    df = spark.createDataFrame(rows, "user_id string, order_ts timestamp, amount double")
    got = sorted(
        (r["session_start"], r["session_end"], r["rows"], r["amount"])
        for r in session_totals(df, "user_id", "order_ts", 1800, {"amount": F.col("amount")}).collect()
    )
    expected = [(0, 0, 1), (3000, 3700, 2), (6000, 6000, 1), (9400, 10500, 2), (14000, 14000, 1)]
    assert got == [
        (base + dt.timedelta(seconds=a), base + dt.timedelta(seconds=b), n, float(n)) for a, b, n in expected
    ]


def test_kafka_options_prefix_only_client_settings():
    from tributary.sources.topics import Topic

    topic = Topic("ecommerce", bootstrap_servers="broker:9092", options={"acks": "all", "minPartitions": "64"})
    assert topic.kafka_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
        "minPartitions": "64",
    }


def test_command_line_runs_a_job(spark, tables, scratch):
    from tributary.__main__ import main

    main(["orders.order_kpis", tables, f"{scratch}/kpis"])
    written = spark.read.parquet(f"{scratch}/kpis")
    assert written.columns == ["total_orders", "total_revenue", "active_users"] and written.count() == 1
