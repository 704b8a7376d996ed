"""Streams that add to what earlier runs left: nightly loads, fraud alerts and the services."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tributary.__main__ import main
from tributary.operators import orders as ops
from tributary.plans import fraud, services
from tributary.plans.orders import star_schema
from tributary.plans.star_loads import load_new_orders
from tributary.schemas import MESSAGE
from tributary.sources.relational import RelationalStore
from tributary.sources.topics import Topic, stream_topic
from tributary.streaming import drain

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _messages(n: int = 600) -> list[tuple]:
    """Made-up orders in arrival order: one busy user, orders sent again, and values that are no order."""
    draw = random.Random(7)
    out, sent = [], []
    for i in range(n):
        amount = draw.choice([1.1, 2.2, 3.3, 4.4, 40.0, None, 1e20 if i % 97 == 0 else 5.0])
        user = draw.choice(["u1", "u1", "u1", "u2", "u3", None])
        order = {"orderId": f"o{i}", "userId": user, "productId": draw.choice(["p1", None]), "amount": amount, "timestamp": 1_772_323_200_000 + draw.randrange(5) * 86_400_000}
        value = json.dumps(draw.choice(sent) if sent and i % 11 == 0 else order)
        sent.append(json.loads(value))
        if i % 50 == 0:
            value = draw.choice(["{", '{"orderId": null}', None])
        out.append((None, None if value is None else value.encode(), "ecommerce", i % 3, i // 3, START + dt.timedelta(minutes=7 * i), 0))
    return out


def _land(spark, rows, folder):
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def _expected_alerts(rows):
    seen, history, out = set(), defaultdict(list), {}
    for _, value, _, partition, offset, _, _ in rows:
        try:
            order = json.loads(value or b"{")
        except ValueError:
            continue
        ident, user, amount = (order.get(k) for k in ("orderId", "userId", "amount"))
        if ident is None or user is None or amount is None or ident in seen:
            continue
        seen.add(ident)
        before = history[user]
        if len(before) >= 5 and amount > 5 * sum(before) / len(before):
            out[partition, offset] = (ident, user, amount, len(before), pytest.approx(sum(before) / len(before)))
        before.append(amount)
    return out


def _forget_last_commit(spark, checkpoint):
    """As if the stream had stopped after the last write, before its checkpoint was complete."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    commits = hadoop.Path(f"{checkpoint}/commits")
    files = commits.getFileSystem(spark._jsc.hadoopConfiguration())
    last = max(int(f.getPath().getName()) for f in files.listStatus(commits) if f.getPath().getName().isdigit())
    files.delete(hadoop.Path(commits, str(last)), False)


@pytest.mark.parametrize("cuts", [[], [1, 200, 210, 599]])
def test_alerts_do_not_depend_on_batches(spark, scratch, cuts):
    rows = _messages()
    alerts = Topic("alerts", path=f"{scratch}/alerts")
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        _land(spark, rows[a:b], f"{scratch}/topic")
        messages = stream_topic(spark, Topic("ecommerce", path=f"{scratch}/topic"))
        drain(fraud.alert_stream(messages, alerts, f"{scratch}/state", bounded=True, compact_every=2))
        if i == 2:
            _forget_last_commit(spark, f"{scratch}/state/checkpoints/alerts")
    got = fraud.read_alerts(spark, alerts).collect()
    expected = _expected_alerts(rows)
    assert len(got) == len(expected) > 10
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected


def test_nightly_loads_equal_a_rebuild(spark, scratch):
    rows = _messages()
    store = RelationalStore(folder=f"{scratch}/relational")
    for run, (a, b) in enumerate([(0, 200), (200, 400), (400, 400), (400, 600)], 1):
        _land(spark, rows[a:b], f"{scratch}/topic")
        messages = stream_topic(spark, Topic("ecommerce", path=f"{scratch}/topic"))
        load_new_orders(messages, store, f"{scratch}/load", run)
        if run == 2:  # the load is done again, and adds nothing
            _forget_last_commit(spark, f"{scratch}/load/checkpoints/load")
            load_new_orders(messages, store, f"{scratch}/load", run)
    decoded = ops.decode_orders(spark.createDataFrame(rows, MESSAGE), [])
    rebuilt = star_schema(decoded, RelationalStore(folder=f"{scratch}/rebuilt"), F.current_timestamp(), f"{scratch}/staging")
    for name, table in rebuilt.items():
        columns = [c for c in table.columns if c != "insert_ts"]
        assert Counter(store.read(spark, name).select(columns).collect()) == Counter(table.select(columns).collect()), name
    days = {str(r["order_date"]): r["last_run"] for r in store.read(spark, "daily_revenue").collect()}
    assert days["2026-03-01"] == 4
    assert store.read(spark, "fact_orders").select("insert_ts").distinct().count() == 3


def test_services_resume(spark, scratch):
    rows = _messages(60)
    arguments = ["serve", "--topics", f"{scratch}/topics", "--targets", f"{scratch}/out", "--checkpoints", f"{scratch}/progress", "--drain"]
    for part in (rows[:20], rows[20:]):
        _land(spark, part, f"{scratch}/topics/ecommerce")
        main([*arguments, "order_archive", "order_store"])
    assert services.SERVICES["order_archive"].read(spark, f"{scratch}/out/order_archive").count() == 60
    assert services.SERVICES["order_store"].read(spark, f"{scratch}/out/order_store").count() == 60
    with pytest.raises(SystemExit):
        main([*arguments, "no_such_service"])
