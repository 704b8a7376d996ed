import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tributary.plans import order_streams as jobs
from tributary.plans import orders as batch_jobs
from tributary.sources.topics import Topic, stream_topic


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.fixture(scope="module")
def split_topic(spark, tables, tmp_path_factory):
    """The order messages landed as three files by arrival, read one file per micro-batch."""
    folder = str(tmp_path_factory.mktemp("ecommerce"))
    messages = spark.read.parquet(f"{tables}/order_messages.parquet")
    bounds = ["2026-03-11", "2026-03-21"]
    parts = [
        messages.where(F.col("timestamp") < F.lit(bounds[0]).cast("timestamp")),
        messages.where(F.col("timestamp").between(F.lit(bounds[0]).cast("timestamp"), F.lit(bounds[1]).cast("timestamp"))
                       & (F.col("timestamp") < F.lit(bounds[1]).cast("timestamp"))),
        messages.where(F.col("timestamp") >= F.lit(bounds[1]).cast("timestamp")),
    ]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    import glob
    import shutil

    for i in range(3):
        (src,) = glob.glob(f"{folder}/part{i}/*.parquet")
        shutil.copy(src, f"{folder}/landed-{i}.parquet")
    return Topic("ecommerce", path=folder, glob="landed-*.parquet", max_files_per_trigger=1)


def _values_as_text(spark, tables):
    return Counter(r[0] for r in spark.read.parquet(f"{tables}/order_messages.parquet").select(F.col("value").cast("string")).collect())


def test_store_equals_batch_decode(spark, tables, con):
    store = jobs.order_stream_ingest(spark, tables)
    assert_same_rows(store, con, batch_jobs.DECODED_ORDERS_SQL, jobs.STORE_COLUMNS)


def test_archive_keeps_every_value_over_several_batches(spark, tables, split_topic):
    archived = Counter(r[0] for r in jobs.order_raw_archive(spark, tables, topic=split_topic).collect())
    assert archived == _values_as_text(spark, tables)


def test_streaming_daily_revenue_equals_batch(spark, tables, con, split_topic):
    got = jobs.streaming_daily_revenue(spark, tables, topic=split_topic)
    assert_same_rows(got, con, batch_jobs.DAILY_REVENUE_SQL)


def test_streaming_approx_users_within_bound(spark, tables, con, split_topic):
    got = {r["order_date"]: r["active_users"] for r in jobs.streaming_active_users_approx(spark, tables, topic=split_topic).collect()}
    exact = dict(
        con.sql(
            f"SELECT order_date, count(DISTINCT user_id) FROM ({batch_jobs.FACT_ROWS_SQL}) "
            "WHERE order_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())


def test_fanout_counts(spark, tables):
    n = spark.read.parquet(f"{tables}/order_messages.parquet").count()
    assert {r["sink"]: r["rows"] for r in jobs.stream_fanout_counts(spark, tables).collect()} == {"archive": n, "store": n}


def test_topic_scan(spark, tables, con):
    got = jobs.topic_scan(spark, tables)
    assert_same_rows(got, con, 'SELECT "partition", "offset", decode(value) AS json_str FROM order_messages')


def test_star_schema_and_replay_agree(spark, tables, con):
    daily = jobs.order_star_schema(spark, tables)
    assert_same_rows(daily, con, batch_jobs.DAILY_REVENUE_SQL, ["order_date", "total_orders", "total_revenue"])
    fact = jobs.order_star_schema_replay(spark, tables)
    assert_same_rows(fact, con, batch_jobs.FACT_ROWS_SQL, ["order_id", "user_id", "product_id", "order_amount", "order_ts", "order_date"])


def test_archive_by_date_prunes(spark, tables):
    archive = jobs.order_archive_by_date(spark, tables)
    assert archive.count() == spark.read.parquet(f"{tables}/order_messages.parquet").count()
    day = archive.where(F.col("order_date") == "2026-03-10")
    assert "PartitionFilters: [isnotnull(order_date" in day._jdf.queryExecution().executedPlan().toString()
    assert archive.where(F.col("order_date").isNull()).count() > 0


def test_incremental_load_matches_sql(spark, tables, con):
    assert_same_rows(jobs.fact_orders_incremental(spark, tables), con, jobs.FACT_ORDERS_INCREMENTAL_SQL)


def test_incremental_load_is_idempotent(spark, tables):
    target = jobs.fact_orders_incremental(spark, tables)
    fact = batch_jobs.fact_orders(spark, tables).drop("insert_ts")
    ids = fact.select("order_id").distinct().count()
    assert target.select("order_id").distinct().count() == ids
    assert target.exceptAll(fact).count() == 0


def test_keyed_publish_round_trips(spark, tables, con):
    published = jobs.order_topic_publish_keyed(spark, tables)
    assert published.where(F.col("key").cast("string") != F.col("orderId")).count() == 0
    want = (
        f'SELECT orderId, userId, productId, amount, "timestamp" FROM ({batch_jobs.DECODED_ORDERS_SQL}) '
        'WHERE orderId IS NOT NULL AND userId IS NOT NULL AND amount IS NOT NULL AND "timestamp" IS NOT NULL'
    )
    assert_same_rows(published.drop("key"), con, want)


def _page_rows(body, status):
    # Brute-force all-or-nothing page check with Python's json module.
    if status != 200 or body is None:
        return None
    try:
        page = json.loads(body)
    except ValueError:
        return None
    if not isinstance(page, list):
        return None
    out = []
    for e in page:
        if not isinstance(e, dict):
            return None
        oid, uid, amt, ts, pid = (e.get(k) for k in ("orderId", "userId", "amount", "timestamp", "productId"))
        if not isinstance(oid, str) or not isinstance(uid, str) or pid is not None and not isinstance(pid, str):
            return None
        if isinstance(amt, bool) or not isinstance(amt, (int, float)) or isinstance(ts, bool) or not isinstance(ts, int):
            return None
        out.append((oid, uid, pid, float(amt), ts))
    return out


def test_page_ingest_matches_brute_force(spark, tables):
    pages = spark.read.parquet(f"{tables}/order_pages.parquet").collect()
    want = Counter()
    for p in pages:
        for row in _page_rows(p["body"], p["http_status"]) or []:
            want[(p["poll_id"], *row)] += 1
    got = Counter(tuple(r) for r in jobs.order_page_ingest(spark, tables).collect())
    assert got == want
    revenue = {r["order_date"]: r["total_orders"] for r in jobs.order_pages_to_revenue(spark, tables).collect()}
    assert sum(revenue.values()) == sum(want.values())


def _gaps(pages):
    # Brute force over the pages in order.
    seen, newest, rejected, out = set(), None, 0, []
    for p in sorted(pages, key=lambda p: (p["fetched_at"], p["poll_id"])):
        rows = _page_rows(p["body"], p["http_status"])
        if rows is None:
            rejected += 1
        elif rows:
            ids, times = {r[0] for r in rows}, [r[4] for r in rows]
            if newest is not None and not ids & seen:
                out.append((p["poll_id"], newest, min(times), rejected))
            seen |= ids
            newest, rejected = max(times + ([] if newest is None else [newest])), 0
    return sorted(out)


def test_poll_gaps_match_brute_force(spark, tables):
    pages = spark.read.parquet(f"{tables}/order_pages.parquet").collect()
    assert sorted(tuple(r) for r in jobs.order_poll_gaps(spark, tables).collect()) == _gaps(pages)


def test_poll_gaps_across_days_and_rejected_polls(spark, tmp_path):
    # Made-up polls: each list holds the numbers of the page's orders, None is a failed poll.
    polls = [None, [1, 2], [], [2, 3], None, [9, 8], None, None, [], None, [20], [1, 30], [40], None]
    start = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)

    def body(ids):
        return json.dumps([{"orderId": f"o{i}", "userId": "u", "amount": 1, "timestamp": 1000 * i} for i in ids])

    rows = [
        (n, start + dt.timedelta(hours=7 * n), 503 if ids is None else 200, None if ids is None else body(ids)) for n, ids in enumerate(polls)
    ]
    schema = "poll_id bigint, fetched_at timestamp, http_status int, body string"
    spark.createDataFrame(rows[::-1] + rows[5:6], schema).write.parquet(f"{tmp_path}/order_pages.parquet")
    got = sorted(tuple(r) for r in jobs.order_poll_gaps(spark, str(tmp_path)).collect())
    assert got == [(5, 3000, 8000, 1), (10, 9000, 20000, 3), (12, 30000, 40000, 0)]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/order_pages.parquet")
    assert jobs.order_poll_gaps(spark, f"{tmp_path}/none").count() == 0


def test_continuous_service_fills_both_sinks(spark, tables, tmp_path_factory):
    import shutil
    import threading
    import time

    folder = str(tmp_path_factory.mktemp("service"))
    landing = str(tmp_path_factory.mktemp("landing"))
    shutil.copy(f"{tables}/order_messages.parquet", f"{landing}/part-0.parquet")
    n = spark.read.parquet(f"{tables}/order_messages.parquet").count()
    service = threading.Thread(
        target=jobs.serve_order_ingest, args=(spark, Topic("ecommerce", path=landing), folder), daemon=True
    )
    service.start()
    deadline = time.time() + 120
    counts = (0, 0)
    while time.time() < deadline:
        try:
            counts = (
                spark.read.parquet(f"{folder}/archive").count(),
                jobs.read_store(spark, f"{folder}/store").count(),
            )
        except AnalysisException:  # the sinks have not committed their first batch yet
            counts = (0, 0)
        if counts == (n, n):
            break
        time.sleep(2)
    spark.streams.active[0].stop()
    service.join(60)
    assert counts == (n, n)
    assert not service.is_alive() and not spark.streams.active


def test_topics_landed_as_a_folder_are_read_like_a_single_file(spark, small_tables, scratch):
    from tributary.plans.common import landed_topic
    from tributary.sources.topics import read_topic, stream_topic

    messages = spark.read.parquet(f"{small_tables}/order_messages.parquet")
    messages.repartition(3).write.parquet(f"{scratch}/order_messages.parquet")
    for folder in (small_tables, scratch):
        topic = landed_topic(folder, "ecommerce", "order_messages")
        assert read_topic(spark, topic).count() == messages.count()
        out = f"{scratch}/out-{folder == scratch}"
        query = stream_topic(spark, topic).writeStream.trigger(availableNow=True).option("checkpointLocation", f"{out}-checkpoint")
        query.start(out, format="parquet").awaitTermination()
        assert spark.read.parquet(out).count() == messages.count()


def test_one_extreme_message_does_not_fail_the_revenue(spark):
    from tributary.functions.columns import epoch_millis_date, millis_to_timestamp
    from tributary.operators.orders import money_sum

    rows = spark.createDataFrame([(1e30, -(2**63)), (0.1, 0), (0.2, None), (None, 5)], "amount double, ms long")
    assert rows.agg(money_sum(rows["amount"])).first()[0] == 1e30
    assert rows.where("amount < 1").agg(money_sum(rows["amount"])).first()[0] == 0.3
    assert rows.where("amount is null").agg(money_sum(rows["amount"])).first()[0] is None
    times = rows.select(millis_to_timestamp(rows["ms"]).alias("t"), epoch_millis_date(rows["ms"]).alias("d")).collect()
    assert times[0]["t"] is None and times[0]["d"] is None


def test_latest_subscription_keeps_messages_of_its_down_time(spark, tables, tmp_path):
    from tributary.streaming import checkpointed_stream, drain

    old = spark.read.parquet(f"{tables}/order_messages.parquet").limit(5)

    def run() -> None:
        topic = Topic("ecommerce", path=f"{tmp_path}/landed")
        stream = stream_topic(spark, topic, "latest", started_at=f"{tmp_path}/started")
        drain(checkpointed_stream(stream, f"{tmp_path}/chk", fmt="parquet", path=f"{tmp_path}/out", available_now=True))

    old.write.parquet(f"{tmp_path}/landed")
    run()
    # Made for the test: the same messages arriving again while no stream runs.
    old.withColumn("timestamp", F.current_timestamp()).write.mode("append").parquet(f"{tmp_path}/landed")
    run()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5
