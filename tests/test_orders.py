import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tributary.plans import orders as jobs


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


CASES = [
    (jobs.decode_orders, jobs.DECODE_ORDERS_SQL, None),
    (jobs.fact_orders, jobs.FACT_ROWS_SQL, ["order_id", "user_id", "product_id", "order_amount", "order_ts", "order_date"]),
    (jobs.daily_revenue, jobs.DAILY_REVENUE_SQL, ["order_date", "total_orders", "total_revenue"]),
    (jobs.order_kpis, jobs.ORDER_KPIS_SQL, None),
    (jobs.user_acquisition, jobs.USER_ACQUISITION_SQL, None),
    (jobs.top_products, jobs.TOP_PRODUCTS_SQL, None),
    (jobs.latest_revenue_days, jobs.LATEST_REVENUE_DAYS_SQL, None),
    (jobs.recent_orders, jobs.RECENT_ORDERS_SQL, None),
    (jobs.revenue_series, jobs.REVENUE_SERIES_SQL, None),
    (jobs.orders_of_user, jobs.ORDERS_OF_USER_SQL, None),
    (jobs.revenue_for_date_range, jobs.REVENUE_FOR_DATE_RANGE_SQL, None),
    (jobs.fact_product_join, jobs.FACT_PRODUCT_JOIN_SQL, None),
    (jobs.order_message_rejects, jobs.ORDER_REJECT_REASONS_SQL, None),
    (jobs.user_order_sessions, jobs.USER_ORDER_SESSIONS_SQL, None),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, con, job, sql, columns):
    assert_same_rows(job(spark, tables), con, sql, columns)


def test_dimensions_are_distinct_with_null_member(spark, tables, con):
    users = jobs.dim_users(spark, tables)
    assert_same_rows(users, con, f"SELECT DISTINCT user_id FROM ({jobs.FACT_ROWS_SQL})", ["user_id"])
    products = jobs.dim_products(spark, tables)
    assert_same_rows(products, con, f"SELECT DISTINCT product_id FROM ({jobs.FACT_ROWS_SQL})", ["product_id"])
    assert products.where(F.col("product_id").isNull()).count() == 1


def test_one_load_time_per_run(spark, tables):
    daily = jobs.daily_revenue(spark, tables)
    assert daily.select("insert_ts").distinct().count() == 1


def test_approx_active_users_within_bound(spark, tables, con):
    got = {r["order_date"]: r["active_users"] for r in jobs.daily_active_users_approx(spark, tables).collect()}
    exact = dict(
        con.sql(
            f"SELECT order_date, count(DISTINCT user_id) FROM ({jobs.FACT_ROWS_SQL}) "
            "WHERE order_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)


def test_arrival_lag_counts_and_quantiles(spark, tables, con):
    got = jobs.order_arrival_lag(spark, tables)
    assert_same_rows(got, con, jobs.ORDER_ARRIVAL_LAG_SQL, ["event_date", "messages", "late", "max_lag_seconds"])
    lags = dict(
        con.sql(
            f"""SELECT CAST(make_timestamp(d."timestamp" * 1000) AS DATE),
                       list(sort_key) FROM (SELECT d."timestamp", (epoch_us(m."timestamp") - d."timestamp" * 1000) / 1e6 AS sort_key
                       FROM order_messages m JOIN ({jobs.DECODED_ORDERS_SQL}) d USING ("partition", "offset")
                       WHERE d."timestamp" IS NOT NULL) d GROUP BY 1"""
        ).fetchall()
    )
    for r in got.collect():
        values = sorted(lags[r["event_date"]])
        rank = values.index(r["p50_lag_seconds"])
        assert abs(rank - 0.5 * len(values)) <= 0.01 * len(values) + 1


def test_lookup_by_order_id_returns_every_copy(spark, tables, con):
    from tributary.operators import orders as ops

    (order_id,) = con.sql(
        f"SELECT orderId FROM ({jobs.DECODED_ORDERS_SQL}) WHERE orderId IS NOT NULL GROUP BY 1 HAVING count(*) = 2 LIMIT 1"
    ).fetchall()[0]
    found = ops.order_lookup(jobs.decoded_orders(spark, tables), order_id=order_id)
    assert found.count() == 2
    assert ops.order_lookup(jobs.decoded_orders(spark, tables), order_id=None).count() == 0
