"""Order jobs: decoding the ``ecommerce`` topic, the star schema and the dashboard reports.

The reference SQL constants state, for DuckDB over the input tables, what some jobs return; the tests
compare each job with its SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import orders as ops
from tributary.operators.churn import churn_probabilities, daily_orders, train_churn_model
from tributary.operators.dashboard import dashboard_reports, dashboard_totals
from tributary.operators.lateness import arrival_lag
from tributary.operators.nested import preview
from tributary.operators.recommend import recommend_products
from tributary.plans.common import start_run, table, topic_messages
from tributary.sinks.csvfiles import csv_export as write_csv
from tributary.sinks.csvfiles import csv_read_back
from tributary.sinks.tables import write_and_read, write_partitioned
from tributary.sources.relational import RelationalStore

ORDER_TOPIC = "ecommerce"
ORDER_TABLE = "order_messages"

# Per order date: orders with a time, late arrivals (over an hour) and the largest lag, for DuckDB.
ORDER_ARRIVAL_LAG_SQL = """
SELECT CAST(make_timestamp(d."timestamp" * 1000) AS DATE) AS event_date, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(m."timestamp") - d."timestamp" * 1000 > 3600000000) AS late,
       max((epoch_us(m."timestamp") - d."timestamp" * 1000) / 1e6) AS max_lag_seconds
FROM order_messages m JOIN ({decoded}) d USING ("partition", "offset")
WHERE d."timestamp" IS NOT NULL GROUP BY 1
"""

# Orders decoded from order_messages with strict JSON typing, one row per message.
DECODED_ORDERS_SQL = """
WITH m AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM order_messages
), d AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(j, '$.orderId') = 'VARCHAR' THEN j ->> '$.orderId' END AS orderId,
         CASE WHEN json_type(j, '$.userId') = 'VARCHAR' THEN j ->> '$.userId' END AS userId,
         CASE WHEN json_type(j, '$.productId') = 'VARCHAR' THEN j ->> '$.productId' END AS productId,
         CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(j ->> '$.amount' AS DOUBLE) END AS amount,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j ->> '$.timestamp' AS BIGINT) END AS "timestamp"
  FROM m
)
SELECT *, make_timestamp("timestamp" * 1000) AS event_time,
       CAST(make_timestamp("timestamp" * 1000) AS DATE) AS order_date
FROM d
"""

DECODE_ORDERS_SQL = DECODED_ORDERS_SQL
ORDER_ARRIVAL_LAG_SQL = ORDER_ARRIVAL_LAG_SQL.format(decoded=DECODED_ORDERS_SQL)

FACT_ROWS_SQL = f"""
SELECT orderId AS order_id, userId AS user_id, productId AS product_id, amount AS order_amount,
       event_time AS order_ts, order_date
FROM ({DECODED_ORDERS_SQL})
"""

DAILY_REVENUE_SQL = f"""
SELECT order_date, count(order_id) AS total_orders,
       CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_revenue
FROM ({FACT_ROWS_SQL}) GROUP BY order_date
"""

ORDER_KPIS_SQL = f"""
SELECT count(order_id) AS total_orders,
       CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_revenue,
       count(DISTINCT user_id) AS active_users
FROM ({FACT_ROWS_SQL})
"""

USER_ACQUISITION_SQL = f"""
SELECT first_order_date, count(*) AS new_users FROM (
  SELECT user_id, min(order_date) AS first_order_date FROM ({FACT_ROWS_SQL})
  WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id
) GROUP BY first_order_date
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS "rank",
       product_id, revenue
FROM (
  SELECT product_id, CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
  FROM ({FACT_ROWS_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id
)
ORDER BY "rank" LIMIT 10
"""

LATEST_REVENUE_DAYS_SQL = f"""
SELECT * FROM ({DAILY_REVENUE_SQL}) ORDER BY order_date DESC NULLS LAST LIMIT 5
"""

RECENT_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY order_ts DESC NULLS LAST, order_id ASC NULLS LAST,
         user_id ASC NULLS LAST, product_id ASC NULLS LAST, order_amount ASC NULLS LAST) AS INTEGER) AS "rank",
         order_id, user_id, product_id, order_amount, order_ts
  FROM ({FACT_ROWS_SQL})
) WHERE "rank" <= 20
"""

REVENUE_SERIES_SQL = f"""
SELECT order_date, total_revenue FROM ({DAILY_REVENUE_SQL})
"""

ORDERS_OF_USER_SQL = f"""
SELECT "partition", "offset", orderId, userId, productId, amount, event_time
FROM ({DECODED_ORDERS_SQL}) WHERE userId = 'u000000042'
"""

REVENUE_FOR_DATE_RANGE_SQL = f"""
SELECT order_date, total_orders, total_revenue FROM ({DAILY_REVENUE_SQL})
WHERE order_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-20'
"""

FACT_PRODUCT_JOIN_SQL = f"""
SELECT * FROM ({FACT_ROWS_SQL}) WHERE product_id IS NOT NULL
"""

ORDER_REJECT_REASONS_SQL = f"""
WITH m AS (
  SELECT "partition", "offset",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM order_messages
)
SELECT m."partition", m."offset",
       CASE WHEN m.j IS NULL THEN 'value'
            WHEN d.orderId IS NULL THEN 'orderId'
            WHEN d.userId IS NULL THEN 'userId'
            WHEN d.amount IS NULL THEN 'amount'
            WHEN d."timestamp" IS NULL THEN 'timestamp' END AS reason
FROM m JOIN ({DECODED_ORDERS_SQL}) d USING ("partition", "offset")
"""

USER_ORDER_SESSIONS_SQL = f"""
WITH f AS (
  SELECT user_id, order_ts, order_amount FROM ({FACT_ROWS_SQL})
  WHERE user_id IS NOT NULL AND order_ts IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag(order_ts) OVER w IS NULL
                   OR order_ts > lag(order_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM f WINDOW w AS (PARTITION BY user_id ORDER BY order_ts)
), g AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY order_ts, is_start DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM s
)
SELECT user_id, min(order_ts) AS session_start, max(order_ts) AS session_end, count(*) AS orders,
       CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM g GROUP BY user_id, session_no
"""


def order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``ecommerce`` topic as landed in the folder."""
    return topic_messages(spark, tables_dir, ORDER_TOPIC, ORDER_TABLE)


def decoded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order message decoded: ``partition, offset`` and the typed order fields."""
    return ops.decode_orders(order_messages(spark, tables_dir))


def fact_rows(spark: SparkSession, tables_dir: str, insert_ts: Column | None = None) -> DataFrame:
    """Fact rows of every order message (not yet written anywhere)."""
    return ops.fact_orders(ops.decode_orders(order_messages(spark, tables_dir), keep=[]), insert_ts)


def written_fact(
    spark: SparkSession, tables_dir: str, folder: str, columns: list[str], insert_ts: Column | None = None
) -> DataFrame:
    """The fact rows, narrowed to ``columns``, decoded once and written under ``folder``.

    Jobs that use the facts in more than one branch read this stored copy, so the payloads are not
    parsed once per branch.
    """
    return write_and_read(fact_rows(spark, tables_dir, insert_ts).select(*columns), f"{folder}/fact_rows")


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages decoded into typed rows, one per message."""
    start_run(spark, "decode_orders")
    return decoded_orders(spark, tables_dir)


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table built from every order message, with one load time."""
    _, insert_ts = start_run(spark, "fact_orders")
    return fact_rows(spark, tables_dir, insert_ts)


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ordering users."""
    _, insert_ts = start_run(spark, "dim_users")
    return ops.dim_users(fact_rows(spark, tables_dir), insert_ts)


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products ordered."""
    _, insert_ts = start_run(spark, "dim_products")
    return ops.dim_products(fact_rows(spark, tables_dir), insert_ts)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per order date."""
    _, insert_ts = start_run(spark, "daily_revenue")
    return ops.daily_revenue(fact_rows(spark, tables_dir), insert_ts)


def order_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard totals over all orders."""
    start_run(spark, "order_kpis")
    return ops.order_kpis(fact_rows(spark, tables_dir))


def user_acquisition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New users per date of first order."""
    start_run(spark, "user_acquisition")
    return ops.user_acquisition(fact_rows(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by revenue."""
    folder, insert_ts = start_run(spark, "top_products")
    fact = written_fact(spark, tables_dir, folder, ["product_id", "order_amount"])
    return ops.top_products(fact, ops.dim_products(fact, insert_ts), 10)


def latest_revenue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five newest days of the revenue summary."""
    start_run(spark, "latest_revenue_days")
    return ops.latest_revenue_days(ops.daily_revenue(fact_rows(spark, tables_dir)), 5)


def recent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty newest orders."""
    start_run(spark, "recent_orders")
    return ops.recent_orders(fact_rows(spark, tables_dir), 20)


def revenue_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue in date order."""
    start_run(spark, "revenue_series")
    return ops.revenue_series(ops.daily_revenue(fact_rows(spark, tables_dir)))


def orders_of_user(spark: SparkSession, tables_dir: str, user_id: str = "u000000042") -> DataFrame:
    """Decoded orders of one user (by default one of the busiest)."""
    start_run(spark, "order_lookup")
    found = ops.order_lookup(decoded_orders(spark, tables_dir), user_id=user_id)
    return found.select("partition", "offset", "orderId", "userId", "productId", "amount", "event_time")


def revenue_for_date_range(
    spark: SparkSession, tables_dir: str, start: str = "2026-03-10", end: str = "2026-03-20"
) -> DataFrame:
    """Daily revenue between two dates, both included."""
    start_run(spark, "revenue_for_date_range")
    return ops.revenue_for_date_range(ops.daily_revenue(fact_rows(spark, tables_dir)), start, end)


def fact_product_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts joined to the product dimension."""
    folder, insert_ts = start_run(spark, "fact_product_join")
    fact = written_fact(spark, tables_dir, folder, ops.FACT_COLUMNS)
    return ops.fact_product_join(fact, ops.dim_products(fact, insert_ts))


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per order date."""
    start_run(spark, "daily_active_users_approx")
    return ops.daily_active_users_approx(fact_rows(spark, tables_dir))


def user_order_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Order sessions per user, split by gaps of more than 30 minutes."""
    folder, _ = start_run(spark, "user_order_sessions")
    fact = written_fact(spark, tables_dir, folder, ["user_id", "order_ts", "order_amount"])
    return ops.user_order_sessions(fact, gap_seconds)


def order_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split order messages into valid orders and rejects; write both, return every message's reason."""
    folder, _ = start_run(spark, "order_message_rejects")
    checked = ops.order_rejects(order_messages(spark, tables_dir))
    written = write_and_read(checked, f"{folder}/checked")
    written.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{folder}/valid_orders")
    written.where(F.col("reason").isNotNull()).select("partition", "offset", "reason").write.parquet(
        f"{folder}/rejected_orders"
    )
    valid = written.sparkSession.read.parquet(f"{folder}/valid_orders").select(
        "partition", "offset", F.lit(None).cast("string").alias("reason")
    )
    rejected = written.sparkSession.read.parquet(f"{folder}/rejected_orders")
    return valid.unionByName(rejected)


def star_schema(orders: DataFrame, store: RelationalStore, insert_ts: Column, staging: str) -> dict[str, DataFrame]:
    """Build and replace ``fact_orders``, ``dim_users``, ``dim_products`` and ``daily_revenue``.

    The fact table is decoded once and staged as Parquet under ``staging`` (a folder of the shared
    file system), laid out by ``order_date`` so date-range reads of it prune whole days; the target's
    fact table and the three other tables are all written from that copy, so the orders are parsed
    once and nothing is read back from the target database. Each target is overwritten. Returns the
    four tables as written to the target.
    """
    spark = orders.sparkSession
    staged = f"{staging}/fact_orders"
    write_partitioned(ops.fact_orders(orders, insert_ts), staged, ["order_date"])
    fact = spark.read.parquet(staged).select(*ops.FACT_COLUMNS, "insert_ts")
    store.write(fact, "fact_orders", "overwrite")
    store.write(ops.dim_users(fact, insert_ts), "dim_users", "overwrite")
    store.write(ops.dim_products(fact, insert_ts), "dim_products", "overwrite")
    store.write(ops.daily_revenue(fact, insert_ts), "daily_revenue", "overwrite")
    return {name: store.read(spark, name) for name in ("fact_orders", "dim_users", "dim_products", "daily_revenue")}


FACT_CSV_SCHEMA = (
    "order_id string, user_id string, product_id string, order_amount double, order_ts timestamp, order_date date"
)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the fact table as CSV with a header; returns the rows parsed back from the files."""
    folder, insert_ts = start_run(spark, "csv_export")
    fact = fact_rows(spark, tables_dir, insert_ts).select(*ops.FACT_COLUMNS)
    write_csv(fact, f"{folder}/fact_orders_csv")
    return csv_read_back(spark, f"{folder}/fact_orders_csv", FACT_CSV_SCHEMA)


def table_preview(spark: SparkSession, tables_dir: str, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` order messages (``partition, offset, topic``), or the first ``n`` in a given order."""
    start_run(spark, "table_preview")
    return preview(table(spark, tables_dir, ORDER_TABLE).select("partition", "offset", "topic"), n, order_by)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard refresh: the fact table is built and written once, every report is computed from
    one aggregation over it, and the reports are written together and returned."""
    folder, insert_ts = start_run(spark, "dashboard_refresh")
    fact = write_and_read(fact_rows(spark, tables_dir, insert_ts), f"{folder}/fact_orders")
    totals = write_and_read(dashboard_totals(fact), f"{folder}/totals")
    return write_and_read(dashboard_reports(totals), f"{folder}/reports")


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to five products per user, bought by others who share the user's favourite product."""
    folder, _ = start_run(spark, "product_recommendations")
    return recommend_products(written_fact(spark, tables_dir, folder, ["user_id", "product_id"]), k)


CHURN_DATE = dt.date(2026, 3, 28)


def churn_prediction(spark: SparkSession, tables_dir: str, as_of: dt.date = CHURN_DATE) -> DataFrame:
    """How likely each user is to place no order in the three days from ``as_of``, and whether they placed none.

    The model learns from the days before, is saved in the run folder, and scores from there.
    """
    folder, insert_ts = start_run(spark, "churn_prediction")
    daily = write_and_read(daily_orders(fact_rows(spark, tables_dir, insert_ts)), f"{folder}/daily_orders")
    train_churn_model(daily, as_of, f"{folder}/model")
    return churn_probabilities(daily, as_of, f"{folder}/model")


def order_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order date: orders with a time, how many arrived over an hour late, and lag quantiles."""
    start_run(spark, "order_arrival_lag")
    messages = order_messages(spark, tables_dir).withColumnRenamed("timestamp", "arrived_at")
    return arrival_lag(ops.decode_orders(messages, keep=["arrived_at"]), "event_time", "arrived_at")
