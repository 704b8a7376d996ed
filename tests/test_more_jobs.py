import pytest

from tests.compare import assert_same_rows, duck
from tributary.plans import fleet, migration, order_streams, orders


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def test_document_store_reads_back_as_batch_decode(spark, tables, con):
    store = order_streams.order_document_store(spark, tables)
    assert_same_rows(store, con, orders.DECODED_ORDERS_SQL, order_streams.STORE_COLUMNS)
    inferred = order_streams.order_document_scan(spark, tables)
    assert inferred.count() == store.count()
    assert {"orderId", "userId", "amount", "timestamp"} <= set(inferred.columns)


def test_table_preview(spark, tables, con):
    unordered = orders.table_preview(spark, tables, 20)
    assert unordered.count() == 20
    source = spark.read.parquet(f"{tables}/order_messages.parquet").select("partition", "offset", "topic")
    assert unordered.exceptAll(source).count() == 0
    first = orders.table_preview(spark, tables, 5, ["partition", "offset"])
    sql = 'SELECT "partition", "offset", topic FROM order_messages ORDER BY 1, 2 LIMIT 5'
    assert_same_rows(first, con, sql)


def test_relational_readback_equals_loaded_rows(spark, tables):
    back = migration.relational_readback(spark, tables)
    loaded = migration.commits_to_json(spark, tables).select(*back.columns)
    assert back.exceptAll(loaded).count() == 0 and loaded.exceptAll(back).count() == 0


def test_position_arrival_lag_counts(spark, tables, con):
    got = fleet.position_arrival_lag(spark, tables)
    sql = f"""SELECT CAST(event_time AS DATE) AS event_date, count(*) AS messages,
                     count(*) FILTER (WHERE epoch_us(arrival) - epoch_us(event_time) > 3600000000) AS late
              FROM ({fleet.DECODED_POSITIONS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1"""
    assert_same_rows(got, con, sql, ["event_date", "messages", "late"])


def test_duplicate_message_report(spark, tables, con):
    assert_same_rows(order_streams.duplicate_message_report(spark, tables), con, order_streams.DUPLICATE_MESSAGE_REPORT_SQL)
