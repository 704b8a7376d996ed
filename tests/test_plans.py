"""Checks on the physical plans: the properties the jobs rely on to scale."""

import re

from pyspark.sql import functions as F

from tributary.operators import orders as ops
from tributary.plans import fleet, orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_positions_combine_before_the_shuffle(spark, tables):
    plan = _plan(fleet.latest_positions(spark, tables))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(busId")


def test_sessions_window_by_key_and_time_bucket(spark, tables):
    rows = spark.read.parquet(f"{tables}/events.parquet").select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("ts").cast("timestamp").alias("order_ts"),
        F.col("value").alias("order_amount"),
    )
    plan = _plan(ops.user_order_sessions(rows))
    # Windows over the order rows (ordered by time) are keyed by user and time bucket; windows keyed
    # by user alone only see the small per-bucket summaries (ordered by bucket).
    specs = re.findall(r"\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    over_rows = [partition for partition, order in specs if "order_ts" in order]
    assert over_rows and all("__bucket" in partition for partition in over_rows)
    assert all("__bucket" in order for partition, order in specs if "__bucket" not in partition)


def test_filters_and_columns_reach_the_scan(spark, tables):
    messages = orders.order_messages(spark, tables).where(F.col("timestamp") < F.lit("2026-03-16").cast("timestamp"))
    plan = _plan(messages.select("value"))
    assert "PushedFilters: [IsNotNull(timestamp), LessThan(timestamp," in plan
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan


def test_revenue_range_prunes_date_partitions(spark, tables, scratch):
    fact = orders.fact_rows(spark, tables).select(*ops.FACT_COLUMNS)
    fact.write.partitionBy("order_date").parquet(f"{scratch}/fact")
    daily = ops.daily_revenue(spark.read.parquet(f"{scratch}/fact"))
    plan = _plan(ops.revenue_for_date_range(daily, "2026-03-10", "2026-03-20"))
    assert "PartitionFilters: [isnotnull(order_date" in plan and "2026-03-10" in plan


def test_lookup_on_stored_facts_pushes_the_filter(spark, tables, scratch):
    fact = orders.fact_rows(spark, tables).select(*ops.FACT_COLUMNS)
    fact.write.parquet(f"{scratch}/facts")
    found = ops.lookup_stored_facts(spark.read.parquet(f"{scratch}/facts"), user_id="u000000042")
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,u000000042)]" in _plan(found)
    assert found.count() == fact.where(F.col("user_id") == "u000000042").count() > 0


def test_library_defines_no_python_udfs():
    import pathlib

    import tributary

    root = pathlib.Path(tributary.__file__).parent
    source = "\n".join(p.read_text() for p in root.rglob("*.py") if "llm" not in p.parts)
    for marker in ("udf(", "pandas_udf", "applyInPandas", "mapInPandas", ".rdd.map", "mapPartitions"):
        assert marker not in source, marker
