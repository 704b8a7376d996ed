"""Nightly loads of the star schema: only messages that no earlier load has read, added to tables that stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators import orders as ops
from tributary.sinks.incremental import append_once, incremental_load
from tributary.sinks.keyed import KeyedTable
from tributary.sources.relational import RelationalStore
from tributary.streaming import bounded_ingest

_DAY = ["order_date", "total_orders", "exact", "large", "insert_ts", "last_run"]


def load_new_orders(messages: DataFrame, store: RelationalStore, folder: str, run: int) -> None:
    """Add the orders of a message stream that arrived since the last load to the four star tables of ``store``.

    ``fact_orders`` gets a row per message, and ``dim_users`` and ``dim_products`` the ids they lack. In
    ``daily_revenue`` the days of the new orders are corrected; ``last_run`` is the last ``run`` that brought a
    message of that day. Without new messages nothing changes.

    The checkpoint under ``folder`` remembers what was read. A load that failed is finished by the next one,
    with the load time it began with, and rows that it had already written are not written again. The sums per
    day are kept exactly under ``folder`` too, so a load reads only new orders, however many there are in all.
    """
    days = KeyedTable(f"{folder}/days", "order_date", _DAY, ["batch_id"])

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{folder}/facts/batch_id={batch_id}"
        ops.fact_orders(ops.decode_orders(batch, keep=["insert_ts"]), F.col("insert_ts")).write.mode("overwrite").parquet(path)
        fact = spark.read.parquet(path)
        append_once(fact, store, "fact_orders")
        load_time = F.lit(fact.agg(F.max("insert_ts")).first()[0]).cast("timestamp")
        for dimension, key in ((ops.dim_users, "user_id"), (ops.dim_products, "product_id")):
            incremental_load(dimension(fact, load_time), store, dimension.__name__, key, f"{folder}/staging")

        exact, large = ops.money_parts(F.col("order_amount"))
        sums = (F.count("order_id").alias("total_orders"), F.sum(exact).cast(ops.MONEY_SUM_TYPE).alias("exact"), F.sum(large).alias("large"))
        new = fact.groupBy("order_date").agg(*sums)
        if batch_id > 0:
            old = days.read(spark, until=batch_id - 1).select(*[F.col(c).alias(f"old_{c}") for c in _DAY[:4]])
            joined = new.join(old, new["order_date"].eqNullSafe(old["old_order_date"]), "left")
            both = {c: F.coalesce(F.col(c) + F.col(f"old_{c}"), F.col(c), F.col(f"old_{c}")) for c in ("total_orders", "large")}
            both["exact"] = ops.money_added(F.col("exact"), F.col("old_exact"))
            new = joined.withColumns(both).select(*new.columns)
        marks = (load_time.alias("insert_ts"), F.lit(run).alias("last_run"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        days.upsert(new.select("*", *marks), batch_id)
        if not fact.isEmpty():
            revenue = ops.money_total(F.col("exact"), F.col("large")).alias("total_revenue")
            daily = days.read(spark, until=batch_id).select("order_date", "total_orders", revenue, "insert_ts", "last_run")
            store.write(daily, "daily_revenue", "overwrite")

    # In a stream this is the time at which a batch was planned, and stays the same when it is run again.
    timed = messages.withColumn("insert_ts", F.current_timestamp())
    bounded_ingest(timed, f"{folder}/checkpoints/load", load)
