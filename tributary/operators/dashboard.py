"""The order dashboard: every report from one aggregation over the fact table.

One ``GROUPING SETS`` aggregate computes per-date, per-product and per-user totals and the grand
total in a single scan and a single shuffle (rows are expanded per grouping set and combined
map-side before the shuffle). The small aggregate is then shaped into the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.orders import money_sum

# Reports of one refresh, as rows of ``report, rank, label, order_date, orders, revenue, users``.
REPORT_COLUMNS = ["report", "rank", "label", "order_date", "orders", "revenue", "users"]


def dashboard_totals(fact: DataFrame) -> DataFrame:
    """Totals per order date, per product, per user and overall, from one pass over ``fact``.

    ``level`` names the grouping: ``date``, ``product``, ``user`` or ``all``.
    """
    keys = ["order_date", "product_id", "user_id"]
    sets = [["order_date"], ["product_id"], ["user_id"], []]
    level = F.grouping_id(*keys)
    totals = fact.groupingSets(sets, *keys).agg(
        level.alias("__gid"),
        F.count("order_id").alias("orders"),
        money_sum(F.col("order_amount")).alias("revenue"),
        F.min("order_date").alias("first_date"),
    )
    names = F.when(F.col("__gid") == 3, "date").when(F.col("__gid") == 5, "product").when(F.col("__gid") == 6, "user")
    return totals.select(names.otherwise("all").alias("level"), *keys, "orders", "revenue", "first_date")


def _rows(df: DataFrame, report: str, **cols) -> DataFrame:
    base = {
        "report": F.lit(report),
        "rank": F.lit(None).cast("int"),
        "label": F.lit(None).cast("string"),
        "order_date": F.lit(None).cast("date"),
        "orders": F.lit(None).cast("bigint"),
        "revenue": F.lit(None).cast("double"),
        "users": F.lit(None).cast("bigint"),
    }
    base.update(cols)
    return df.select(*[base[c].alias(c) for c in REPORT_COLUMNS])


def dashboard_reports(totals: DataFrame, top_n: int = 10, latest_n: int = 5) -> DataFrame:
    """Shape the totals into the dashboard reports: ``kpi``, ``revenue_series``, ``latest_revenue_days``,
    ``top_products`` and ``user_acquisition``."""
    level = F.col("level")
    users = totals.where((level == "user") & F.col("user_id").isNotNull())
    overall = totals.agg(
        F.max(F.when(level == "all", F.col("orders"))).alias("orders"),
        F.max(F.when(level == "all", F.col("revenue"))).alias("revenue"),
        F.count(F.when((level == "user") & F.col("user_id").isNotNull(), F.lit(1))).alias("active"),
    )
    kpi = _rows(overall, "kpi", orders=F.col("orders"), revenue=F.col("revenue"), users=F.col("active"))
    days = totals.where(level == "date")
    series = _rows(
        days, "revenue_series", order_date=F.col("order_date"), orders=F.col("orders"), revenue=F.col("revenue")
    )
    newest = Window.orderBy(F.col("order_date").desc_nulls_last())
    latest = days.orderBy(F.col("order_date").desc_nulls_last()).limit(latest_n)
    latest = _rows(
        latest, "latest_revenue_days", rank=F.row_number().over(newest).cast("int"),
        order_date=F.col("order_date"), orders=F.col("orders"), revenue=F.col("revenue"),
    )
    products = totals.where((level == "product") & F.col("product_id").isNotNull())
    best = [F.col("revenue").desc_nulls_last(), F.col("product_id")]
    top = products.orderBy(*best).limit(top_n)
    top = _rows(
        top, "top_products", rank=F.row_number().over(Window.orderBy(*best)).cast("int"),
        label=F.col("product_id"), revenue=F.col("revenue"), orders=F.col("orders"),
    )
    firsts = users.where(F.col("first_date").isNotNull()).groupBy("first_date").agg(F.count(F.lit(1)).alias("n"))
    acquisition = _rows(firsts, "user_acquisition", order_date=F.col("first_date"), users=F.col("n"))
    return kpi.unionByName(series).unionByName(latest).unionByName(top).unionByName(acquisition)
