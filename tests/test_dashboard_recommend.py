from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tributary.operators.recommend import recommend_products
from tributary.plans import orders as jobs


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def test_dashboard_reports_agree_with_the_single_reports(spark, tables, con):
    reports = jobs.dashboard_refresh(spark, tables)
    kpi = reports.where(F.col("report") == "kpi").first()
    want = con.sql(jobs.ORDER_KPIS_SQL).fetchall()[0]
    assert (kpi["orders"], kpi["users"]) == (want[0], want[2])
    assert kpi["revenue"] == pytest.approx(want[1])
    top = [r["label"] for r in reports.where(F.col("report") == "top_products").orderBy("rank").collect()]
    assert top == [r[1] for r in con.sql(jobs.TOP_PRODUCTS_SQL).fetchall()]
    series = reports.where(F.col("report") == "revenue_series").count()
    assert series == len(con.sql(jobs.DAILY_REVENUE_SQL).fetchall())
    acquired = reports.where(F.col("report") == "user_acquisition").agg(F.sum("users")).first()[0]
    assert acquired == sum(r[1] for r in con.sql(jobs.USER_ACQUISITION_SQL).fetchall())
    assert reports.where(F.col("report") == "latest_revenue_days").count() == 5


def _brute_force(rows, k):
    # Scores every product for every user directly.
    bought = defaultdict(Counter)
    for user, product in rows:
        if user is not None and product is not None:
            bought[user][product] += 1
    fav = {u: min(c, key=lambda p: (-c[p], p)) for u, c in bought.items()}
    score = defaultdict(Counter)
    for u, c in bought.items():
        for p in c:
            score[fav[u]][p] += 1
    out = {}
    for u in bought:
        cands = [(p, s) for p, s in score[fav[u]].items() if p not in bought[u]]
        cands.sort(key=lambda x: (-x[1], x[0]))
        out[u] = cands[:k]
    return out


def test_recommendations_match_brute_force(spark, tables):
    fact = jobs.fact_orders(spark, tables)
    rows = [(r["user_id"], r["product_id"]) for r in fact.select("user_id", "product_id").collect()]
    want = _brute_force(rows, 5)
    got = defaultdict(list)
    for r in jobs.product_recommendations(spark, tables).orderBy("user_id", "rank").collect():
        got[r["user_id"]].append((r["product_id"], r["score"]))
    assert {u: v for u, v in want.items() if v} == dict(got)


def test_recommendation_edge_cases(spark):
    # Made-up orders: two users sharing a favourite, one user with only nulls, a repeated order.
    fact = spark.createDataFrame(
        [("u1", "a"), ("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "c"), ("u3", None), (None, "a")],
        "user_id string, product_id string",
    )
    got = {(r["user_id"], r["product_id"]) for r in recommend_products(fact, 5).collect()}
    assert got == {("u1", "c"), ("u2", "b")}
