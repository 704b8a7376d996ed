"""Funnels, PageRank, churn, laps and share risk against plain Python."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tributary.operators import churn, fleet, graph, quotes
from tributary.operators.funnel import daily_funnel
from tributary.plans import clicks
from tributary.plans import migration as migration_jobs
from tributary.plans import orders as order_jobs

START = dt.datetime(2026, 3, 1)


def test_funnel_matches_sql(spark, tables):
    assert_same_rows(clicks.clickstream_funnel(spark, tables), duck(tables), clicks.CLICKSTREAM_FUNNEL_SQL)


def test_funnel_limits(spark):
    day = dt.timedelta(days=1)
    rows = [(1, "view", START), (1, "click", START), (1, "click", START + day), (1, "purchase", START + day)]  # neither is later
    rows += [(2, "view", START), (2, "click", START + day / 2), (2, "purchase", START + day), (2, "purchase", START + day)]
    rows += [(3, "view", START), (3, "purchase", START + day / 4), (3, "click", START + day / 2)]
    rows += [(4, "view", START), (4, "click", START + day + dt.timedelta(microseconds=1))]
    rows += [(None, "view", START), (5, "view", None), (6, "look", START)]
    table = spark.createDataFrame(rows, "user_id bigint, event_type string, ts timestamp")
    assert [tuple(r) for r in daily_funnel(table).collect()] == [(START.date(), 4, 3, 1)]


def test_pagerank(spark, scratch):
    draw = random.Random(3)
    weights = {(draw.randrange(20), draw.randrange(5, 25)): draw.randrange(1, 9) for _ in range(60)}
    links = spark.createDataFrame([(f"n{a}", f"n{b}", w) for (a, b), w in weights.items()], "src string, dst string, weight bigint")
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(26)], "node string")
    flow = np.zeros((26, 26))
    for (a, b), w in weights.items():
        flow[b, a] = w
    flow = np.where(flow.sum(axis=0) > 0, flow / np.maximum(flow.sum(axis=0), 1), 1 / 26)
    exact = np.linalg.solve(np.eye(26) - 0.85 * flow, np.full(26, 0.15 / 26))
    got = {r["node"]: r["score"] for r in graph.pagerank(nodes, links, work_dir=scratch).collect()}
    assert got == pytest.approx({f"n{i}": s for i, s in enumerate(exact)}, rel=5e-4)
    assert graph.pagerank(nodes.limit(0), links.limit(0), work_dir=f"{scratch}/none").count() == 0


def test_author_links(spark, tables):
    commits = pd.DataFrame(spark.read.parquet(f"{tables}/repo_commits.parquet").select("commit", F.col("author.name").alias("a"), "parent").collect(), columns=["commit", "a", "parent"])
    author = dict(zip(commits["commit"], commits["a"], strict=True))
    expected = {}
    for a, parents in zip(commits["a"], commits["parent"], strict=True):
        for b in (author.get(p) for p in (parents if parents is not None else [])):
            if a and b and a != b:
                expected[a, b] = expected.get((a, b), 0) + 1
    got = graph.author_links(spark.read.parquet(f"{tables}/repo_commits.parquet")).collect()
    assert {(r["src"], r["dst"]): r["weight"] for r in got} == expected
    assert sum(r["score"] for r in migration_jobs.contributor_pagerank(spark, tables).collect()) == pytest.approx(1)


def test_churn_loss_and_no_look_ahead(spark, tables, scratch):
    rows = order_jobs.churn_prediction(spark, tables).collect()
    share = sum(r["churned"] for r in rows) / len(rows)
    loss = -sum(math.log(r["churn_probability"] if r["churned"] else 1 - r["churn_probability"]) for r in rows) / len(rows)
    assert len(rows) >= 100 and loss <= 0.05 - share * math.log(share) - (1 - share) * math.log(1 - share)
    daily = churn.daily_orders(order_jobs.fact_rows(spark, tables, F.current_timestamp())).where(F.col("order_date") < "2026-03-28")
    churn.train_churn_model(daily, order_jobs.CHURN_DATE, f"{scratch}/model")
    again = churn.churn_probabilities(daily, order_jobs.CHURN_DATE, f"{scratch}/model").collect()
    assert {r["user_id"]: r["churn_probability"] for r in again} == pytest.approx({r["user_id"]: r["churn_probability"] for r in rows}, abs=1e-9)


@pytest.mark.parametrize("days", [[], ["2026-03-27"], ["2026-03-01", "2026-03-29"]])
def test_churn_of_few_orders(spark, scratch, days):
    daily = spark.createDataFrame([("u", dt.date.fromisoformat(d), 1) for d in days], "user_id string, order_date date, n bigint")
    churn.train_churn_model(daily, order_jobs.CHURN_DATE, f"{scratch}/model")
    got = churn.churn_probabilities(daily, order_jobs.CHURN_DATE, f"{scratch}/model").collect()
    assert len(got) == bool(days) and all(0 < r["churn_probability"] < 1 for r in got)


def test_laps(spark):
    draw = random.Random(5)
    line = [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0], [3.0, 4.0], [7.0, 8.0]]
    routes = [("001", line), ("002", line[:1]), ("003", [])]
    docs = [(f"{b}.json", b, str({"features": [{"geometry": {"coordinates": p}}]}).replace("'", '"')) for b, p in routes]
    times = [START + dt.timedelta(minutes=draw.randrange(5000)) for _ in range(400)]
    rows = [("001", t, *draw.choice([*line, [9.0, 9.0]])) for t in times]
    rows += [*rows[:50], ("001", None, 1.0, 2.0), ("001", START, None, 2.0), ("002", START, 1.0, 2.0), ("004", START, 1.0, 2.0)]
    decoded = spark.createDataFrame(rows, "busId string, event_time timestamp, longitude double, latitude double")
    starts = sorted({t for b, t, *p in rows if b == "001" and t and p == line[0]})
    expected = [
        ("001", a, b, len({tuple(p) for bus, t, *p in rows if bus == "001" and t and a <= t < b and p in line}), 4)
        for a, b in zip(starts, starts[1:], strict=False)
    ]
    got = fleet.route_laps(decoded, spark.createDataFrame(docs, "file_name string, bus_id string, doc string"))
    assert sorted(map(tuple, got.collect())) == expected


def test_share_risk(spark):
    rng = np.random.default_rng(2)
    rows, series = [], {}
    for name, days in (("a", 90), ("b", 60), ("c", 2), ("d", 1)):
        prices = np.exp(np.cumsum(rng.normal(0, 0.02, days))) * 10
        dates = [dt.date(2020, 1, 1) + dt.timedelta(days=int(i)) for i in range(90 - days, 90)]
        series[name] = pd.Series(prices, index=dates)
        rows += [(name, i + 1, d, float(p)) for i, (d, p) in enumerate(zip(dates, prices, strict=True))]
    rows += [("a", 0, dt.date(2020, 1, 5), 99.0), ("a", 200, None, 1.0), ("b", 201, dt.date(2021, 1, 1), -1.0), ("b", 202, dt.date(2021, 1, 1), math.inf), ("b", 203, dt.date(2021, 1, 1), math.nan), ("e", 1, dt.date(2020, 1, 1), None)]
    table = spark.createDataFrame(rows, "file_name string, line_no int, quote_date date, adj_close double")
    changes = {n: s.pct_change().dropna() for n, s in series.items()}
    market = pd.DataFrame(changes).mean(axis=1)
    got = {r["file_name"]: r for r in quotes.risk_report(table).collect()}
    assert set(got) == set(series)
    for name, s in series.items():
        r, c = got[name], changes[name]
        assert r["days"] == len(s)
        assert r["total_return"] == pytest.approx(s.iloc[-1] / s.iloc[0] - 1)
        assert r["max_drawdown"] == pytest.approx((1 - s / s.cummax()).max())
        if len(c) < 2:
            assert r["volatility"] is None and r["beta"] is None
        else:
            assert r["volatility"] == pytest.approx(c.std() * 252**0.5)
            assert r["beta"] == pytest.approx(c.cov(market[c.index]) / market[c.index].var())
