import json
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import duck


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def _responses(spark, bodies):
    # Invented profile responses for the test.
    return spark.createDataFrame([(f"r{i}", b) for i, b in enumerate(bodies)], "request_id string, body string")


PROFILE = {
    "gender": "female",
    "name": {"title": "Ms", "first": "Åsa", "last": "Nyström"},
    "location": {"street": {"number": 12, "name": "Elm Street"}, "city": "Lund", "state": "Skåne",
                 "country": "Sweden", "postcode": 22100},
    "email": "asa@example.com",
    "login": {"uuid": "u-1", "username": "asa1"},
    "dob": {"date": "1990-01-01T00:00:00.000Z", "age": 35},
    "registered": {"date": "2020-01-01T00:00:00.000Z", "age": 5},
    "phone": "555-1",
    "picture": {"medium": "https://example.com/1.jpg"},
}


def test_next_in_key_across_buckets(spark):
    import datetime as dt

    from tributary.operators.sequences import next_in_key, time_bucket

    base = dt.datetime(2026, 3, 1)
    # Made-up rows: one key over three days with a gap day, equal times broken by a second column.
    rows = [("k", base, 1), ("k", base, 2), ("k", base + dt.timedelta(days=2), 3), ("j", base, 4)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, n int")
    got = {r["n"]: r["nxt"] for r in next_in_key(df, "k", ["ts", "n"], time_bucket(F.col("ts"), 86400), "n", "nxt").collect()}
    assert got == {1: 2, 2: 3, 3: None, 4: None}
