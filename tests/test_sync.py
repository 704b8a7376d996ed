"""Copies that are brought up to date by writing only what changed."""

import datetime as dt

import duckdb

from tributary.sinks.sync import folder_copy, merge_statements, sync_folder, synced_rows, table_changes

SCHEMA = "id string, name string, at timestamp, note string"
AT = dt.datetime(2026, 3, 1, 12, 0, 0, 1)
OLD = [("a", "x", AT, None), ("b", "x", AT, None), ("c", "", AT, "n"), ("d", None, AT, "n"), ("e", "x", None, "y"), ("g", "x", AT, "")]
NEW = [
    ("a", "x", AT, None),
    ("b", None, AT, "x"),  # the same values in other columns
    ("c", None, AT, "n"),  # null is not the empty text
    ("d", None, AT.replace(microsecond=2), "n"),
    ("f", None, None, None),
    ("g", "x", AT, ""),
]
CHANGES = {"b": "update", "c": "update", "d": "update", "e": "delete", "f": "insert"}


def test_only_changes_are_written(spark, scratch):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW))
    copy = folder_copy(f"{scratch}/copy", new, "id")
    assert {r["change"] for r in sync_folder(old, copy, run=0).collect()} == {"insert"}
    for _ in range(2):  # a run that is repeated ends in the same table
        assert {r["id"]: r["change"] for r in sync_folder(new, copy, run=1).collect()} == CHANGES
        assert sorted(synced_rows(copy.read(spark)).collect(), key=str) == sorted(new.collect(), key=str)
    assert sync_folder(new, copy, run=2).isEmpty()
    assert sync_folder(new.where("false"), copy, run=3).count() == len(NEW)
    assert synced_rows(copy.read(spark)).isEmpty()
    sync_folder(new, copy, run=4)
    assert synced_rows(copy.read(spark)).count() == len(NEW)


def test_database_applies_changes(spark):
    old, new = (spark.createDataFrame(rows, SCHEMA) for rows in (OLD, NEW))
    with duckdb.connect() as db:
        before, changed = old.toPandas(), table_changes(new, old, "id").toPandas()
        db.register("before", before)
        db.register("changed", changed)
        db.execute("CREATE TABLE copy AS SELECT * FROM before")
        for statement in merge_statements("copy", "changed", "id", new.columns):
            db.execute(statement)
        rows = db.execute("SELECT id, name, note FROM copy ORDER BY id").fetchall()
    assert rows == [(i, name, note) for i, name, _, note in NEW]
