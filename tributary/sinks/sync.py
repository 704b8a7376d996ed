"""Keeping a copy of a table up to date by writing only the rows that changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.sinks.keyed import KeyedTable
from tributary.sources.relational import RelationalStore

_MICROSECONDS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _digest(df: DataFrame) -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*df.columns), _MICROSECONDS), 256))


def table_changes(source: DataFrame, copy: DataFrame | None, key: str) -> DataFrame:
    """What turns ``copy`` into ``source``: per changed row its ``change`` and the columns of ``source``.

    ``change`` is ``insert`` for a key that only ``source`` has, ``delete`` for one that only ``copy`` has (the
    other columns are null), and ``update`` where any column differs; null equals only null. ``key`` is unique
    and never null in both. Nested columns must be JSON text already. The tables meet as keys and digests of
    their rows, so whole rows are shuffled for changed keys only.
    """
    absent = F.lit(None).cast("binary")
    rows = source.select(key, _digest(source).alias("new"), absent.alias("old"))
    if copy is not None:
        typed = copy.select(*[F.col(f.name).cast(f.dataType) for f in source.schema.fields])
        rows = rows.unionByName(typed.select(key, absent.alias("new"), _digest(typed).alias("old")))
    new, old = F.col("new"), F.col("old")
    change = F.when(old.isNull(), "insert").when(new.isNull(), "delete").when(new != old, "update")
    states = rows.groupBy(key).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    changed = states.select(key, change.alias("change")).where(F.col("change").isNotNull())
    return changed.join(source, key, "left").select("change", *source.columns)


def sync_folder(source: DataFrame, copy: KeyedTable, run: int) -> DataFrame:
    """Bring a copy kept as a keyed table up to date; returns the changes that were written.

    Runs count from 0, which fills an empty copy. A run that failed is repeated under its number: it compares
    with what the runs before it left, and replaces what it had written itself. ``copy`` comes from
    ``folder_copy``, and ``synced_rows`` reads it.
    """
    spark = source.sparkSession
    before = synced_rows(copy.read(spark, until=run - 1)) if run else None
    changes = table_changes(source, before, copy.key)
    copy.upsert(changes.withColumn("run", F.lit(run)), run)
    return spark.read.parquet(copy.batch_path(run)).drop("run")


def folder_copy(path: str, source: DataFrame, key: str) -> KeyedTable:
    """The keyed table under ``path`` that holds a synced copy of tables like ``source``."""
    return KeyedTable(path, key, ["change", *source.columns], ["run"])


def synced_rows(rows: DataFrame) -> DataFrame:
    """The rows of a synced copy that are not deleted."""
    return rows.where(F.col("change") != "delete").drop("change")


def merge_statements(table: str, changes: str, key: str, columns: list[str]) -> list[str]:
    """SQL that applies a table of ``changes`` to ``table``; both statements belong in one transaction."""
    names = ", ".join(f'"{c}"' for c in columns)
    return [
        f'DELETE FROM {table} WHERE "{key}" IN (SELECT "{key}" FROM {changes} WHERE "change" <> \'insert\')',
        f"INSERT INTO {table} ({names}) SELECT {names} FROM {changes} WHERE \"change\" <> 'delete'",
    ]


def sync_database(source: DataFrame, store: RelationalStore, table: str, key: str) -> DataFrame:
    """Bring ``table`` of a database up to date; returns the changes, which stay in ``{table}_changes``.

    Spark writes the changes to that table in parallel, and the database applies them in one transaction. A run
    that fails before the transaction leaves ``table`` as it was, and one repeated after it finds no changes.
    """
    spark, changes = source.sparkSession, f"{table}_changes"
    store.write(table_changes(source, store.read(spark, table), key), changes, "overwrite")
    store.execute(spark, merge_statements(table, changes, key, source.columns))
    return store.read(spark, changes)
