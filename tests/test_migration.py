import datetime as dt

import pytest
from pyspark.sql import functions as F

from tributary.operators.nested import complex_to_json, stage_for_write
from tributary.plans import migration as jobs


def test_nested_columns_become_json_in_place(spark, tables):
    out = jobs.commits_to_json(spark, tables)
    assert out.columns == [
        "commit", "tree", "parent_json", "author_json", "committer_json", "subject", "message",
        "trailer_json", "difference_json", "difference_truncated", "repo_name_json", "encoding",
    ]
    source = spark.read.parquet(f"{tables}/repo_commits.parquet")
    assert out.count() == source.count()
    back = out.select("commit", F.from_json("parent_json", "array<string>").alias("parent"))
    joined = back.join(source.select("commit", F.col("parent").alias("orig")), "commit")
    assert joined.where(~F.expr("parent <=> orig")).count() == 0
    assert out.where(F.col("parent_json") == "null").count() == 0


def test_json_text_rules(spark):
    df = spark.createDataFrame(
        [
            (1, [1, None], {"a": None}, (None, "Zoë"), [], dt.datetime(2024, 1, 2, 3, 4, 5, 678000)),
            (2, None, None, None, None, None),
        ],
        "id int, parts array<bigint>, tags map<string,string>, buyer struct<id:bigint,name:string>, "
        "lines array<int>, t timestamp",
    )
    got = {r["id"]: r for r in complex_to_json(df.withColumn("s", F.struct("t"))).collect()}
    assert got[1]["parts_json"] == "[1,null]"
    assert got[1]["tags_json"] == '{"a":null}'
    assert got[1]["buyer_json"] == '{"name":"Zoë"}'
    assert got[1]["lines_json"] == "[]"
    assert got[1]["s_json"] == '{"t":"2024-01-02T03:04:05.678Z"}'
    assert got[2]["parts_json"] is None and got[2]["buyer_json"] is None


def test_name_collision_and_dotted_names(spark):
    df = spark.createDataFrame([([1], "x", [2])], "parts array<int>, parts_json string, `a.b` array<int>")
    with pytest.raises(ValueError):
        complex_to_json(df)
    assert complex_to_json(df.drop("parts_json")).columns == ["parts_json", "a.b_json"]


def test_append_doubles_and_overwrite_replaces(spark, tables):
    source = spark.read.parquet(f"{tables}/repo_languages.parquet")
    assert jobs.relational_append(spark, tables).count() == 2 * source.count()
    over = jobs.relational_overwrite(spark, tables)
    assert over.count() == source.count()
    assert over.exceptAll(jobs.languages_to_json(spark, tables)).count() == 0


def test_migration_isolates_failures(spark, tables):
    status = jobs.warehouse_migration(spark, tables).collect()
    assert [r["table_name"] for r in status] == jobs.MIGRATED_TABLES
    assert [r["status"] for r in status] == ["ok", "ok", "ok", "failed"]
    assert status[3]["rows"] is None and status[3]["error"]
    verify = jobs.migration_verify(spark, tables).collect()
    assert all(r["matches"] for r in verify) and len(verify) == 3


def test_staging_keeps_rows_and_frees_cache(spark, tables):
    source = spark.read.parquet(f"{tables}/repo_commits.parquet").select("commit", "tree", "subject", "message")
    staged_rows = jobs.stage_for_write_job(spark, tables)
    assert staged_rows.exceptAll(source).count() == 0 and source.exceptAll(staged_rows).count() == 0
    with pytest.raises(RuntimeError):
        with stage_for_write(source) as staged:
            assert staged.rdd.getNumPartitions() == 5
            raise RuntimeError("write failed")
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_inspect_reports_sql_types(spark, tables):
    report = {r["name"]: r for r in jobs.warehouse_table_inspect(spark, tables).collect()}
    assert report["commit"]["position"] == 1
    assert report["parent"]["type"] == "array<string>"
    assert report["author"]["type"].startswith("struct<name:string,email:string")
