"""File readers: CSV, JSON lines, document collections, the raw archive, GeoJSON routes and API bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.schemas import ROUTE_DOC


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV files whose first line names the columns; types are inferred unless a schema is given.

    Inference picks int, bigint, double, date or string per column. Empty fields are null; pass
    ``null_value`` to treat another text, such as ``null``, as null too.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True).option("preferDate", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def json_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON-lines files with a declared schema, strictly typed.

    Each non-blank line is one record. A field that is absent, null or of another JSON type than
    declared is null, and an unreadable line gives a row of nulls. Blank lines give no row.
    """
    from tributary.operators.jsontext import decode_json_text

    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    return decode_json_text(lines, F.col("value"), schema)


def document_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole document collection of JSON lines, inferring the fields from the documents."""
    return spark.read.json(path)


def archive_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw ``json_str`` archive back for reprocessing; only committed files are read."""
    return spark.read.parquet(path).select("json_str")


def route_scan(spark: SparkSession, path: str, all_features: bool = False) -> DataFrame:
    """Read GeoJSON route files, one row per file: ``file_name, points, n_points``.

    ``points`` are the ``[longitude, latitude]`` pairs of the first feature, or of all features in
    order with ``all_features``.
    """
    from tributary.operators.fleet import route_points_from

    docs = (
        spark.read.schema(ROUTE_DOC)
        .option("multiLine", True)
        .json(path)
        .select(F.col("_metadata.file_name").alias("file_name"), "features")
    )
    return route_points_from(docs, F.col("features"), all_features).select("file_name", "points", "n_points")


def api_response_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read landed API response bodies, one file per response, keeping ``results[0]`` of each."""
    from tributary.operators.users import first_profile

    bodies = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("request_id"), F.col("value").alias("body")
    )
    return first_profile(bodies)
