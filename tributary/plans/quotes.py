"""Price quote jobs: CSV files read with inferred or declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.nested import inspect_table
from tributary.operators.quotes import risk_report, typed_quotes
from tributary.plans.common import start_run, table
from tributary.sources.files import csv_scan


def inspect_csv(spark: SparkSession, path: str, preview: int = 20) -> DataFrame:
    """Read CSV files with header and inferred types; print the schema, show a preview, return the
    column report ``position, name, type, nullable``."""
    df = csv_scan(spark, path)
    df.printSchema()
    report, sample = inspect_table(df, preview)
    sample.show(preview, truncate=False)
    return report


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed quote file line as a typed daily quote row."""
    start_run(spark, "csv_typed_scan")
    return typed_quotes(table(spark, tables_dir, "quote_lines"))


def quote_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, volatility, largest loss and market sensitivity of every share in the price files."""
    start_run(spark, "quote_risk_report")
    return risk_report(typed_quotes(table(spark, tables_dir, "quote_lines")))
