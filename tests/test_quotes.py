import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from tributary.plans import orders as order_jobs
from tributary.plans import quotes as jobs


def _expected_quote(line):
    # Brute-force reading of one CSV line with the declared quote types.
    fields = next(csv.reader(io.StringIO(line)))
    fields += [""] * (7 - len(fields))

    def num(s, kind):
        try:
            return kind(s) if s not in ("", "null") else None
        except ValueError:
            return None

    try:
        day = dt.date.fromisoformat(fields[0]) if len(fields[0]) == 10 else None
    except ValueError:
        day = None
    return (day, *[num(f, float) for f in fields[1:6]], num(fields[6], int))


def test_typed_quotes_match_brute_force(spark, tables):
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in jobs.csv_typed_scan(spark, tables).collect()}
    lines = spark.read.parquet(f"{tables}/quote_lines.parquet").collect()
    want = {
        (r["file_name"], r["line_no"]): _expected_quote(r["line"])
        for r in lines
        if r["line_no"] != 0 and r["line"].strip()
    }
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


def test_inference_over_written_file(spark, scratch):
    path = f"{scratch}/q"
    with open(f"{scratch}/q.csv", "w") as fh:
        fh.write("Date, Open,Volume,Note\n2016-01-04,1.5,3000000000,null\n\n2016-01-05,,7,\"1,234\"\n")
    report = {r["name"]: r["type"] for r in jobs.inspect_csv(spark, f"{scratch}/q.csv").collect()}
    assert report == {"Date": "date", " Open": "double", "Volume": "bigint", "Note": "string"}
    assert path


def test_fact_export_returns_fact_rows(spark, tables):
    back = order_jobs.csv_export(spark, tables)
    fact = order_jobs.fact_orders(spark, tables).drop("insert_ts")
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    assert back.where(F.col("order_id").isNull()).count() > 0


def test_null_text_can_be_read_as_missing(spark, scratch):
    from tributary.sources.files import csv_scan

    # Made-up price file with the text null in a numeric column.
    with open(f"{scratch}/prices.csv", "w") as fh:
        fh.write("Date,Close\n2016-01-04,1.5\n2016-01-05,null\n")
    as_text = dict(csv_scan(spark, f"{scratch}/prices.csv").dtypes)
    as_missing = csv_scan(spark, f"{scratch}/prices.csv", null_value="null")
    assert as_text["Close"] == "string"
    assert dict(as_missing.dtypes)["Close"] == "double"
    assert [r["Close"] for r in as_missing.orderBy("Date").collect()] == [1.5, None]
