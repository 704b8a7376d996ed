"""Daily price quotes from CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# CSV layout of a quote file: Date,Open,High,Low,Close,Adj Close,Volume.
QUOTE_TEXT_SCHEMA = "d string, o string, h string, l string, c string, a string, v string"


def typed_quotes(lines: DataFrame) -> DataFrame:
    """Typed quote rows from CSV lines ``file_name, line_no, line``.

    Line 0 of each file is its header and is skipped, as are blank lines. Fields are taken by
    position; double quotes enclose a field. An empty field, the text ``null`` or a value that does
    not parse as its type (a number with a thousands comma, say) is null.
    """
    body = lines.where((F.col("line_no") != 0) & (F.trim(F.col("line")) != ""))
    parsed = body.select("file_name", "line_no", F.from_csv(F.col("line"), QUOTE_TEXT_SCHEMA).alias("q"))
    def number(field: str):
        return F.col(f"q.{field}").try_cast("double")

    return parsed.select(
        "file_name",
        "line_no",
        F.try_to_date(F.col("q.d"), "yyyy-MM-dd").alias("quote_date"),
        number("o").alias("open"),
        number("h").alias("high"),
        number("l").alias("low"),
        number("c").alias("close"),
        number("a").alias("adj_close"),
        F.col("q.v").try_cast("bigint").alias("volume"),
    )


def risk_report(quotes: DataFrame, trading_days: int = 252) -> DataFrame:
    """Per share (``file_name``): days, total return, yearly volatility, largest loss and sensitivity to the market.

    Prices are positive, finite ``adj_close`` values; of a date's lines the last counts. The market's return on a
    date is the mean of all shares' returns on it. ``beta`` is null where the market did not vary. A share has one row per
    day at most, so its window stays small.
    """
    usable = quotes.where(F.col("quote_date").isNotNull() & (F.col("adj_close") > 0) & (F.col("adj_close") < float("inf")))
    prices = usable.groupBy("file_name", "quote_date").agg(F.max_by("adj_close", "line_no").alias("price"))
    so_far = Window.partitionBy("file_name").orderBy("quote_date")
    rows = prices.withColumns({"before": F.lag("price").over(so_far), "top": F.max("price").over(so_far)})
    returns = rows.withColumn("change", F.col("price") / F.col("before") - 1)
    market = returns.groupBy("quote_date").agg(F.avg("change").alias("market"))
    moved = F.when(F.col("change").isNotNull(), F.col("market"))
    several = F.count("change") > 1
    return returns.join(market, "quote_date").groupBy("file_name").agg(
        F.count("*").alias("days"),
        (F.max_by("price", "quote_date") / F.min_by("price", "quote_date") - 1).alias("total_return"),
        F.when(several, F.stddev_samp("change") * trading_days**0.5).alias("volatility"),
        F.max(1 - F.col("price") / F.col("top")).alias("max_drawdown"),
        F.when(several, F.try_divide(F.covar_samp("change", moved), F.var_samp(moved))).alias("beta"),
    )
