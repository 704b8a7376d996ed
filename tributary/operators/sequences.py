"""Per-key ordered computations that stay parallel when one key holds a large share of the rows.

A window partitioned by the key alone would send every row of a hot key to one task. Here the rows
are windowed by ``(key, bucket)``, where the bucket is a coarse, order-preserving slice of the sort
column (an hour of time, say), and a small per-``(key, bucket)`` summary carries what each bucket
needs from the buckets before it. The results are exact; only the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def time_bucket(ts: Column, seconds: int) -> Column:
    """Order-preserving bucket number of a timestamp: whole ``seconds``-long slices since the epoch."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(seconds * 1_000_000))


def row_sequence(df: DataFrame, key: str, order: list[str], bucket: Column, name: str = "seq") -> DataFrame:
    """Add ``name``: the zero-based position of each row within its ``key``, in ``order``.

    ``bucket`` must not decrease along ``order`` within a key (a time slice of the first order column).
    """
    with_b = df.withColumn(_B, bucket)
    local = with_b.withColumn(
        "__local", F.row_number().over(Window.partitionBy(key, _B).orderBy(*order)) - 1
    )
    counts = with_b.groupBy(key, _B).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, _B, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    out = local.join(offsets, [key, _B], "inner")
    return out.withColumn(name, (F.col("__before") + F.col("__local")).cast("bigint")).drop(_B, "__local", "__before")


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``session_start``: the first time of the session each row belongs to.

    Within a key, rows sorted by ``ts`` stay in one session while each is at most ``gap_seconds``
    after the previous one; a longer gap starts a new session. Equal times share a session.
    Labelling every row needs the windowed rows twice (for the per-bucket summary and the final
    join); when only per-session totals are wanted, ``session_totals`` does it in one pass.
    """
    gap = F.make_interval(secs=F.lit(gap_seconds))
    rows = df.withColumn(_B, time_bucket(F.col(ts), bucket_seconds))
    in_key = Window.partitionBy(key).orderBy(_B)

    # The latest time of the previous non-empty bucket, for the first row of each bucket.
    bucket_max = rows.groupBy(key, _B).agg(F.max(ts).alias("__bmax"))
    prev_max = bucket_max.select(key, _B, F.lag("__bmax").over(in_key).alias("__prev_bucket_max"))
    rows = rows.join(prev_max, [key, _B], "inner")

    in_bucket = Window.partitionBy(key, _B).orderBy(ts)
    prev = F.coalesce(F.lag(ts).over(in_bucket), F.col("__prev_bucket_max"))
    rows = rows.withColumn("__is_start", prev.isNull() | (F.col(ts) > prev + gap))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__start_here", F.max(F.when(F.col("__is_start"), F.col(ts))).over(running))

    # A bucket whose first rows continue an earlier session takes that session's start.
    last_start = rows.groupBy(key, _B).agg(F.max(F.when(F.col("__is_start"), F.col(ts))).alias("__last"))
    earlier = in_key.rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.select(key, _B, F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    rows = rows.join(carried, [key, _B], "inner")
    return rows.withColumn("session_start", F.coalesce("__start_here", "__carried")).drop(
        _B, "__prev_bucket_max", "__is_start", "__start_here", "__carried"
    )


def next_in_key(df: DataFrame, key: str, order: list[str], bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the next row of the same ``key`` in ``order`` (null for the last).

    ``bucket`` must not decrease along ``order`` within a key. Rows are windowed by ``(key, bucket)``;
    the last row of a bucket takes the first row of the key's next non-empty bucket from a small
    per-bucket summary.
    """
    with_b = df.withColumn(_B, bucket)
    first_row = F.min_by(F.col(value), F.struct(*order))
    firsts = with_b.groupBy(key, _B).agg(first_row.alias("__first"))
    following = firsts.select(key, _B, F.lead("__first").over(Window.partitionBy(key).orderBy(_B)).alias("__after"))
    local = with_b.withColumn("__next", F.lead(value).over(Window.partitionBy(key, _B).orderBy(*order)))
    out = local.join(following, [key, _B], "inner")
    return out.withColumn(name, F.coalesce("__next", "__after")).drop(_B, "__next", "__after")


def session_totals(
    df: DataFrame, key: str, ts: str, gap_seconds: int, sums: dict[str, Column], bucket_seconds: int = 3600
) -> DataFrame:
    """Sessions per ``key`` as ``key, session_start, session_end, rows`` plus the ``sums`` columns.

    Same sessions as ``gap_sessions``, computed so the rows are shuffled, windowed and aggregated
    once: each ``(key, bucket)`` window yields partial sessions (a partial session that continues the
    previous bucket has no start yet), and the partial sessions - a small table - are stitched
    across buckets. ``sums`` maps output names to summable columns (decimal sums stay exact).
    """
    gap = F.make_interval(secs=F.lit(gap_seconds))
    rows = df.withColumn(_B, time_bucket(F.col(ts), bucket_seconds))
    in_key = Window.partitionBy(key).orderBy(_B)

    bucket_max = rows.groupBy(key, _B).agg(F.max(ts).alias("__bmax"))
    prev_max = bucket_max.select(key, _B, F.lag("__bmax").over(in_key).alias("__prev_bucket_max"))
    rows = rows.join(prev_max, [key, _B], "inner")

    in_bucket = Window.partitionBy(key, _B).orderBy(ts)
    prev = F.coalesce(F.lag(ts).over(in_bucket), F.col("__prev_bucket_max"))
    is_start = prev.isNull() | (F.col(ts) > prev + gap)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__start_here", F.max(F.when(is_start, F.col(ts))).over(running))

    partial = rows.groupBy(key, _B, "__start_here").agg(
        F.min(ts).alias("__first"),
        F.max(ts).alias("__last"),
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(c).alias(f"__sum_{name}") for name, c in sums.items()],
    )
    # Partial sessions without a start continue the last session started in an earlier bucket.
    per_bucket = Window.partitionBy(key, _B)
    earlier = in_key.rangeBetween(Window.unboundedPreceding, -1)  # strictly earlier bucket numbers
    last_start = partial.withColumn("__bucket_last", F.max("__start_here").over(per_bucket))
    stitched = last_start.withColumn(
        "session_start",
        F.coalesce(F.col("__start_here"), F.last("__bucket_last", ignorenulls=True).over(earlier)),
    )
    return stitched.groupBy(key, "session_start").agg(
        F.max("__last").alias("session_end"),
        F.sum("__rows").alias("rows"),
        *[F.sum(f"__sum_{name}").alias(name) for name in sums],
    )


def totals_before(df: DataFrame, key: str, order: list[str], bucket: Column, sums: dict[str, Column]) -> DataFrame:
    """Add, per name in ``sums``, the sum of that column over the earlier rows of the same ``key``, null without any.

    ``bucket`` must not decrease along ``order`` within a key.
    """
    with_b = df.withColumn(_B, bucket)
    totals = with_b.groupBy(key, _B).agg(*[F.sum(c).alias(f"__sum_{name}") for name, c in sums.items()])
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, _B, *[F.sum(f"__sum_{name}").over(before).alias(f"__carried_{name}") for name in sums])
    earlier = Window.partitionBy(key, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_b.withColumns({f"__local_{name}": F.sum(c).over(earlier) for name, c in sums.items()})
    out = local.join(carried, [key, _B], "inner")
    for name in sums:
        here = F.col(f"__local_{name}")
        there = F.col(f"__carried_{name}").cast(out.schema[f"__local_{name}"].dataType)  # wider decimals would lose digits
        out = out.withColumn(name, F.coalesce(here + there, here, there))
    return out.select(*df.columns, *sums)


def latest_so_far(df: DataFrame, key: str, ts: str, value: Column, name: str, bucket_seconds: int) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the rows of the same ``key`` up to and including the time ``ts``.

    Rows of the same time see each other. Null without any value so far.
    """
    with_b = df.withColumn(_B, time_bucket(F.col(ts), bucket_seconds)).withColumn("__value", value)
    tops = with_b.groupBy(key, _B).agg(F.max("__value").alias("__top"))
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(key, _B, F.max("__top").over(before).alias("__carried"))
    here = F.max("__value").over(Window.partitionBy(key, _B).orderBy(ts))
    out = with_b.withColumn("__here", here).join(carried, [key, _B], "inner")
    return out.withColumn(name, F.coalesce("__here", "__carried")).select(*df.columns, name)
