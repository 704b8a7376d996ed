"""Benchmark decontamination: passages of benchmark items found in documents by a prefix-filtered join.

Every run of ``window`` words of an item is looked for in the documents. The words of a run form
shingles; a document can hold the run only if it holds all of them, so it is enough to join on the one
that is rarest in the corpus (the prefix that a containment of 1 needs). Where that shingle stands in
the run fixes where the run would begin in the document; a run that would not fit there is dropped,
and the rest are compared word for word.

What the documents send to the join first passes a bit table of the wanted shingles. The table has a
fixed size: with more benchmark items more shingles pass it by chance, but none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.tables import bit_table, is_listed, row_key, stored
from tributary.llm.words import NOT_ALPHANUMERIC, Words, in_groups, read_words


def item_runs(text: str | None, window: int, shingle: int) -> list[dict]:
    """All runs of ``window`` words of an item, each with all its shingles; a shorter item is one run."""
    words = read_words([text], NOT_ALPHANUMERIC, lower=True)
    n = len(words.start)
    if not n:
        return []
    length = min(window, n)
    size = min(shingle, length)
    shingles = words.windows(size)[1].view(np.int64).tolist()
    tokens = [words.text(i, i + 1).decode() for i in range(n)]
    return [
        {"run": " ".join(tokens[i : i + length]), "length": length, "size": size, "offset": k, "shingle": shingles[i + k]}
        for i in range(n - length + 1)
        for k in range(length - size + 1)
    ]


def _listed(words: Words, table: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every shingle in ``words`` whose bit is set."""
    hashes, found = words.hashes(), []
    for size in sizes:
        at, shingles = words.windows(size, hashes)
        hit = is_listed(shingles, table)
        found.append((at[hit], shingles[hit]))
    at, shingles = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(at, kind="stable")
    return at[order], shingles[order].view(np.int64)


def _batches(texts: pd.Series) -> Iterator[Words]:
    for part in in_groups(texts.str.len().fillna(0).astype(int)):
        yield read_words(texts.iloc[part], NOT_ALPHANUMERIC, lower=True)


def _covered(spans: Column) -> Column:
    """Number of words in the union of ``(start, length)`` spans sorted by their start."""
    def step(acc: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        more = F.greatest(F.lit(0), end - F.greatest(acc["end"], s["start"]))
        return F.struct((acc["n"] + more).alias("n"), F.greatest(acc["end"], end).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda acc: acc["n"])


def benchmark_hits(docs: DataFrame, items: DataFrame, work_dir: str, window: int = 10, shingle: int = 3) -> DataFrame:
    """The benchmark passages in each document.

    Words are runs of digits, lower-case letters and non-ASCII characters after A-Z became a-z. Returns
    one row per row of ``docs``: ``doc_id``, ``row_key``, ``n_words``, ``n_hit`` (words inside a passage
    that is also a run of ``window`` words of an item), ``spans`` (first word and length of those
    passages) and ``items`` (ids of the items, sorted as text). A null or empty text has no words and no
    hits, and an item without words is never found. An item without an id marks words but is not
    listed. Without items or documents there are no hits. Intermediate tables go under ``work_dir``.
    """

    @pandas_udf("array<struct<run:string,length:int,size:int,offset:int,shingle:bigint>>")
    def runs_of(texts: pd.Series) -> pd.Series:
        return pd.Series([item_runs(t, window, shingle) for t in texts])

    runs = stored(items.select("item_id", F.inline(runs_of("text"))), work_dir)
    sizes = sorted(r["size"] for r in runs.select("size").distinct().collect()) or [shingle]
    listed = bit_table(runs.select("shingle"))

    @pandas_udf("array<bigint>")
    def listed_in(texts: pd.Series) -> pd.Series:
        out = []
        for words in _batches(texts):
            at, hashes = _listed(words, listed, sizes)
            out += np.split(hashes, np.searchsorted(at, words.first[1:-1]))
        return pd.Series(out, dtype=object)

    seen = docs.select(F.explode(listed_in("text")).alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    # A shingle that no document holds is the rarest of all: its runs cannot occur.
    rarest = F.min_by(F.struct("offset", "shingle", "n"), F.struct(F.coalesce("n", F.lit(0)), "offset"))
    prefixes = (
        runs.join(seen, "shingle", "left")
        .groupBy("run", "length")
        .agg(rarest.alias("rarest"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .where("rarest.n > 0")
        .select("run", "length", "items", "rarest.offset", "rarest.shingle")
    )
    prefixes = stored(prefixes, work_dir)
    joined = bit_table(prefixes.select("shingle"))

    @pandas_udf("n_words int, found array<struct<shingle:bigint,position:int,index:int,around:array<string>>>")
    def candidates_in(texts: pd.Series) -> pd.DataFrame:
        counts, found = [], []
        for words in _batches(texts):
            at, hashes = _listed(words, joined, sizes)
            bounds = np.searchsorted(at, words.first)
            for d, (first, last) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                rows = []
                for i in range(bounds[d], bounds[d + 1]):
                    a, b = max(first, at[i] - window + 1), min(last, at[i] + window)
                    around = [words.text(j, j + 1).decode() for j in range(a, b)]
                    rows.append({"shingle": int(hashes[i]), "position": at[i] - first, "index": at[i] - a, "around": around})
                counts.append(last - first)
                found.append(rows)
        return pd.DataFrame({"n_words": np.array(counts, np.int32), "found": pd.Series(found, dtype=object)})

    checked = docs.select("doc_id", row_key().alias("row_key"), candidates_in("text").alias("c"))
    checked = stored(checked.select("doc_id", "row_key", "c.*"), work_dir)
    begin = F.col("index") - F.col("offset")
    fits = (begin >= 0) & (begin + F.col("length") <= F.size("around"))
    same = F.array_join(F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.col("length")), " ") == F.col("run")
    hits = (
        checked.select("doc_id", "row_key", F.inline("found"))
        .join(prefixes, "shingle")
        .where(fits & same)
        .groupBy("doc_id", "row_key")
        .agg(
            F.sort_array(F.collect_set(F.struct((F.col("position") - F.col("offset")).alias("start"), "length"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(F.col("doc_id").alias("hit_id"), F.col("row_key").alias("hit_key"), "spans", "items")
    )
    of_row = (checked["row_key"] == hits["hit_key"]) & checked["doc_id"].eqNullSafe(hits["hit_id"])
    return checked.join(hits, of_row, "left").select(
        "doc_id",
        "row_key",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
