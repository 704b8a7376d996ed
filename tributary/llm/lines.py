"""Removal of runs of lines that occur earlier in the corpus, found by winnowing.

Each document's lines are hashed, and of every window of neighbouring line pairs the one with the least
hash is its fingerprint. Equal runs have equal windows, so wherever a run of ``gram + window - 1`` lines
repeats, its fingerprint repeats too, while neighbouring windows mostly share theirs. Only around
fingerprints that occur twice are texts looked at further: the runs on both sides of them are looked up by
their own hash, and every run but the first of its kind is deleted. Runs that overlap add up to longer ones.

A shorter run of lines counts too if it holds many words. Each of those is a fingerprint by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.tables import bit_table, is_listed, join_few, row_key, stored
from tributary.llm.words import in_groups, windows


def written_lines(text: str | None) -> tuple[list[str], np.ndarray]:
    """All lines of a text, and the numbers of those that are not blank."""
    lines = (text or "").split("\n")
    return lines, np.array([i for i, line in enumerate(lines) if line.strip()], np.int64)


@dataclass
class Runs:
    """The runs of lines of some texts, and what stands for them."""

    text: np.ndarray  #: the number of each run's text
    start: np.ndarray  #: its first written line there
    lines: np.ndarray
    run: np.ndarray  #: a hash of its lines
    fingerprint: np.ndarray  #: the least hash of ``gram`` neighbouring lines in it, or its own if it is shorter
    chosen: np.ndarray  #: the fingerprints of all texts, one for each place


def read_runs(texts: Iterable[str | None], gram: int, window: int, words: int) -> Runs:
    """All runs of ``gram + window - 1`` written lines, and shorter ones that hold over ``words`` words."""
    hashes, sizes, first = [], [], [0]
    for text in texts:
        written = [line for line in (text or "").split("\n") if line.strip()]
        hashes += [xxhash.xxh3_64_intdigest(line.strip().encode()) for line in written]
        sizes += [len(line.split()) for line in written]
        first.append(len(hashes))
    hashes, first, total = np.array(hashes, np.uint64), np.array(first), np.cumsum([0, *sizes])
    length = gram + window - 1
    starts, lines, runs, prints = [], [], [], []
    for size in range(1, length):
        at, run = windows(hashes, first, size)
        many = total[at + size] - total[at] > words
        starts.append(at[many])
        runs.append(run[many])
        prints.append(run[many])
        lines.append(np.full(many.sum(), size))
    at, run = windows(hashes, first, length)
    of_gram, value = windows(hashes, first, gram)
    grams = np.zeros(len(hashes), np.uint64)
    grams[of_gram] = value
    within = grams[at[:, None] + np.arange(window)]
    least = at + within.argmin(axis=1)
    chosen = np.concatenate([*prints, grams[np.unique(least)]])
    start = np.concatenate([*starts, at])
    text = np.searchsorted(first, start, "right") - 1
    return Runs(
        text, start - first[text], np.concatenate([*lines, np.full(len(at), length)]), np.concatenate([*runs, run]), np.concatenate([*prints, grams[least]]), chosen
    )


def without_runs(text: str, runs: Iterable[dict]) -> str:
    """The text without the written lines of ``runs``, each a first line and a number of lines; empty if none is left."""
    lines, written = written_lines(text)
    gone = {int(i) for r in runs for i in written[r["start"] : r["start"] + r["lines"]]}
    return "" if len(gone) == len(written) else "\n".join(line for i, line in enumerate(lines) if i not in gone)


def remove_repeated_lines(docs: DataFrame, work_dir: str, gram: int = 2, window: int = 2, words: int = 50) -> DataFrame:
    """``docs`` with the same columns, without runs of lines that occur earlier.

    A run is ``gram + window - 1`` consecutive lines, or fewer that hold over ``words`` words, not counting
    blank lines and the white space around a line. The earlier place is the one with the smaller ``doc_id`` (null is smallest), or higher up in the
    same text; rows that agree in id and text are one document and treated alike. Texts without a
    repeated run, null and empty ones included, stay as they are. Intermediate tables go under
    ``work_dir``.
    """

    def choose(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in in_groups(batch["text"].str.len().fillna(0).astype(int)):
                chosen = read_runs(batch["text"].iloc[some], gram, window, words).chosen
                yield pd.DataFrame({"fingerprint": chosen.view(np.int64)})

    found = docs.select("text").mapInPandas(choose, "fingerprint bigint")
    repeated = bit_table(stored(found.groupBy("fingerprint").count().where("count > 1").select("fingerprint"), work_dir))

    def follow(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in in_groups(batch["text"].str.len().fillna(0).astype(int)):
                part = batch.iloc[some]
                runs = read_runs(part["text"], gram, window, words)
                keep = is_listed(runs.fingerprint, repeated)
                rows = part[["doc_id", "row_key"]].iloc[runs.text[keep]]
                yield rows.assign(start=runs.start[keep], lines=runs.lines[keep], run=runs.run[keep].view(np.int64))

    @pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else without_runs(t, r) for t, r in zip(texts, runs, strict=True)], dtype=object)

    keyed = docs.select("doc_id", row_key().alias("row_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = stored(keyed.mapInPandas(follow, f"doc_id {kind}, row_key bigint, start int, lines int, run bigint"), work_dir)
    first = places.groupBy("run").agg(F.min(F.struct("doc_id", "row_key", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = places.join(first, "run").where(F.struct("doc_id", "row_key", "start") > F.col("first"))
    gone = stored(later.groupBy("row_key").agg(F.collect_set(F.struct("start", "lines")).alias("runs")), work_dir)
    rows = join_few(docs.select(row_key().alias("row_key"), F.struct("*").alias("row")), gone, "row_key")
    has_runs = F.col("runs").isNotNull()
    rows = rows.withColumn("cut", cut(F.when(has_runs, F.col("row.text")), "runs"))  # other texts do not go to Python
    text = F.when(has_runs, F.col("cut")).otherwise(F.col("row.text"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
