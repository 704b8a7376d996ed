"""Removal of word sequences that occur in an earlier document, found with suffix automata.

An automaton of every earlier document for every later one would be work that grows with the square of
the corpus. So the corpus first learns which documents have to meet: the hashes of all runs of ``length``
words are dealt out by their value, and each run names the first document that has it. Then the first
documents are the reference: each is turned into a suffix automaton in the task that receives the
documents it has runs in common with. They are streamed through it word by word; the automaton gives the
longest match that ends at each word, and matches of at least ``length`` words are removed.

A document that very many others share a passage with is sent to several tasks, each with a part of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.tables import bit_table, in_bit_table, join_few, row_key, stored
from tributary.llm.words import in_groups, read_words, windows

_HELD = 1 << 20  # runs that a task deals out at once
_PART = 5  # words in the parts of a run that decide which task gets it
_TOGETHER = 256  # documents compared with one copy of a reference document


class SuffixAutomaton:
    """All sequences of words that occur in some texts."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, words: list[bytes]) -> None:
        """Add a text; no sequence runs from one text into the next."""
        nexts, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            state = nexts[last].get(word)
            if state is not None and length[state] == length[last] + 1:
                last = state
                continue
            new = len(nexts) if state is None else None
            if new is not None:
                nexts.append({})
                length.append(length[last] + 1)
                link.append(0)
            at = last
            while at >= 0 and word not in nexts[at]:
                nexts[at][word] = new
                at = link[at]
            if at >= 0:
                target = nexts[at][word]
                if length[target] != length[at] + 1:
                    copy = len(nexts)
                    nexts.append(dict(nexts[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    link[target] = copy
                    while at >= 0 and nexts[at].get(word) == target:
                        nexts[at][word] = copy
                        at = link[at]
                    target = copy
                if new is not None:
                    link[new] = target
                else:
                    new = target
            last = new

    def matches(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """The maximal spans (first word, end) of ``words`` covered by known sequences of ``least`` words or more."""
        nexts, link, length = self.next, self.link, self.length
        spans: list[tuple[int, int]] = []
        state = matched = 0
        for i, word in enumerate(words, 1):
            while state and word not in nexts[state]:
                state = link[state]
                matched = length[state]
            if word in nexts[state]:
                state = nexts[state][word]
                matched += 1
            if matched >= least:
                begin = i - matched
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, i))
        return spans


def _first_owners(runs: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal runs together, smallest id first, and in that order the smallest id of each run."""
    order = np.lexsort((ids, runs))
    begin = np.flatnonzero(np.append(True, np.diff(runs[order]) != 0))
    return order, np.repeat(ids[order][begin], np.diff(np.append(begin, len(runs))))


def _least_parts(words: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words, the least hash among its short parts.

    Equal runs have equal ones, and neighbouring runs mostly do too. Dealing runs out by this hash keeps
    those of one passage in few tasks.
    """
    size = min(_PART, length)
    _, parts = windows(words, np.array([0, len(words)]), size)
    count = length - size + 1
    return np.lib.stride_tricks.sliding_window_view(parts, count).min(axis=1) if len(parts) >= count else parts[:0]


def _first_places(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """``doc_id`` and ``source``: each smaller id that is the first to have a run of ``length`` words of the document."""

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        places: list[np.ndarray] = []

        def packed() -> pd.DataFrame:
            hashes, ids, keys = np.concatenate(runs), np.concatenate(owners), np.concatenate(places)
            runs.clear(), owners.clear(), places.clear()
            # Of a run that several documents here share, only the first goes on; the others have met it.
            order, first = _first_owners(hashes, ids)
            later = ids[order] > first
            met = pd.DataFrame({"doc_id": ids[order][later], "source": first[later]}).drop_duplicates()
            kept = np.sort(order[np.append(True, np.diff(hashes[order]) != 0)])
            bucket = (keys[kept] % np.uint64(buckets)).astype(np.int32)
            kept = kept[np.argsort(bucket, kind="stable")]  # ids stay in runs of equal values, which compress well
            kinds, begin = np.unique(np.sort(bucket), return_index=True)
            parts = [[x.tobytes() for x in np.split(values[kept], begin[1:])] for values in (hashes, ids)]
            packs = pd.DataFrame({"bucket": kinds, "runs": parts[0], "ids": parts[1]})
            if len(met):
                packs.loc[len(packs)] = [-1 - int(kinds[0]), met["doc_id"].to_numpy().tobytes(), met["source"].to_numpy().tobytes()]
            return packs

        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for part in in_groups(batch["text"].str.len()):
                words = read_words(batch["text"].iloc[part])
                each = words.hashes()
                at, hashes = words.windows(length, each)
                runs.append(hashes)
                places.append(_least_parts(each, length)[at])
                owners.append(ids[part][np.searchsorted(words.first, at, "right") - 1])
                if sum(map(len, runs)) > _HELD:
                    yield packed()
        if runs and sum(map(len, runs)):
            yield packed()

    def meet(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for row in (row for batch in batches for row in batch.itertuples()):
            runs, ids = np.frombuffer(row.runs, np.uint64), np.frombuffer(row.ids, np.int64)
            if row.bucket < 0:  # pairs of documents that have met
                yield pd.DataFrame({"doc_id": runs.view(np.int64), "source": ids})
            else:
                rows.append((runs, ids))
        if rows:
            runs, ids = (np.concatenate(x) for x in zip(*rows, strict=True))
            rows.clear()
            order, first = _first_owners(runs, ids)
            later = ids[order] > first
            yield pd.DataFrame({"doc_id": ids[order][later], "source": first[later]}).drop_duplicates()

    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    dealt = texts.mapInPandas(deal, "bucket int, runs binary, ids binary").repartition(buckets, "bucket")
    return dealt.mapInPandas(meet, "doc_id bigint, source bigint").distinct()


def repeated_spans(docs: DataFrame, work_dir: str, length: int = 13) -> DataFrame:
    """``row_key`` and ``spans``: the word spans of each document whose runs of ``length`` words occur under a smaller id.

    A document without such spans has no row. Spans found with different references may overlap.
    """

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, automaton = None, None
        for batch in batches:
            keys, spans = [], []
            for row in batch.itertuples():
                if (row.source, row.part) != group:
                    group, automaton = (row.source, row.part), SuffixAutomaton()
                words = row.text.encode().split()
                if row.reference:
                    automaton.add(words)
                elif found := automaton.matches(words, length):
                    keys.append(row.row_key)
                    spans.append([{"start": a, "end": b} for a, b in found])
            yield pd.DataFrame({"row_key": keys, "spans": pd.Series(spans, dtype=object)})

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A run takes 16 bytes here but several times that while it is sorted, so its partitions are smaller.
    pairs = stored(_first_places(docs, length, 4 * buckets), work_dir)
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / _TOGETHER)).cast("int")
    sizes = pairs.groupBy("source").agg(F.count("*").alias("n"))
    later = pairs.join(sizes, "source").select("doc_id", "source", part.alias("part"), F.lit(False).alias("reference"))
    first = sizes.select(
        F.col("source").alias("doc_id"),
        "source",
        F.explode(F.sequence(F.lit(0), (F.ceil(F.col("n") / _TOGETHER) - 1).cast("int"))).alias("part"),
        F.lit(True).alias("reference"),
    )
    meetings = stored(later.unionByName(first), work_dir)
    involved = bit_table(meetings.select(F.xxhash64("doc_id")))
    texts = docs.where(F.col("text").isNotNull() & in_bit_table(F.xxhash64("doc_id"), involved))
    texts = texts.select("doc_id", row_key().alias("row_key"), "text").join(meetings, "doc_id").drop("doc_id")
    together = texts.repartition(buckets, "source", "part").sortWithinPartitions("source", "part", F.desc("reference"))
    return together.mapInPandas(compare, "row_key bigint, spans array<struct<start:int,end:int>>")


def remove_repeated_words(docs: DataFrame, work_dir: str, length: int = 13) -> DataFrame:
    """Each document without the words covered by runs of ``length`` words that occur in an earlier one.

    Words are runs without ASCII white space; earlier means a smaller ``doc_id``. All runs are judged on
    the texts as given. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the words left, joined by single spaces. A null or empty text has no words. Rows without an id are
    neither searched nor searched for; rows with equal ids are not earlier than each other.
    """

    @pandas_udf("n_words bigint, n_removed bigint, kept string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, spans, strict=True):
            words = (text or "").encode().split()
            keep = np.ones(len(words), bool)
            for span in gone if gone is not None else ():
                keep[span["start"] : span["end"]] = False
            rows.append((len(words), len(words) - int(keep.sum()), b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    # Rows that agree in id and text share a key and so have the same spans.
    found = repeated_spans(docs, work_dir, length).select("row_key", F.inline("spans")).distinct()
    spans = stored(found.groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), work_dir)
    rows = join_few(docs.select("doc_id", "text", row_key().alias("row_key")), spans, "row_key")
    return rows.select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")
