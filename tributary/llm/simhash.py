"""Near-duplicate documents by SimHash fingerprints, compared around the anchors of a covering code.

The anchors are the words of the Hamming code over 63 of a fingerprint's 64 bits: every 63-bit value
lies within one bit of exactly one anchor (covering radius 1). Two fingerprints that differ in at most
``d`` bits have a midpoint within ``ceil(d / 2)`` bits of both, and that midpoint has an anchor within
one bit. So a copy of each fingerprint goes to every anchor within ``1 + ceil(d / 2)`` bits, the pair
meets at one of them at least, and fingerprints are compared within an anchor only. An anchor attracts
no more fingerprints than its ball holds (about 4,000 for ``d`` = 2), however many documents there are.

Equal fingerprints are one node from the start, so large groups of copies cost no comparisons.
"""

from __future__ import annotations

import functools
import itertools
import uuid

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.tables import stored
from tributary.operators.graph import connected_components

_BLOCK = 1 << 15  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text: each bit is the majority of that bit over its shingles' hashes.

    A-Z counts as a-z; words end at ASCII white space. Repeated shingles count each time. A text with
    fewer words than a shingle is one shingle; without a word (null, empty) it has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) > shingle else [words]
    digests = (xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs)
    ones, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(itertools.islice(digests, _BLOCK), "<u8")):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a column, as a signed 64-bit integer."""

    @pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return compute(text)


@functools.lru_cache(maxsize=2)
def _flips_to_anchors(radius: int) -> list[np.ndarray]:
    """For each syndrome, the flips of up to ``radius`` of bits 1 to 63 that lead to an anchor.

    A value's syndrome is the exclusive or of the positions of its set bits; anchors have syndrome 0.
    """
    flips: list[list[int]] = [[] for _ in range(64)]
    for size in range(radius + 1):
        for places in itertools.combinations(range(1, 64), size):
            flips[functools.reduce(int.__xor__, places, 0)].append(sum(1 << p for p in places))
    return [np.array(f, np.uint64) for f in flips]


def anchors(fingerprints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Of each fingerprint, all anchors within the covering radius plus half of ``max_bits``, rounded up."""
    flips = _flips_to_anchors(1 + (max_bits + 1) // 2)
    bits = np.unpackbits(fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    syndromes = np.bitwise_xor.reduce(bits * np.arange(64, dtype=np.uint8), axis=1)
    return [(f & ~np.uint64(1)) ^ flips[s] for f, s in zip(fingerprints, syndromes, strict=True)]


def links_within(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the distinct ``members`` exactly as all pairs within ``max_bits`` would.

    Each connected set gets one link less than it has members, not one for each pair.
    """
    left, out = members, []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= max_bits
            found, left = left[near], left[~near]
            out += [(root, f) for f in found]
            reached += list(found)
    return out


def near_duplicates(docs: DataFrame, work_dir: str, shingle: int = 3, max_bits: int = 2, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document's fingerprint and component, the smallest ``doc_id`` reachable over links.

    Two documents are linked when their fingerprints differ in at most ``max_bits`` bits. Returns one
    row per input row: ``doc_id``, the columns in ``carry``, ``fingerprint`` (bigint) and
    ``component_id``, and ``component``, the least fingerprint in it. Null and empty texts have fingerprint 0 and are linked like any other. A null
    ``doc_id`` is never the smallest; a component without any other has a null id. An empty table gives
    an empty result. Intermediate tables are written under ``work_dir``.
    """

    @pandas_udf("array<bigint>")
    def to_anchors(prints: pd.Series) -> pd.Series:
        return pd.Series([a.view(np.int64) for a in anchors(prints.to_numpy(np.int64).view(np.uint64), max_bits)])

    @pandas_udf("array<struct<a:bigint,b:bigint>>")
    def to_links(groups: pd.Series) -> pd.Series:
        found = (links_within(np.array(g, np.int64).view(np.uint64), max_bits) for g in groups)
        return pd.Series([[{"a": a.view(np.int64), "b": b.view(np.int64)} for a, b in links] for links in found])

    prints = stored(docs.select("doc_id", *carry, fingerprint_column(F.col("text"), shingle).alias("fingerprint")), work_dir)
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), work_dir)
    replicas = distinct.select("fingerprint", F.explode(to_anchors("fingerprint")).alias("anchor"))
    meeting = replicas.groupBy("anchor").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    links = stored(meeting.select(F.inline(to_links("members"))).distinct(), work_dir)
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = stored(connected_components(linked, links, work_dir=f"{work_dir}/{uuid.uuid4().hex}"), work_dir)
    named = groups.join(distinct, groups["node"] == distinct["fingerprint"]).select("node", "component", "first_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    reached = named.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component", "smallest_id")
    components = distinct.join(reached, "fingerprint", "left").select(
        "fingerprint",
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("smallest_id")).alias("component_id"),
        F.coalesce("component", "fingerprint").alias("component"),
    )
    return prints.join(components, "fingerprint").select("doc_id", *carry, "fingerprint", "component_id", "component")
