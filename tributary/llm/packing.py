"""Packing of documents into token sequences of a fixed length, in order, by dynamic programming.

The tokens of a partition's documents form one stream. It may be cut at the end of a document, after a
sentence, or, inside a sentence longer than a sequence, anywhere. Each sequence costs its padding, and
a cut inside a document costs a penalty besides. The best cuts follow from

    cost[j] = penalty[j] + min over i of (cost[i] + length - (position[j] - position[i])),

where ``i`` runs over the cuts at most ``length`` tokens before ``j``. Their ``cost[i] + position[i]``
stay in a queue whose values rise from front to back, so the minimum is always at the front and a
stream is packed in time proportional to its cuts. A sequence whose tokens number a power of two, of
an eighth of ``length`` or more, needs no padding; those few ``i`` are looked up by position.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tributary.llm.tokens import shared_encoder

_BLOCK = 1 << 18  # tokens packed at once; the last, open sequence moves on to the next block
_SENTENCE_ENDS = (".", "!", "?", "\n", "\u010a")  # byte-level vocabularies write a line feed as U+010A
_PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def best_cuts(positions: list[int], penalties: list[float], length: int) -> tuple[list[int], list[float]]:
    """For each position, the previous cut (as an index) of the cheapest packing that ends there, and its cost.

    ``positions`` rise from 0 by at most ``length`` at a time; ``penalties`` are what a cut there costs.
    """
    at_power: dict[int, list[int]] = {}  # the cuts that lie such a power of two before a position
    places = np.array(positions, np.int64)
    for power in (1 << k for k in range(length.bit_length()) if length <= 8 << k < 8 * length):
        before = np.searchsorted(places, places - power)
        there = np.flatnonzero(places[before] == places - power)
        for j, i in zip(there.tolist(), before[there].tolist(), strict=True):
            at_power.setdefault(j, []).append(i)
    previous, cost = [0], [0.0]
    reach = [0.0]  # cost and position of each cut
    queue: deque[int] = deque([0])
    for j in range(1, len(positions)):
        at = positions[j]
        while positions[queue[0]] < at - length:
            queue.popleft()
        best = queue[0]
        least = reach[best] + length - at
        if j in at_power:
            for i in at_power[j]:
                if cost[i] < least:
                    best, least = i, cost[i]
        least += penalties[j]
        previous.append(best)
        cost.append(least)
        end = least + at
        reach.append(end)
        while queue and reach[queue[-1]] >= end:
            queue.pop()
        queue.append(j)
    return previous, cost


def allowed_cuts(
    sentence_ends: np.ndarray, document_ends: np.ndarray, length: int, inside: float, anywhere: float
) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut, and what each cut costs; no two cuts are more than ``length`` apart."""
    penalties = np.full(max(sentence_ends.max(initial=0), document_ends.max(initial=0)) + 1, np.nan)  # nan: no cut
    penalties[0] = inside
    penalties[sentence_ends] = inside
    penalties[document_ends] = 0.0
    marked = np.flatnonzero(~np.isnan(penalties))
    for i in np.flatnonzero(np.diff(marked) > length):
        penalties[marked[i] + length : marked[i + 1] : length] = anywhere
    positions = np.flatnonzero(~np.isnan(penalties))
    return positions, penalties[positions]


@functools.lru_cache(maxsize=1)
def _ends_sentence(tokenizer: str, memory: int, end_id: int) -> np.ndarray:
    """For each token id, whether a sentence ends with it; found once per Python worker."""
    vocabulary = shared_encoder(tokenizer, memory).tokenizer.get_vocab()
    ends = np.zeros(max(end_id, *vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith(_SENTENCE_ENDS)]] = True
    return ends


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    inside: float = 4.0,
    anywhere: float = 64.0,
    memory: int = 500_000,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, keeping their order.

    ``tokenizer`` is the tokenizer's JSON text; every document ends with ``end_id``, so a null or empty
    text is that id alone. Each partition is packed by itself in the order in which its rows arrive,
    without a shuffle, and ends with one sequence that may be short. ``inside`` and ``anywhere`` are the
    costs, in tokens of padding, of a cut after a sentence and within one. ``memory`` is how many words
    each Python worker's encoder remembers.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document before the
    piece), ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (tokens of the whole
    document), ``sequence_id`` and ``offset`` (tokens of the sequence before the piece). Repeated rows
    are packed each time; an empty table has no pieces.
    """

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer, memory)
        ends_sentence = _ends_sentence(tokenizer, memory, end_id)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # id, tokens before those left, tokens left, tokens in all

        def flush(last: bool) -> pd.DataFrame:
            nonlocal waiting, sequence
            stream = np.concatenate([ids for _, _, ids, _ in waiting])
            doc_ends = np.cumsum([len(ids) for _, _, ids, _ in waiting])
            positions, penalties = allowed_cuts(np.flatnonzero(ends_sentence[stream]) + 1, doc_ends, length, inside, anywhere)
            previous, cost = best_cuts(positions.tolist(), penalties.tolist(), length)
            at = len(positions) - 1
            if not last:  # leave the last, open sequence for the next block
                near = np.searchsorted(positions, positions[-1] - length)
                at = near + int(np.argmin(cost[near:]))
            cuts = []
            while at > 0:
                cuts.append(positions[at])
                at = previous[at]
            cuts = np.array([0, *cuts[::-1]])
            bounds = np.union1d(cuts, doc_ends[doc_ends < cuts[-1]])
            begin, doc = bounds[:-1], np.searchsorted(doc_ends, bounds[:-1], "right")
            doc_begin = np.append(0, doc_ends)[doc]
            of = np.searchsorted(cuts, begin, "right") - 1
            pieces = pd.DataFrame(
                {
                    "doc_id": pd.array([waiting[d][0] for d in doc], "Int64"),
                    "start": begin - doc_begin + np.array([waiting[d][1] for d in doc], np.int64),
                    "ids": [stream[a:b].astype("<u4").tobytes() for a, b in zip(begin, bounds[1:], strict=True)],
                    "doc_tokens": [waiting[d][3] for d in doc],
                    "sequence_id": sequence + of,
                    "offset": begin - cuts[of],
                }
            )
            sequence += len(cuts) - 1
            left = []
            for (doc_id, start, ids, total), end in zip(waiting, doc_ends, strict=True):
                if end > cuts[-1]:
                    done = max(0, cuts[-1] - (end - len(ids)))
                    left.append((doc_id, start + done, ids[done:], total))
            waiting = left
            return pieces

        size = 0
        for batch in batches:
            doc_ids = batch["doc_id"].astype("Int64")
            for doc_id, ids in zip(doc_ids, encoder.documents(batch["text"], end_id), strict=True):
                waiting.append((doc_id, 0, ids, len(ids)))
                size += len(ids)
                if size >= _BLOCK:
                    yield flush(last=False)
                    size = sum(len(w[2]) for w in waiting)
        if waiting:
            yield flush(last=True)

    return docs.select("doc_id", "text").mapInPandas(pack, _PIECES)
