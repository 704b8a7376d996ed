"""Document scores from a bigram language model whose counts lie in a log-frequency Bloom filter.

Counts are rounded down to a level: exact up to 4, then two levels for each doubling. An n-gram enters
the filter once for each level up to its own, so probing level after level until one is missing gives
its count. The filter has as many parts as the corpus needs. No worker holds it whole: the different
n-grams of some texts are sent to the tasks that hold their parts, and the levels found are sent back.
That is done once; what it tells of each token is stored, to fit the weights and to score.

The probability of a word mixes its share among the words that followed the one before it with its
share in the corpus. How much the former counts depends on how often the previous word was seen, and is
fitted on all training texts, each word's own occurrence taken out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.tables import row_key, stored
from tributary.llm.words import Words, in_groups, mix, read_words

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for what precedes its first word
_PAIR = np.uint64(0x9FB21C651E98DF25)
_PAGE_BITS = 18  # bits in a page of the filter, as a power of two
_PART = 6  # pages in a part, which a task holds at once, as a power of two; 2 MB
_FEWEST_PAGES = 10  # as a power of two
_PROBES = 7
_BITS_PER_ENTRY = 12
_SAMPLED = np.uint64(255)  # one n-gram in 256, by hash, foretells how many entries there are
_LEVELS = np.array([1, 2, 3] + [m << k for k in range(1, 60) for m in (2, 3)], np.int64)
_IN_PAGE = np.uint64((1 << _PAGE_BITS) - 1)
_GAIN_BITS = np.uint32(15)  # dropped from a gain, which leaves 8 binary digits and fits 16 bits
_HELD = 1 << 22  # tokens that a task counts at once
_COMMON = 1 << 20  # words that may have an N-th of all tokens each: never more than N


def levels(counts: np.ndarray) -> np.ndarray:
    """The number of levels that each count reaches."""
    return np.searchsorted(_LEVELS, counts, "right")


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a few texts, the hash of each token and of it with the one before, and each text's first token."""
    first = words.first + np.arange(len(words.first))
    token = np.insert(words.hashes(), words.first[1:], END)
    before = np.insert(token[:-1], 0, END) if len(token) else token
    return token, mix(before * _PAIR + token), first


def _read(texts: pd.Series) -> Iterator[tuple[slice, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    for part in in_groups(texts.str.len().fillna(0).astype(int)):
        yield part, tokens(read_words(texts.iloc[part], lower=True))


def filter_pages(entries: int) -> int:
    """The number of pages, as a power of two, that give each entry its bits."""
    return max(_FEWEST_PAGES, (entries * _BITS_PER_ENTRY >> _PAGE_BITS).bit_length())


def _by_part(grams: np.ndarray, pages: int) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Of sorted grams, the parts of the filter they lie in, the grams in each, and each gram's number there.

    A part holds up to 2**21 entries, so 32 bits tell its grams apart better than the filter itself does.
    """
    part_bits = pages - _PART
    parts, at = np.unique(grams >> np.uint64(64 - part_bits), return_index=True)
    bounds = [*at.tolist(), len(grams)]
    numbers = (grams >> np.uint64(32 - part_bits)).astype(np.uint32)
    return parts.astype(np.int64), [slice(a, b) for a, b in zip(bounds, bounds[1:], strict=False)], numbers


def _squeeze(numbers: np.ndarray) -> bytes:
    """Sorted numbers as steps from one to the next, high bytes first: those are mostly zero and compress well."""
    return np.diff(numbers, prepend=np.uint32(0)).astype(">u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _expand(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(">u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _entry(numbers: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bit of the page, first probe and step between probes of each gram's entry at a level."""
    wide = numbers.astype(np.uint64)
    h = mix(wide + np.uint64(level << 32))
    return wide >> np.uint64(32 - _PART) << np.uint64(_PAGE_BITS), h, (h >> np.uint64(32)) | np.uint64(1)


def fill(numbers: np.ndarray, counts: np.ndarray) -> bytes:
    """The part of the filter that holds these different grams."""
    bits = np.zeros(1 << (_PAGE_BITS + _PART), bool)
    reached, level = levels(counts), 0
    while len(numbers):
        level += 1
        page, probe, step = _entry(numbers, level)
        for _ in range(_PROBES):
            bits[page | (probe & _IN_PAGE)] = True
            probe = probe + step
        more = reached > level
        numbers, reached = numbers[more], reached[more]
    return np.packbits(bits, bitorder="little").tobytes()


def look_up(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The number of levels found for each gram, by probing level after level until one is missing."""
    out = np.zeros(len(numbers), np.uint8)
    left, level = np.arange(len(numbers)), 0
    while len(left):
        level += 1
        page, probe, step = _entry(numbers[left], level)
        for _ in range(_PROBES):
            bit = page | (probe & _IN_PAGE)
            there = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            if there.all():
                probe = probe + step
            else:
                left, page, probe, step = left[there], page[there], (probe + step)[there], step[there]
        out[left] = level
    return out


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams, sorted, and the sum of each one's counts."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    begin = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
    return grams[begin], np.add.reduceat(counts[order], begin) if len(begin) else counts[:0]


def _count_words(docs: DataFrame) -> DataFrame:
    """How often (``n``) each token (``gram``) occurs, and each of a share of the pairs (``pair`` is true)."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[bool, list[np.ndarray]] = {False: [], True: []}

        def totals() -> Iterator[pd.DataFrame]:
            for pair, held in waiting.items():
                grams, n = np.unique(np.concatenate(held), return_counts=True)
                held.clear()
                yield pd.DataFrame({"pair": pair, "gram": grams.view(np.int64), "n": n})

        for batch in batches:
            for _, (token, pair, _) in _read(batch["text"]):
                waiting[False].append(token)
                waiting[True].append(pair[pair & _SAMPLED == 0])
                if sum(map(len, waiting[False])) > _HELD:
                    yield from totals()
        if waiting[False]:
            yield from totals()

    counted = docs.select("text").mapInPandas(count, "pair boolean, gram bigint, n bigint")
    return counted.groupBy("pair", "gram").agg(F.sum("n").alias("n"))


def _filter(docs: DataFrame, rare: DataFrame, pages: int) -> DataFrame:
    """The filter of all pairs in the texts and of the tokens in ``rare``: each ``part`` with its ``bits``."""

    def packed(counts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def total() -> pd.DataFrame:
            grams, n = _summed(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
            waiting.clear()
            parts, slices, numbers = _by_part(grams, pages)
            n = n.astype(np.uint32)
            return pd.DataFrame({"part": parts, "numbers": [_squeeze(numbers[x]) for x in slices], "n": [n[x].tobytes() for x in slices]})

        for some in counts:
            waiting.append(some)
            if sum(len(grams) for grams, _ in waiting) > _HELD:
                yield total()
        if waiting:
            yield total()

    def pairs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = (pair for batch in batches for _, (_, pair, _) in _read(batch["text"]))
        yield from packed((pair, np.ones(len(pair), np.int64)) for pair in read)

    def tokens_of(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from packed((b["gram"].to_numpy(np.int64).view(np.uint64), b["n"].to_numpy(np.int64)) for b in batches)

    def build(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come part after part. The counts of one part are added up as they come."""
        held, most = None, _HELD
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def total() -> tuple[np.ndarray, np.ndarray]:
            return _summed(*(np.concatenate(x) for x in zip(*waiting, strict=True)))

        for batch in batches:
            for part, numbers, n in batch.itertuples(index=False):
                if part != held and waiting:
                    yield pd.DataFrame({"part": [held], "bits": [fill(*total())]})
                    waiting, most = [], _HELD
                held = part
                waiting.append((_expand(numbers), np.frombuffer(n, np.uint32).astype(np.int64)))
                if sum(len(x) for x, _ in waiting) > most:
                    waiting = [total()]
                    most = 2 * len(waiting[0][0]) + _HELD
        if waiting:
            yield pd.DataFrame({"part": [held], "bits": [fill(*total())]})

    schema = "part bigint, numbers binary, n binary"
    counts = docs.select("text").mapInPandas(pairs, schema).unionByName(rare.select("gram", "n").mapInPandas(tokens_of, schema))
    return counts.repartition("part").sortWithinPartitions("part").mapInPandas(build, "part bigint, bits binary")


@dataclass
class Model:
    """What the workers need to score texts."""

    tokens: int  #: tokens in the training texts
    kinds: int  #: different ones
    common: np.ndarray  #: hashes of the most frequent tokens, sorted
    counts: np.ndarray  #: and how often each occurs
    trust: np.ndarray  #: weight of the previous word, by the level of its count
    pages: int  #: pages of the filter, as a power of two
    bits: DataFrame | None  #: the filter: each ``part`` and its ``bits``

    def __getstate__(self) -> dict:
        return self.__dict__ | {"bits": None}  # workers get the filter in parts

    def common_counts(self, token: np.ndarray) -> np.ndarray:
        """The exact count of each common token, 0 for others."""
        if not len(self.common):
            return np.zeros(len(token), np.int64)
        at = np.minimum(np.searchsorted(self.common, token), len(self.common) - 1)
        return np.where(self.common[at] == token, self.counts[at], 0)

    def looked_up(self, token: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The different grams of some texts whose counts lie in the filter, sorted."""
        return np.unique(np.append(token[self.common_counts(token) == 0], pair))

    def ranges(self, known: np.ndarray, token: np.ndarray, pair: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, ...]:
        """Lowest and highest count that each token can have, and the lowest of it after the one before.

        ``known`` are the counts of common tokens, ``found`` the levels of the grams that were looked up.
        """
        rare = np.flatnonzero(known == 0)
        _, at = np.unique(np.append(token[rare], pair), return_inverse=True)
        found = found[at]
        lowest = np.where(found > 0, _LEVELS[found - 1], 0)
        low, high = known.copy(), known.copy()
        low[rare] = lowest[: len(rare)]
        high[rare] = np.where(found > 0, _LEVELS[found] - 1, 0)[: len(rare)]
        return low, high, lowest[len(rare) :]

    def evidence(self, low: np.ndarray, high: np.ndarray, both: np.ndarray, first: np.ndarray, own: int = 0) -> tuple[np.ndarray, ...]:
        """Each token's share in the corpus, how much likelier the one before makes it, and the level of that one's count.

        ``own`` is taken off every count. Counts of what is predicted are rounded down and those of what
        precedes it up, and the gain is rounded down, so a word's probabilities never add up to more than 1.
        """
        before = np.insert(high[:-1], 0, 0)
        before[first[:-1]] = self.common_counts(np.array([END]))[0]
        both = np.minimum(both, np.minimum(high, before))
        alone = (np.maximum(low - own, 0) + 1) / (self.tokens + self.kinds + 1)
        before = np.maximum(before - own, 0)
        gain = (np.maximum(both - own, 0) / np.maximum(before, 1) / alone).astype(np.float32)
        return alone, (gain.view(np.uint32) >> _GAIN_BITS).astype(np.uint16), levels(before).astype(np.uint8)


def _gains(rounded: np.ndarray) -> np.ndarray:
    return (rounded.astype(np.uint32) << _GAIN_BITS).view(np.float32).astype(np.float64)


def _pack(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def weigh_tokens(docs: DataFrame, model: Model, work_dir: str) -> DataFrame:
    """What the counts tell of each text, whatever the weights of the previous word are.

    ``docs`` has ``doc_id``, ``row_key``, ``text`` and ``learned``, whether the model was trained on the row.
    One row per text: ``n_tokens``, ``n_known`` and ``known_part`` (common tokens and their part of the base
    score), ``rare`` (the other tokens), ``alone`` (log10 probability from single tokens), and ``gain`` and
    ``level`` of each token. One row of each group of texts also has ``kinds`` and ``seen``: levels and gains
    of all learned tokens of the group, their own occurrence taken out, and how often each occurs.

    Parts of the filter and questions meet in the tasks by the grams' first bits, so answers in the order of
    the parts are in the order of the grams. ``docs`` comes from stored tables: a task that is repeated after a
    loss must see its rows in the same order.
    """

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in in_groups(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()):
                data = _pack(batch.slice(rows.start, rows.stop - rows.start))
                yield pa.record_batch([pa.array([group], pa.int64()), pa.array([data], pa.binary())], ["group", "data"])
                group += 1

    def ask(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, data in batch.itertuples(index=False):
                token, pair, _ = tokens(read_words(_unpack(data)["text"].to_pylist(), lower=True))
                parts, slices, numbers = _by_part(model.looked_up(token, pair), model.pages)
                yield pd.DataFrame({"part": parts, "group": group, "data": [_squeeze(numbers[x]) for x in slices]})

    def answer(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, bits, none = -1, None, np.zeros(1 << (_PAGE_BITS + _PART - 3), np.uint8)
        for batch in batches:
            for part, rows in batch.groupby("part"):  # many questions at once, since each is short
                if part != held:
                    held, bits = part, none
                if rows["group"].iloc[0] < 0:
                    bits = np.frombuffer(rows["data"].iloc[0], np.uint8)
                    rows = rows.iloc[1:]
                if len(rows):
                    numbers = [_expand(data) for data in rows["data"]]
                    ends = np.cumsum([len(x) for x in numbers])
                    found = np.split(look_up(bits, np.concatenate(numbers)), ends[:-1])
                    yield pd.DataFrame({"asked_by": rows["group"], "part": part, "found": [x.tobytes() for x in found]})

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, answers in zip(batch["data"], batch["answers"], strict=True):
                in_order = sorted(answers.as_py(), key=lambda x: x["part"])
                found = np.frombuffer(b"".join(x["found"] for x in in_order), np.uint8)
                yield weigh(_unpack(data.as_py()), found.astype(np.int64))

    def weigh(rows: pa.RecordBatch, found: np.ndarray) -> pa.RecordBatch:
        token, pair, first = tokens(read_words(rows["text"].to_pylist(), lower=True))
        known = model.common_counts(token)
        counts = model.ranges(known, token, pair, found)
        alone, gain, level = model.evidence(*counts, first)
        sums = [np.add.reduceat(x, first[:-1]) for x in ((known > 0).astype(np.int64), np.log10(known + 1), np.log10(alone))]
        rare = np.flatnonzero(known == 0)
        learned = np.repeat(rows["learned"].to_numpy(zero_copy_only=False), np.diff(first))
        _, less, under = model.evidence(*counts, first, own=1)
        kinds, seen = np.unique((under.astype(np.int64) << 16 | less)[learned], return_counts=True)
        once = pa.array(np.append(0, np.full(len(rows), len(kinds))), pa.int32())
        each = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
        columns = [
            *(rows["doc_id"], rows["row_key"], pa.array(np.diff(first)), *map(pa.array, sums)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first), pa.int32()), pa.array(token[rare].view(np.int64))),
            *(pa.array([x[a:b].tobytes() for a, b in each], pa.binary()) for x in (gain, level)),
            *(pa.ListArray.from_arrays(once, pa.array(x.astype(np.int64))) for x in (kinds, seen)),
        ]
        return pa.record_batch(columns, names)

    names = ["doc_id", "row_key", "n_tokens", "n_known", "known_part", "alone", "rare", "gain", "level", "kinds", "seen"]
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key bigint, n_tokens bigint, n_known bigint, known_part double, "
        "alone double, rare array<bigint>, gain binary, level binary, kinds array<bigint>, seen array<bigint>"
    )
    # Both the questions and the last step read the shuffled groups, which Spark writes once.
    groups = docs.select("doc_id", "row_key", "text", "learned").mapInArrow(gather, "group bigint, data binary").repartition("group")
    parts = model.bits.select("part", F.lit(-1).cast("bigint").alias("group"), F.col("bits").alias("data"))
    asked = groups.mapInPandas(ask, "part bigint, group bigint, data binary")
    met = parts.unionByName(asked).repartition("part").sortWithinPartitions("part", "group")
    found = met.mapInPandas(answer, "asked_by bigint, part bigint, found binary")
    answers = found.groupBy("asked_by").agg(F.collect_list(F.struct("part", "found")).alias("answers"))
    # Every group has answers; an outer join keeps both uses of the groups alike, so that the shuffle is shared.
    both = groups.join(answers.hint("merge"), F.col("group") == F.col("asked_by"), "left").select("data", "answers")
    return stored(both.mapInArrow(finish, schema), work_dir, compression="zstd")


def fit_trust(weighed: DataFrame, rounds: int = 20) -> np.ndarray:
    """The weight of the previous word by the level of its count, by expectation maximisation.

    A token matters by that level and by how much likelier the previous word makes it. Spark counts the
    learned tokens by both, so the rounds need one small table, whatever the number of texts.
    """
    pairs = weighed.select(F.explode(F.arrays_zip("kinds", "seen")).alias("x")).groupBy("x.kinds").agg(F.sum("x.seen").alias("n"))
    table = pairs.toPandas()
    kind, n = table["kinds"].to_numpy(np.int64), table["n"].to_numpy(np.float64)
    return settled_trust(kind >> 16, _gains((kind & 0xFFFF).astype(np.uint16)), n, rounds)


def settled_trust(level: np.ndarray, gain: np.ndarray, n: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The weights after some rounds, for ``n`` tokens of each level and gain; all are below 1."""
    trust = np.full(len(_LEVELS) + 1, 0.5)
    trust[0] = 0.0  # a word not seen before says nothing about the next
    seen = np.bincount(level, n, len(trust)) + 1  # one more, which the previous word did not foretell
    for _ in range(rounds):
        own = trust[level] * gain
        trust = np.bincount(level, n * own / (own + 1 - trust[level]), len(trust)) / seen
    return trust


def _counted_model(docs: DataFrame, work_dir: str) -> tuple[Model, DataFrame]:
    """A model of all texts of ``docs`` whose weights are still to be fitted, and the count of each token."""
    counted = stored(_count_words(docs), work_dir)
    words = counted.where(~F.col("pair")).select("gram", "n")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    limit = -(-total // _COMMON)
    common = words.where((F.col("n") >= limit) | (F.col("gram") == int(END.view(np.int64)))).toPandas()
    hashes = common["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)

    def entries(counts: DataFrame) -> int:
        """Filter entries of all grams by their count."""
        seen = counts.groupBy(F.least("n", F.lit(1 << 20)).alias("seen")).count().toPandas()
        return int((levels(seen["seen"].to_numpy(np.int64)) * seen["count"].to_numpy(np.int64)).sum())

    rare = words.where(F.col("n") < limit)
    pages = filter_pages((int(_SAMPLED) + 1) * entries(counted.where("pair")) + entries(rare))
    trust = np.zeros(len(_LEVELS) + 1)
    bits = stored(_filter(docs, rare, pages), work_dir)
    return Model(total, kinds, hashes[order], common["n"].to_numpy()[order], trust, pages, bits), words


def _keyed(docs: DataFrame, learned: Column) -> DataFrame:
    return docs.select("doc_id", row_key().alias("row_key"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))


def train(docs: DataFrame, work_dir: str) -> tuple[Model, DataFrame]:
    """Learn a model from all texts of ``docs``; also returns the exact count ``n`` of each token ``gram``.

    Words are runs without ASCII white space, with A-Z as a-z.
    """
    model, words = _counted_model(docs, work_dir)
    model.trust = fit_trust(weigh_tokens(_keyed(docs, F.lit(True)), model, work_dir))
    return model, words


def score_documents(docs: DataFrame, model: Model, words: DataFrame, work_dir: str) -> DataFrame:
    """Score all texts of ``docs`` with a model and the token counts that ``train`` returned.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``base_score`` (log10 probability of the text from exact single-token counts, one added to
    each) and ``score`` (log10 probability from the model). A null or empty text is an end alone. A very long
    text is scored by itself in one task.
    """
    return _scores(weigh_tokens(_keyed(docs, F.lit(False)), model, work_dir), model, words)


def train_and_score(docs: DataFrame, learned: Column, work_dir: str) -> tuple[Model, DataFrame]:
    """Learn a model from the rows where ``learned`` is true, and score all rows as ``score_documents`` does.

    The counts of all texts are looked up once, which takes less than to train and score one after the other.
    """
    model, words = _counted_model(docs.where(learned), work_dir)
    weighed = weigh_tokens(_keyed(docs, learned), model, work_dir)
    model.trust = fit_trust(weighed)
    return model, _scores(weighed, model, words)


def _scores(weighed: DataFrame, model: Model, words: DataFrame) -> DataFrame:
    trust = model.trust

    @pandas_udf("double")
    def after_previous(gain: pd.Series, level: pd.Series) -> pd.Series:
        def total(gain: bytes, level: bytes) -> float:
            weight = trust[np.frombuffer(level, np.uint8)]
            return float(np.log10(weight * _gains(np.frombuffer(gain, np.uint16)) + 1 - weight).sum())

        return pd.Series([total(*x) for x in zip(gain, level, strict=True)], dtype=float)

    # Rare tokens, each with a small share of all, find their counts by a join.
    rare = weighed.select("row_key", F.explode("rare").alias("gram")).join(words, "gram")
    added = rare.groupBy("row_key").agg(F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("part"))
    copies = weighed.groupBy("row_key").agg(F.count("*").alias("copies"))  # repeated rows share a key
    each = copies.join(added, "row_key").select("row_key", (F.col("n") / F.col("copies")).alias("n"), (F.col("part") / F.col("copies")).alias("part"))
    scale = float(np.log10(model.tokens + model.kinds + 1))
    scored = weighed.select("doc_id", "row_key", "n_tokens", "n_known", "known_part", (F.col("alone") + after_previous("gain", "level")).alias("score"))
    return scored.join(each, "row_key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n", F.lit(0))).cast("bigint").alias("n_known"),
        (F.col("known_part") + F.coalesce("part", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )
