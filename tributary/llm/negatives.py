"""Hard negatives for training embeddings, found with an inverted multi-index.

Vectors are dealt out to shards of bounded size. In each shard, the halves of its vectors are assigned to the
nearest entry of a codebook, one for either half, and a vector's two entries name its cell. By the
Cauchy-Schwarz inequality, no vector of a cell can score more against an anchor than the sum, over the halves,
of the anchor's product with the entry and its length times the entry's radius. An anchor visits the cells by
falling bounds, and the search stops once no cell left can change what was found. So the result is exact, and
how many cells are visited depends on how well the vectors cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.tables import stored

_SHARD = 1 << 17  # vectors in a shard, on average at most
_BLOCK = 512  # anchors searched together
_STEP = 1024  # vectors that an anchor asks for at first before what was found is settled, then twice as many each time
_WAITING = 1 << 16  # vectors found that wait to be settled, over all anchors of a block
_FAR = 1 << 53


def codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """``codes`` points, or as many as differ, each the mean of those nearest to it."""
    if not points.shape[1]:
        return np.zeros((1, 0))
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        centres = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class Walk:
    """Yields the cells of many anchors at a time, those of each anchor by falling bounds.

    ``left`` and ``right`` have a row for each anchor and a column for each entry of a codebook. A cell's bound is the
    sum of its entries' bounds, so each entry on the left meets those on the right from the highest to the lowest, and
    an anchor's next cell is the best of those that its entries on the left have ahead.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.left, self.entries = left, right.shape[1]
        right = np.pad(right, ((0, 0), (0, 1)), constant_values=-np.inf)  # ahead of an entry that has met all others
        self.order = np.argsort(-right, axis=1, kind="stable")
        self.right = np.take_along_axis(right, self.order, axis=1)
        self.met = np.zeros(left.shape, np.int64)

    def next(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bounds and numbers of the next cells of ``some`` anchors. The bound is -inf if none is left."""
        ahead = self.left[some] + self.right[some[:, None], self.met[some]]
        entry = ahead.argmax(axis=1)
        other = self.order[some, self.met[some, entry]]
        self.met[some, entry] += 1
        return ahead[np.arange(len(some)), entry], entry * self.entries + other


class MultiIndex:
    """The vectors of one shard in cells, each a pair of entries of the codebooks for the two halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.codebooks = codebooks
        cell, self.radii = np.zeros(len(ids), np.int64), []
        for centres, half in zip(codebooks, self.halves(vectors), strict=True):
            code = _nearest(half, centres)
            radius = np.full(len(centres), -np.inf)  # stays for entries without vectors
            np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
            self.radii.append(radius)
            cell = cell * len(centres) + code
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.codebooks[0].shape[1]], axis=1)

    def walk(self, anchors: np.ndarray) -> Walk:
        """The way of each anchor through the cells, by the most that a vector of a cell can score."""
        bounds = []
        for centres, radius, half in zip(self.codebooks, self.radii, self.halves(anchors), strict=True):
            reach = np.linalg.norm(half, axis=1)[:, None] * np.where(radius < 0, 0, radius)
            bounds.append(np.where(radius < 0, -np.inf, half @ centres.T + reach))
        return Walk(*bounds)

    def search(
        self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, same: bool
    ) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], int]:
        """The best vectors of each anchor in each of its windows of scores, and the number of cells visited.

        ``low`` and ``high`` have a row for each anchor and a column for each window, both ends included. At most
        ``most`` vectors are found in each, those with the highest scores, ties by smaller id; their labels are
        the ``same`` as the anchor's, or all others. Returns anchors, windows, ids and scores.
        """
        windows = low.shape[1]
        found = tuple(np.zeros(0, np.int64) for _ in range(3))  # window counted over all anchors, score, id
        lowest = np.where(low > high, np.inf, low).astype(np.float64)
        floor = lowest.copy()  # what a vector has to score to be among the best of a window
        walk, sizes, visited = self.walk(anchors), np.diff(self.starts), 0
        live, step = np.arange(len(anchors)), _STEP
        while len(live):
            least = floor.min(axis=1)
            asking, asked, rows = live, [], np.zeros(len(anchors), np.int64)
            while len(asking):
                bound, cell = walk.next(asking)
                near = bound + 0.5 >= least[asking]  # scores are whole numbers
                live = np.setdiff1d(live, asking[~near], assume_unique=True)
                asking, cell = asking[near], cell[near]
                rows[asking] += sizes[cell]
                asked.append((cell[sizes[cell] > 0], asking[sizes[cell] > 0]))
                asking = asking[rows[asking] < step]
            step *= 2
            cells, some = (np.concatenate(x) for x in zip(*asked, strict=True))
            visited += len(cells)
            order = np.argsort(cells, kind="stable")
            cells, first = np.unique(cells[order], return_index=True)
            new, waiting = [], 0
            for cell, some in zip(cells, np.split(some[order], first[1:]), strict=False):
                for start in range(self.starts[cell], self.starts[cell + 1], _STEP):
                    part = slice(start, min(start + _STEP, self.starts[cell + 1]))
                    scores = anchors[some] @ self.vectors[part].T
                    a, row = np.nonzero((scores >= least[some][:, None]) & ((labels[some][:, None] == self.labels[part]) == same))
                    score, a, row = scores[a, row], some[a], row + start
                    at, window = np.nonzero((score[:, None] >= floor[a]) & (score[:, None] <= high[a]) & (ids[a] != self.ids[row])[:, None])
                    new.append((a[at] * windows + window, score[at].astype(np.int64), self.ids[row[at]]))
                    waiting += len(at)
                    if waiting >= _WAITING:
                        found, new, waiting = _settled(found, new, floor, most), [], 0
                        least = floor.min(axis=1)
            found = _settled(found, new, floor, most)
        window, score, item = found
        return (window // windows, window % windows, item, score), visited


def _settled(found: tuple[np.ndarray, ...], new: list[tuple[np.ndarray, ...]], floor: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The best of what was ``found`` before and what is ``new``. Raises the ``floor`` of windows that are full."""
    found = _best(*(np.concatenate(x) for x in zip(found, *new, strict=True)), most)
    full = np.flatnonzero(np.bincount(found[0], minlength=floor.size) == most)
    floor.ravel()[full] = found[1][np.searchsorted(found[0], full, "right") - 1]
    return found


def _best(group: np.ndarray, score: np.ndarray, item: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``most`` of each group, by falling score and rising id."""
    order = np.lexsort((item, -score, group))
    group, score, item = group[order], score[order], item[order]
    keep = np.arange(len(group)) - np.searchsorted(group, group) < most
    return group[keep], score[keep], item[keep]


def _matrix(lists: pa.ListArray, fill: int) -> np.ndarray:
    """A row for each list, the shorter ones filled up."""
    sizes = lists.value_lengths().to_numpy()
    rows = np.full((len(lists), sizes.max()), fill)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def _columns(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors, copied so that they do not keep the memory of the batch."""
    return rows["vec_id"].to_numpy().copy(), rows["label"].to_numpy().copy(), _matrix(rows["vector"], 0).astype(np.float64)


def _found(items: DataFrame, anchors: DataFrame, codebooks: tuple[np.ndarray, np.ndarray], shards: int, most: int, same: bool) -> DataFrame:
    """The best ``most`` vectors of all ``items`` in each window ``low`` to ``high`` of every anchor."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index = None, [], None
        for batch in batches:
            numbers, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
            for number, start, end in zip(numbers, starts, [*starts[1:], len(batch)], strict=False):
                if number != shard:
                    shard, parts, index = number, [], None
                rows = batch.slice(start, end - start)
                first = rows["low"].null_count  # the shard's anchors come after its vectors
                if first:
                    parts.append(_columns(rows.slice(0, first)))
                if first == len(rows) or not parts and index is None:
                    continue
                index = index or MultiIndex(*(np.concatenate(x) for x in zip(*parts, strict=True)), codebooks)
                parts = []
                for at in range(first, len(rows), _BLOCK):
                    some = rows.slice(at, _BLOCK)
                    ids, labels, vectors = _columns(some)
                    low, high = _matrix(some["low"], 1), _matrix(some["high"], 0)  # what is filled up is an empty window
                    (a, window, item, score), _ = index.search(ids, labels, vectors, low, high, most, same)
                    yield pa.RecordBatch.from_arrays([ids[a], window.astype(np.int32), item, score], ["anchor_id", "window", "item_id", "score"])

    none = F.lit(None).cast("array<bigint>")
    dealt = items.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "*", none.alias("low"), none.alias("high"))
    everywhere = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vec_id", "label", "vector", "low", "high")
    met = dealt.unionByName(everywhere).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", F.col("low").isNotNull())
    found = met.mapInArrow(search, "anchor_id bigint, window int, item_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "item_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    work_dir: str,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    codes: int = 8,
    sample: int = 10_000,
) -> DataFrame:
    """For each row that is an ``anchor``, vectors of other labels that score nearly as high as those of its own.

    Reads ``vec_id``, ``label`` and ``vector``, an array of whole numbers. A row's score is its inner product with
    the anchor; higher ones come first, ties by smaller id. An anchor's positives are its first ``positives`` other
    rows of the same label. For each positive the first ``negatives`` rows of other labels are returned whose score
    is from ``lowest`` to ``highest`` percent of the positive's, so none for a positive that scores below 0.

    All rows are searched, and scores are exact while below 2**53. Only the codebooks of ``codes`` entries are
    fitted on a sample, of about ``sample`` rows, chosen by a hash of their ids. Rows with a null in what is read, and vectors shorter than the longest
    one, take no part. Of rows with equal ids, the one with the smallest label and vector counts. An empty table gives an
    empty result. Intermediate tables go under ``work_dir``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    # A filter here would be moved to where the vectors are computed, and compute them once for each mention.
    complete = F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda c: c.isNull())
    first = F.min(F.when(complete, F.struct("label", "vector", "anchor")))
    rows = whole.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(first.alias("row")).where(F.col("row").isNotNull())
    rows = stored(rows.select("vec_id", "row.*"), work_dir)
    size, longest = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows = rows.where(F.size("vector") == (longest or 0))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // _SHARD))
    part = int(2**53 * min(1.0, sample / max(size, 1)))
    chosen = rows.where(F.shiftrightunsigned(F.xxhash64("vec_id"), 11) < part).select("vector")
    points = np.array(chosen.toPandas()["vector"].tolist(), np.float64).reshape(-1, longest or 1)
    points = points if len(points) else np.zeros((1, 1))
    codebooks = tuple(codebook(half, codes) for half in np.split(points, [points.shape[1] // 2], axis=1))

    items = rows.select("vec_id", "label", "vector")
    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    everything = anchors.select("*", F.array(F.lit(-_FAR)).alias("low"), F.array(F.lit(_FAR)).alias("high"))
    best = _found(items, everything, codebooks, shards, positives, same=True)
    listed = F.sort_array(F.collect_list(F.struct("rank", "item_id", "score")))
    of_anchor = stored(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(listed.alias("positives")), work_dir)
    windows = anchors.join(of_anchor, "vec_id").select(
        "vec_id",
        "label",
        "vector",
        F.transform("positives", lambda p: F.ceil(p["score"] * lowest / 100)).alias("low"),
        F.transform("positives", lambda p: F.floor(p["score"] * highest / 100)).alias("high"),
    )
    hard = _found(items, windows, codebooks, shards, negatives, same=False)
    positive = F.get("positives", F.col("window"))
    return hard.join(of_anchor.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id",
        positive["item_id"].alias("positive_id"),
        "rank",
        F.col("item_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
