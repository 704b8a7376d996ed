"""Hard negatives and whitening against plain numpy, on small vectors with odd rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tributary.llm import negatives
from tributary.llm.negatives import MultiIndex, Walk, codebook, mine_hard_negatives
from tributary.llm.whitening import whitened_components

SCHEMA = "vec_id bigint, label int, vector array<bigint>, score string, shard int"


def _vectors(size: int, clusters: int) -> list[tuple[int, int | None, list[int] | None]]:
    rng = np.random.default_rng(size)
    centres = rng.normal(0, 40, (clusters, size))
    rows = [(i, int(rng.integers(0, 3)), (centres[i % clusters] + rng.normal(0, 9, size)).astype(int).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(120)]  # many copies of one vector
    return rows


def _hard_negatives(rows, positives=5, negatives=3):
    """The same rule in plain Python, over all pairs."""
    out = []
    for a, label, vector in rows:
        if a % 10:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, at) for i, at, v in rows)
        for positive, p, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            hard = [(n, -s) for s, n, at in scored if at != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            out += [(a, p, rank, n, -positive, s) for rank, (n, s) in enumerate(hard[:negatives], 1)]
    return out


@pytest.mark.parametrize(("size", "clusters"), [(8, 6), (5, 300), (1, 2)])
def test_hard_negatives(spark, scratch, size, clusters):
    rows = _vectors(size, clusters)
    odd = [(2000, None, rows[1][2]), (2010, 1, None), (2020, 1, [None] * size), (2030, 1, []), rows[3]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(3)
    got = mine_hard_negatives(table, table["vec_id"] % 10 == 0, scratch)
    assert sorted(map(tuple, got.collect())) == sorted(_hard_negatives(rows))


def test_vectors_are_computed_once(spark, scratch, monkeypatch):
    rows = _vectors(4, 3)[:90]
    incomplete = [(10, None, rows[1][2]), (10, 0, None), (11, 0, [None] * 4), (12, 0, []), (None, 0, rows[1][2])]  # ids that others have too
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + incomplete], SCHEMA).repartition(3)
    table = table.withColumn("vector", F.transform("vector", lambda c: c * 3))
    plans, stored = [], negatives.stored
    monkeypatch.setattr(negatives, "stored", lambda df, folder: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stored(df, folder))
    got = mine_hard_negatives(table, table["vec_id"] % 10 == 0, scratch)
    assert sorted(map(tuple, got.collect())) == sorted(_hard_negatives([(i, label, [3 * c for c in v]) for i, label, v in rows]))
    assert plans[0].count("transform(") == 1


def test_hard_negatives_of_no_vectors(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, none["vec_id"] == 0, scratch).count() == 0


def test_clustered_vectors_need_few_cells():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 100, (8, 6))
    vectors = (centres[np.arange(4000) % 8] + rng.normal(0, 1, (4000, 6))).round()
    index = MultiIndex(np.arange(4000), np.zeros(4000, int), vectors, tuple(codebook(h, 8) for h in np.split(vectors, 2, axis=1)))
    anchors = vectors[:50]
    everything = np.full((50, 1), 1 << 53)
    (anchor, _, item, _), visited = index.search(np.arange(50), np.zeros(50, int), anchors, -everything, everything, 3, True)
    scores = anchors @ vectors.T
    for a in range(50):
        best = [i for _, i in sorted((-s, i) for i, s in enumerate(scores[a]) if i != a)[:3]]
        assert item[anchor == a].tolist() == best
    assert visited < 50 * 8 / 2  # of the eight cells with vectors, less than half


def test_found_vectors_are_seldom_sorted(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 100, (4000, 16)).round()  # without clusters, so that each anchor visits nearly all cells
    index = MultiIndex(np.arange(4000), np.zeros(4000, int), vectors, tuple(codebook(h, 8) for h in np.split(vectors, 2, axis=1)))
    best, sorts = negatives._best, []
    monkeypatch.setattr(negatives, "_best", lambda *found: sorts.append(1) or best(*found))
    everything = np.full((200, 1), 1 << 53)
    search = (np.arange(200), np.zeros(200, int), vectors[:200], -everything, everything, 5, True)
    (_, _, item, _), visited = index.search(*search)
    assert visited > 200 * 32 and len(sorts) < 64  # fewer than there are cells
    scores = vectors[:200] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert item.reshape(200, 5).tolist() == np.argsort(-scores, axis=1, kind="stable")[:, :5].tolist()
    monkeypatch.setattr(negatives, "_WAITING", 100)
    assert index.search(*search)[0][2].tolist() == item.tolist()


def test_lists_become_a_matrix():
    lists = pa.array([[9, 9, 9, 9], None, [1, 2], [], [3, 4, 5], [7, 7, 7, 7]], pa.list_(pa.int64()))
    assert negatives._matrix(lists.slice(2, 3), -1).tolist() == [[1, 2, -1], [-1, -1, -1], [3, 4, 5]]


def test_vectors_do_not_keep_their_batch():
    batch = pa.RecordBatch.from_arrays([[1, 2], [0, 1], [[1, 2], [3, 4]]], ["vec_id", "label", "vector"])
    columns = negatives._columns(batch)
    assert [c.tolist() for c in columns] == [[1, 2], [0, 1], [[1, 2], [3, 4]]]
    assert all(c.flags.owndata for c in columns)


def test_cells_come_by_falling_bounds():
    left, right = np.array([[5.0, 1, -np.inf], [0, 0, 0]]), np.array([[2.0, 7], [-np.inf, 3]])
    walk, both = Walk(left, right), np.arange(2)
    steps = [walk.next(both) for _ in range(4)]
    assert [s[0][0] for s in steps] == [12, 8, 7, 3] and [s[1][0] for s in steps] == [1, 3, 0, 2]
    assert [s[0][1] for s in steps] == [3, 3, 3, -np.inf] and [s[1][1] for s in steps[:3]] == [1, 3, 5]
    assert walk.next(both[:1])[0] == -np.inf


def test_whitening(spark, scratch):
    rng = np.random.default_rng(6)
    x = (rng.normal(0, 1, (500, 12)) @ rng.normal(0, 1, (12, 12)) * 300 + 100_000).astype(int)
    x[:, 5] = 100_000  # does not vary
    x[:, 6] = x[:, 7]
    x[100:250] = x[0]
    rows = [(i, 0, v.tolist(), "x", 1) for i, v in enumerate(x)]
    odd = [(900, 0, None, "x", 1), (901, 0, [], "x", 1), (902, 0, [1, 2], "x", 1)]
    got = whitened_components(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), scratch, 8).collect()
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = np.zeros((500, 8))
    for r in got:
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 500 and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / away.var(axis=0).sum(), rel=1e-9)
        assert r["deviation"] == sum((500 * int(c) - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], x.sum(axis=0), strict=True))
    expected = away @ vectors / np.sqrt(values)
    assert len(got) == 4000
    assert white * np.sign(white[0] * expected[0]) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(("vectors", "components"), [([], 0), ([[1, 2, 3]], 0), ([[1, 2, 3]] * 5, 0), ([[1, 2, 3], [2, 2, 3]], 1), ([[0, 0, 0], [1, 1, 0], [2, 5, 0]], 2)])
def test_whitening_of_few_vectors(spark, scratch, vectors, components):
    table = spark.createDataFrame([(i, 0, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    got = whitened_components(table, scratch).collect()
    assert len(got) == len(vectors) * components and all(abs(r["identity_error"]) < 1e-9 for r in got)
