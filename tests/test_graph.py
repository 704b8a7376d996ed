import os
import random

import pytest

from tests.compare import assert_same_rows, duck
from tributary.operators.graph import commit_components, commit_generations
from tributary.plans import migration as jobs


@pytest.fixture(scope="module")
def con(small_tables):
    return duck(small_tables)


def test_generations_match_recursive_sql(spark, small_tables, con):
    assert_same_rows(jobs.commit_generation(spark, small_tables), con, jobs.COMMIT_GENERATION_SQL)


def test_components_match_recursive_sql(spark, small_tables, con):
    assert_same_rows(jobs.commit_graph_components(spark, small_tables), con, jobs.COMMIT_GRAPH_COMPONENTS_SQL)


def test_small_graph_edge_cases(spark):
    # Made-up commits: a chain with a merge, a parent outside the table, a lone commit, a null list.
    commits = spark.createDataFrame(
        [("e", ["c", "d"]), ("d", ["b"]), ("c", ["b", "b"]), ("b", ["a"]), ("a", ["zz"]), ("x", None), ("y", [])],
        "commit string, parent array<string>",
    )
    gens = {r["commit"]: r["generation"] for r in commit_generations(commits).collect()}
    assert gens == {"a": 0, "b": 1, "c": 2, "d": 2, "e": 3, "x": 0, "y": 0}
    comps = {r["commit"]: (r["component"], r["component_size"]) for r in commit_components(commits).collect()}
    assert comps["e"] == ("a", 5) and comps["x"] == ("x", 1) and comps["y"] == ("y", 1)


def test_many_merges_in_a_row_take_few_rounds(spark, scratch):
    # Made-up history: each merge joins the one before it with a side commit; further merges have up to four parents anywhere.
    parents = {"m0": []}
    for i in range(1, 61):
        parents |= {f"s{i}": [f"m{i - 1}"], f"m{i}": [f"m{i - 1}", f"s{i}"]}
    pick = random.Random(5)
    for i in range(120):
        parents[f"r{i}"] = pick.sample(list(parents), pick.randint(1, 4))
    expected = {}
    for commit, above in parents.items():
        expected[commit] = max((expected[p] + 1 for p in above), default=0)
    commits = spark.createDataFrame(list(parents.items()), "commit string, parent array<string>")
    got = commit_generations(commits, work_dir=scratch)
    assert {r["commit"]: r["generation"] for r in got.collect()} == expected
    assert len(os.listdir(scratch)) < 30
