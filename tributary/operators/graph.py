"""Commit graphs: connected histories and generation numbers, as iterative DataFrame jobs.

Both algorithms need far fewer rounds than a history is deep, and each round is a few joins and
aggregates over the edge or node table. Every round's result is kept in the shared folder, which cuts
the lineage and lets a lost executor's work be recovered without replaying earlier rounds. The joins
are merge joins: a broadcast would send a table through the driver in every round.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Rounds:
    """Materialises each round's table: written under ``work_dir`` when given (computed once, read
    back as stored files), else checkpointed to the cluster's checkpoint folder.

    A checkpoint computes its input once for the eager count and again to write it, so the input is
    cached for the moment of the checkpoint and released right after.
    """

    def __init__(self, work_dir: str | None):
        self.work_dir = work_dir
        self.seq = itertools.count()

    def keep(self, df: DataFrame) -> DataFrame:
        if self.work_dir is None:
            staged = df.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                return staged.checkpoint()
            finally:
                staged.unpersist()
        path = f"{self.work_dir}/round-{next(self.seq):04d}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def parent_edges(commits: DataFrame) -> DataFrame:
    """Distinct ``(child, parent)`` links whose parent is itself a commit of the table."""
    links = commits.select(F.col("commit").alias("child"), F.explode("parent").alias("parent"))
    known = commits.select(F.col("commit").alias("parent"))
    return links.join(known.hint("merge"), "parent", "left_semi").where(F.col("child") != F.col("parent")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Each node links its larger neighbours to the smallest of itself and its neighbours.
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    out = both.join(smallest.hint("merge"), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of them.
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    down = both.where(F.col("b") < F.col("a"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    linked = down.join(smallest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    out = linked.unionByName(smallest.select("a", F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def _edge_summary(edges: DataFrame) -> tuple:
    """Number of edges and an order-independent checksum of them, read from kept (stored) edges."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(
    nodes: DataFrame, edges: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """``(node, component)``: the smallest node id connected to each node, over undirected edges.

    Alternating large-star and small-star contraction (Kiveris et al., 2014) turns every component
    into a star around its smallest node in O(log^2 n) rounds; a round that changes no edge ends it.
    ``nodes`` has column ``node``; ``edges`` has columns ``a`` and ``b``.
    """
    rounds = _Rounds(work_dir)
    current = rounds.keep(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    summary = _edge_summary(current)
    while True:
        step = rounds.keep(_small_star(_large_star(current)))
        step_summary = _edge_summary(step)
        # Different size or checksum means the edges changed; equal ones are confirmed exactly.
        unchanged = step_summary == summary and step.join(current, ["a", "b"], "left_anti").isEmpty()
        current, summary = step, step_summary
        if unchanged:
            break
    both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    labelled = nodes.join(centre.hint("merge"), "node", "left")
    return labelled.select("node", F.least(F.col("node"), F.coalesce("m", "node")).alias("component"))


def commit_components(commits: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Each commit's connected history (its smallest commit id) and the number of commits in it."""
    edges = parent_edges(commits).select(F.col("child").alias("a"), F.col("parent").alias("b"))
    labels = connected_components(commits.select(F.col("commit").alias("node")), edges, work_dir=work_dir)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes.hint("merge"), "component").select(F.col("node").alias("commit"), "component", "component_size")


def _without_simple_parents(merges: DataFrame) -> DataFrame:
    """One round of ``commit_generations`` on its merges: look through every parent that has at most one open parent itself."""
    links = merges.select("m", "g", F.explode_outer("open").alias("link")).select("m", "g", "link.*")
    first = F.get("open", F.lit(0))
    simple = merges.where(F.size("open") <= 1).select(
        F.col("m").alias("to"), F.col("g").alias("to_g"), first["to"].alias("next"), first["w"].alias("more")
    )
    passed = F.col("to_g").isNotNull()
    link = F.struct(
        F.when(passed, F.col("next")).otherwise(F.col("to")).alias("to"),
        (F.col("w") + F.when(passed, F.col("more")).otherwise(F.lit(0))).alias("w"),
    )
    seen = links.join(simple.hint("merge"), "to", "left").select("m", F.greatest("g", F.col("w") + F.col("to_g")).alias("g"), link.alias("link"))
    open_links = F.array_sort(F.collect_list(F.when(F.col("link.to").isNotNull(), F.col("link"))))
    grouped = seen.groupBy("m").agg(F.max("g").alias("g"), open_links.alias("open"))
    # Of several links to the same merge only the longest, which sorts last, counts.
    longest = F.filter("open", lambda x, i: F.coalesce(F.get("open", i + 1)["to"] != x["to"], F.lit(True)))
    return grouped.select("m", "g", longest.alias("open"))


def commit_generations(commits: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Generation of each commit: 0 without a parent in the table, else 1 + the largest parent generation.

    Single-parent chains are collapsed by pointer jumping: every commit learns its nearest ancestor
    that is a root or a merge (an anchor) and its distance to it, doubling the jump each round. What
    remains are the merges, a small share of the commits, with weighted links to each other. A merge's
    generation is the largest of a number known so far and those of its open links. A merge with at most
    one open link can be looked through, so every round puts its number and link in place of the links to
    it. This closes whole stretches of a history at once, and takes far fewer rounds than the history has
    merges in a row.
    """
    rounds = _Rounds(work_dir)
    edges = rounds.keep(parent_edges(commits))
    counts = edges.groupBy("child").agg(F.count(F.lit(1)).alias("n_parents"), F.first("parent").alias("only_parent"))
    nodes = commits.select(F.col("commit").alias("c")).join(counts.withColumnRenamed("child", "c").hint("merge"), "c", "left")
    single = F.coalesce(F.col("n_parents"), F.lit(0)) == 1
    steps = nodes.select(
        "c",
        F.when(single, F.col("only_parent")).otherwise(F.col("c")).alias("ptr"),
        F.when(single, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("d"),
        (~single).alias("anchor"),
    )
    # ``done``: the pointer already reaches an anchor (a root or a merge), so it stops moving.
    flags = steps.select(F.col("c").alias("ptr"), F.col("anchor").alias("done"))
    jumps = rounds.keep(steps.join(flags.hint("merge"), "ptr", "left"))

    # Pointer jumping along single-parent links: each round doubles the distance a pointer covers.
    while True:
        if jumps.where(~F.col("done")).isEmpty():
            break
        target = jumps.select(
            F.col("c").alias("ptr"),
            F.col("ptr").alias("next"),
            F.col("d").alias("more"),
            F.col("done").alias("next_done"),
        )
        joined = jumps.join(target.hint("merge"), "ptr", "left")
        jumps = rounds.keep(
            joined.select(
                "c",
                F.when(F.col("done"), F.col("ptr")).otherwise(F.col("next")).alias("ptr"),
                (F.col("d") + F.when(F.col("done"), F.lit(0)).otherwise(F.col("more"))).alias("d"),
                "anchor",
                (F.col("done") | F.col("next_done")).alias("done"),
            )
        )

    # A merge reaches each parent's anchor with weight (parent's distance + 1). Anchors that are roots have
    # generation 0, so links to them are a number at once.
    merge = nodes.where(F.col("n_parents") >= 2).select(F.col("c").alias("m"))
    reach = jumps.select(F.col("c").alias("parent"), F.col("ptr").alias("to"), (F.col("d") + 1).alias("w"))
    links = (
        edges.withColumnRenamed("child", "m")
        .join(merge.hint("merge"), "m", "left_semi")
        .join(reach.hint("merge"), "parent")
        .groupBy("m", "to")
        .agg(F.max("w").alias("w"))
        .join(merge.select(F.col("m").alias("to"), F.lit(True).alias("to_merge")).hint("merge"), "to", "left")
    )
    open_links = F.collect_list(F.when(F.col("to_merge"), F.struct("to", "w")))
    merges = rounds.keep(links.groupBy("m").agg(F.max("w").alias("g"), open_links.alias("open")))
    while not merges.where(F.size("open") > 0).isEmpty():
        merges = rounds.keep(_without_simple_parents(merges))

    known = merges.select(F.col("m").alias("ptr"), "g")
    return jumps.join(known.hint("merge"), "ptr", "left").select(
        F.col("c").alias("commit"), (F.coalesce("g", F.lit(0)) + F.col("d")).alias("generation")
    )


def author_links(commits: DataFrame) -> DataFrame:
    """``src, dst, weight``: how many parents of ``src``'s commits are commits of another author ``dst``."""
    commit = commits.select("commit", F.col("author.name").alias("author"), "parent")
    links = commit.select(F.col("author").alias("src"), F.explode("parent").alias("commit"))
    joined = links.join(commit.select("commit", F.col("author").alias("dst")), "commit")
    return joined.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count("*").alias("weight"))


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, work_dir: str | None = None) -> DataFrame:
    """``node, score``: PageRank over weighted links, by power iteration until no score changes by over ``tolerance`` of itself.

    ``nodes`` has column ``node`` without repeats; ``links`` has ``src``, ``dst`` and ``weight``, once per pair of nodes.
    A node's score flows along its links by their weight. Scores of nodes without links are shared by all nodes, so
    the scores add up to 1.
    """
    rounds = _Rounds(work_dir)
    totals = links.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = rounds.keep(links.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")))
    linked = shares.select(F.col("src").alias("node"), F.lit(True).alias("linked")).distinct()
    count = nodes.count()
    scores = nodes.join(linked, "node", "left").select("node", F.coalesce("linked", F.lit(False)).alias("linked"), F.lit(1.0 / max(count, 1)).alias("score"))
    scores = rounds.keep(scores.withColumn("change", F.lit(1.0)))
    while True:
        loose, change = scores.agg(F.sum(F.when(~F.col("linked"), F.col("score"))), F.max("change")).first()
        if change is None or change <= tolerance:
            return scores.select("node", "score")
        flows = shares.join(scores.select(F.col("node").alias("src"), "score"), "src")
        received = flows.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("score")).alias("received"))
        score = (1 - damping + damping * (loose or 0.0)) / count + damping * F.coalesce("received", F.lit(0.0))
        updated = scores.drop("change").join(received, "node", "left").withColumn("new", score)
        change = F.abs(F.col("new") - F.col("score")) / F.col("new")
        scores = rounds.keep(updated.select("node", "linked", F.col("new").alias("score"), change.alias("change")))
