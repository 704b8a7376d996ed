"""Migration jobs: warehouse tables with nested columns copied into relational tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.graph import author_links, commit_components, commit_generations, pagerank
from tributary.operators.nested import complex_to_json, inspect_table, stage_for_write
from tributary.plans.common import start_run, table
from tributary.sources.relational import RelationalStore
from tributary.sources.warehouse import Warehouse, warehouse_scan

MIGRATED_TABLES = ["repo_commits", "repo_languages", "bus_routes", "repo_missing"]

# Generation numbers by recursion over in-table parent links, for DuckDB.
COMMIT_GENERATION_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT c.commit AS child, p AS parent FROM repo_commits c, unnest(c.parent) AS t(p)
  WHERE p IN (SELECT commit FROM repo_commits) AND p <> c.commit
), g(commit, generation) AS (
  SELECT commit, 0 FROM repo_commits WHERE commit NOT IN (SELECT child FROM e)
  UNION ALL
  SELECT e.child, g.generation + 1 FROM e JOIN g ON e.parent = g.commit
)
SELECT commit, CAST(max(generation) AS BIGINT) AS generation FROM g GROUP BY commit
"""

# Connected histories by recursive reachability over undirected in-table links, for DuckDB.
COMMIT_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT c.commit AS a, p AS b FROM repo_commits c, unnest(c.parent) AS t(p)
  WHERE p IN (SELECT commit FROM repo_commits) AND p <> c.commit
), u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(node, other) AS (
  SELECT commit, commit FROM repo_commits
  UNION
  SELECT r.node, u.b FROM r JOIN u ON u.a = r.other
), comp AS (SELECT node, min(other) AS component FROM r GROUP BY node)
SELECT node AS commit, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""

STATUS_SCHEMA = "table_name string, status string, rows bigint, error string"


@dataclass
class TableStatus:
    table_name: str
    status: str
    rows: int | None
    error: str | None


def migrate_table(
    spark: SparkSession,
    name: str,
    warehouse: Warehouse,
    store: RelationalStore,
    mode: str = "append",
    preview: int = 5,
    partitions: int | None = None,
    writers: int | None = 5,
) -> TableStatus:
    """Copy one warehouse table to the relational table of the same name; failures are returned.

    By default the source keeps its partitioning (no shuffle). At most ``writers`` tasks write to a
    database, which bounds the connections it receives; all other work runs at full width.
    """
    try:
        source = warehouse_scan(spark, name, warehouse)
        with stage_for_write(source, partitions, writers=None) as staged:
            staged.show(preview, truncate=60)
            converted = complex_to_json(staged)
            rows = converted.count()
            store.write(converted.coalesce(writers) if store.url and writers else converted, name, mode)
        return TableStatus(name, "ok", rows, None)
    except Exception as error:  # a failed table is reported and the others continue
        return TableStatus(name, "failed", None, f"{type(error).__name__}: {str(error).splitlines()[0][:500]}")


def migrate_tables(
    spark: SparkSession,
    tables: list[str],
    warehouse: Warehouse,
    store: RelationalStore,
    mode: str = "append",
) -> DataFrame:
    """Copy each table in turn, nested columns as JSON text; one status row per table, in list order."""
    statuses = [migrate_table(spark, name, warehouse, store, mode) for name in tables]
    return spark.createDataFrame([(s.table_name, s.status, s.rows, s.error) for s in statuses], STATUS_SCHEMA)


def _run_store(spark: SparkSession, job: str) -> RelationalStore:
    folder, _ = start_run(spark, job)
    return RelationalStore(folder=f"{folder}/relational")


def warehouse_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the commit, language and route tables and one missing table; report each status."""
    store = _run_store(spark, "warehouse_migration")
    return migrate_tables(spark, MIGRATED_TABLES, Warehouse(folder=tables_dir), store)


def migration_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate into empty targets, then compare source and target row counts per table."""
    store = _run_store(spark, "migration_verify")
    warehouse = Warehouse(folder=tables_dir)
    names = [n for n in MIGRATED_TABLES if n != "repo_missing"]
    migrate_tables(spark, names, warehouse, store).collect()
    counts = []
    for name in names:
        source = warehouse_scan(spark, name, warehouse).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("source_rows")
        )
        target = store.read(spark, name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("target_rows")
        )
        counts.append(source.join(target, "table_name"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("matches", F.col("source_rows") == F.col("target_rows"))


def commits_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commit table with its nested columns as JSON text."""
    start_run(spark, "commits_to_json")
    return complex_to_json(table(spark, tables_dir, "repo_commits"))


def languages_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's language list as JSON text."""
    start_run(spark, "languages_to_json")
    return complex_to_json(table(spark, tables_dir, "repo_languages"))


def relational_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the converted language table twice; the read-back holds every row twice."""
    store = _run_store(spark, "relational_append")
    converted = complex_to_json(table(spark, tables_dir, "repo_languages"))
    for _ in range(2):
        store.write(converted, "repo_languages", "append")
    return store.read(spark, "repo_languages")


def relational_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the language table twice; the read-back holds the rows once."""
    store = _run_store(spark, "relational_overwrite")
    converted = complex_to_json(table(spark, tables_dir, "repo_languages"))
    for _ in range(2):
        store.write(converted, "repo_languages", "overwrite")
    return store.read(spark, "repo_languages")


def relational_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the converted commit table once and read it back for verification."""
    store = _run_store(spark, "relational_readback")
    store.write(complex_to_json(table(spark, tables_dir, "repo_commits")), "repo_commits", "append")
    back = store.read(spark, "repo_commits")
    return back.select("commit", "tree", "parent_json", "author_json", "subject", "repo_name_json")


def stage_for_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the commit table (10 cached partitions, 5 writers), write it, return what was written."""
    folder, _ = start_run(spark, "stage_for_write")
    source = table(spark, tables_dir, "repo_commits").select("commit", "tree", "subject", "message")
    with stage_for_write(source, partitions=10, writers=5) as staged:
        staged.write.parquet(f"{folder}/staged")
    return spark.read.parquet(f"{folder}/staged")


def warehouse_table_inspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column report of the commit table; a five-row sample is shown."""
    start_run(spark, "warehouse_table_inspect")
    report, sample = inspect_table(warehouse_scan(spark, "repo_commits", Warehouse(folder=tables_dir)), 5)
    sample.show(5, truncate=60)
    return report


def contributor_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The authors of the commit table, ranked by how much others build on their commits."""
    folder, _ = start_run(spark, "contributor_pagerank")
    commits = table(spark, tables_dir, "repo_commits").select("commit", "author", "parent")
    authors = commits.select(F.col("author.name").alias("node")).where(F.col("node").isNotNull()).distinct()
    return pagerank(authors, author_links(commits), work_dir=f"{folder}/rounds").select(F.col("node").alias("author"), "score")


def commit_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected histories of the commit table over parent links."""
    folder, _ = start_run(spark, "commit_graph_components")
    return commit_components(table(spark, tables_dir, "repo_commits"), work_dir=f"{folder}/rounds")


def commit_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation number of every commit."""
    folder, _ = start_run(spark, "commit_generation")
    return commit_generations(table(spark, tables_dir, "repo_commits"), work_dir=f"{folder}/rounds")
