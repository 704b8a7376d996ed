"""The text jobs on the tables of a folder: documents, benchmark items and labels.

Each function takes the session and the folder and returns a table with one row per document, or per
piece of a document when packing.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.decontaminate import benchmark_hits
from tributary.llm.language_model import train_and_score
from tributary.llm.lines import remove_repeated_lines
from tributary.llm.packing import pack_documents
from tributary.llm.quality import decision_list, features, learn_rules, with_statistics
from tributary.llm.simhash import near_duplicates
from tributary.llm.substrings import remove_repeated_words
from tributary.llm.surrogates import replace_personal_data
from tributary.llm.tables import join_few, new_folder, row_key, small_batches, stored
from tributary.llm.token_files import read_token_files, write_token_files
from tributary.llm.tokens import tokenizer_definition
from tributary.llm.toxicity import Classifier, toxicity_score, toxicity_threshold, train

END_ID = 1  # the token that ends a document in the token files and packed sequences


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, in runs of 10 words, and a digest of the items found."""
    hits = benchmark_hits(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), new_folder(spark, "decontamination")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"), new_folder(spark, "simhash"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files and read them back: where each begins, its length and checksum."""
    folder = new_folder(spark, "token-files")
    tokenizer = tokenizer_definition("word_bpe_49k.json", tokenizer_dir)
    write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer, END_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents packed into sequences of at most 2,048 tokens: where each piece lies, and its checksum."""
    return packed_pieces(_table(spark, tables_dir, "documents"), tokenizer_dir, memory=1_000_000)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None, memory: int = 500_000) -> DataFrame:
    """``docs`` packed into sequences of at most 2,048 tokens, with a checksum in place of the tokens.

    ``memory`` is how many words each Python worker's encoder remembers.
    """
    small_batches(docs.sparkSession)
    pieces = pack_documents(docs, tokenizer_definition("byte_bpe_50k.json", tokenizer_dir), END_ID, length=2048, memory=memory)
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _split(doc_id: str, parts: int) -> Column:
    """A fixed part from 0 to ``parts - 1`` for each document, so that models never learn from a held-out one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(0))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier trained on the labels outside the held-out quarter of the documents."""
    small_batches(docs.sparkSession)
    return train(docs, labels.where(_split("doc_id", 4) != 2), threshold=0.3)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and whether it counts as toxic, in general and for its language."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity_model(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id",
        (_split("doc_id", 4) == 2).alias("held_out"),
        toxicity_score(F.col("text"), model).alias("score"),
        toxicity_threshold(F.col("lang"), model).alias("threshold"),
    )
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "threshold"
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's statistics, whether it fails the fixed limits, and whether the learned rules keep it.

    The fixed limits reject texts of under 50 words, and texts over half of whose words repeat.
    """
    folder = new_folder(spark, "quality")
    documents = stored(with_statistics(_table(spark, tables_dir, "documents")), folder)
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    rules = learn_rules(documents.join(labels, "doc_id"), folder)
    rejected = documents.withColumns(features()).withColumn("rule", decision_list(rules))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rejected.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("rule").isNull()).alias("kept"),
        "rule",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability from a language model of six sevenths of the documents."""
    docs = _table(spark, tables_dir, "documents")
    folder = new_folder(spark, "language-model")
    model, scored = train_and_score(docs, _split("doc_id", 7) != 2, folder)
    return scored.select(
        "doc_id",
        (_split("doc_id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without runs of three lines, or of over 50 words, that occur earlier in the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, new_folder(spark, "line-dedup"))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 13 words or more from earlier ones, and a digest of the rest."""
    kept = remove_repeated_words(_table(spark, tables_dir, "documents"), new_folder(spark, "substring-dedup"), length=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The documents with personal data replaced by surrogates, drawn with ``key`` or with a new random one."""
    docs = _table(spark, tables_dir, "documents")
    return replace_personal_data(docs, key or secrets.token_bytes(32), new_folder(spark, "surrogates"))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that reach their language's toxicity threshold."""
    model = toxicity_model(docs, _table(spark, tables_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), toxicity_score(F.col("text"), model).alias("score"))
    return rows.where(F.col("score") < toxicity_threshold(F.col("row.lang"), model)).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without runs of three lines, or of over 50 words in whole lines, that occur earlier."""
    return remove_repeated_lines(docs, new_folder(spark, "line-dedup"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, once if its row is repeated."""
    folder = new_folder(spark, "simhash")
    keyed = docs.select("doc_id", "text", row_key().alias("row_key"))
    groups = near_duplicates(keyed, folder, shingle=3, max_bits=2, carry=("row_key",))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = stored(groups.groupBy("component").agg(first.alias("row_key")).select("row_key"), folder)
    rows = docs.select(row_key().alias("row_key"), F.struct("*").alias("row")).join(kept, "row_key", "left_semi")
    return rows.dropDuplicates(["row_key"]).select("row.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item."""
    folder = new_folder(spark, "decontamination")
    hits = benchmark_hits(docs, _table(spark, tables_dir, "benchmark"), folder).where("n_hit > 0")
    found = stored(hits.select("row_key", F.lit(True).alias("found")).distinct(), folder)
    rows = join_few(docs.select(row_key().alias("row_key"), F.struct("*").alias("row")), found, "row_key")
    return rows.where(F.col("found").isNull()).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` packed into sequences of at most 2,048 tokens, in the order of their ids."""
    return packed_pieces(docs.sort("doc_id"), memory=150_000)  # the workers also hold what earlier steps left
