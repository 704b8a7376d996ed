"""Turns raw documents into packed training sequences.

Each stage reads what the one before it wrote, so a failed run loses no more than its current stage:
toxic documents go, repeated runs of lines go, one document of each near-duplicate group stays, documents
with benchmark passages go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import jobs
from tributary.llm.tables import new_folder, stored

#: Name and function of each stage. A function takes the session, the documents and the tables' folder.
STAGES = [
    ("toxicity", jobs.without_toxic_documents),
    ("line dedup", jobs.without_repeated_lines),
    ("near dedup", jobs.without_near_duplicates),
    ("decontamination", jobs.without_benchmark_passages),
    ("packing", jobs.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the folder; returns the packed pieces."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), folder)
    return docs
