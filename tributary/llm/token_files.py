"""Token ids of a corpus as flat binary files that training jobs map into memory.

A corpus is a folder of shards in ascending order of ``doc_id``, and an index table:

- ``<name>.ids``: the token ids of the shard's documents, one after another, as little-endian unsigned
  integers of 16 or 32 bits, whichever holds the vocabulary;
- ``<name>.offsets``: little-endian unsigned 64-bit integers, where each document begins in the ids
  file, and the end of the last one;
- ``<name>.documents``: the documents' ids as little-endian signed 64-bit integers;
- ``index``: a Parquet table with each shard's number, file name, width of an id in bytes, documents,
  documents without an id (these come first), tokens, and ``base``, the number of token ids in all
  shards before it.

A task that runs again writes files with new names; the index names the files of the attempt whose
result Spark kept, so files of lost or doubled attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tokens import shared_encoder

_SHARD = "shard int, name string, width int, documents bigint, without_id bigint, tokens bigint"

_READ_DOCUMENTS = 256


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; local files are mapped into memory when read."""
    local, path = fs.LocalFileSystem(use_mmap=True), folder
    if "://" in folder or folder.startswith("file:"):
        system, path = fs.FileSystem.from_uri(folder)
        if not isinstance(system, fs.LocalFileSystem):
            return system, path
    return local, path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shards: int | None = None) -> DataFrame:
    """Encode all texts and write them as token files under ``folder``; returns the index table.

    ``tokenizer`` is the tokenizer's JSON text. Every document ends with ``end_id``, so a null or empty
    text is that id alone. Documents are in order of ``doc_id``, nulls first; rows with equal ids are in
    order of their text. An empty table gives an index without rows. ``shards`` is Spark's number of
    shuffle partitions unless given.
    """
    spark = docs.sparkSession
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    columns = [c.split()[0] for c in _SHARD.split(", ")]

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, system, root, name = shared_encoder(tokenizer), None, "", ""
        ends, doc_ids, without_id = [0], [], 0
        for batch in batches:
            if system is None:
                shard = TaskContext.get().partitionId()
                name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
                system, root = _open_folder(folder)
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}.ids")
            for ids in encoder.documents(batch["text"], end_id):
                out.write(ids.tobytes())
                ends.append(ends[-1] + len(ids))
            without_id += int(batch["doc_id"].isna().sum())
            doc_ids.append(batch["doc_id"].fillna(0).to_numpy("<i8"))
        if system is not None:
            out.close()
            for kind, values in (("offsets", np.array(ends, "<u8")), ("documents", np.concatenate(doc_ids))):
                with system.open_output_stream(f"{root}/{name}.{kind}") as f:
                    f.write(values.tobytes())
            yield pd.DataFrame([(shard, name, encoder.type.itemsize, len(ends) - 1, without_id, ends[-1])], columns=columns)

    ordered = docs.select("doc_id", "text").repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(write, _SHARD).write.parquet(f"{folder}/shards")
    written = spark.read.schema(_SHARD).parquet(f"{folder}/shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    written.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).write.parquet(f"{folder}/index")
    return token_index(spark, folder)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index table of the token files under ``folder``."""
    return spark.read.schema(f"{_SHARD}, base bigint").parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the token files under ``folder``.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, the document's token
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _open_folder(folder)

        def values(name: str, kind: str) -> np.ndarray:
            with system.open_input_file(f"{root}/{name}") as f:
                return np.frombuffer(f.read_buffer(), kind)

        for shard in (row for batch in batches for row in batch.itertuples()):
            offsets = values(f"{shard.name}.offsets", "<u8").astype(np.int64)
            doc_ids = pd.Series(values(f"{shard.name}.documents", "<i8"), dtype="Int64")
            doc_ids[: shard.without_id] = pd.NA
            with system.open_input_file(f"{root}/{shard.name}.ids") as f:
                for i in range(0, shard.documents, _READ_DOCUMENTS):
                    part = offsets[i : i + _READ_DOCUMENTS + 1]
                    f.seek(part[0] * shard.width)
                    ids = np.frombuffer(f.read_buffer((part[-1] - part[0]) * shard.width), f"<u{shard.width}")
                    each = [d.astype("<u4").tobytes() for d in np.split(ids, part[1:-1] - part[0])]
                    yield pd.DataFrame(
                        {"doc_id": doc_ids[i : i + _READ_DOCUMENTS].array, "start": shard.base + part[:-1], "ids": each}
                    )

    index = token_index(spark, folder)
    each_alone = index.repartitionByRange(max(1, index.count()), "shard")
    return each_alone.mapInPandas(read, "doc_id bigint, start bigint, ids binary")
