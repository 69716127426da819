"""Token-id files: the ids of a corpus, in document order, as Simple-8b blocks.

A store is a Parquet table of blocks. A block holds the ids of consecutive
documents as Simple-8b words, with each document's id and number of tokens,
so any block decodes on its own. Files follow each other in ascending ``doc_id``:
``part`` numbers the file, ``block`` the block in it, and ``start`` counts the ids
before the block within its part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .simple8b import pack, unpack
from .token_ids import word_encoder

BLOCKS = pa.schema([
    ("part", pa.int64()), ("block", pa.int64()), ("start", pa.int64()), ("ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("words", pa.binary()),
])
BLOCK_DDL = "part long, block long, start long, ids long, doc_ids array<long>, lengths array<long>, words binary"


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, block_ids: int = 1 << 16) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids to ``folder``, which must be new.

    ``tokenizer`` is the path of a tokenizers file that every executor can read.
    ``end_id`` is added after each document. A null text counts as empty; rows
    without ``doc_id`` come first. A block ends with the document that fills it.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        block = start = held = 0
        doc_ids, parts = [], []

        def flush():
            nonlocal block, start, held, doc_ids, parts
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = {"part": part, "block": block, "start": start, "ids": len(ids), "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in parts], "words": pack(ids).astype("<u8").tobytes()}
            block, start, held, doc_ids, parts = block + 1, start + len(ids), 0, [], []
            return pa.RecordBatch.from_pylist([row], BLOCKS)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    held += len(parts[-1]) // 4
                    if held >= block_ids:
                        yield flush()
        if parts:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_DDL).write.option("compression", "zstd").parquet(folder)


def stored_documents(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Every document of a store, read from its files.

    Returns ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens``, the
    ``ids_crc32`` and the ``ids`` as little-endian 32-bit integers, null without ``with_ids``.
    """
    blocks = spark.read.schema(BLOCK_DDL).parquet(folder)
    # One row per part, so the single window is as small as the list of files.
    parts = blocks.groupBy("part").agg(F.sum("ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, words = (batch.column(i)[row].as_py() for i in range(4))
                ids = unpack(np.frombuffer(words, "<u8")).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                pieces = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array([zlib.crc32(p) for p in pieces], pa.int64()), pa.array(pieces if with_ids else [None] * len(pieces), pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    placed = blocks.join(F.broadcast(parts), "part").select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "lengths", "words")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
