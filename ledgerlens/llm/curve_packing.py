"""Training sequences of neighbouring documents, along a space-filling curve.

Each document becomes a vector of hashed token counts, projected to four
dimensions. Its place on a Hilbert curve through that space is its sort key, so
documents with similar vocabulary lie close together. The sorted ids are then
cut into sequences one after the other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_rows, saved
from .token_ids import word_encoder

BUCKETS, DIMENSIONS, BITS = 4096, 4, 10


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each point on the Hilbert curve; coordinates are below ``2**bits``.

    Works from the coarsest cell to the finest. In each cell the curve is
    mirrored or has two axes swapped, which is undone for the finer bits; the Gray
    code of the corner then gives the next digits of the key.
    """
    axes = [c.astype(np.int64) for c in points.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> level) & 1)
    return key


def document_points(ids: list[np.ndarray]) -> np.ndarray:
    """Each document's hashed token counts, projected to a few dimensions of ``BITS`` bits."""
    directions = np.random.default_rng(0).choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))
    points = np.zeros((len(ids), DIMENSIONS))
    for row, tokens in enumerate(ids):
        counts = np.sqrt(np.bincount((tokens * 2654435761 >> 7) % BUCKETS, minlength=BUCKETS))
        points[row] = counts @ directions / max(1e-9, np.sqrt(counts @ counts))
    # The projections spread about as a standard normal does.
    return np.clip((points + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


class Packer:
    """Cuts a stream of documents into sequences and yields one row per piece."""

    def __init__(self, length: int, first: int, with_ids: bool = False):
        self.length, self.sequence, self.open, self.filled, self.with_ids = length, first, [], 0, with_ids

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        offset, rows = 0, []
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, offset, *([ids] if self.with_ids else [])))
            offset += len(ids) // 4
        self.sequence += 1
        return rows

    def add(self, doc_id: int | None, ids: bytes) -> list[tuple]:
        """Rows of the sequences that this document completes."""
        rows, at, total = [], 0, len(ids) // 4
        while at < total:
            size = min(total - at, self.length - self.filled)
            self.open.append((doc_id, at, ids[4 * at : 4 * (at + size)], total))
            at, self.filled = at + size, self.filled + size
            if self.filled == self.length:
                rows += self._close(self.open)
                self.open, self.filled = [], 0
        return rows

    def finish(self) -> list[tuple]:
        """Rows of what is left, cut to lengths that are powers of two and so need no padding."""
        rows = []
        while self.filled:
            size = 1 << (self.filled.bit_length() - 1)
            pieces, room = [], size
            while room:
                doc_id, start, ids, total = self.open.pop(0)
                if len(ids) // 4 > room:
                    self.open.insert(0, (doc_id, start + room, ids[4 * room :], total))
                    ids = ids[: 4 * room]
                pieces.append((doc_id, start, ids, total))
                room -= len(ids) // 4
            rows += self._close(pieces)
            self.filled -= size
        return rows


PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def packed_sequences(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of ``length`` tokens without padding.

    Returns one row per piece of a document: its ``doc_id``, ``start`` in the
    document, ``length``, the ``ids_crc32`` of its ids, the document's
    ``doc_tokens``, the ``sequence_id`` and the ``offset`` there, and ``with_ids`` the piece's
    ``ids`` as little-endian 32-bit integers. ``end_id`` follows
    each document, so a null or empty text is one token. Each id lies in exactly
    one piece. Equal documents are neighbours, and repeated rows are packed each
    time. What is left at the end of a partition becomes shorter sequences whose
    lengths are powers of two. ``tokenizer`` is the path of a tokenizers file
    that every executor can read. An empty table gives no rows.
    """

    def make():
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()

        def encode(rows):
            ids = [i + end for i in encoder.encode(rows["text"])]
            points = document_points([np.frombuffer(i, "<u4").astype(np.int64) for i in ids])
            return {"doc_id": rows["doc_id"], "place": pa.array(hilbert_key(points)), "ids": ids}

        return encode

    encoded = map_rows(docs, "doc_id long, place long, ids binary", ["doc_id", "text"], make)
    encoded = saved(encoded, "packing", compression="zstd")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, TaskContext.get().partitionId() << 40, with_ids)
        rows = []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), batch.column(1)):
                rows += packer.add(doc_id.as_py(), ids.as_py())
                if len(rows) > 10_000:
                    yield _pieces(rows, with_ids)
                    rows = []
        yield _pieces(rows + packer.finish(), with_ids)

    along = encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return along.select("doc_id", "ids").mapInArrow(pack, ", ".join([f"{c} long" for c in PIECES] + ["ids binary"] * with_ids))


def _pieces(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    names = PIECES + ["ids"] * with_ids
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names)
