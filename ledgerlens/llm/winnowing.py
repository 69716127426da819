"""Document fingerprints by winnowing.

Hashes of all runs of ``gram`` characters are taken in order, and of every ``window``
successive hashes the smallest is kept, the rightmost of equal ones. Two texts
that share a passage of at least ``gram + window - 1`` characters therefore share a
kept hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_rows

BASE = np.uint64(0x9E3779B97F4A7C15)


def winnow(text: str, gram: int = 8, window: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The kept 32-bit hashes of a text and the positions of their character runs.

    A text shorter than a gram counts as one gram, one with fewer grams than a window as
    one window, and an empty one keeps nothing.
    """
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(letters):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    # The polynomial hash of 2, 4, 8 ... letters joins two halves; a gram is a sum of such lengths.
    power, size, doubled, rest, hashes, done = BASE, 1, letters + np.uint64(1), min(gram, len(letters)), None, 0
    with np.errstate(over="ignore"):
        while rest:
            if rest & 1:
                part = doubled[done:]
                hashes = part if hashes is None else hashes[: len(part)] * power + part
                done += size
            rest >>= 1
            if rest:
                doubled = doubled[:-size] * power + doubled[size:]
                power, size = power * power, size * 2
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = hashes >> np.uint64(32)
    # With the position inverted below the hash, the smallest number is the rightmost smallest hash.
    lows = hashes << np.uint64(32) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    width, reach = min(window, len(hashes)), 1
    while 2 * reach <= width:
        lows, reach = np.minimum(lows[:-reach], lows[reach:]), 2 * reach
    if width > reach:
        lows = np.minimum(lows[: reach - width], lows[width - reach :])
    kept = lows[np.r_[True, lows[1:] != lows[:-1]]]
    return (kept >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of kept hashes that two texts have in common; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def document_fingerprints(docs: DataFrame, gram: int = 8, window: int = 16) -> DataFrame:
    """``(doc_id, hashes, positions)`` for each row of ``docs(doc_id, text)``; a null text counts as empty."""

    def make():
        def run(rows):
            found = [winnow(t or "", gram, window) for t in rows["text"]]
            return {"doc_id": rows["doc_id"], "hashes": [h for h, _ in found], "positions": [p for _, p in found]}

        return run

    return map_rows(docs, "doc_id long, hashes array<long>, positions array<long>", ["doc_id", "text"], make)


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal ``docs(doc_id, text)`` into runs of consecutive documents, each run followed by the next one's first.

    Adds ``part`` and ``guest``; a row with ``guest`` is only there to be looked at. The
    last run is followed by the first document of all. Only the texts' first
    shuffle moves them; cut points come from the ids alone, and the driver sees a few
    numbers per part.
    """
    levels = max(1, parts - 1).bit_length()
    ids = docs.select("doc_id").where("doc_id is not null")
    cuts = ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    cuts = sorted({int(c) for c in cuts})
    cuts += [(1 << 63) - 1] * ((1 << levels) - 1 - len(cuts))
    # Binary search for the number of cuts at or below the id.
    table = F.array(*map(F.lit, cuts))
    part = F.aggregate(
        F.array(*[F.lit(1 << k) for k in reversed(range(levels))]), F.lit(0),
        lambda at, step: at + F.when(F.get(table, at + step - 1) <= F.col("doc_id"), step).otherwise(0),
    )
    firsts = ids.select("doc_id", part.alias("part")).groupBy("part").agg(F.min("doc_id").alias("first")).collect()
    firsts = sorted((r["part"], r["first"]) for r in firsts)
    hosts = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    hosts = docs.sparkSession.createDataFrame(hosts, "doc_id long, host int")
    visits = F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")), F.struct(F.col("host").alias("part"), F.lit(True).alias("guest")))
    placed = docs.join(F.broadcast(hosts), "doc_id", "left").select("doc_id", "text", F.explode(visits).alias("at"))
    return placed.select("doc_id", "text", "at.*").where("part is not null")


def edited_likeness(docs: DataFrame, gram: int = 8, window: int = 16, parts: int | None = None) -> DataFrame:
    """Compare each document's fingerprint with that of an edited copy and of the next document.

    Takes ``docs(doc_id, text)``. The copy's last quarter, rounded down, is replaced by as
    many characters from the beginning of the document with the next higher
    ``doc_id``, or all of it if it is shorter; the first follows the last.
    Returns per row ``doc_id``, ``n_chars``, the ``edited`` text, the two fingerprints as
    hexadecimal text, eight digits per kept hash, the ``positions`` in the text of the first
    one's hashes, and the likenesses. A null text
    counts as empty. Rows with equal ``doc_id`` follow each other; rows without one
    come first and never follow the last. An empty table gives no rows.
    """
    parts = parts or max(1, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, before = [], None
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text, part, guest = (batch.column(c)[i].as_py() for c in range(4))
                text = text or ""
                marks, positions = winnow(text, gram, window)
                if before and before[2] == part:
                    last_id, last, _, last_marks, last_positions = before
                    tail = len(last) // 4
                    edited = last[: len(last) - tail] + text[:tail]
                    changed = winnow(edited, gram, window)[0]
                    rows.append((last_id, len(last), edited, last_marks.astype(">u4").tobytes().hex(), changed.astype(">u4").tobytes().hex(), last_positions, likeness(last_marks, changed), likeness(last_marks, marks)))
                before = None if guest else (doc_id, text, part, marks, positions)
                if len(rows) == 500:
                    yield _compared(rows)
                    rows = []
        yield _compared(rows)

    ordered = with_next(docs.select("doc_id", "text"), parts).repartition("part").sortWithinPartitions("part", "guest", "doc_id")
    return ordered.mapInArrow(compare, ", ".join(f"{n} {t}" for n, t in COMPARED))


COMPARED = [("doc_id", "long"), ("n_chars", "long"), ("edited", "string"), ("fingerprint", "string"), ("edited_fingerprint", "string"), ("positions", "array<long>"), ("near_edited", "double"), ("near_next", "double")]


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}
    columns = list(zip(*rows)) if rows else [[]] * len(COMPARED)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, COMPARED)], names=[n for n, _ in COMPARED])
