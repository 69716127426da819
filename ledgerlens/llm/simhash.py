"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's bit is set where more than half of the document's shingle
hashes have it set, so similar texts differ in few bits. Fingerprints within
``max_bits`` of each other are linked, and linked documents form groups.

Links are found in a small space that bounds the bit distance from below. A
fingerprint is cut into 32 segments of two bits, and each segment is replaced
by its number of set bits. One changed bit changes one count by one, so the
Manhattan distance of the counts never exceeds the bit distance. The counts are
dealt into ``max_bits + 2`` blocks of coordinates; ``max_bits`` changes leave at
least two blocks as they are, hence linked fingerprints share a grid cell in
one of the pairs of blocks. Inside a cell, Manhattan distance rules out most
candidates and the bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .tables import map_rows, saved

SEED = 42
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text, as a signed integer; zero if it has no words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    shorter than one shingle counts as one.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    last = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, bits)`` for each row of ``docs(doc_id, text)``."""

    def make():
        return lambda rows: {"doc_id": rows["doc_id"], "bits": [fingerprint(t, shingle) for t in rows["text"]]}

    return map_rows(docs, "doc_id long, bits long", ["doc_id", "text"], make)


def segment_counts(bits: Column) -> Column:
    """Set bits per two-bit segment, written so that counts 0, 1, 2 become 00, 01, 11.

    The number of bits in which two such codes differ is the Manhattan distance of
    their counts.
    """
    high = F.shiftrightunsigned(bits, 1)
    some, two = bits.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS)), bits.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(two, 1))


def block_masks(max_bits: int) -> list[int]:
    """For each pair of coordinate blocks, the mask of its bits in a code of counts."""
    blocks = np.array_split(np.arange(32), max_bits + 2)
    masks = [sum(3 << (2 * int(i)) for i in block) for block in blocks]
    return [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(masks, 2)]


def linked_in_cells(cell: np.ndarray, bits: np.ndarray, code: np.ndarray, node: np.ndarray, max_bits: int):
    """Links between the members of each cell; rows must be sorted by cell.

    All links of a small cell are returned. In a large one each member that is
    reached is set aside at once, so a group of thousands of near copies gives a
    tree of links that connects it, not all of its pairs.
    """
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(cell)])
    small = np.repeat(sizes <= 64, sizes)
    close = lambda a, b: (np.bitwise_count(code[a] ^ code[b]) <= max_bits) & (np.bitwise_count(bits[a] ^ bits[b]) <= max_bits)
    found = []
    for lag in range(1, min(64, int(sizes.max(initial=1)))):
        left = np.flatnonzero((cell[:-lag] == cell[lag:]) & small[lag:])
        if not len(left):
            break
        left = left[close(left, left + lag)]
        found.append((node[left], node[left + lag]))
    for start, size in zip(starts[sizes > 64].tolist(), sizes[sizes > 64].tolist()):
        waiting, reached = np.arange(start, start + size), []
        while len(waiting):
            if not reached:
                reached, waiting = [waiting[0]], waiting[1:]
            at = reached.pop()
            near = close(at, waiting)
            if near.any():
                new = waiting[near]
                found.append((np.full(len(new), node[at]), node[new]))
                reached.extend(new.tolist())
                waiting = waiting[~near]
    return [np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ()))]


def fingerprint_links(marks: DataFrame, max_bits: int = 4, cell_rows: int = 30_000) -> DataFrame:
    """Links ``(u, v)`` that connect all of ``marks(node, bits)`` within ``max_bits`` of each other.

    ``bits`` must be distinct. Cells of more than ``cell_rows`` fingerprints are cut
    into blocks, and every two blocks meet in a task of their own, so no task
    holds more than twice that many and no link is lost.
    """
    code = segment_counts(F.col("bits"))
    cells = marks.select("node", "bits", code.alias("code")).select(
        "node", "bits", "code",
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(max_bits))])).alias("cell"),
    )
    crowded = cells.groupBy("cell").count().where(F.col("count") > cell_rows).select("cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.xxhash64("cell", F.least(own, j), F.greatest(own, j)))
    cells = cells.join(crowded, "cell", "left").withColumn(
        "cell", F.explode(F.when(F.col("blocks") > 1, meets).otherwise(F.array("cell")))
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b.column(i).to_numpy() for i in range(4)] for b in batches]
        if not parts:
            return
        cell, bits, code, node = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(cell, kind="stable")
        u, v = linked_in_cells(cell[order], bits[order], code[order], node[order], max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    return cells.select("cell", "bits", "code", "node").repartition("cell").mapInArrow(links, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``docs(doc_id, text, ...)`` and returns ``(doc_id, bits, component_id)`` per
    row, where ``component_id`` is the smallest ``doc_id`` of the group, the
    document itself included. Texts that are null, empty or blank have
    fingerprint zero and are grouped like any other. Rows that repeat a
    ``doc_id`` share its group if their texts do. A row without ``doc_id`` joins a
    group but never names it. Other columns are not read. An empty table
    gives an empty result.
    """
    marks = saved(fingerprints(docs, shingle), "fingerprints")
    # Equal fingerprints are one node, named by its smallest document.
    nodes = marks.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "bits", "left").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each group, the one with the smallest ``doc_id``; rows without one stay.

    Of rows that repeat this ``doc_id``, the one with the smallest hash of its text stays.
    """
    # Rows are grouped by the place where they lie, as a doc_id may stand for several texts. They keep
    # their columns to themselves, so no name of theirs can clash with ours.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = saved(docs.select(row, F.monotonically_increasing_id().alias("place")), "placed_documents")
    named = rows.where("row.doc_id is not null")
    groups = near_duplicates(named.select(F.col("place").alias("doc_id"), F.col("row.text").alias("text")), shingle, max_bits)
    order = named.select("place", F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text"), "place").alias("order"))
    members = order.join(groups.select(F.col("doc_id").alias("place"), "component_id"), "place")
    first = members.groupBy("component_id").agg(F.min("order").alias("first"))
    gone = members.join(first, "component_id").where("order != first").select("place")
    return rows.join(gone, "place", "left_anti").select("row.*")
