"""Periodic runs of words: stretches in which the same passage follows itself at least once.

A run of period ``q`` holds a completed block of ``2^k`` words, aligned to a multiple of its
own length, that comes back ``q`` words later, for the ``k`` with ``2 * 2^k - 1 <= q < 4 * 2^k - 1``.
So each block of each length is a catcher: while words are appended behind it, it compares
itself with the latest ``2^k`` of them at those distances. A hit is the core of a square. Its suffixes are
compared backwards and the words that follow it forwards, and squares of one period that touch
merge into a run. All catchers of one length advance together here, as numpy arrays over the
texts of a batch, so that a text of ``n`` words costs about ``n * log(n)`` steps whatever it holds.

Words have exact numbers. Longer blocks are compared by 64-bit hashes of these, which makes a
false hit as good as impossible (one in about 10^19 comparisons).
"""

from __future__ import annotations

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_rows

LEFT, RIGHT, SPREAD = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of blocks made of two halves each."""
    both = (left ^ (left >> np.uint64(29))) * LEFT + right * RIGHT
    return (both ^ (both >> np.uint64(32))) * SPREAD


def caught(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where blocks of ``size`` words come back: first word, end and distance of each chain of adjacent blocks.

    ``names`` holds the hash of the ``size`` words from each position on.
    """
    blocks, least = names[::size], 2 * size - 1
    ahead = np.concatenate([names, np.zeros(4 * size, np.uint64)])
    if size < 32:
        hits = np.concatenate([
            np.flatnonzero(blocks == ahead[q :: size][: len(blocks)]) + (q - least) * len(blocks) for q in range(least, least + 2 * size)])
    else:
        later = sliding_window_view(ahead[least:], 2 * size)[::size][: len(blocks)]
        block, distance = np.divmod(np.flatnonzero(later == blocks[:, None]), 2 * size)
        hits = np.sort(distance * len(blocks) + block)
    distance, block = np.divmod(hits, len(blocks))
    first = np.flatnonzero(np.r_[True, np.diff(hits) != 1] | (block == 0)) if len(hits) else hits
    last = np.r_[first[1:] - 1, len(hits) - 1] if len(hits) else hits
    return block[first] * size, (block[last] + 1) * size, distance[first] + least


def runs_of(words: np.ndarray, lengths: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in texts that lie one after the other.

    Texts are given longest first, and each ends in a number that occurs nowhere
    else, which ``lengths`` counts in. No run can hold such a number.
    """
    names = joined(words.astype(np.uint64), words.astype(np.uint64))
    ends, size, kept, found = np.cumsum(lengths), 1, [], []
    while True:
        # Texts too short for a square of this size have had their turn.
        texts = int(np.searchsorted(-lengths, -(4 * size - 2), side="left"))
        if not texts:
            break
        names = names[: int(ends[texts - 1])]
        start, end, period = caught(names, size)
        # A chain can grow by less than a block on each side.
        enough = end - start + 2 * size - 2 >= np.maximum(period, shortest - period)
        start, end, period = start[enough], end[enough], period[enough]
        if len(start):
            for step, known in reversed(kept or [(1, names)]):
                while len(grows := np.flatnonzero(start >= step)):
                    at = start[grows] - step
                    grows = grows[known[at] == known[at + period[grows]]]
                    if not len(grows):
                        break
                    start[grows] -= step
                while len(grows := np.flatnonzero(end + period < len(known))):
                    at = end[grows]
                    grows = grows[known[at] == known[at + period[grows]]]
                    if not len(grows):
                        break
                    end[grows] += step
            end += period
            long = end - start >= np.maximum(2 * period, shortest)
            found.append((start[long], end[long], period[long]))
        # Every third size is kept for comparing suffixes; up to seven steps bridge the gaps.
        if size.bit_length() % 3 == 1:
            kept.append((size, names))
        if len(names) <= size:
            break
        names, size = joined(names[:-size], names[size:]), 2 * size
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = (np.concatenate(x) for x in zip(*found))
    # Multiples of a run's period span the same words; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (np.diff(start) != 0) | (np.diff(end) != 0)][: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def found_runs(texts: list[bytes | None], shortest: int) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and each text without the repeats in them."""
    split = [(t or b"").split() for t in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    numbers, unused, parts = {}, count(1), []  # 0 stands behind the last text
    for i in order:
        parts.append(np.fromiter(map(numbers.setdefault, split[i], unused), np.int64, len(split[i])))
        parts.append(np.array([next(unused)]))
    lengths = np.array([len(split[i]) + 1 for i in order], np.int64)
    start, end, period = runs_of(np.concatenate(parts), lengths, shortest) if parts else (np.zeros(0, np.int64),) * 3
    offsets = np.cumsum(lengths) - lengths
    text = np.searchsorted(offsets, start, side="right") - 1
    runs = [[] for _ in texts]
    for at, s, e, q in zip(text.tolist(), (start - offsets[text]).tolist(), (end - offsets[text]).tolist(), period.tolist()):
        runs[order[at]].append({"start": s, "length": e - s, "period": q})
    without = []
    for words, its in zip(split, runs):
        if its:
            repeats = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeats, [r["start"] + r["period"] for r in its], 1)
            np.add.at(repeats, [r["start"] + r["length"] for r in its], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0).tolist()]
        without.append(b" ".join(words))
    return runs, without


def word_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find where a text repeats a passage right after itself.

    Takes ``docs(doc_id, text, ...)`` and returns ``(doc_id, runs, collapsed)`` for
    each row. Words are runs of anything but ASCII white space, compared exactly. A
    run has at least ``shortest`` words and at least two rounds of its smallest
    period, and no word beside it continues it; ``runs`` lists start (numbered from
    0), length and period, by start and then period. ``collapsed`` is the text with
    only the first round of each run, its words joined by one space.

    Texts that are null, empty or blank have no runs and collapse to nothing.
    Repeated rows are kept as they are, and other columns are not read. An empty
    table gives an empty result.
    """

    def make():
        def run(rows: dict) -> dict:
            runs, collapsed = found_runs(rows["text"], shortest)
            return {"doc_id": rows["doc_id"], "runs": runs, "collapsed": collapsed}

        return run

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return map_rows(texts, schema, ["doc_id", "text"], make, rows=200).withColumn("collapsed", F.col("collapsed").cast("string"))
