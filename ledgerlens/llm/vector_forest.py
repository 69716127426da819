"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives a vector a long string of bits, the sides of random planes on which
it lies, and keeps the vectors sorted by it. Vectors with a common prefix of any
length then lie side by side. A query begins with the longest prefixes that match
anything and shortens them in all trees at once, so every step adds candidates. It
stops when a vector as near as the worst one it would return has probably been seen.

Nearness is the inner product, which grows with a vector's length, while hashes only tell
angles. So vectors are hashed with one more component that makes all of them as long as
the longest, and queries with a zero there: the angle then orders vectors as the inner product does.
The few longest vectors of a block are candidates of every query, or one of them could make
all others look alike.

Every block of vectors has a forest of its own, and every block of queries visits
each of them, so a task's memory is bounded whatever vectors are common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 32


class PrefixForest:
    """The sorted hash strings of one block of vectors, in several trees."""

    def __init__(self, vectors: np.ndarray, trees: int = 32, seed: int = 7):
        self.vectors, self.trees = vectors, trees
        squares = np.einsum("ij,ij->i", vectors, vectors)
        most = np.partition(squares, -1 - len(squares) // 64)[-1 - len(squares) // 64]
        self.long, self.longest = squares > most, np.sqrt(most)
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * HASH_BITS))
        codes = self.hashes(vectors, np.sqrt(np.maximum(0, most - squares)))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray, added: np.ndarray) -> np.ndarray:
        """One hash string per tree and vector with its added component, as a number whose top bit is the first."""
        weights = np.int64(1) << np.arange(HASH_BITS - 1, -1, -1)
        codes = np.empty((self.trees, len(vectors)), np.int64)
        for at in range(0, len(vectors), 2048):
            heights = vectors[at : at + 2048] @ self.planes[:-1] + added[at : at + 2048, None] * self.planes[-1]
            sides = (heights > 0).reshape(-1, self.trees, HASH_BITS)
            codes[:, at : at + 2048] = (sides @ weights).T
        return codes

    def search(self, queries: np.ndarray, count: int, recall: float = 0.92) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, candidates that hold about ``recall`` or more of its ``count`` nearest, and their scores."""
        codes = self.hashes(queries, np.zeros(len(queries)))
        # Where each prefix of each query begins and ends in each tree.
        begin, end = (np.empty((HASH_BITS + 1, self.trees, len(queries)), np.int64) for _ in range(2))
        for length in range(HASH_BITS + 1):
            rest = (1 << (HASH_BITS - length)) - 1
            for tree in range(self.trees):
                begin[length, tree] = np.searchsorted(self.codes[tree], codes[tree] & ~rest)
                end[length, tree] = np.searchsorted(self.codes[tree], codes[tree] | rest, side="right")
        matches = (end - begin).sum(axis=1)
        found = []
        for i, query in enumerate(queries):
            norm = np.sqrt(query @ query)
            length = int(np.flatnonzero(matches[:, i] >= min(8 * count, matches[0, i])).max())
            while True:
                seen = self.long.copy()
                for tree in range(self.trees):
                    seen[self.order[tree, begin[length, tree, i] : end[length, tree, i]]] = True
                rows = np.flatnonzero(seen)
                scores = np.einsum("ij,j->i", self.vectors[rows], query)
                if not length:
                    break
                if len(rows) >= count:
                    best = np.argpartition(-scores, count - 1)[:count]
                    cosine = np.clip(scores[best].min() / (self.longest * norm), -1, 1)
                    same_side = 1 - np.arccos(cosine) / np.pi
                    if (1 - same_side**length) ** self.trees <= 1 - recall:
                        break
                length -= 1
            found.append((rows, scores))
        return found


def usable_vector(vector: Column) -> Column:
    """Whether a vector can be compared: not null, no null or non-finite component, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, queries: Column, count: int = 20, trees: int = 32, block: int = 16_384, query_block: int = 4_096
) -> DataFrame:
    """The ``count`` nearest of ``vectors(vec_id, embedding)`` for each row that ``queries`` selects.

    Nearness is the inner product, in double precision; of equally near vectors the one with
    the smaller ``vec_id`` comes first. A row is not its own neighbour, nor are rows with
    the same ``vec_id``. Returns ``(query_id, rank, vec_id, score)``, with fewer rows
    for a query if there are fewer candidates. Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without ``vec_id``, and vectors of
    different lengths are never compared. An empty table gives no rows.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & usable_vector(F.col("embedding")))
    usable = usable.select("vec_id", "embedding", F.size("embedding").alias("size"), queries.alias("asked"))
    total = usable.agg(F.count("*").alias("rows"), F.coalesce(F.count_if("asked"), F.lit(0)).alias("queries")).first()
    shards, groups = -(-total["rows"] // block) or 1, -(-total["queries"] // query_block) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Put each row in one block by its id, to meet every block of the other side."""
        df = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).select("size", "shard", "group", "vec_id", "embedding")

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = rows["vec_id"].to_numpy()
        forest = PrefixForest(np.stack(rows["embedding"]).astype(np.float64), trees)
        results = []
        query_ids, query_vectors = asked["vec_id"].to_numpy(), np.stack(asked["embedding"]).astype(np.float64)
        for at in range(0, len(asked), 512):
            for query_id, (found, scores) in zip(query_ids[at : at + 512], forest.search(query_vectors[at : at + 512], count + 1)):
                found, scores = found[ids[found] != query_id], scores[ids[found] != query_id]
                if len(found) > count:  # all ties with the last place stay until they are put in order
                    near = scores >= np.partition(scores, -count)[-count]
                    found, scores = found[near], scores[near]
                best = np.lexsort((ids[found], -scores))[:count]
                results.append((np.full(len(best), query_id), ids[found[best]], scores[best]))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*results))
        return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    keys = ["size", "shard", "group"]
    candidates = dealt(usable, "shard", shards, "group", groups).groupBy(keys)
    found = candidates.cogroup(dealt(usable.where("asked"), "group", groups, "shard", shards).groupBy(keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
