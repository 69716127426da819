"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import replace_table, run_folder


def _saved(df: DataFrame) -> DataFrame:
    return replace_table(df, run_folder(df.sparkSession, "components"))


def _closest(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(u, v)`` the smallest node that it can reach.

    Links have no direction; nulls and links of a node to itself are ignored.
    Returns ``(node, component)`` with one row per linked node.

    Each round hangs larger neighbours on a node's smallest neighbour, and then
    smaller ones, which halves the paths, until every node hangs on its smallest
    one directly. Rounds are few (logarithmic in the longest path), and each
    one's links are written to shared storage. Nothing is gathered on the driver
    but one count a round.
    """
    links = links.select("u", "v").where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links = _saved(links.distinct())
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_closest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u != v").distinct()
        # Every link now runs from a larger node to a smaller one.
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(low, "u")
            .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("x"))
            .select("x.*").where("u != v").distinct()
        )
        small = _saved(small)
        # Finished once no node has two parents and no parent has one itself.
        parents = small.select(F.col("v").alias("u")).distinct()
        several = small.groupBy("u").count().where("count > 1").select("u")
        if several.unionByName(small.join(parents, "u", "left_semi").select("u")).isEmpty():
            break
        links = small
    return small.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        small.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
