"""The few combinations of labels behind a change from one period to another."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_drivers(rows: DataFrame, dims: list[str], now: Column, amount: str, share: float) -> DataFrame:
    """Combinations of ``dims`` whose amount changed by at least ``share`` of the whole earlier amount.

    ``rows`` are those of both periods; ``now`` tells the later one. A combination fixes some
    dimensions and leaves the others open (null in the result; ``fixed_by`` tells them from fixed nulls).

    The first dimension should have the most values. Its rises and its falls bound the change of
    every combination that fixes it, as a part can change by no more than all rises or all falls
    together. Values with both below the threshold are therefore left out before the
    combinations are counted, and no row of the result is lost.
    """
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col(amount))), F.lit(0.0))
    cells = rows.groupBy(*dims).agg(total(now).alias("now"), total(~now).alias("before"))
    least = F.abs(F.coalesce(cells.agg(F.sum("before")).scalar(), F.lit(0.0))) * share
    change, first = F.col("now") - F.col("before"), dims[0]
    whole = Window.partitionBy(first)
    rises, falls = (F.sum(F.greatest(c, F.lit(0.0))).over(whole) for c in (change, -change))
    # A hair more than the bound, for sums that are rounded in another order.
    likely = cells.withColumn("bound", F.greatest(rises, falls) * (1 + 1e-9)).where(F.col("bound") >= least)

    def counted(cells: DataFrame, fixed: list[tuple[str, ...]]) -> DataFrame:
        named = F.concat_ws("+", *[F.when(F.grouping(d) == 0, d) for d in dims])
        sets = cells.groupingSets([[F.col(d) for d in f] for f in fixed], *dims)
        return sets.agg(named.alias("fixed_by"), F.sum("now").alias("now"), F.sum("before").alias("before"))

    fixed = [f for n in range(1, len(dims) + 1) for f in combinations(dims, n)]
    found = counted(likely, [f for f in fixed if first in f]).unionByName(counted(cells, [f for f in fixed if first not in f]))
    return found.withColumn("change", change).where(F.abs("change") >= least)
