"""The reporting star: series dimension, fact, key checks and lookups.

The dimension holds one row per distinct label set (series id, account,
group, series) that occurs in the ledger, with display sort keys. Because the
warehouse rules are independent per column, one series id can carry several
label sets; such ids are reported, and lookups treat them as blank members
instead of multiplying facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates as D
from . import rules as R

LABELS = ["series_id", "account", "series_group", "series"]
SORT_KEYS = ["account_sort", "group_sort", "series_sort"]


def _position(order: Column, label: Column) -> Column:
    """1-based position of ``label`` in ``order``; 99 when absent or NULL."""
    return F.coalesce(F.nullif(F.array_position(order, label), F.lit(0)), F.lit(R.UNLISTED_SORT)).cast("long")


def series_order(register: DataFrame) -> Column:
    """Series display list: fixed head, the facility labels by series id, then the tail."""
    labels = register.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("series_id", "series_label"))), lambda s: s["series_label"])
    ).scalar()
    return F.concat(
        F.array(*[F.lit(x) for x in R.SERIES_ORDER_HEAD]),
        F.coalesce(labels, F.array().cast("array<string>")),
        F.array(*[F.lit(x) for x in R.SERIES_ORDER_TAIL]),
    )


def label_sort_columns(columns: list[str], register: DataFrame) -> dict[str, Column]:
    """Sort-key expressions for the hierarchy label columns among ``columns`` (99 when unlisted)."""
    keys = {}
    if "account" in columns:
        keys["account_sort"] = _position(F.array(*[F.lit(x) for x in R.ACCOUNT_ORDER]), F.col("account"))
    if "series_group" in columns:
        keys["group_sort"] = _position(F.array(*[F.lit(x) for x in R.GROUP_ORDER]), F.col("series_group"))
    if "series" in columns:
        keys["series_sort"] = _position(series_order(register), F.col("series"))
    return keys


def with_sort_keys(df: DataFrame, register: DataFrame) -> DataFrame:
    """Rank account, group and series labels by the display lists; unlisted labels get 99."""
    return df.withColumns(label_sort_columns(["account", "series_group", "series"], register))


def label_sort_keys(dim: DataFrame) -> DataFrame:
    """One row per hierarchy level and label of the dimension with its display position."""
    parts = [dim.select(F.lit(level).alias("level"), F.col(label).alias("label"), F.col(key).alias("sort"))
             for level, label, key in [("account", "account", "account_sort"), ("group", "series_group", "group_sort"),
                                       ("series", "series", "series_sort")]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def label_sets(ledger: DataFrame, selected: Column | None = None) -> DataFrame:
    """Distinct label sets with a flag for whether any AC row carries them (NULLs group together).

    With ``selected``, only rows that it admits can set the flag.
    """
    actual = F.col("scenario") == "AC"
    return ledger.groupBy(*LABELS).agg(
        F.max(F.when(actual if selected is None else actual & selected, 1).otherwise(0)).cast("int").alias("actuals_exist"))


def series_dim(ledger: DataFrame, register: DataFrame) -> DataFrame:
    return with_sort_keys(label_sets(ledger).drop("actuals_exist"), register).select(LABELS + SORT_KEYS)


def key_violations(dim: DataFrame) -> DataFrame:
    """Series ids that are NULL or carry more than one label set."""
    return (dim.groupBy("series_id").agg(F.count(F.lit(1)).alias("label_sets"))
            .where(F.col("series_id").isNull() | (F.col("label_sets") > 1)))


def fact(ledger: DataFrame) -> DataFrame:
    """The ledger without its three labels, not re-aggregated."""
    return ledger.select("scenario", "period", "series_id", "value")


def unique_members(dim: DataFrame) -> DataFrame:
    """Dimension rows whose series id has exactly one label set."""
    cols = ["account", "series_group", "series"] + SORT_KEYS
    return (dim.where(F.col("series_id").isNotNull()).groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in cols])
            .where(F.col("_n") == 1).drop("_n"))


def star(ledger: DataFrame, dim: DataFrame, fy_start_month: int = R.FY_START_MONTH) -> DataFrame:
    """Attach labels, sort keys and year labels to every dated fact, never multiplying or losing one."""
    facts = fact(ledger.where(F.col("period").isNotNull()))
    members = unique_members(dim)
    out = facts.join(members, "series_id", "left")
    return out.select(
        "scenario", "period", "series_id", "value", "account", "series_group", "series", *SORT_KEYS,
        D.year_label(F.col("period"), "CY").alias("cy"),
        D.year_label(F.col("period"), "FY", fy_start_month).alias("fy"),
    )
