"""Entity names that the ledger rules miss because they are misspelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import norm
from . import rules as R


def tidy(text: Column) -> Column:
    """Lower case, without outer white space and with one space for each inner run of it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def misspelled_entities(lines: DataFrame, register: DataFrame, most_edits: int = 2) -> DataFrame:
    """Entity texts of ``lines(account, entity, amount)`` that equal no known name but are close to one.

    Texts are counted first, so each distinct one is compared once. Texts far from
    every name are given up early, however long they are.
    """
    texts = lines.where(F.col("entity").isNotNull()).groupBy("account", "entity").agg(
        F.count(F.lit(1)).alias("source_rows"), F.sum("amount").alias("amount"))
    facilities = register.agg(F.collect_set("facility_name")).scalar()
    texts = texts.withColumn("known", F.concat(F.array(F.lit(R.METRO_CENTRAL), F.lit(R.METRO_SOUTH)), facilities))
    near = F.transform("known", lambda name: F.struct(
        F.levenshtein(tidy(F.col("entity")), tidy(name), most_edits).alias("edits"), name.alias("name")))
    nearest = F.array_min(F.filter(near, lambda n: n["edits"] >= 0))
    exact = F.exists("known", lambda name: norm(name) == norm("entity"))
    return texts.where(~exact).withColumn("nearest", nearest).where(F.col("nearest").isNotNull()).select(
        "account", "entity", F.col("nearest")["name"].alias("known_name"), "source_rows", "amount")
