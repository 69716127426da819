"""Turn raw documents into training sequences, in five stages.

Each stage takes the documents that the one before it kept. Stages are written as Parquet
to shared storage in between, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.curve_packing import packed_sequences
from ledgerlens.llm.language_id import context_trees, has_letter, language, training_texts
from ledgerlens.llm.personal_data import without_personal_data
from ledgerlens.llm.queries import tokenizer_file
from ledgerlens.llm.simhash import without_near_duplicates
from ledgerlens.llm.tables import read_table, saved
from ledgerlens.llm.toxicity import toxicity, toxicity_weights


def in_known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without a letter, for which no language can be told.

    A text in a language that the corpus does not name counts as the nearest one it names, and stays.
    """
    trees = context_trees(training_texts(docs))
    if not trees.languages:
        return docs.where(has_letter(F.col("text")))
    return docs.where(language(F.col("text"), trees)["lang_pred"] != "und")


def not_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as the labelled ones among them teach; none if none is labelled."""
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    weights = toxicity_weights(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity(F.col("text"), weights) < 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs, shingle=4, max_bits=4)


def anonymous(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put placeholders where texts hold personal data."""
    return without_personal_data(docs)


def sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens, similar documents together; each piece holds its token ids."""
    return packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"), 1024, 0, with_ids=True)


STAGES = [
    ("language", in_known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("personal data", anonymous),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
