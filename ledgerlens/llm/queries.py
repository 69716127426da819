"""Jobs over the tables in one folder: each applies an operator to its whole table.

Paths of tokenizer files default to the folder that ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import run_folder
from .bpe import encoded_and_decoded
from .curve_packing import packed_sequences
from .language_id import context_trees, language, training_texts
from .page_text import page_texts
from .personal_data import BASE_KINDS, listed, personal_data
from .simhash import near_duplicates
from .source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from .tables import read_table
from .token_store import stored_documents, write_tokens
from .toxicity import toxicity, toxicity_weights
from .vector_forest import nearest_vectors
from .winnowing import edited_likeness


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int):
    """Which of several equal parts of the corpus a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, base, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def curve_packed_sequences(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens, similar documents together."""
    return packed_sequences(read_table(spark, base, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), 1024, 0)


def bpe_round_trip(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare encoders."""
    found = encoded_and_decoded(read_table(spark, base, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    return found.select(
        "doc_id", F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of the corpus; the rest is held out."""
    docs = read_table(spark, base, "documents")
    trees = context_trees(training_texts(docs.where(fold(3) != 1)))
    return docs.select("doc_id", (fold(3) == 1).alias("held_out"), language(F.col("text"), trees).alias("found")).select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels; the rest is held out."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    labelled = docs.select("doc_id", "text").where(fold(5) != 0).join(labels.select("doc_id", "toxic"), "doc_id")
    found = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity(F.col("text"), toxicity_weights(labelled)).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = personal_data(read_table(spark, base, "documents")).select("doc_id", "spans")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base_spans = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base_spans).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_files(spark: SparkSession, base: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the corpus as token-id files, read them back and list where each document lies."""
    folder = folder or run_folder(spark, "token_files")
    write_tokens(read_table(spark, base, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), folder, end_id=2)
    return stored_documents(spark, folder, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def winnowed_likeness(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    found = edited_likeness(read_table(spark, base, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "positions", "edited_fingerprint", "near_edited", "near_next",
    )


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and markup."""
    return page_texts(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched in all others."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def source_vocabularies(spark: SparkSession, base: str) -> DataFrame:
    """How far the vocabularies of all sources lie apart, and which terms each uses more than its language does."""
    return source_divergence(read_table(spark, base, "documents"))
