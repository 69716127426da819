"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, of no to three bytes. A byte is coded in the
longest context in which training has seen it; each shorter step costs an escape.
The language that codes a text in the fewest bits is its language. Statistics are
frozen after training, so the cost of a byte depends on its context alone and
tables of the sequences seen hold them all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT = 3  # bytes in the longest context


@dataclass
class ContextTrees:
    """Code lengths in bits of all languages, for every context seen in training and every byte seen after it.

    A sequence of a context and the byte after it is one number, its last byte lowest. The lists go by length of context.
    """

    languages: list[str]
    sequences: list[np.ndarray]  # sorted
    costs: list[np.ndarray]  # bits of a sequence's last byte, by language
    contexts: list[np.ndarray]  # sorted
    escapes: list[np.ndarray]  # bits of the step to the next shorter context, by language

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for a lower-cased text."""
        total = np.zeros(len(self.languages))
        for at in range(0, len(text), 1 << 16):
            before = text[max(0, at - CONTEXT) : at].rjust(CONTEXT, b"\n")
            left = np.sort(sequences(before + text[at : at + (1 << 16)]))  # sorted ones are found faster
            for order in range(CONTEXT, -1, -1):
                left = shortened(left, order)
                place, seen = places(self.sequences[order], left)
                total += self.costs[order][place[seen]].sum(axis=0, dtype=np.float64)
                left = left[~seen]
                place, seen = places(self.contexts[order], left >> np.uint32(8))
                total += self.escapes[order][place[seen]].sum(axis=0, dtype=np.float64)
            total += 8 * len(left)  # bytes that no language has
        return total


def sequences(text: bytes) -> np.ndarray:
    """Each byte from the fourth on, with the three before it, as one number."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    return b[:-3] << np.uint32(24) | b[1:-2] << np.uint32(16) | b[2:-1] << np.uint32(8) | b[3:]


def shortened(keys: np.ndarray, order: int) -> np.ndarray:
    return keys & np.uint32((1 << (8 * (order + 1))) - 1)


def places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it does."""
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def context_trees(samples: dict[str, list[str]]) -> ContextTrees:
    """Train one tree per language on its texts."""
    trees = ContextTrees(sorted(samples), [], [], [], [])
    if not samples:
        return trees
    counts = [np.unique(sequences(b"\n" * CONTEXT + " ".join(samples[k]).lower().encode("utf-8", "replace")), return_counts=True) for k in trees.languages]
    shorter = None
    for order in range(CONTEXT + 1):
        seen = np.unique(np.concatenate([shortened(keys, order) for keys, _ in counts]))
        contexts, context = np.unique(seen >> np.uint32(8), return_inverse=True)
        chances, escapes = np.empty((len(seen), len(counts))), np.empty((len(contexts), len(counts)))
        for i, (keys, n) in enumerate(counts):
            count = np.bincount(np.searchsorted(seen, shortened(keys, order)), n, len(seen))
            total, kinds = np.bincount(context, count), np.bincount(context, count > 0)
            # A context that this language lacks passes on the shorter one's chances at no cost.
            escapes[:, i] = np.where(total > 0, kinds / np.maximum(1, total + kinds), 1)
            below = shorter[np.searchsorted(trees.sequences[-1], shortened(seen, order - 1)), i] if order else 1 / 256
            chances[:, i] = np.where(count > 0, count / np.maximum(1, total + kinds)[context], escapes[context, i] * below)
        trees.sequences.append(seen)
        trees.costs.append(-np.log2(chances).astype(np.float32))
        trees.contexts.append(contexts)
        trees.escapes.append(-np.log2(escapes).astype(np.float32))
        shorter = chances
    return trees


def training_texts(docs: DataFrame, per_language: int = 300, longest: int = 20_000) -> dict[str, list[str]]:
    """Up to ``per_language`` labelled texts of each language, chosen by a hash of their id.

    Texts over ``longest`` characters are not used for training, which bounds what the
    driver receives. Only ids and labels are shuffled to make the choice, first
    within slices of a language, so no task sees all rows of a common one.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text").between(1, longest)))
    chosen = usable.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(64)).alias("slice"))
    for slices in (64, 8, 1):
        order = Window.partitionBy("lang", F.col("slice") % slices).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    texts: dict[str, list[str]] = {}
    for row in usable.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).orderBy("doc_id").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return texts


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(text: Column, trees: ContextTrees) -> Column:
    """The language of a text column, as a struct of ``lang_pred`` and ``score``.

    The score is the chance of that language against the others, given equally likely
    languages. A text that is null or has no letter, or any text if no language was
    learned, is ``und`` with score 0.
    """

    def detect(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for low in pc.utf8_lower(texts).cast(pa.binary()).to_pylist():
            bits = trees.code_lengths(low)
            best = int(bits.argmin())
            names.append(trees.languages[best])
            scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not trees.languages:
        return unknown
    # The function sees every row, so texts without a letter go in as empty ones.
    found = F.arrow_udf(detect, "lang_pred string, score double")(F.when(has_letter(text), text).otherwise(F.lit("")))
    return F.when(has_letter(text), found).otherwise(unknown)
