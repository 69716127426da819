"""Toxicity scores by logistic regression over hashed word features.

Features are single words, pairs of neighbours and pairs with one word between,
hashed to a fixed number of weights. Training is FTRL-proximal: every weight has a
learning rate of its own, and an L1 penalty keeps all but telling ones at zero, so the
model that is sent to the executors is small.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import map_rows

HASH_BITS = 20
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
STEP = 0xD6E8FEB86659FD93
#: Powers of an odd number and of its inverse modulo 2**64, for hashes of any slice.
LENGTH = 1 << 16
UP = np.cumprod(np.r_[np.uint64(1), np.full(LENGTH, STEP, np.uint64)])
DOWN = np.cumprod(np.r_[np.uint64(1), np.full(LENGTH, pow(STEP, -1, 1 << 64), np.uint64)])


WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


def long_word_hash(word: bytes) -> np.uint64:
    """The hash of a word of any length, from those of its slices."""
    total, power = 0, 1
    for at in range(0, len(word), LENGTH):
        part = np.frombuffer(word[at : at + LENGTH], np.uint8).astype(np.uint64) + np.uint64(1)
        total += int((part * UP[: len(part)]).sum()) * power
        power = power * pow(STEP, LENGTH, 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a lower-cased text, in order.

    Words are runs of ASCII letters and digits and of non-ASCII bytes.
    """
    found, at = [], 0
    while at < len(text):
        part = np.frombuffer(text[at : at + LENGTH], np.uint8)
        inside = np.r_[False, WORD[part], False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if at + LENGTH < len(text):
            if not len(ends) or ends[-1] < len(part):
                at += LENGTH
            elif starts[-1] > 0:  # a word at the cut is left to the next part
                at, starts, ends = at + int(starts[-1]), starts[:-1], ends[:-1]
            else:  # a word that fills this part
                word = WORD_BYTES.match(text, at)
                found.append(np.array([long_word_hash(word[0])]))
                at = word.end()
                continue
        else:
            at = len(text)
        sums = np.r_[np.uint64(0), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * UP[: len(part)])]
        found.append((sums[ends] - sums[starts]) * DOWN[starts])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def features(text: bytes) -> np.ndarray:
    """Numbers of the weights that a text's words, pairs and skipping pairs use, repeats included."""
    words = word_hashes(text)
    pairs = words[:-1] * np.uint64(3) + words[1:] * np.uint64(5)
    skips = words[:-2] * np.uint64(7) + words[2:] * np.uint64(11)
    mixed = np.concatenate([words, pairs, skips])
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(STEP) >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def lowered(texts: pa.Array) -> list[bytes]:
    return pc.fill_null(pc.utf8_lower(texts), "").cast(pa.binary()).to_pylist()


class Ftrl:
    """FTRL-proximal logistic regression with binary features and an unpenalised bias."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 + (1 << HASH_BITS)), np.zeros(1 + (1 << HASH_BITS))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        """Weights of some features; the last of ``at`` is the bias, which has no L1 penalty."""
        z, n = self.z[at], self.n[at]
        size = np.maximum(0, np.abs(z) - self.l1)
        size[-1] = abs(z[-1])
        return -np.sign(z) * size / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, used: np.ndarray, label: int) -> None:
        at = np.r_[used, len(self.z) - 1]
        weights = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = n + slope * slope


def toxicity_weights(labelled: DataFrame, most_rows: int = 10_000, longest: int = 20_000, rounds: int = 5) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from ``labelled(doc_id, text, toxic)``: the weights in use, their values and the bias.

    Training takes about ``most_rows`` rows, chosen by a hash of their id, and leaves out
    texts over ``longest`` characters, so what the driver receives is bounded. Rows
    with a null text or label are not used. Features are made on the executors. Without
    a row to learn from, the bias is minus infinity, so that no text counts as toxic.
    """
    usable = labelled.where(F.col("toxic").isNotNull() & F.length("text").between(1, longest)).select("doc_id", "toxic", "text")
    rows = usable.select("doc_id").count()
    share = min(1.0, most_rows / max(1, rows))
    chosen = usable.where(F.xxhash64("doc_id") <= int(share * (2**64 - 1)) - 2**63 if share < 1 else F.lit(True))

    def make():
        return lambda rows: {"doc_id": rows["doc_id"], "toxic": rows["toxic"], "used": [np.unique(features(t)).astype("<i4").tobytes() for t in lowered(pa.array(rows["text"], pa.string()))]}

    examples = map_rows(chosen, "doc_id long, toxic int, used binary", ["doc_id", "toxic", "text"], make).orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    used, labels = [np.frombuffer(u, "<i4") for u in examples.column("used").to_pylist()], examples.column("toxic").to_pylist()
    if not labels:
        return np.zeros(0, np.int32), np.zeros(0, np.float32), -np.inf
    model = Ftrl()
    for _ in range(rounds):
        for some, label in zip(used, labels):
            model.learn(some, label)
    weights = model.weights(slice(None))
    at = np.flatnonzero(weights[:-1])
    return at.astype(np.int32), weights[at].astype(np.float32), float(weights[-1])


def toxicity(text: Column, weights: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """The toxicity score of a text column, from 0 to 1; higher is likelier toxic.

    Each feature counts once per text. A null or empty text scores as one without
    any telling feature. If nothing was learned, every text scores 0.
    """
    at, values, bias = weights
    if bias == -np.inf:
        return F.lit(0.0)

    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << HASH_BITS, np.float32)
        table[at] = values
        telling = table != 0
        scores = []
        for low in lowered(texts):
            used = features(low)
            total = bias + float(table[np.unique(used[telling[used]])].sum())
            scores.append(float(1 / (1 + np.exp(-np.clip(total, -35, 35)))))
        return pa.array(scores, pa.float64())

    return F.arrow_udf(score, "double")(text)
