"""Byte-pair encoding by backtracking over the longest matching tokens.

An Aho-Corasick automaton finds every token that occurs in a word in one pass.
The encoder takes the longest token at each place, and a shorter one when the
merge rules would not leave it standing beside the token before it. Two tokens may
stand side by side if encoding their joined text gives the two tokens back, and a
sequence in which all neighbours may is the one that the merges produce. Each
place is given up at most once, so the time is linear in the word.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from .tables import map_rows
from .token_ids import WordEncoder

WORD_END = "\n"  # stands for the mark of a word's end; no token holds a line break


class BytePairModel:
    """Encodes and decodes with the vocabulary and merges of a tokenizers BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.mark = model.get("end_of_word_suffix") or ""
        vocabulary = {self._plain(token): i for token, i in model["vocab"].items()}
        merges = [self._plain_pair(m) for m in model["merges"]]
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(merges)}
        #: Of each merged token: the rank of its merge, and the two tokens it was made of.
        self.made = {vocabulary[a + b]: (r, vocabulary[a], vocabulary[b]) for r, (a, b) in reversed(list(enumerate(merges)))}
        self.found = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self.found.add_word(token, (len(token), i))
        self.found.make_automaton()
        self.neighbours: dict[int, bool] = {}
        self._offset_table(content)

    def _plain(self, token: str) -> str:
        return token[: -len(self.mark)] + WORD_END if self.mark and token.endswith(self.mark) else token

    def _plain_pair(self, merge: str | list[str]) -> tuple[str, str]:
        a, b = merge.split(" ") if isinstance(merge, str) else merge
        return a, self._plain(b)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that form one edge of ``token`` over time, each with the rank at which it is merged away."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.made:
                return edge[::-1]
            until, token = self.made[token][0], self.made[token][side]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens apart, given that each is merged as a whole."""
        key = left << 32 | right
        known = self.neighbours.get(key)
        if known is None:
            before, after, i, j = self._edge(left, 2), self._edge(right, 1), 0, 0
            while True:
                (a, a_until), (b, b_until) = before[i], after[j]
                across = self.rank.get((a, b), float("inf"))
                # Of equal merges the leftmost comes first.
                if across < a_until and across <= b_until and across != float("inf"):
                    known = False
                    break
                if a_until == b_until == float("inf"):
                    known = True
                    break
                if a_until <= b_until:
                    i += 1
                else:
                    j += 1
            if len(self.neighbours) > 2_000_000:
                self.neighbours.clear()
            self.neighbours[key] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word in the vocabulary's alphabet, its end mark included."""
        options: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
        for last, (size, token) in self.found.iter(word):
            options[last + 1 - size].append((last + 1, token))  # shortest first
        ids, ends = [], [0]
        while ends[-1] < len(word):
            here = options[ends[-1]]
            while here:
                end, token = here[-1]
                if (end == len(word) or options[end]) and (not ids or self.may_follow(ids[-1], token)):
                    ids.append(token)
                    ends.append(end)
                    break
                here.pop()
            else:
                if not ids:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                # Nothing fits behind the last token: it was wrong, and so is any other that ends here.
                ids.pop()
                ends.pop()
                options[ends[-1]].pop()
        return ids

    def _offset_table(self, content: dict) -> None:
        """All token texts in one buffer, with where each begins and how long it is."""
        texts = dict(map(reversed, content["model"]["vocab"].items())) | {t["id"]: t["content"] for t in content["added_tokens"]}
        kind = (content.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"decoder {kind} is not supported")
        self.separated = kind is None  # without a decoder, tokens are joined by spaces
        byte = byte_of_letter()
        parts = [b""] * (max(texts) + 1)
        for i, text in texts.items():
            parts[i] = f"{text} ".encode() if self.separated else b"".join(bytes([byte[c]]) if c in byte else c.encode() for c in text)
        self.lengths = np.array([len(p) for p in parts])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.buffer = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of the ids in UTF-8, special tokens included."""
        parts = []
        for at in range(0, len(ids), 100_000):
            some = ids[at : at + 100_000]
            sizes = self.lengths[some]
            shift = self.offsets[some] - np.cumsum(sizes) + sizes
            parts.append(self.buffer[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)].tobytes())
        text = b"".join(parts)
        return text[:-1] if self.separated else text.decode("utf-8", "replace").encode()


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BacktrackingEncoder(WordEncoder):
    """A word encoder whose merges are made here; the library only normalises and splits new words."""

    def __init__(self, path: str, remembered: int = 600_000):
        super().__init__(path, remembered)
        self.model = BytePairModel(path)
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.cuts = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))

    def _ids(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        split, encode = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.model.encode_word
        mark = WORD_END if self.model.mark else ""
        found = []
        for text in texts:
            words = split(normalize(text)) if text else []
            found.append(np.array([i for word, _ in words for i in encode(word + mark)], "<u4").tobytes())
        return found

    def _word_ids(self, words: list[str]) -> list[bytes]:
        return self._ids(words)

    def _special_ids(self, text: str) -> bytes:
        """Ids of a text that holds special tokens: these are cut out first, then the rest is encoded."""
        tokens = [np.array([self.added[t]], "<u4").tobytes() for t in self.cuts.findall(text)]
        between = self._ids(self.cuts.split(text))
        return b"".join([part for pair in zip(between, [*tokens, b""]) for part in pair])


@lru_cache(maxsize=2)
def backtracking_encoder(path: str) -> BacktrackingEncoder:
    """One encoder per file and Python process, shared by the tasks that run there."""
    return BacktrackingEncoder(path)


def encoded_and_decoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and decode the ids again.

    Returns ``doc_id``, the ``ids`` as little-endian 32-bit integers and the
    ``decoded`` text in UTF-8, per row. A null or empty text has no ids and decodes to
    nothing. ``tokenizer`` is the path of a tokenizers BPE file that every executor
    can read.
    """

    def make():
        encoder = backtracking_encoder(tokenizer)

        def run(rows):
            ids = encoder.encode(rows["text"])
            return {"doc_id": rows["doc_id"], "ids": ids, "decoded": [encoder.model.decode(np.frombuffer(i, "<u4")) for i in ids]}

        return run

    return map_rows(docs, "doc_id long, ids binary, decoded binary", ["doc_id", "text"], make)

