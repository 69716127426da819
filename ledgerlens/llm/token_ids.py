"""Token ids of many texts, with the tokenizers library called once per distinct word.

Both kinds of tokenizer used here treat a word with the white space before it
independently of its neighbours, so the ids of a text are those of its words in a
row. Words repeat, and looking one up is far cheaper than encoding it again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from functools import lru_cache

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"  # the dotted capital I leaves its dot behind in lower case
SIGNS = r"!-&(-/:-@\[-`{-~"  # ASCII signs but for the apostrophe, which begins endings such as 's
#: A plain word and the signs after it are looked up apart; anything else goes up to the next white space.
WORDS = re.compile(rf"[{SPACE}]*+[{LETTERS}]++(?=[{SIGNS}]*+(?:[{SPACE}]|\Z))|[{SIGNS}]+(?=[{SPACE}]|\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Small letters for capitals and blanks for other white space, for tokenizers that make no difference.
CAPITALS, BLANKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\t\n\v\f\r"
FOLDED = bytes.maketrans(CAPITALS + BLANKS, CAPITALS.lower() + b" " * len(BLANKS))

#: Words that the tokenizer takes out of a longer text in one piece each.
PLAIN = re.compile(rf" [{LETTERS}]+")


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, as ``encode(text, add_special_tokens=False)`` does.

    At most ``2 * remembered`` words stay in memory; words not met for long are forgotten.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core.
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer = self.tokenizer.normalizer
        self.folds = bool(normalizer) and all(normalizer.normalize_str(chr(c)) == chr(FOLDED[c]) for c in CAPITALS + BLANKS)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Plain ones are encoded some at a time, as one text, which takes half the time."""
        plain = [i for i, w in enumerate(words) if PLAIN.fullmatch(w)]
        groups = [plain[at : at + 30] for at in range(0, len(plain), 30)]
        found: list[bytes | None] = [None] * len(words)
        for group, text in zip(groups, self.tokenizer.encode_batch(["".join([words[i] for i in g]) for g in groups], add_special_tokens=False)):
            ids, word_ids = array("I", text.ids).tobytes(), text.word_ids
            # Were a word taken apart, the group would have more of them, and each is encoded by itself.
            if word_ids[-1] == len(group) - 1:
                start = 0
                for i, size in zip(group, Counter(word_ids).values()):
                    found[i] = ids[start : start + 4 * size]
                    start += 4 * size
        left = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(left, self._ids([words[i] for i in left])):
            found[i] = ids
        return found

    def _special_ids(self, text: str) -> bytes:
        return self._ids([text])[0]

    def _folded(self, text: str) -> str:
        """The text with fewer different words but the same ids."""
        raw = text.encode()
        # The first bytes of combining marks: a mark may join a small letter but not its capital.
        return text if b"\xcc" in raw or b"\xcd" in raw else raw.translate(FOLDED).decode()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        if len(self.known) > self.remembered:
            self.older, self.known = self.known, {}
        split = [WORDS.findall(self._folded(t) if t and self.folds else t or "") for t in texts]
        new = []
        for word in set().union(*split).difference(self.known):
            ids = self.older.get(word)
            if ids is None:
                new.append(word)
            else:
                self.known[word] = ids
        self.known.update(zip(new, self._word_ids(new)))
        known = self.known
        # A special token is found before the text is split into words.
        return [
            self._special_ids(text) if text and any(s in text for s in self.special) else b"".join([known[w] for w in words])
            for text, words in zip(texts, split)
        ]


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python process, shared by the tasks that run there."""
    return WordEncoder(path)
