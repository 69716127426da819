"""Main text of web pages, by a conditional random field over their text blocks.

A page is cut into leaf blocks: text with no block-level tag inside. Each block has
features of the elements around it (tags, and words of their class, id and role) and
of its text. A linear-chain conditional random field, trained on labelled pages,
scores every sequence of content and other blocks, and Viterbi's algorithm finds
the best.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
from pyspark.sql import DataFrame

from .sample_pages import sample_pages
from .tables import map_rows

#: Elements that stand in a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose text is never shown.
HIDDEN = frozenset("script style noscript template head title iframe object svg math canvas audio video textarea select".split())
#: Hidden elements that may end in their own tag, as in <svg/>.
FOREIGN = frozenset(["svg", "math"])
#: Elements that never hold text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a new one ends, besides a paragraph.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"},
}
#: Elements that hold text rather than other blocks. Their names say little: an article may have a <p class="header-text">.
TEXT_LEVEL = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre dt dd figcaption caption address".split()) | INLINE
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    """A leaf block: its text, and features of what surrounds it and of the text."""

    text: str
    features: list[str]


class OpenElements:
    """The elements open at a place of a page, with the features that they lend to text there.

    Every step takes the same time however deep a page is nested.
    """

    def __init__(self, known: frozenset[str] | None):
        self.known = known  # features worth keeping; all if None
        self.stack: list[tuple[str, int, tuple[str, ...]]] = []  # tag, place of the block that it stands in, features
        self.open: Counter[tuple[str, int]] = Counter()  # how often a tag is open, inline ones by block
        self.features: Counter[str] = Counter()
        self.links = 0

    def block(self) -> int:
        """Place of the innermost element that is no inline one, or -1."""
        if not self.stack:
            return -1
        tag, outer, _ = self.stack[-1]
        return outer if tag in INLINE else len(self.stack) - 1

    def begin(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.end("a")
        elif tag not in INLINE:
            while (at := self.block()) >= 0 and (self.stack[at][0] == "p" or self.stack[at][0] in ENDS.get(tag, ())):
                self.cut(at)
        names = element_features(tag, attributes)
        if self.known is not None:
            names = tuple(n for n in names if n in self.known)
        block = self.block()
        self.stack.append((tag, block, names))
        self.open[tag, block if tag in INLINE else -1] += 1
        self.features.update(names)
        self.links += tag == "a"

    def end(self, tag: str) -> None:
        """Close the innermost such element; an inline end tag does not reach beyond the block it stands in."""
        if self.open[tag, self.block() if tag in INLINE else -1]:
            at = len(self.stack) - 1
            while self.stack[at][0] != tag:
                at -= 1
            self.cut(at)

    def cut(self, at: int) -> None:
        for tag, block, names in self.stack[at:]:
            self.open[tag, block if tag in INLINE else -1] -= 1
            self.links -= tag == "a"
            for name in names:
                self.features[name] -= 1
                if not self.features[name]:
                    del self.features[name]
        del self.stack[at:]


def leaf_blocks(html: str, known: frozenset[str] | None = None) -> list[Block]:
    """The visible text blocks of a page in order, also of one that is cut off or badly nested.

    With ``known``, elements only lend features from that set.
    """
    blocks: list[Block] = []
    linked_blocks: list[bool] = []
    elements = OpenElements(known)
    text: list[str] = []
    linked = at = 0
    titled = False

    def flush() -> None:
        nonlocal linked
        if text:
            line = " ".join(unescape("".join(text)).split())
            if line:
                place = "after a title" if titled or "in h1" in elements.features else "before a title"
                blocks.append(Block(line, [*sorted(elements.features), place, *text_features(line, linked)]))
                linked_blocks.append(2 * linked > len(line))
            text.clear()
            linked = 0

    while at < len(html):
        found = MARKUP.search(html, at)
        end = found.start() if found else len(html)
        if end > at:
            text.append(html[at:end])
            if elements.links:
                linked += len(html[at:end].strip())
        if not found:
            break
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        # Nothing hidden or empty parts a word, but for line breaks and rules.
        if tag not in INLINE and tag not in HIDDEN and (tag not in VOID or tag in ("br", "hr")):
            flush()
        if found["close"]:
            titled = titled or tag == "h1"
            elements.end(tag)
        elif tag in HIDDEN and not (tag in FOREIGN and found["rest"].endswith("/>")):
            close = end_tag(tag).search(html, at)
            if close:
                at = close.end()
            elif tag not in ("head", "title"):
                at = len(html)
        elif tag not in VOID and not found["rest"].endswith("/>"):
            elements.begin(tag, found["rest"])
    flush()
    for i, block in enumerate(blocks):
        around = linked_blocks[max(0, i - 1) : i + 2]
        block.features.append(f"{'all' if all(around) else 'some' if any(around) else 'no'} links around")
    return blocks


@lru_cache(maxsize=100)
def end_tag(tag: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I)


@lru_cache(maxsize=20_000)
def element_features(tag: str, attributes: str) -> tuple[str, ...]:
    names = [] if tag in INLINE else [f"in {tag}"]
    if tag not in ("html", "body"):
        kind = "text named" if tag in TEXT_LEVEL else "named"
        for quoted, single, bare in NAMES.findall(attributes):
            names += [f"{kind} {w}" for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", quoted or single or bare).lower())]
    return tuple(names)


def text_features(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    return [
        "any", f"words {'few' if words < 4 else 'some' if words < 12 else 'many'}",
        "mostly links" if 2 * linked > len(text) else "few links", "ends a sentence" if text[-1] in ".!?:;…。" else "no end",
    ]


class ChainModel:
    """A linear-chain conditional random field with two labels: 1 for content, 0 for all else."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}  # how much a feature speaks for content
        self.steps = np.zeros((2, 2))  # from the label before to this one
        self.known: frozenset[str] | None = None  # features met in training

    def scores(self, blocks: list[Block]) -> np.ndarray:
        weights = self.weights
        return np.array([sum([weights.get(f, 0.0) for f in b.features]) for b in blocks])

    def learn(self, pages: list[tuple[list[Block], list[int]]], rounds: int = 15, rate: float = 0.2, decay: float = 1e-3) -> None:
        """Raise the likelihood of the labelled pages by gradient steps, page by page, ever smaller ones."""
        for turn in range(rounds):
            step = rate / (1 + turn / 4)
            for blocks, labels in pages:
                chances, pairs = self.marginals(self.scores(blocks))
                for block, label, chance in zip(blocks, labels, chances):
                    for feature in block.features:
                        old = self.weights.get(feature, 0.0)
                        self.weights[feature] = old + step * (label - chance - decay * old)
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                self.steps += step * ((seen - pairs) / max(1, len(blocks)) - decay * self.steps)
        self.known = frozenset(self.weights)

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of content for each block, and expected number of each step, by the forward-backward algorithm."""
        n, moves = len(scores), np.exp(self.steps)
        local = np.stack([np.exp(-np.maximum(scores, 0)), np.exp(np.minimum(scores, 0))], axis=1)
        ahead, back = np.empty((n, 2)), np.ones((n, 2))
        for i in range(n):
            ahead[i] = local[i] * (ahead[i - 1] @ moves if i else 1)
            ahead[i] /= ahead[i].sum()
        for i in range(n - 2, -1, -1):
            back[i] = moves @ (local[i + 1] * back[i + 1])
            back[i] /= back[i].sum()
        both = ahead * back
        pairs = np.zeros((2, 2))
        for i in range(n - 1):
            pair = ahead[i][:, None] * moves * (local[i + 1] * back[i + 1])
            pairs += pair / pair.sum()
        return both[:, 1] / both.sum(axis=1), pairs

    def decode(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi's algorithm."""
        (a, b), (c, d) = self.steps.tolist()
        other = content = 0.0
        came = []
        for i, score in enumerate(self.scores(blocks).tolist()):
            if i:
                came.append((int(content + c > other + a), int(content + d > other + b)))
                other, content = max(other + a, content + c), max(other + b, content + d)
            content += score
        labels = [int(content > other)] if blocks else []
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]


@lru_cache(maxsize=1)
def trained_model() -> ChainModel:
    """The model trained on the labelled sample pages; the same on every machine."""
    pages = []
    for html, content in sample_pages():
        blocks = leaf_blocks(html)
        pages.append((blocks, [int(b.text in content) for b in blocks]))
    model = ChainModel()
    model.learn(pages)
    return model


def main_text(html: str | None, model: ChainModel) -> str:
    """The content blocks of a page, joined by spaces; empty for a null page or one without content."""
    blocks = leaf_blocks(html or "", model.known)
    return " ".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` with the main text of each row of ``pages(page_id, url, html)``.

    Text is whole: character references are decoded, white space within a block becomes one
    space, and nothing else is dropped or cut. A null or empty page has an empty text.
    Repeated rows stay, each with its text, and an empty table gives no rows.
    """
    model = trained_model()

    def make():
        return lambda rows: {"page_id": rows["page_id"], "url": rows["url"], "text": [main_text(h, model) for h in rows["html"]]}

    return map_rows(pages, "page_id long, url string, text string", ["page_id", "url", "html"], make)
