"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word select how many numbers the other 60 hold, from
sixty of one bit to one of sixty bits. A larger number is escaped: its own word
follows the selector's.
"""

from __future__ import annotations

import numpy as np

COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
ESCAPE = len(COUNTS)


def pack(values: np.ndarray) -> np.ndarray:
    """Encode whole numbers below 2**64 as 64-bit words, as many to a word as fit."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    take = np.zeros(n, np.int64)  # how many numbers a word that starts here holds
    most = int(values.max(initial=0))
    for count in reversed(COUNTS):
        if most < 1 << (60 // count):
            take[: max(n - count + 1, 0)] = count
            continue
        small = np.flatnonzero(values < np.uint64(1 << (60 // count)))
        if len(small) >= count:  # small numbers in a row have successive places
            first = small[: len(small) - count + 1]
            take[first[small[count - 1 :] - first == count - 1]] = count
    steps, at, starts = np.maximum(take, 1).tolist(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    taken = take[starts]
    place = np.arange(len(starts)) + np.cumsum(taken == 0) - (taken == 0)  # an escape takes two words
    words = np.zeros(len(starts) + int((taken == 0).sum()), np.uint64)
    for selector, count in enumerate(COUNTS):
        rows = np.flatnonzero(taken == count)
        word = np.full(len(rows), selector << 60, np.uint64)
        for i in range(count if len(rows) else 0):
            word |= values[starts[rows] + i] << np.uint64(i * (60 // count))
        words[place[rows]] = word
    rows = np.flatnonzero(taken == 0)
    words[place[rows]] = np.uint64(ESCAPE << 60)
    words[place[rows] + 1] = values[starts[rows]]
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` encoded."""
    words = np.ascontiguousarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    if (selectors >= ESCAPE).any():
        # A raw word can look like a selector, also like an escape: walk over candidates in order.
        raw, last = np.zeros(len(words), bool), -2
        for at in np.flatnonzero(selectors == ESCAPE).tolist():
            if at != last + 1:
                raw[at + 1], last = True, at
        selectors[np.flatnonzero(raw) - 1] = ESCAPE
        selectors[raw] = ESCAPE + 1
    counts = np.array([*COUNTS, 0, 1])[selectors]
    offsets = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector, count in enumerate(COUNTS):
        rows = np.flatnonzero(selectors == selector)
        width = 60 // count
        for i in range(count if len(rows) else 0):
            values[offsets[rows] + i] = (words[rows] >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    rows = np.flatnonzero(selectors == ESCAPE + 1)
    values[offsets[rows]] = words[rows]
    return values
