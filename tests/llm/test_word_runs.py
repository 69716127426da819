import random

from ledgerlens.llm.word_runs import found_runs, word_runs


def plain_runs(words, shortest):
    """Every run, by trying all periods in turn."""
    found, spans = [], set()
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i + q - start
                if length >= max(shortest, 2 * q) and (start, length) not in spans:
                    spans.add((start, length))
                    found.append((start, length, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(5)
    yield from (None, "", " \n ", "a", "a " * 11, "a " * 12, "a " * 1000, "\x0b\x1c \x1c\t" * 20, "é É é É é É é É é É é É")
    for _ in range(400):
        letters = "ab"[: rng.randrange(1, 3)] if rng.random() < 0.2 else "abcdefgh"[: rng.randrange(2, 9)]
        words = []
        while len(words) < rng.choice([5, 30, 120, 400]):
            part = rng.choices(letters, k=rng.choice([1, 2, 3, 7, 20, 60]))
            words += part * rng.choice([1, 1, 2, 3, 9]) + part[: rng.randrange(len(part) + 1)]
        yield " ".join(words)
    # Words that hold no square apart from doubled letters and their images: many near hits, few long runs.
    yield " ".join("ab"[bin(i).count("1") % 2] for i in range(700))
    short, long = "a", "ab"
    while len(long) < 600:
        short, long = long, long + short
    yield " ".join(long)


def test_runs_match_all_periods_tried_in_turn(spark):
    rows = [(i, t, [1], "clash") for i, t in enumerate(texts())]
    for shortest in (12, 2):
        found = word_runs(spark.createDataFrame(rows, "doc_id long, text string, runs array<int>, collapsed string"), shortest).collect()
        assert len(found) == len(rows)
        some = 0
        for row in found:
            words = [w.decode() for w in (rows[row.doc_id][1] or "").encode().split()]
            wanted = plain_runs(words, shortest)
            assert [tuple(r) for r in row.runs] == wanted, (row.doc_id, shortest)
            assert row.collapsed == plain_collapsed(words, wanted)
            some += len(wanted)
        assert some > 300


def test_long_periodic_texts_take_no_quadratic_time():
    # Half a million words each; comparing all periods would take hours.
    passage = list(map(str, range(70_000)))
    for words, wanted in (
        (["la"] * 500_000, [(0, 500_000, 1)]),
        (["la"] * 250_000 + ["x"] + ["la"] * 250_000, [(0, 250_000, 1), (250_001, 250_000, 1)]),
        (["x"] + passage * 3, [(1, 210_000, 70_000)]),
    ):
        runs, collapsed = found_runs([" ".join(words).encode()], 12)
        got = [(r["start"], r["length"], r["period"]) for r in runs[0]]
        assert [r for r in got if r[1] > 100] == wanted
        assert len(collapsed[0].split()) < len(words)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert word_runs(spark.createDataFrame([], schema)).count() == 0
    twice = word_runs(spark.createDataFrame([(None, "a b " * 6), (None, "a b " * 6)], schema)).collect()
    assert [[tuple(r) for r in row.runs] for row in twice] == [[(0, 12, 2)]] * 2
