import random

import numpy as np
import xxhash

from ledgerlens.llm import simhash
from ledgerlens.operators.components import connected_components

SCHEMA = "doc_id long, text string, component_id string"


def slow_fingerprint(text):
    words = [w for w in (text or "").translate({i: i + 32 for i in range(65, 91)}).translate({i: " " for i in range(9, 14)}).split(" ") if w]
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(marks):
    group = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for i, a in marks:
            for j, b in marks:
                if (a ^ b).bit_count() <= 4 and group[i] < group[j]:
                    group[j], changed = group[i], True
    return group


def test_fingerprints_match_a_plain_version():
    texts = [None, "", " \n", "One", "a b c", "A b\tC  d", "a b c d e f", "é É ß x   y z", "x " * 5000]
    for text in texts:
        assert simhash.fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    rows = [(0, None, "x"), (1, "", "x"), (2, "  ", None), (3, "tie", "x"), (4, "tie", "x")]
    for i in range(5, 200):
        if i % 3 and i > 20:  # a copy with up to two words changed
            text = rows[rng.randrange(5, i)][1].split()
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((i, " ".join(text), "x"))
        else:
            rows.append((i, " ".join(rng.choices(words, k=rng.choice([3, 60, 300]))), "x"))
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    marks = [(i, slow_fingerprint(t)) for i, t, _ in rows]
    assert {i: r.bits % (1 << 64) for i, r in found.items()} == dict(marks)
    expected = slow_groups(marks)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(rows) - 20
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_rows_that_repeat_an_id_are_kept_one_by_one(spark):
    copied, other, third = ("".join(f"{w}{i} " for i in range(60)) for w in "abc")
    rows = [(1, copied, 0), (1, copied, 0), (1, third, 0), (2, copied, 0), (2, other, 0), (3, other, 0), (None, copied, 0)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, copied), (1, copied), (1, third), (2, other)]


def test_columns_of_any_name_stay(spark):
    rows = [(i % 2 + 1, "same text here", f"p{i}", i) for i in range(4)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _place string, place int")).collect()
    assert [r.doc_id for r in kept] == [1] and (kept[0]["_place"], kept[0].place) in {("p0", 0), ("p2", 2)}


def test_crowded_cells_lose_no_link(spark):
    rng = np.random.default_rng(5)
    bits = {0}
    while len(bits) < 300:  # a chain of near copies around one text, and strangers
        old = list(bits)[rng.integers(len(bits))]
        bits.add(old ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))))
    bits |= {int(x) for x in rng.integers(0, 1 << 62, 100)}
    marks = list(enumerate(sorted(bits)))
    expected = slow_groups(marks)
    frame = spark.createDataFrame(marks, "node long, bits long")
    for cell_rows in (20, 30_000):
        links = simhash.fingerprint_links(frame, 4, cell_rows)
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert {i: found.get(i, i) for i, _ in marks} == expected


def test_components_of_long_paths_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100), (7, 7), (None, 3), (200, 201), (202, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 90: 90, 100: 90, 200: 200, 201: 200, 202: 200}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "same words here", "x"), (5, "same words here", "x"), (5, "same words here", "x"), (None, "other", None)]
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(0, 0), (0, 5), (5, 5), (5, 5)]
