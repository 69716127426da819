import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import language_id, page_text, personal_data, toxicity, winnowing
from ledgerlens.llm.sample_pages import sample_pages

DOCS = "doc_id long, text string, score string, spans string, n_chars long"

# Plain patterns of the base kinds, without the guards that keep the library's fast.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_matches_plain_patterns(spark):
    rng = random.Random(2)
    # All addresses and numbers are made up for the test.
    parts = [
        "a.b@x-y.example.com", "@", "a@b", "_x@c.de", "1.2.3.4", "255.256.1.1", "0255.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+1 (555) 010-9999", "+12", "+1 2", "+", "12345678901234567890123", ". ", " ", "é😀", "x", "-", "(", "7", "00000000000000",
    ]
    texts = [None, "", "1" * 900, "1-" * 500, "a" * 900, "a@" * 500] + ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(600)]
    rows = [(i, t, "s", "clash", len(t or "")) for i, t in enumerate(texts)]
    found = personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in personal_data.BASE_KINDS] == plain_spans(texts[row.doc_id] or "")
        assert all(s.text == texts[row.doc_id][s.start : s.end] for s in row.spans)


def test_long_runs_are_searched_in_linear_time(spark):
    rows = [(i, t * 100_000, None, None, 1) for i, t in enumerate(["1", "1-", "a", "1.", "+1", "A1"])]
    found = personal_data.personal_data(spark.createDataFrame(rows, DOCS).repartition(6)).collect()
    assert sum(len(r.spans) for r in found) == 25_000  # the addresses 1.1.1.1


def test_checks_and_nearby_words_decide_on_other_kinds(spark):
    # Published example account numbers; the second has a wrong check digit.
    texts = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now", "DE89370400440532013000", "no 078-05-1120 here", "SSN: 078-05-1120 here"]
    rows = [(i, t, None, None, 1) for i, t in enumerate(texts)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["iban"], 3: [], 4: ["ssn"]}
    near = personal_data.personal_data(spark.createDataFrame([(1, "server 10.0.0.1 or 10.0.0.1", "", "", 1)], DOCS)).first().spans
    assert near[0].score > 0.6


def test_account_numbers_end_where_their_country_says(spark):
    # Published example account numbers.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201", "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    rows = [(i, f"to {n}{after}", None, None, 1) for i, (n, after) in enumerate((n, a) for n in numbers for a in ["", " EUR", " BIC", " 12", " BANK 2024", "."])]
    rows.append((len(rows), "to " + " ".join(numbers), None, None, 1))
    found = {r.doc_id: [s.text for s in r.spans if s.kind == "iban"] for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {**{i: [numbers[i // 6]] for i in range(len(rows) - 1)}, len(rows) - 1: numbers}


def test_a_word_tells_of_all_numbers_of_a_list(spark):
    # Published invalid numbers and made-up ones.
    a, b = "078-05-1120", "219-09-9999"
    texts = {
        f"SSN: {a}, {b}": 2, f"{a} (SSN)": 1, "SSN: " + ", ".join([a, b] * 300): 600, ", ".join([a, b] * 300) + " (SSN)": 600, f"{a}, {b}": 0, "é😀" * 150 + f" ssn {a}" + "x " * 30 + b: 1,
        "y" * 199 + f" {a} ssn": 1, f"SSN {a}" + " -" * 30 + f" part {b}": 1, f"part {b}" + " -" * 30 + f" SSN {a}": 1,
    }
    rows = [(i, t, None, None, 1) for i, t in enumerate(texts)]
    found = {r.doc_id: [s.text for s in r.spans if s.kind == "ssn"] for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [len(found[i]) for i in range(len(texts))] == list(texts.values())


def test_personal_data_is_replaced(spark):
    rows = [(1, "é mail a@b.example, tel +1 (555) 010-9999.", "s", "t", 42), (2, "clean", "s", None, None), (3, None, "s", None, 0), (None, "a@b.example", None, None, 11)]
    found = personal_data.without_personal_data(spark.createDataFrame(rows, DOCS))
    assert found.columns == ["doc_id", "text", "score", "spans", "n_chars"]
    assert {(r.doc_id, r.text, r.n_chars, r.spans) for r in found.collect()} == {
        (1, "é mail [email], tel [phone].", 28, "t"), (2, "clean", None, None), (3, None, 0, None), (None, "[email]", 7, None),
    }


def test_replacing_keeps_clashing_columns_and_takes_linear_time(spark):
    # The addresses are made up. Columns may be called like anything that the operator works with.
    rows = [("x a@b.example", "mine", "too", None), ("a@b.example, " * 20_000 + "é", "mine", "too", 1)]
    found = personal_data.without_personal_data(spark.createDataFrame(rows, "text string, _text string, row string, clean int")).collect()
    assert [tuple(r)[1:] for r in found] == [("mine", "too", None), ("mine", "too", 1)]
    assert [r.text for r in found] == ["x [email]", "[email], " * 20_000 + "é"]


def slow_winnow(text, gram, window):
    """Positions kept by the definition, given the hashes of single grams."""
    grams = [text[i : i + gram] for i in range(max(1, len(text) - gram + 1))] if text else []
    values = [int(winnowing.winnow(g, gram, window)[0][0]) for g in grams]
    window = min(window, max(1, len(grams)))
    kept = {min(range(i, i + window), key=lambda j: (values[j], -j)) for i in range(len(values) - window + 1)}
    return [(values[j], j) for j in sorted(kept)]


def test_winnowing_keeps_the_rightmost_smallest_hash():
    rng = random.Random(4)
    for size in [0, 1, 5, 12, 13, 40, 300, 700]:
        for letters in ["ab", "abcdefgh é😀"]:
            text = "".join(rng.choices(letters, k=size))
            hashes, positions = winnowing.winnow(text, 12, 53)
            assert list(zip(hashes.tolist(), positions.tolist())) == slow_winnow(text, 12, 53)
    passage = "".join(rng.choices("abcdefgh ", k=23))
    for _ in range(20):  # any shared passage of gram + window - 1 characters is found
        a, b = ("".join(rng.choices("ijklmnop ", k=rng.randrange(900))) for _ in range(2))
        assert len(np.intersect1d(winnowing.winnow(a + passage + b)[0], winnowing.winnow(b + passage + a)[0]))


def test_edited_copies_take_from_the_next_document(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh é😀", k=rng.choice([0, 3, 50, 400]))) for _ in range(60)] + [None, "same text", "same text"]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "x", "x", 0) for i, t in zip(ids, texts)], DOCS)
    ordered = sorted(zip(ids, texts))
    for parts in (1, 2, 13):
        found = {r.doc_id: r for r in winnowing.edited_likeness(docs, parts=parts).collect()}
        assert len(found) == len(texts)
        for at, (doc_id, text) in enumerate(ordered):
            text, following = text or "", ordered[(at + 1) % len(ordered)][1] or ""
            tail, row = len(text) // 4, found[doc_id]
            assert (row.n_chars, row.edited) == (len(text), text[: len(text) - tail] + following[:tail])
            marks, changed = set(slow_winnow(text, 8, 16)), {h for h, _ in slow_winnow(row.edited, 8, 16)}
            assert [(int(row.fingerprint[8 * i : 8 * i + 8], 16), p) for i, p in enumerate(row.positions)] == sorted(marks, key=lambda m: m[1])
            assert {int(row.edited_fingerprint[i : i + 8], 16) for i in range(0, len(row.edited_fingerprint), 8)} == changed
            own, other = {h for h, _ in marks}, {h for h, _ in slow_winnow(following, 8, 16)}
            assert row.near_edited == (len(own & changed) / len(own | changed) if own | changed else 1)
            assert row.near_next == (len(own & other) / len(own | other) if own | other else 1)
    alone = winnowing.edited_likeness(docs.where(F.col("doc_id") == ids[0])).collect()
    assert [r.near_next for r in alone] == [1.0]
    assert winnowing.edited_likeness(docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod("doc_id", F.lit(3)) == 1
    trees = language_id.context_trees(language_id.training_texts(docs.where(~held_out)))
    found = docs.where(held_out & docs.lang.isNotNull() & docs.text.rlike(r"\p{L}")).select("lang", language_id.language(F.col("text"), trees).alias("x"))
    hits = [r.lang == r.x.lang_pred for r in found.collect()]
    assert len(hits) > 200 and np.mean(hits) > 0.98


def plain_code_length(training, text):
    """Bits of a text by the definition: one table of counts per context, and an escape to each shorter one."""
    counts = {}
    padded = b"\n\n\n" + training
    for i in range(3, len(padded)):
        for order in range(4):
            counts.setdefault(padded[i - order : i], Counter())[padded[i]] += 1
    bits, padded = 0.0, b"\n\n\n" + text
    for i in range(3, len(padded)):
        for order in (3, 2, 1, 0):
            after = counts.get(padded[i - order : i], {})
            if padded[i] in after:
                bits -= math.log2(after[padded[i]] / (sum(after.values()) + len(after)))
                break
            if after:
                bits -= math.log2(len(after) / (sum(after.values()) + len(after)))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_the_definition():
    rng = random.Random(5)
    letters = "abc é\n1?жи中"
    samples = {name: ["".join(rng.choices(letters[i:], k=k)) for k in (1, 40, 400)] for i, name in enumerate("xyz")}
    trees = language_id.context_trees(samples)
    for text in ["", "a", "zz", "é中ж ", "".join(rng.choices(letters + "Qqß", k=3000)), "abab " * 20_000]:
        raw = text.lower().encode()
        plain = [plain_code_length(" ".join(samples[name]).lower().encode(), raw) for name in trees.languages]
        assert np.allclose(trees.code_lengths(raw), plain, rtol=1e-5)


def test_language_of_odd_texts(spark):
    rows = [(1, None, "", "", 0), (2, "", "", "", 0), (3, "12 !?", "", "", 0), (4, "ü", "", "", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    for samples in ({"de": ["über"], "en": ["over"]}, {}):
        trees = language_id.context_trees(samples)
        found = {r.doc_id: r.x for r in docs.select("doc_id", language_id.language(F.col("text"), trees).alias("x")).collect()}
        assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und"] * 3 + (["de"] if samples else ["und"])
        assert all(0 <= x.score <= 1 for x in found.values())


def test_toxicity_finds_telling_words_in_new_texts(spark):
    rng = random.Random(8)
    bad = ["grumbleword", "snarlword", "hissword"]  # made up for the test

    def text(toxic):
        words = ["w%d" % rng.randrange(500) for _ in range(rng.choice([5, 80, 300]))]
        return " ".join(words[:2] + [rng.choice(bad).upper() + "!!"] * toxic + words[2:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame(rows + [(5000, None, 1), (5001, "x", None)], "doc_id long, text string, toxic int")
    weights = toxicity.toxicity_weights(labelled.where("doc_id % 5 != 1"))
    scored = labelled.where("doc_id % 5 = 1").select("doc_id", "toxic", "text", toxicity.toxicity(F.col("text"), weights).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored if r.text and r.toxic is not None]) > 0.97
    assert len(weights[0]) < 2000
    empty = toxicity.toxicity_weights(labelled.limit(0))
    assert {r.s for r in labelled.where("doc_id >= 5000").select(toxicity.toxicity(F.col("text"), empty).alias("s")).collect()} == {0.0}


def test_word_hashes_do_not_depend_on_where_a_text_is_cut():
    words = [b"alpha", "é".encode(), b"b2"] * 30_000
    hashes = toxicity.word_hashes(b" ".join(words))
    assert len(hashes) == len(words) and len(set(hashes.tolist())) == 3
    assert len(toxicity.word_hashes(b"")) == 0
    for size in (65_535, 65_536, 65_537, 200_000):  # a long word is one word wherever it stands
        word = b"xy" * size
        assert toxicity.word_hashes(b"a " + word + b" b").tolist() == [toxicity.word_hashes(w)[0] for w in (b"a", word, b"b")]
        assert toxicity.word_hashes(word + b"z") != toxicity.word_hashes(word)


def test_features_and_learning_equal_the_definition():
    def number(*parts):
        """The weight of a feature: its words' polynomial hashes, each times its factor, mixed."""
        mixed = sum(f * sum((b + 1) * pow(toxicity.STEP, i, 1 << 64) for i, b in enumerate(w)) for f, w in parts) % (1 << 64)
        return ((mixed ^ (mixed >> 29)) * toxicity.STEP % (1 << 64)) >> (64 - toxicity.HASH_BITS)

    a, b, c, d = words = [b"one", "zwölf".encode(), b"3", b"one"]
    plain = [number((1, w)) for w in words]
    plain += [number((3, x), (5, y)) for x, y in ((a, b), (b, c), (c, d))] + [number((7, x), (11, y)) for x, y in ((a, c), (b, d))]
    assert toxicity.features("one, zwölf 3 (one)".encode()).tolist() == plain

    rng, model, z, n, bias = random.Random(3), toxicity.Ftrl(l1=0.5), Counter(), Counter(), 1 << toxicity.HASH_BITS

    def weight(i):
        l1 = 0 if i == bias else model.l1
        return 0.0 if abs(z[i]) <= l1 else -math.copysign(abs(z[i]) - l1, z[i]) / ((model.beta + math.sqrt(n[i])) / model.alpha + model.l2)

    for _ in range(300):
        used, label = rng.sample(range(20), 5), rng.randrange(2)
        model.learn(np.array(used), label)
        weights = {i: weight(i) for i in [*used, bias]}
        slope = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i, w in weights.items():
            z[i] += slope - (math.sqrt(n[i] + slope * slope) - math.sqrt(n[i])) / model.alpha * w
            n[i] += slope * slope
    assert np.allclose(model.weights(np.array([*range(20), bias])), [weight(i) for i in [*range(20), bias]])


def test_main_text_of_new_layouts():
    model, wrong, total = page_text.trained_model(), 0, 0
    for html, content in sample_pages(150, seed=5):
        blocks = page_text.leaf_blocks(html)
        wrong += sum(label != (b.text in content) for b, label in zip(blocks, model.decode(blocks)))
        total += len(blocks)
    assert wrong < 0.01 * total


def test_viterbi_finds_the_best_sequence():
    model, rng = page_text.ChainModel(), random.Random(9)
    model.steps = np.array([[0.3, -1.0], [-0.5, 0.8]])
    for size in range(1, 8):
        blocks = [page_text.Block("x", [str(i)]) for i in range(size)]
        model.weights = {str(i): rng.uniform(-2, 2) for i in range(size)}

        def value(bits):
            return sum(model.weights[str(i)] * b for i, b in enumerate(bits)) + sum(model.steps[a, b] for a, b in zip(bits, bits[1:]))

        every = [[n >> i & 1 for i in range(size)] for n in range(1 << size)]
        assert model.decode(blocks) == max(every, key=value)


def test_drawings_that_end_in_their_own_tag_hide_nothing():
    for tag in ("<svg class='icon'/>", "<SVG />", '<math a="1" />', "<svg><path d='M0'/><text>hidden</text></svg>"):
        texts = [b.text for b in page_text.leaf_blocks(f"<header>{tag}Top</header><p>First</p><svg>hidden</svg><p>Last</p>")]
        assert texts == ["Top", "First", "Last"]


def test_pages_that_are_odd(spark):
    page = (
        "<!-- a > b --><body><nav><a href='>'>Menu</a></nav><article><h1>A &amp; B</h1><p>One<br>two &lt;x&gt;\n  three <b>bo</b>ld"
        "<script>var t='</p>'</script><p>Last&nbsp;one</article><footer>&copy;</footer><div class='comment"
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<article><p>" + "word " * 100_000), (None, "u", "<"), (4, "u", "<p" * 3)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {(r.page_id, len(r.text)): r.text for r in found}
    assert len(found) == 6 and "A & B One two <x> three bold Last one" in texts.values()
    assert (2, 0) in texts and (3, 0) in texts and (4, 499_999) in texts
