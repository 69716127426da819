"""Personal data in texts, found with SQL functions only.

Regular expressions propose spans of each kind. Checks confirm them: address parts in
range, the Luhn sum of card numbers, the mod-97 remainder of bank account numbers.
Words near a span adjust its score and that of its close neighbours of the same kind. Kinds whose
form alone proves little are only reported with such a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Countries by the number of characters in their account numbers.
ACCOUNT_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Groups of four and a shorter last one, up to the length of the country's numbers, or to any for countries not listed."""
    start, forms = "[0-9]{2}(?: ?[A-Z0-9]{4})", []
    for size, countries in ACCOUNT_SIZES.items():
        groups, rest = divmod(size - 4, 4)
        forms.append(f"(?:{countries.replace(' ', '|')}){start}{{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    listed = "|".join(ACCOUNT_SIZES.values()).replace(" ", "|")
    forms.append(f"(?!{listed})[A-Z]{{2}}{start}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


#: Kinds in the order that breaks ties between spans with the same start. Patterns
#: match as the plain ones in the comments do. A run that cannot match from its
#: beginning is skipped whole, and repeated groups never give back what they took,
#: so the time is linear and long runs of digits need no deep stack.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Two letters, two digits and groups of letters and digits, of the country's length.
    "iban": _account_pattern(),
    # Three, two and four digits.
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE_KINDS = ["email", "ip", "card", "phone"]
#: What every match holds: texts without it are not searched.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "iban": "[A-Z]{2}[0-9]{2}", "ssn": "-[0-9]{2}-"}
#: Score of a confirmed span, before its surroundings are looked at.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
#: Words that make a kind likelier, within ``NEAR`` characters before or after a span.
NEARBY = {
    "email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|credit|mastercard|amex|payment",
    "phone": "phone|tel|call|mobile|fax", "iban": "iban|account|bank|transfer", "ssn": "ssn|social security|tax id",
}
NEAR, WORD_BONUS, LEAST_SCORE = 40, 0.3, 0.5
PLACED_AT_ONCE, PIECE = 250, 200
SPANS = "array<struct<start:long,rank:int,kind:string,end:long,text:string,score:double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits is a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(F.filter(values, lambda v: v.isNotNull()), F.lit(0), lambda total, v: total + v) % 10 == 0


def _mod97(account: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, with its first four characters last and letters as 10 to 35."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    letters = F.filter(F.split(turned, ""), lambda c: c != "")
    rest = F.aggregate(letters, F.lit(0), lambda n, c: (F.when(c >= "A", n * 100 + F.ascii(c) - 55).otherwise(n * 10 + F.ascii(c) - 48)) % 97)
    return rest == 1


def _confirmed(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(_digits(text)).between(14, 19) & _luhn(_digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(10, 15)
    if kind == "iban":
        return _mod97(text)
    return F.lit(True)


def _carried(items: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Turn items into others in order, with a place in the text carried from each to the next.

    ``step(at, item)`` returns the next place and the new item, of the type that the empty list ``none`` has.
    """

    def add(done: Column, item: Column) -> Column:
        at, new = step(done["at"], item)
        return F.struct(at.alias("at"), F.concat(done["found"], F.array(new)).alias("found"))

    def add_all(items: Column) -> Column:
        # Lists are copied as they grow, so long ones are put together from short ones.
        def add_some(done: Column, first: Column) -> Column:
            some = F.aggregate(F.slice(items, first, PLACED_AT_ONCE), F.struct(done["at"].alias("at"), none.alias("found")), add)
            return F.struct(some["at"].alias("at"), F.concat(done["found"], some["found"]).alias("found"))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(PLACED_AT_ONCE))
        return F.aggregate(firsts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), add_some)["found"]

    return _once(items, add_all)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _proposals(kind: str, text: Column) -> Column:
    """All matches of a kind with their places, from the text's pieces between them."""
    matches, gaps = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), F.split(text, PATTERNS[kind], -1)
    steps = F.zip_with(matches, gaps, lambda m, gap: F.struct(m.alias("text"), F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("size")))

    def place(at: Column, s: Column) -> tuple[Column, Column]:
        start = at + s["gap"]
        return start + s["size"], F.struct(start.alias("start"), (start + s["size"]).alias("end"), s["text"].alias("text"))

    # The piece after the last match has none.
    return F.filter(_carried(steps, F.array().cast("array<struct<start:long,end:long,text:string>>"), place), lambda s: s["text"].isNotNull())


def _around(pieces: Column, s: Column) -> Column:
    """The text just before and just after a span, from the text's pieces of equal length."""

    def part(start: Column, size: Column) -> Column:
        at = F.floor(start / PIECE).cast("int")
        both = F.concat(F.coalesce(F.get(pieces, at), F.lit("")), F.coalesce(F.get(pieces, at + 1), F.lit("")))
        return F.substring(both, (start % PIECE + 1).cast("int"), size.cast("int"))

    before = F.greatest(s["start"] - NEAR, F.lit(0))
    return F.concat_ws("\n", part(before, s["start"] - before), part(s["end"], F.lit(NEAR)))


def _spans(kind: str, text: Column, pieces: Column) -> Column:
    none = F.array().cast("array<struct<start:long,end:long,text:string,told:boolean>>")

    def span(s: Column, told: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"), told.alias("told"))

    def after_told(at: Column, s: Column) -> tuple[Column, Column]:
        told = s["told"] | ((at > 0) & (s["start"] - at <= NEAR))
        return F.when(told, s["end"]).otherwise(at), span(s, told)

    def before_told(at: Column, s: Column) -> tuple[Column, Column]:
        told = s["told"] | ((at > 0) & (at - s["end"] <= NEAR))
        return F.when(told, s["start"]).otherwise(at), span(s, told)

    def scored(s: Column) -> Column:
        return F.struct(
            s["start"].alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"),
            s["text"].alias("text"), F.least(F.lit(1.0), SCORES[kind] + F.when(s["told"], WORD_BONUS).otherwise(0.0)).alias("score"),
        )

    confirmed = F.filter(_proposals(kind, text), lambda s: _confirmed(kind, s["text"]))
    found = F.transform(confirmed, lambda s: span(s, F.lower(_around(pieces, s)).rlike(rf"\b(?:{NEARBY[kind]})")))
    # What a word says of one span holds for its neighbours, as in a list.
    found = F.transform(_carried(F.reverse(_carried(found, none, after_told)), none, before_told), scored)
    if kind not in BASE_KINDS:
        found = F.filter(found, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(SPANS))


def spans_in(text: Column) -> Column:
    """All personal data in a text column, by start and then kind.

    A span has its ``kind``, ``start`` and ``end`` in characters (the end is exclusive), its
    ``text`` and a ``score`` from 0 to 1. Spans of different kinds may overlap. A null or
    empty text has none.
    """
    whole = F.coalesce(text, F.lit(""))
    pieces = F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.array_sort(_once(pieces, lambda pieces: F.concat(*[_spans(kind, whole, pieces) for kind in PATTERNS])))


def personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the personal data in ``text``; a column already so named is replaced, and all rows stay."""
    return docs.withColumn("spans", spans_in(F.col("text")))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _replaced(text: Column, spans: Column) -> Column:
    """The text with each span's kind in its place, put together from what lies between the spans."""

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PIECE).cast("int")
        some = F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
        return F.substring(F.array_join(some, ""), (start % PIECE + 1).cast("int"), (end - start).cast("int"))

    def put_together(pieces: Column) -> Column:
        def step(at: Column, s: Column) -> tuple[Column, Column]:
            named = F.concat(between(pieces, at, s["start"]), F.lit("["), s["kind"], F.lit("]"))
            return F.greatest(at, s["end"]), F.when(s["start"] >= at, named).otherwise("")

        parts = _carried(spans, F.array().cast("array<string>"), step)
        rest = between(pieces, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text).cast("long"))
        return F.concat(F.array_join(parts, ""), rest)

    return _once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), put_together)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span in ``text`` by its kind in brackets, as in ``[email]``; other columns and all rows stay.

    Of overlapping spans the first one is named and all are removed. ``n_chars``, if
    there is such a column, follows the new text.
    """
    text = F.col("text")
    clean = _once(spans_in(text), lambda spans: F.when(F.size(spans) > 0, _replaced(text, spans)))
    # The rows keep their columns to themselves, so no name of theirs can clash with ours.
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), clean.alias("clean"))
    new = {"text": F.coalesce("clean", F.col("row.text")), "n_chars": F.coalesce(F.length("clean").cast("long"), F.col("row")["n_chars"]) if "n_chars" in docs.columns else None}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
