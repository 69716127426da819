"""How far the vocabularies of a corpus' sources lie apart, within each language.

Every (language, source) group and every language gives each term a price: a billion
times its smoothed share of the words there. The distance of two groups is the sum of
price differences over all terms, whether both groups, one or neither use them.

A group is a pair of sorted arrays, the numbers of its terms and their counts. Each unordered
pair of groups is priced once, by merging the shorter array into the longer one in
leaps: terms in both arrays, terms in one of them, and all others, which share one
price difference. Terms are dealt into slices and sources into blocks, so that a task
holds two blocks of one slice at a time, whatever the size of the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

UNIT = 1_000_000_000
PRIOR = 5
# ASCII letters in lower case and all bytes of other characters make up terms; the rest parts them.
TERM_BYTES = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256)).lower()


def term_counts(docs: DataFrame, most: int = 500_000) -> DataFrame:
    """Occurrences and documents of each term per language and source, summed up within tasks.

    A task passes on what it has counted whenever that exceeds ``most`` entries, so
    ``(lang, source, term)`` can repeat in the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, texts = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in words.items():
                size = len(found)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(found.keys(), pa.binary()),
                    pa.array(found.values(), pa.int64()), pa.array(map(texts[lang, source].__getitem__, found), pa.int64()),
                ], names=["lang", "source", "term", "n", "docs"])
            words.clear()
            texts.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(at, 100).columns)):
                    terms = text.translate(TERM_BYTES).split()
                    words[lang, source].update(terms)
                    texts[lang, source].update(set(terms))
                if sum(map(len, words.values())) > most:
                    yield from counted()
        yield from counted()

    rows = docs.select("lang", "source", F.col("text").cast("binary")).where("text != ''")
    found = rows.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return found.withColumn("term", F.col("term").cast("string"))


def priced(count, total: int):
    """``1 + floor(UNIT * (count + PRIOR) / total)`` in 64 bits, three digits at a time."""
    rest, price = count + PRIOR, 0
    for _ in range(3):
        price, rest = price * 1000 + rest * 1000 // total, rest * 1000 % total
    return price + 1


def merged(few: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the numbers that two sorted arrays share, found in leaps through the longer one."""
    at, low = [], 0
    for start in range(0, len(few), 64):
        part, leap = few[start : start + 64], 64
        while low + leap < len(many) and many[low + leap] < part[-1]:
            leap *= 2
        places = low + np.searchsorted(many[low : low + leap + 1], part)
        at.append(places)
        low = int(places[-1])
    at = np.concatenate(at) if at else np.zeros(0, np.int64)
    shared = np.flatnonzero(many[np.minimum(at, len(many) - 1)] == few) if len(many) else at
    return shared, at[shared]


def distance(a: tuple, b: tuple, terms: int) -> int:
    """Sum of price differences over ``terms`` terms; groups are (numbers, prices, price of an unused term)."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    in_a, in_b = merged(a[0], b[0])
    one_sided = int(np.abs(a[1] - b[2]).sum() - np.abs(a[1][in_a] - b[2]).sum() + np.abs(b[1] - a[2]).sum() - np.abs(b[1][in_b] - a[2]).sum())
    absent = terms - len(a[0]) - len(b[0]) + len(in_a)
    return int(np.abs(a[1][in_a] - b[1][in_b]).sum()) + one_sided + absent * abs(a[2] - b[2])


def pair_distances(groups: DataFrame, together: int = 8) -> DataFrame:
    """``(lang, source, item, value)``: the distance of each group from every other source of its language.

    ``groups`` holds one row per language, source and slice of terms.
    """
    sources = groups.groupBy("lang").agg(F.ceil(F.count_distinct("source") / together).cast("int").alias("blocks"))
    groups = groups.join(sources, "lang").withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int"))
    left = groups.withColumn("other", F.explode(F.sequence("block", F.col("blocks") - 1)))
    right = groups.withColumnRenamed("block", "other").withColumn("block", F.explode(F.sequence(F.lit(0), "other")))

    def unpacked(table: pa.Table) -> dict[str, tuple]:
        made = {}
        for row in range(table.num_rows):
            source, cells, total = (table.column(c)[row] for c in ("source", "cells", "total"))
            total = total.as_py()
            items = cells.values if cells.is_valid else None
            numbers, counts = (items.field(i).to_numpy() for i in (0, 1)) if items is not None else (np.zeros(0, np.int64),) * 2
            made[source.as_py()] = numbers, priced(counts, total), priced(0, total)
        return made

    def price(key: tuple, ours: pa.Table, theirs: pa.Table) -> pa.Table:
        lang, _, block, other = (k.as_py() for k in key)
        terms = ours.column("terms")[0].as_py() if ours.num_rows else 0
        a, b = unpacked(ours), unpacked(theirs)
        pairs = [(x, y, distance(a[x], b[y], terms)) for x in a for y in b if block != other or x < y]
        both = pairs + [(y, x, value) for x, y, value in pairs]
        columns = list(zip(*both)) or [(), (), ()]
        return pa.table([pa.array([lang] * len(both), pa.string()), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
                        names=["lang", "source", "item", "value"])

    keys = ["lang", "slice", "block", "other"]
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from one table
    parts = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(price, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, slice_rows: int = 2_000_000) -> DataFrame:
    """Compare the vocabularies of all sources of a language with each other and with the language.

    Takes ``docs(text, lang, source, ...)``, with nulls read as empty text. Terms
    are runs of letters and non-ASCII characters with A-Z in lower case; those in at
    least ``least_docs`` documents of a language count there. Returns ``(lang, source, part,
    item, value, rank)``. In part ``pair`` an item is another source, and the value
    their distance. In part ``term`` it is a term that the source uses more than its
    language does, and the value the difference of their prices; the first
    ``top_terms`` are listed. Ranks go by falling value, then by item in binary order.

    Sources without terms take part in pairs; a language without counted terms has
    distances of 0. Repeated rows count each time, and other columns are not read. An
    empty table gives an empty result.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    docs = docs.select(text("text"), text("lang"), text("source"))
    # One deal by language and term serves both sums.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"docs": F.sum("docs").over(same), "lang_n": F.sum("n").over(same)})
    counts = saved(counts.where(F.col("docs") >= least_docs).drop("docs"), "term_counts")

    slices = 1 + counts.count() // slice_rows
    number = F.dense_rank().over(Window.partitionBy("lang", "slice").orderBy("term")).cast("long")
    cells = counts.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices))).withColumn("number", number)
    cells = cells.groupBy("lang", "slice", "source").agg(F.sort_array(F.collect_list(F.struct("number", "n"))).alias("cells"), F.sum("n").alias("words"))
    cells = saved(cells, "term_cells")
    widths = cells.groupBy("lang", "slice").agg(F.max(F.element_at("cells", -1)["number"]).alias("terms"), F.sum("words").alias("lang_words"))
    langs = widths.groupBy("lang").agg(F.sum("terms").alias("lang_terms"), F.sum("lang_words").alias("lang_words"))
    words = cells.groupBy("lang", "source").agg(F.sum("words").alias("words"))
    none = lambda c: F.coalesce(c, F.lit(0))
    groups = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", (none("words") + PRIOR * none("lang_terms")).alias("total"), (F.col("lang_words") + PRIOR * F.col("lang_terms")).alias("lang_total"))

    # Without terms there is nothing to price; 1 only stands for a total that no price uses.
    everywhere = groups.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))
    everywhere = everywhere.join(cells.drop("words"), ["lang", "slice", "source"], "left").join(widths.select("lang", "slice", "terms"), ["lang", "slice"], "left")
    pairs = pair_distances(everywhere.select("lang", "slice", "source", "cells", F.greatest("total", F.lit(1)).alias("total"), none("terms").alias("terms")))

    exact = lambda n, total: F.expr(f"cast({UNIT} as decimal(10, 0)) * cast({n} + {PRIOR} as decimal(20, 0)) div cast({total} as decimal(20, 0))")
    above = counts.join(groups, ["lang", "source"]).withColumn("value", exact("n", "total") - exact("lang_n", "lang_total"))
    terms = above.where("value > 0").select("lang", "source", F.col("term").alias("item"), "value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))


# The same for default settings, in DuckDB's dialect.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
sizes AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT lang, source, coalesce(sum(n), 0) AS total FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL),
prices AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
    1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 5) // (g.total + 5 * s.v)::HUGEINT AS p,
    1 + 1000000000::HUGEINT * (k.n + 5) // (s.total + 5 * s.v)::HUGEINT AS q
  FROM groups g JOIN sizes s USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
    coalesce((SELECT sum(abs(x.p - y.p)) FROM prices x JOIN prices y USING (lang, term)
              WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM prices WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
