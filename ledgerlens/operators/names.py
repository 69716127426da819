"""Names written in several ways, grouped by the runs of letters that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import replace_table, run_folder
from .components import connected_components

LONG = 60  # pieces
OFTEN = 2000  # forms with a piece


def plain_form(name: Column) -> Column:
    """Lower case, with one space for each run of anything but letters and digits, and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


def pieces(plain: Column) -> Column:
    """The distinct runs of three characters of a plain form with a space at each end."""
    text = F.concat(F.lit(" "), plain, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substr(text, i, F.lit(3))))


def _keys(shared: Column, long: int, beside: float) -> Column:
    """What a form meets others on, if at least ``shared`` of its pieces must be shared.

    The first piece that two forms share, in order of rarity, brings them together. If it is in many
    forms, the next shared piece must be the same too. Forms of more than ``long`` pieces
    always meet on one piece, and those of at least ``beside`` pieces can meet them.
    """
    size = F.col("size")
    first = lambda m: F.slice("pieces", F.lit(1), (size - shared + m).cast("int"))
    one = lambda p: F.array(F.hash(p))
    two = lambda p, i: F.transform(F.slice(first(2), i + 2, size), lambda q: F.hash(p, q))
    keys = F.flatten(F.transform(first(1), lambda p, i: F.when((i < F.col("rare")) | (size > long), one(p)).otherwise(two(p, i))))
    more = F.transform(F.slice(first(1), F.col("rare") + 1, size), lambda p: F.hash(p))
    return F.concat(keys, F.when((size >= beside) & (size <= long), more).otherwise(F.array().cast("array<int>")))


def similar_forms(forms: DataFrame, threshold: float) -> DataFrame:
    """Links ``(u, v)`` between all plain forms whose shared pieces make up ``threshold`` of their pieces.

    Forms that are alike must share some of their rarest pieces: with ``n`` pieces, of which
    ``k`` must be shared, any ``m`` of those ``k`` lie among the rarest ``n - k + m``. So forms meet on
    one of these pieces, or on two if the first is in many forms, and common pieces
    such as those of "hauling" bring nobody together. Long forms would have too many pairs
    of pieces, and meet on single ones.

    Most forms that meet are still not alike. Each form therefore carries 256 bits, of which every
    piece flips one. Two forms differ in no more bits than pieces, so those that differ in too
    many bits are left out where they meet, and only the few others are stored and compared exactly.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = forms.sparkSession
    forms = replace_table(forms.select(F.monotonically_increasing_id().alias("id"), "plain"), run_folder(spark, "name_forms"))
    found = forms.select("id", F.explode(pieces(F.col("plain"))).alias("piece"))
    counts = found.groupBy("piece").agg(F.count(F.lit(1)).alias("forms"))
    counts = counts.withColumn("bit", F.expr("pmod(hash(piece), 256)"))
    flipped = [F.bit_xor(F.expr(f"if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L)")).alias(f"bits{i}") for i in range(4)]
    sets = found.join(counts, "piece").groupBy("id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("forms", "piece"))), lambda p: p["piece"]).alias("pieces"),
        F.count(F.lit(1)).cast("int").alias("size"), F.count_if(F.col("forms") <= OFTEN).cast("int").alias("rare"), *flipped)
    sets = replace_table(sets, run_folder(spark, "name_pieces"))

    # Two shared pieces are only certain above one half, where forms of a single piece have no others like them.
    long = LONG if threshold > 0.5 else 0
    # The larger of two forms shares the least with the smallest possible other, the smaller one with another of its size.
    shared = lambda part: F.ceil(F.col("size") * part - 1e-9)
    large = sets.select("id", "size", "bits0", "bits1", "bits2", "bits3", F.explode(_keys(shared(threshold), long, long + 1)).alias("key"))
    small = sets.select("id", "size", "bits0", "bits1", "bits2", "bits3", F.explode(_keys(shared(2 * threshold / (1 + threshold)), long, long * threshold)).alias("key"))
    a, b = large.alias("a"), small.alias("b")
    ordered = F.expr("a.size > b.size or a.size = b.size and a.id > b.id") & (F.col("b.size") >= F.col("a.size") * threshold - 1e-9)
    bits = F.expr(" + ".join(f"bit_count(a.bits{i} ^ b.bits{i})" for i in range(4)))
    near = bits <= (F.col("a.size") + F.col("b.size")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    total = (F.col("a.size") + F.col("b.size")).alias("total")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & ordered & near).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), total).distinct()

    its = lambda end, name: forms.select(F.col("id").alias(end), F.col("plain").alias(name))
    pairs = pairs.join(its("a", "u"), "a").join(its("b", "v"), "b")
    # Inside an array the shared pieces are counted once a pair, though used twice.
    both = F.array(F.size(F.array_intersect(pieces(F.col("u")), pieces(F.col("v")))))
    pairs = pairs.where(F.exists(both, lambda n: n / (F.col("total") - n) >= threshold))
    return pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))


def name_groups(tickets: DataFrame, name: str, amount: str, threshold: float = 0.6) -> DataFrame:
    """Group the spellings in column ``name`` and sum their rows: ``(name, group_name, rows, <amount>)``.

    Names that are alike, directly or through others, share a group, called by its most frequent
    name. Nulls are left out. A name without letters and digits stays alone. Each distinct name
    is compared once, however often it occurs.
    """
    names = tickets.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias(amount))
    names = names.withColumn("plain", plain_form(F.col("name")))
    links = similar_forms(names.select("plain").where("plain != ''").distinct(), threshold)
    groups = connected_components(links).select(F.col("node").alias("plain"), "component")
    # The names of a group are told from a lone name like its component by what they begin with.
    group = F.when(F.col("plain") == "", F.concat(F.lit("name "), "name")).otherwise(F.concat(F.lit("form "), F.coalesce("component", "plain")))
    first = F.first("name").over(Window.partitionBy("group").orderBy(F.desc("rows"), "name"))
    return names.join(groups, "plain", "left").withColumn("group", group).select("name", first.alias("group_name"), "rows", amount)
