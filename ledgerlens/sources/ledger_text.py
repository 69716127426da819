"""Typed loading of the exported ledger text.

The export carries every cell as text. Unreadable cells become NULL and never
drop or fail a row, so the row count always equals the input's.

* period: ISO ``yyyy-MM-dd`` or US ``M/d/yyyy`` (leading zeros optional) of a
  real date; anything else is NULL.
* value: decimal text, optional leading minus and optional comma thousands
  separators as written in US English (``1,234.50`` is 1234.5); anything else
  is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import LEDGER_COLUMNS, SCHEMAS

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
US_NUMBER = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"


def parse_period(text: Column) -> Column:
    """Date from ISO or US text; NULL for anything that is not a real date in those forms."""
    return (
        F.when(text.rlike(ISO_DATE), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))
        .when(text.rlike(US_DATE), F.call_function("try_to_date", text, F.lit("M/d/yyyy")))
    )


def parse_value(text: Column) -> Column:
    """Number from US decimal text; NULL otherwise."""
    return F.when(text.rlike(US_NUMBER), F.regexp_replace(text, ",", "").cast("double"))


def plain_number(value: Column) -> Column:
    """A double as decimal text without an exponent that reads back as the same number; NULL if not finite.

    Spark's own text is exact but may have an exponent, so the point is moved there.
    """
    text = F.abs(value).cast("string")
    exponent = F.coalesce(F.regexp_extract(text, "E(-?[0-9]+)", 1).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(F.regexp_replace(text, "E.*", ""), r"\.", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.concat(digits, F.repeat(F.lit("0"), exponent + 2 - F.length(digits)))
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    plain = F.when(exponent < 0, small).when(exponent > 0, large).otherwise(text)
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return F.when(F.abs(value) < float("inf"), F.concat(sign, plain))


def type_ledger(text_ledger: DataFrame) -> DataFrame:
    """Cast the seven text columns into the ledger schema; labels are copied unchanged."""
    return text_ledger.select(
        F.col("scenario"),
        parse_period(F.col("period")).alias("period"),
        F.col("series_id"),
        F.col("account"),
        F.col("series_group"),
        F.col("series"),
        parse_value(F.col("value")).alias("value"),
    )


def read_ledger_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet ledger export with the declared all-text schema."""
    schema = SCHEMAS["ledger_export"]
    return spark.read.schema(schema).parquet(path).select(LEDGER_COLUMNS)


EMPTY = "\x01"  # stands for a quoted empty cell while a file is read


def read_ledger_csv(spark: SparkSession, path: str, encoding: str = "windows-1252") -> DataFrame:
    """Read a comma-delimited export with a header row and the all-text schema.

    Quoted commas stay inside their field; line breaks inside quotes are not
    honoured, as in the export's consumer. ``windows-1252`` is read as
    ISO-8859-1 and the 0x80-0x9F block is mapped to its Windows characters,
    which keeps the session's charset settings untouched.
    """
    cp = encoding.lower().replace("_", "-")
    read_as = "ISO-8859-1" if cp in ("windows-1252", "cp1252") else encoding
    df = (
        spark.read.schema(SCHEMAS["ledger_export"])
        .option("header", True)
        .option("multiLine", False)
        .option("encoding", read_as)
        .option("escape", '"')
        .option("emptyValue", EMPTY)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    # A quoted empty cell is an empty text; one with nothing in it is NULL.
    df = df.select([F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) for c in LEDGER_COLUMNS])
    if read_as != encoding:
        df = df.select([_fix_cp1252(F.col(c)).alias(c) for c in LEDGER_COLUMNS])
    return df


# Windows-1252 characters for bytes 0x80-0x9F, in byte order (undefined bytes keep their code).
_CP1252_HIGH = bytes(range(0x80, 0xA0)).decode("cp1252", errors="replace")
_LATIN1_HIGH = bytes(range(0x80, 0xA0)).decode("latin-1")


def _fix_cp1252(c: Column) -> Column:
    src = "".join(a for a, b in zip(_LATIN1_HIGH, _CP1252_HIGH) if b != "�")
    dst = "".join(b for b in _CP1252_HIGH if b != "�")
    return F.translate(c, src, dst)
