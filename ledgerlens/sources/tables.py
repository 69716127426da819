"""Source tables and their declared column schemas.

Every table is read with an explicit schema; nothing is inferred. The readers
take a folder (local, HDFS or object store) holding one Parquet dataset per
table, named ``<table>.parquet``. Operators only take DataFrames, so a catalog
table or JDBC read with the same columns works just as well.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

S, D, L, DB, TS = T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.TimestampType()
I = T.IntegerType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    # Monthly tonnage reports by reporting entity, material and origin.
    "deliveries": _schema(
        ("delivery_id", L), ("year", I), ("month", I), ("entity", S), ("material", S),
        ("origin", S), ("tons", DB), ("loaded_at", TS),
    ),
    # Fee, tax and load submissions.
    "fees": _schema(
        ("fee_id", L), ("submission_date", D), ("entity", S), ("rate_type", S),
        ("revenue_type", S), ("units", DB), ("loaded_at", TS),
    ),
    # Forecast editions.
    "vintages": _schema(("vintage_id", L), ("vintage_name", S), ("start_date", D)),
    # Forecast values per edition, date and integer series code.
    "forecasts": _schema(
        ("vintage_id", L), ("forecast_date", D), ("series_code", L), ("series_value", DB),
    ),
    # Optional holiday list for the calendar.
    "holidays": _schema(("holiday", D), ("holiday_name", S)),
    # Private facilities that report under their own series.
    "facility_register": _schema(
        ("facility_name", S), ("series_id", S), ("series_label", S), ("forecast_code", L),
    ),
    # The ledger as exported to text: every cell is a string.
    "ledger_export": _schema(
        ("scenario", S), ("period", S), ("series_id", S), ("account", S),
        ("series_group", S), ("series", S), ("value", S),
    ),
    # Forecast values as they arrive; later rows add to earlier ones.
    "forecast_loads": _schema(
        ("vintage_id", L), ("forecast_date", D), ("series_code", L), ("series_value", DB), ("loaded_at", TS),
    ),
    # Ledger rows that are new or changed since the export of the night before.
    "ledger_changes": _schema(
        ("scenario", S), ("period", S), ("series_id", S), ("account", S),
        ("series_group", S), ("series", S), ("value", S), ("loaded_at", TS),
    ),
    # Scale-house tickets of private haulers, whose names are as somebody typed them.
    "hauler_tickets": _schema(("ticket_id", L), ("ticket_date", D), ("hauler", S), ("tons", DB)),
}

# The typed ledger, the hand-off between the build and the reporting model.
LEDGER_SCHEMA = _schema(
    ("scenario", S), ("period", D), ("series_id", S), ("account", S),
    ("series_group", S), ("series", S), ("value", DB),
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table with its declared schema, columns in declared order."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base, name)).select([f.name for f in schema.fields])


def stored_drift(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    """Where the stored files of some tables depart from the declared schemas.

    One row per file, ``(table_name, file, missing, mistyped)``, with the places of declared columns
    that the file lacks or holds with another type, from 1. Tasks read the files' footers, so
    a table of many files takes no longer on the driver. A table without files has no row.
    """
    files = [(name, file) for name in names for file in read_source(spark, base, name).inputFiles()]
    declared = {name: [(f.name, f.dataType) for f in SCHEMAS[name].fields] for name in names}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                stored = stored_types(row["file"])
                missing = [i for i, (name, _) in enumerate(declared[row["table_name"]], 1) if name not in stored]
                mistyped = [i for i, (name, kind) in enumerate(declared[row["table_name"]], 1) if name in stored and stored[name] != kind]
                rows.append({**row, "missing": missing, "mistyped": mistyped})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("table_name", pa.string()), ("file", pa.string()), ("missing", pa.list_(pa.int32())), ("mistyped", pa.list_(pa.int32())),
            ]))

    listed = spark.createDataFrame(files, "table_name string, file string")
    return listed.mapInArrow(compare, "table_name string, file string, missing array<int>, mistyped array<int>")


def stored_types(uri: str) -> dict[str, T.DataType | None]:
    """Spark's type of each column of a Parquet file; None for one that Spark has no type for."""
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        parquet = pq.ParquetFile(file)
        old_times = {parquet.schema.column(i).path for i in range(len(parquet.schema)) if parquet.schema.column(i).physical_type == "INT96"}
        types: dict[str, T.DataType | None] = {}
        for field in parquet.schema_arrow:
            kind = field.type.value_type if pa.types.is_dictionary(field.type) else field.type
            try:
                types[field.name] = TS if field.name in old_times else from_arrow_type(kind, prefer_timestamp_ntz=True)
            except PySparkTypeError:
                types[field.name] = None
    return types
