"""Helpers that the operators of this package share: reading, intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.sinks import run_folder
from ..sources.tables import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def saved(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    This cuts the lineage: what follows neither repeats the work nor depends on
    the executors that did it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(
    df: DataFrame, schema: str, columns: list[str], make: Callable[[], Callable[[dict], dict]], rows: int = 500
) -> DataFrame:
    """Apply a function to a few hundred rows at a time, as columns of an Arrow batch.

    ``make()`` runs once per task and returns the function; it takes the batch as
    ``{column: list}`` and returns the new columns the same way. Small slices keep
    a task's memory bounded when texts are long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                made = function({c: part.column(i).to_pylist() for i, c in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays([pa.array(v) if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(made.values(), types)], names=list(made))

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    wanted = StructType.fromDDL(schema)
    types = [to_arrow_type(f.dataType) for f in wanted.fields]
    return df.select(*columns).mapInArrow(run, wanted)
