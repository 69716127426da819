"""Source tables as streams.

A table folder (or a single Parquet file inside a folder of tables) is read
as a file stream with the table's declared schema. Files are taken oldest
first, which is arrival order; ``max_files_per_trigger`` bounds a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        # One file among other tables: watch its folder, but only this file name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select([f.name for f in SCHEMAS[name].fields])
