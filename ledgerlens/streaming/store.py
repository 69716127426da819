"""A versioned Parquet table that streaming batches upsert into.

Each micro-batch ``b`` writes version ``b`` from version ``b - 1`` plus the
batch's changed rows. A batch that is re-run after a failure rewrites the
same version from the same predecessor, so replays are idempotent, and a
reader always sees a complete version (the newest one with a success marker).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write completed."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def drop_version(spark: SparkSession, path: str, version: int) -> None:
    """Delete one version folder; callers only pass versions they wrote themselves in this run."""
    fs, _, jvm = _fs(spark, path)
    target = jvm.org.apache.hadoop.fs.Path(version_path(path, version))
    if fs.exists(target):
        fs.delete(target, True)


def version_path(path: str, version: int) -> str:
    return f"{path}/{VERSION_PREFIX}{version:012d}"


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    versions = committed_versions(spark, path)
    if version is None:
        version = versions[-1] if versions else None
    if version is None or version not in versions:
        return None
    return spark.read.parquet(version_path(path, version))


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(spark: SparkSession, path: str, changes: DataFrame, keys: list[str], version: int,
           base_version: int | None) -> None:
    """Write ``version`` = ``base_version`` with rows of ``changes`` replacing those with equal keys."""
    previous = read_version(spark, path, base_version) if base_version is not None else None
    if previous is None:
        merged = changes
    else:
        ks = changes.select(*keys).distinct()
        kept = previous.join(ks, null_safe_match(previous, ks, keys), "left_anti")
        merged = kept.unionByName(changes.select(previous.columns))
    merged.write.mode("overwrite").parquet(version_path(path, version))
