"""Where jobs write their tables, and how.

Durable output goes under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system or object store). Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..streaming import store


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and streaming progress."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerlens jobs")
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or overwrite each other's output."""
    return f"{storage_root(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version of the table at ``path``."""
    versions = store.committed_versions(spark, path)
    return store.version_path(path, versions[-1] + 1 if versions else 0)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the Parquet table at ``path``, and read it back.

    A failed write leaves the version before as the newest complete one, which is
    what ``store.read_version`` reads. Older versions stay until someone deletes them.
    """
    target = new_version(df.sparkSession, path)
    df.write.mode("overwrite").parquet(target)
    # Reading back with the known schema skips a footer-scanning job.
    return df.sparkSession.read.schema(df.schema).parquet(target)
