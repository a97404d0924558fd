"""Versioned Parquet tables updated once per micro-batch, safe to replay.

Each micro-batch ``b`` writes a complete new version ``v=<b>`` of the table, derived from the
latest committed version older than ``b``. A version is committed when its ``_SUCCESS`` marker
exists. When a query restarts, Structured Streaming replays an uncommitted batch with the same id
and the same input, which rewrites the same version from the same base, so nothing is lost or
counted twice. Readers always take the newest committed version.

Older versions are kept; they are the table's history and can be removed by the owner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of the table at ``path``, ascending."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path}/{VERSION_PREFIX}{version:012d}"


def read_version(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest committed version (older than ``before`` when given); empty when there is none."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, versions[-1]))


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(path, version))


def upsert(batch: DataFrame, path: str, keys: list[str], version: int,
           combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Write version ``version``: the previous rows with the batch's rows upserted by ``keys``.

    Without ``combine`` a batch row replaces the stored row with the same key. With ``combine``,
    ``combine(previous, batch)`` computes the new rows for the batch's keys (for example by adding
    counts); rows of other keys are carried over unchanged.
    """
    spark = batch.sparkSession
    previous = read_version(spark, path, batch.schema, before=version)
    updated = batch if combine is None else combine(previous, batch)
    kept = previous.join(batch.select(*keys).distinct(), keys, "left_anti")
    write_version(kept.unionByName(updated.select(*previous.columns)), path, version)
