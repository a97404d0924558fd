"""Spark session settings and the shared working folder for written intermediates."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: timestamps carry no zone, adaptive execution re-plans joins and
# splits skewed partitions at runtime, and Arrow moves batches to pandas code.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "wayfarer") -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` to the data; the
    checkpoint folder must then be a shared path set through ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Folders of the tables that the running job has stored so far, if they are to be removed at its end.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is created and
    registered; on a cluster the setting is required, because a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="wayfarer-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used before a result is read several times (model passes, quantile passes), so the plan behind
    it runs once, later reads are columnar and pruned, and a lost executor costs a re-read of the
    stored table rather than a recomputation from the sources.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "stage")
    df.write.parquet(path)
    if _stored.get() is not None:
        _stored.get().append(path)
    return spark.read.parquet(path)


def without_leftovers(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job store its result and then remove the tables that :func:`materialize` wrote on the way.

    So a job takes no more disk space than its result once it returns, whatever it had to store before.
    """
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        stored: list[str] = []
        outer = _stored.set(stored)
        try:
            result = job(*args, **kwargs)
            spark, path = result.sparkSession, scratch_dir(result.sparkSession, "result")
            result.write.parquet(path)
        finally:
            _stored.reset(outer)
        for folder in stored:
            _remove(spark, folder)
        if _stored.get() is not None:
            _stored.get().append(path)
        return spark.read.parquet(path)
    return run


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
