"""Structured Streaming jobs over the session stream.

Every job reads sessions as a stream of files in file order, keeps its state in Spark's state
store (deduplication by ``session_id`` and keyed aggregations, no watermark: a late row updates its
own day or hour however late it arrives, and no key is finalised early), and writes either an
exactly-once file sink or a versioned table upserted per micro-batch (:mod:`wayfarer.streaming.tables`).
Progress is committed to the checkpoint folder with each batch, so a stopped query restarted on the
same folders continues where it stopped without losing or double counting rows.

The ``run_*`` helpers process everything available and stop (``availableNow``); in production the
same queries run with a processing-time trigger. Deduplication keeps one state key per session, so
long-running deployments should set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider before the first start (the provider is fixed per checkpoint).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.time import parse_session_end
from wayfarer.functions.values import booked
from wayfarer.operators.cohort import DEFAULT_CUTOFF, DEFAULT_MIN_SESSIONS, SESSION_COLUMNS, sessions_since
from wayfarer.sources.tables import SESSIONS_SCHEMA, conform
from wayfarer.streaming import tables


def table_files(folder: str, name: str) -> str:
    """A path pattern matching exactly ``<folder>/<name>.parquet`` (a file or a folder of files);
    the file stream source needs a folder or a pattern rather than a single file."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def session_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Sessions as a stream from Parquet files at ``path`` (a folder or a glob), oldest file first."""
    reader = spark.readStream.schema(SESSIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(path), SESSIONS_SCHEMA)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_session_dedup(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Land each session exactly once, end time parsed, in a Parquet sink (append, exactly once)."""
    clean = (stream.dropDuplicates(["session_id"])
             .withColumn("session_end", parse_session_end(F.col("session_end")))
             .select(*SESSION_COLUMNS))
    query = (clean.writeStream.format("parquet").outputMode("append")
             .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    _run(query)


DEDUP_SCHEMA = T.StructType([
    T.StructField(f.name, T.TimestampNTZType() if f.name == "session_end" else f.dataType)
    for f in SESSIONS_SCHEMA.fields
])


def _upsert_each_batch(keys: list[str], table_dir: str, rows_filter=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if rows_filter is None else batch.filter(rows_filter)
        rows = rows.persist()
        tables.upsert(rows, table_dir, keys, batch_id)
        rows.unpersist()
    return write


def run_daily_sessions(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Maintain (day, sessions, booked_sessions) with each session counted once."""
    counts = (stream.dropDuplicates(["session_id"])
              .groupBy(F.to_date("session_start").alias("day"))
              .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(booked()).alias("booked_sessions")))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(_upsert_each_batch(["day"], table_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(query)


DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("sessions", T.LongType()),
    T.StructField("booked_sessions", T.LongType()),
])


def run_active_users(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                     cutoff: dt.datetime = DEFAULT_CUTOFF, min_sessions: int = DEFAULT_MIN_SESSIONS) -> None:
    """Maintain the active-user cohort: users enter when their recent row count passes the threshold."""
    counts = (sessions_since(stream, cutoff).filter(F.col("session_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("recent_sessions")))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(_upsert_each_batch(["user_id"], table_dir, F.col("recent_sessions") > min_sessions))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(query)


ACTIVE_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("recent_sessions", T.LongType())])


def run_hourly_conversion(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Maintain hourly (window_start, sessions, booked_sessions) by event time, sessions counted once."""
    counts = (stream.dropDuplicates(["session_id"])
              .groupBy(F.window("session_start", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(booked()).alias("booked_sessions"))
              .select(F.col("w.start").alias("window_start"), "sessions", "booked_sessions"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(_upsert_each_batch(["window_start"], table_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(query)


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("sessions", T.LongType()),
    T.StructField("booked_sessions", T.LongType()),
])


def hourly_conversion(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current hourly table with its conversion rate."""
    current = tables.read_version(spark, table_dir, HOURLY_SCHEMA)
    return current.withColumn("conversion_rate", F.col("booked_sessions") / F.col("sessions"))
