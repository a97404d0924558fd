"""Tables of a few rows from the driver, of a size that Spark knows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def small_table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """A local table. Spark sees its size and sends it to all tasks of a join if it is small enough."""
    values = zip(*rows) if rows else [[] for _ in columns]
    return spark.createDataFrame(pa.table([pa.array(v, t) for v, t in zip(values, columns.values())], names=list(columns)))
