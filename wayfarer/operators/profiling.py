"""Data-quality profiles: column overview, missing values, duplicates and column summaries.

Per-column statistics are computed in one aggregation over the table and then turned into one
row per column. Quantiles are exact (see :mod:`wayfarer.operators.quantiles`); most-common values
come from grouped counts reduced per column with partial aggregation, so no task holds a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.operators.quantiles import exact_quantiles
from wayfarer.session import materialize

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType, T.ShortType, T.FloatType)


def _spark(df: DataFrame):
    return df.sparkSession


def _per_column(wide_row: DataFrame, columns: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row table with ``<field>__<i>`` columns into one row per column."""
    return wide_row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 *[F.col(f"{name}__{i}").cast(dtype).alias(name) for name, dtype in fields.items()])
        for i, c in enumerate(columns)
    ])).alias("r")).select("r.*")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark SQL type name, non-null count and the row count."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"non_null__{i}") for i, c in enumerate(cols)])
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    long = _per_column(wide.withColumns({f"rows__{i}": F.col("__rows") for i in range(len(cols))}), cols,
                       {"non_null": "bigint", "rows": "bigint"})
    type_of = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return long.select("column_name", F.col("position").cast("int"), type_of[F.col("column_name")].alias("data_type"),
                       "non_null", "rows")


def missing_values(df: DataFrame) -> DataFrame:
    """Null count and percentage of rows for each column with at least one null."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_count__{i}")
                                                       for i, c in enumerate(cols)])
    long = _per_column(wide.withColumns({f"rows__{i}": F.col("__rows") for i in range(len(cols))}), cols,
                       {"null_count": "bigint", "rows": "bigint"})
    return (long.filter(F.col("null_count") > 0)
            .select("column_name", "null_count", (F.lit(100.0) * F.col("null_count") / F.col("rows")).alias("null_pct")))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows and rows beyond the first copy (whole-row comparison, nulls equal).

    One pass per table: copies are counted per distinct row (combined map-side), then summed.
    """
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        parts.append(copies.agg(
            F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("__distinct"),
        ).select(F.lit(name).alias("table_name"), "rows", (F.col("rows") - F.col("__distinct")).alias("duplicate_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


QUARTILES = (0.25, 0.5, 0.75)


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column."""
    cols = numeric_columns(df) if columns is None else columns
    # The numeric columns are stored once; the statistics and the quantile passes read that copy.
    df = materialize(df.select(*cols))
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"count__{i}"), F.avg(x).alias(f"mean__{i}"), F.stddev_samp(x).alias(f"std__{i}"),
                 F.min(x).alias(f"min__{i}"), F.max(x).alias(f"max__{i}")]
    wide = df.agg(*aggs)
    stats = _per_column(wide, cols, {"count": "bigint", "mean": "double", "std": "double", "min": "double",
                                     "max": "double"})
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("r")).select("r.*")
    qs = exact_quantiles(long, "value", QUARTILES, by=["column_name"])
    quart = _spark(df).createDataFrame(
        [(k[0], v[0.25], v[0.5], v[0.75]) for k, v in qs.items()],
        "column_name string, p25 double, p50 double, p75 double")
    return (stats.join(F.broadcast(quart), "column_name", "left")
            .orderBy("position")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def _value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("r")).select("r.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))


def describe_categorical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: non-null count, distinct count, most common value (ties to the lowest)
    and its frequency. Values compare exactly."""
    cols = string_columns(df) if columns is None else columns
    counts = _value_counts(df, cols).filter(F.col("value").isNotNull())
    best = F.min_by(F.struct(F.col("value"), F.col("__n")), F.struct(-F.col("__n"), F.col("value")))
    per_col = counts.groupBy("column_name").agg(
        F.sum("__n").alias("count"), F.count(F.lit(1)).alias("distinct"), best.alias("__best"))
    names = _spark(df).createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, __pos int")
    return (names.join(per_col, "column_name", "left").orderBy("__pos")
            .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
                    F.col("__best.value").alias("top"), F.col("__best.__n").cast("bigint").alias("freq")))


def describe_features(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Summary of every column but the key: numeric statistics for numbers, distinct/top/freq for
    text, and only the count for other types (timestamps)."""
    cols = [c for c in df.columns if c != key]
    nums = numeric_columns(df, exclude=(key,))
    texts = string_columns(df, exclude=(key,))
    parts = []
    if nums:
        parts.append(describe_numeric(df, nums).select(
            "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
            F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq")))
    if texts:
        parts.append(describe_categorical(df, texts).select(
            "column_name", "count", *[F.lit(None).cast("double").alias(n) for n in
                                      ("mean", "std", "min", "p25", "p50", "p75", "max")],
            "distinct", "top", "freq"))
    others = [c for c in cols if c not in nums and c not in texts]
    if others:
        wide = df.agg(*[F.count(F.col(c)).alias(f"count__{i}") for i, c in enumerate(others)])
        parts.append(_per_column(wide, others, {"count": "bigint"}).select(
            "column_name", "count", *[F.lit(None).cast("double").alias(n) for n in
                                      ("mean", "std", "min", "p25", "p50", "p75", "max")],
            F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
