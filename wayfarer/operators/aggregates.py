"""Generic grouped aggregation from a column -> functions specification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _agg(column: str, func: str) -> Column:
    c = F.col(column)
    if func == "sum":
        # A sum over no values is 0; booleans add up as 0/1.
        return F.coalesce(F.sum(c.cast("double")), F.lit(0.0))
    if func == "mean":
        return F.avg(c.cast("double"))
    if func == "count":
        return F.count(c)
    if func == "nunique":
        return F.count_distinct(c)
    if func == "min":
        return F.min(c)
    if func == "max":
        return F.max(c)
    if func == "std":
        return F.stddev_samp(c.cast("double"))
    if func == "first":
        return F.min(c)
    if func == "mode":
        return F.mode(c, deterministic=True)
    raise ValueError(f"unknown aggregate {func!r}")


def aggregate_spec(df: DataFrame, keys: Sequence[str], spec: Mapping[str, Sequence[str]]) -> DataFrame:
    """Group by ``keys`` and apply each function named in ``spec`` to its column; results are named
    ``<column>_<function>``. Columns absent from ``df`` are skipped, so one specification serves
    tables with and without optional columns.

    Functions: sum (nulls skipped, 0 when there is nothing to add), mean, count, nunique, min, max,
    std (sample), first (the smallest value, for per-group constants) and mode (ties to the lowest).
    """
    aggs = [_agg(col, func).alias(f"{col}_{func}")
            for col, funcs in spec.items() if col in df.columns for func in funcs]
    return df.groupBy(*keys).agg(*aggs)
