"""Exact quantiles with linear interpolation, computed without gathering a column in one task.

Spark's exact ``percentile`` aggregate merges a map of every distinct value in a single task. Here every
wanted rank lies in an interval of values that gets narrower: a pass takes approximate quantiles of each
interval, counts the values between them, and keeps the part that holds the rank. Once no interval has more
than ``LAST_VALUES`` values, the driver reads those. The passes grow in number with the logarithm of the
rows; what the driver reads doesn't grow with them.

Quantile definition: for n sorted values x_0..x_{n-1} and probability q, position p = q (n - 1);
result = x_floor(p) + (p - floor(p)) (x_ceil(p) - x_floor(p)), as numpy's default and SQL
``percentile_cont``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10_000
#: Values of one interval that the driver may read.
LAST_VALUES = 1_000
#: Shares of an interval's values at which later passes cut it.
CUTS = [i / 32 for i in range(1, 32)]


@dataclass
class _Interval:
    """Values of a group between two bounds (both excluded, None: no bound) and the wanted ranks among them."""

    group: tuple
    before: int  # the group's values below the interval
    size: int
    ranks: set[int]
    low: float | None = None
    high: float | None = None
    cuts: list[float] = field(default_factory=list)


def _distinct(values: Sequence[float]) -> list[float]:
    """Sorted values without repeats, where NaN equals itself."""
    return [v for i, v in enumerate(values) if i == 0 or not (v == values[i - 1] or math.isnan(v) and math.isnan(values[i - 1]))]


def _values_of(vals: DataFrame, by: Sequence[str], intervals: list[_Interval]) -> DataFrame:
    """(interval, cuts, __v): the values inside each interval."""
    keys = [T.StructField(f"__key{i}", vals.schema[c].dataType) for i, c in enumerate(by)]
    schema = T.StructType([*keys, T.StructField("interval", T.IntegerType()), T.StructField("low", T.DoubleType()),
                           T.StructField("high", T.DoubleType()), T.StructField("cuts", T.ArrayType(T.DoubleType()))])
    bounds = vals.sparkSession.createDataFrame([(*t.group, i, t.low, t.high, t.cuts) for i, t in enumerate(intervals)], schema)
    inside = (F.col("low").isNull() | (F.col("__v") > F.col("low"))) & (F.col("high").isNull() | (F.col("__v") < F.col("high")))
    for i, c in enumerate(by):
        inside = inside & F.col(c).eqNullSafe(F.col(f"__key{i}"))
    return vals.join(F.broadcast(bounds), inside).select("interval", "cuts", "__v")  # at most two rows per group and quantile


def _narrowed(vals: DataFrame, by: Sequence[str], intervals: list[_Interval], found: dict) -> list[_Interval]:
    """The parts between cuts that hold wanted ranks; ranks that fall on a cut go to ``found``."""
    # Part 2 i lies below cut i, part 2 i + 1 equals it.
    part = F.lit(0)
    for i in range(max(len(t.cuts) for t in intervals)):
        cut = F.get("cuts", F.lit(i))
        part = part + F.coalesce((F.col("__v") > cut).cast("int") + (F.col("__v") >= cut).cast("int"), F.lit(0))
    counts: dict[int, list] = {}
    for r in _values_of(vals, by, intervals).groupBy("interval", part.alias("part")).count().collect():
        counts.setdefault(r["interval"], []).append((r["part"], r["count"]))
    parts = []
    for i, t in enumerate(intervals):
        before = t.before
        for at, n in sorted(counts[i]):
            ranks = {r for r in t.ranks if before <= r < before + n}
            if at % 2:
                found.update({(t.group, r): t.cuts[at // 2] for r in ranks})
            elif ranks:
                low = t.cuts[at // 2 - 1] if at else t.low
                high = t.cuts[at // 2] if at // 2 < len(t.cuts) else t.high
                parts.append(_Interval(t.group, before, n, ranks, low, high))
            before += n
    return parts


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    accuracy: int = DEFAULT_ACCURACY) -> dict[tuple, dict[float, float | None]]:
    """Exact linear-interpolation quantiles of ``value`` per group of ``by``, nulls skipped.

    Returns ``{group_key_tuple: {q: value}}``; a group with no values is absent. The number of
    groups must be small (the driver holds them), for example a handful of flags or columns.
    ``accuracy`` is that of the approximate quantiles; it changes the number of passes, not the result.
    ``df`` is read once per pass, so pass a stored table if its plan is costly.
    """
    by, probs = list(by), list(probs)
    vals = df.select(*by, F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    # Cuts beyond the error on both sides of each quantile leave a small interval around it.
    around = sorted({min(max(q + step / accuracy, 0.0), 1.0) for q in probs for step in (-2, 0, 2)})
    sizes, intervals = {}, []
    for row in vals.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), F.percentile_approx("__v", around, accuracy).alias("__cuts")).collect():
        n, group = row["__n"], tuple(row[c] for c in by)
        if n:
            sizes[group] = n
            ranks = {r for q in probs for r in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))}
            intervals.append(_Interval(group, 0, n, ranks, cuts=_distinct(row["__cuts"])))

    found: dict[tuple, float] = {}
    while any(t.size > LAST_VALUES for t in intervals):
        intervals = _narrowed(vals, by, intervals, found)
        if any(t.size > LAST_VALUES for t in intervals):
            for r in _values_of(vals, by, intervals).groupBy("interval").agg(F.percentile_approx("__v", CUTS, accuracy).alias("cuts")).collect():
                intervals[r["interval"]].cuts = _distinct(r["cuts"])
    if intervals:
        last: dict[int, list[float]] = {}
        for r in _values_of(vals, by, intervals).select("interval", "__v").collect():
            last.setdefault(r["interval"], []).append(r["__v"])
        for i, t in enumerate(intervals):
            ordered = sorted(last[i], key=lambda v: (math.isnan(v), v))
            found.update({(t.group, r): ordered[r - t.before] for r in t.ranks})

    result: dict[tuple, dict[float, float | None]] = {}
    for group, n in sizes.items():
        result[group] = {}
        for q in probs:
            at = q * (n - 1)
            low, high = found[group, math.floor(at)], found[group, math.ceil(at)]
            result[group][q] = low if low == high else low + (at - math.floor(at)) * (high - low)
    return result


def exact_quantile(df: DataFrame, value: str, q: float, accuracy: int = DEFAULT_ACCURACY) -> float | None:
    """One exact quantile of a column, or None when it has no values."""
    res = exact_quantiles(df, value, [q], accuracy=accuracy)
    return res[()][q] if res else None
