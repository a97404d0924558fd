"""Skew-aware equi-join: split hot keys across several tasks by salting.

A single key (an automated account, a popular destination) can hold a large share of all rows.
A plain shuffle join sends all of that key's rows to one task. Here the keys whose row count
exceeds ``rows_per_task`` are salted: their rows on the large side are spread over
``ceil(count / rows_per_task)`` salt values, and the matching rows of the small side are
replicated once per salt value. Other keys keep salt 0 and join as usual.

The hot-key table is broadcast; it has at most one row per ``rows_per_task`` rows of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
SALTS = "__salts"


def hot_keys(counts: DataFrame, key: str, count_col: str, rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and their salt count.

    ``counts`` holds one row per key with its row count (a pre-aggregated table). The hot keys are
    found once and returned as a small local table, so every
    later use broadcasts the same bounded list instead of recomputing it.
    """
    rows = (
        counts.filter(F.col(count_col) > F.lit(rows_per_task))
        .select(F.col(key), F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias(SALTS))
        .collect()
    )
    key_type = counts.schema[key].dataType.simpleString()
    return counts.sparkSession.createDataFrame([tuple(r) for r in rows], f"{key} {key_type}, {SALTS} int")


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str, hot: DataFrame, spread_by: str) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` with hot keys of ``big`` spread over several tasks.

    ``hot`` is the output of :func:`hot_keys`. ``spread_by`` is a column of ``big`` that varies
    within a key (for example a session id); its hash picks the salt of each row. ``how`` is
    ``inner`` or ``left``: the small side is the one that gets replicated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how!r}")
    if hot.isEmpty():
        return big.join(small, key, how)
    hot_b = F.broadcast(hot)
    big_salted = (
        big.join(hot_b, key, "left")
        .withColumn(SALT, F.pmod(F.xxhash64(F.col(spread_by)), F.coalesce(F.col(SALTS), F.lit(1))).cast("int"))
        .drop(SALTS)
    )
    small_salted = (
        small.join(hot_b, key, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - F.lit(1))))
        .drop(SALTS)
    )
    return big_salted.join(small_salted, [key, SALT], how).drop(SALT)
