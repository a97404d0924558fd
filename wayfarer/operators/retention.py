"""How many users come back in the months after their first visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.time import month_start

#: Later months with a column of their own; all months after them share the last column.
SINGLE_MONTHS = 11


def _month_number(ts: str) -> Column:
    """Months since year 0: consecutive for consecutive calendar months."""
    return F.year(ts) * 12 + F.month(ts) - 1


def retention_matrix(sessions: DataFrame) -> DataFrame:
    """One row per month in which users started, with how many of them came back in each later month.

    Columns: ``first_month``, ``users``, ``month_1`` to ``month_11``, and ``month_12_on`` for the twelfth
    month after the first or any later one. A count is null where its month lies after the latest session.

    The visits shrink to one row per user and month before the shuffle by user. A user's months then fit in
    one small set, from which all columns are counted in a single pass.
    """
    months = sessions.filter(F.col("session_start").isNotNull()).select("user_id", _month_number("session_start").alias("month")).distinct()
    users = months.groupBy("user_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    offsets = F.transform("months", lambda m: F.least(m - F.col("first"), F.lit(SINGLE_MONTHS + 1)))
    names = [*[f"month_{n}" for n in range(1, SINGLE_MONTHS + 1)], f"month_{SINGLE_MONTHS + 1}_on"]
    counted = (users.select("first", offsets.alias("offsets")).groupBy("first")
               .agg(F.count(F.lit(1)).alias("users"),
                    *[F.count_if(F.array_contains("offsets", n)).alias(name) for n, name in enumerate(names, 1)]))
    last = sessions.agg(_month_number(F.max("session_start")).alias("last"))
    observed = [F.when(F.col("first") + n <= F.col("last"), F.col(name)).alias(name) for n, name in enumerate(names, 1)]
    first_month = F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1))
    return counted.crossJoin(F.broadcast(last)).select(first_month.alias("first_month"), "users", *observed)
