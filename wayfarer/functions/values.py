"""Small value expressions shared by the feature and report operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nz(x) -> Column:
    """``x``, or 0 when it is null."""
    return F.coalesce(_c(x), F.lit(0))


def count_true(flag) -> Column:
    """Number of rows where the boolean is true, as an aggregate."""
    return F.count_if(_c(flag))


def mean_flag(flag) -> Column:
    """Share of non-null rows where the boolean is true, as an aggregate."""
    return F.avg(_c(flag).cast("double"))


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def booked() -> Column:
    """A session booked something: a flight, a hotel, or both."""
    return F.coalesce(F.col("flight_booked"), F.lit(False)) | F.coalesce(F.col("hotel_booked"), F.lit(False))


def route_label(origin, destination) -> Column:
    """``origin -> destination``; null when either side is null."""
    return F.concat(_c(origin), F.lit(" -> "), _c(destination))


# Left-closed age bins with edges 0, 24, 34, 44, 54, 64, 120 and their labels; ages outside are null.
AGE_GROUP_EDGES = [0, 24, 34, 44, 54, 64, 120]
AGE_GROUP_LABELS = ["<25", "25-34", "35-44", "45-54", "55-64", "65+"]


def age_group(age, edges=AGE_GROUP_EDGES, labels=AGE_GROUP_LABELS) -> Column:
    """Label of the left-closed bin holding ``age``; null outside the edges or for a null age."""
    a = _c(age)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (a >= F.lit(lo)) & (a < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
