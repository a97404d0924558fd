"""Named subsets of the base table and a surrogate row id.

Group tags are returned in long form, one row per (group, session), so overlapping groups need a
single scan and the result has a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trips_not_cancelled(base: DataFrame) -> DataFrame:
    """Sessions with a trip that are not cancellations; the booking row of a later-cancelled trip stays."""
    return base.filter(F.col("trip_id").isNotNull() & ~F.col("cancellation"))


def trips_cancelled(base: DataFrame) -> DataFrame:
    """Sessions with a trip that cancel it."""
    return base.filter(F.col("trip_id").isNotNull() & F.col("cancellation"))


def _tag(base: DataFrame, groups: list[tuple[str, Column]]) -> DataFrame:
    names = F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in groups])
    return (
        base.select(F.explode(F.array_compact(names)).alias("group_name"), "session_id", "user_id")
    )


def demographic_groups(base: DataFrame, as_of_year: int = 2023) -> DataFrame:
    """Overlapping demographic tags per session: married with children, single without children,
    under 30 (``as_of_year`` minus birth year below 30). A null in a test makes it false."""
    married, kids = F.col("married"), F.col("has_children")
    return _tag(base, [
        ("married_with_children", married & kids),
        ("single_no_children", ~married & ~kids),
        ("under_30", (F.lit(as_of_year) - F.year("birthdate")) < 30),
    ])


def booking_groups(base: DataFrame) -> DataFrame:
    """One tag per booked session: flight only, hotel only or both. Unbooked sessions get none."""
    flight, hotel = F.col("flight_booked"), F.col("hotel_booked")
    return _tag(base, [
        ("flight_only", flight & ~hotel),
        ("hotel_only", hotel & ~flight),
        ("both_booked", flight & hotel),
    ])


def surrogate_ids(df: DataFrame, column: str = "row_id") -> DataFrame:
    """Give every row a distinct non-null bigint id, repeated rows included.

    ``monotonically_increasing_id`` is computed within each partition with no shuffle and no
    single-task numbering; ids are unique but not consecutive.
    """
    return df.select(F.monotonically_increasing_id().alias(column), "*")
