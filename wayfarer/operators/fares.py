"""Mis-keyed fares, found by comparison with the typical fare of similar flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIMILAR = ["destination_airport", "return_flight_booked"]


def _medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The exact median per group, the mean of the two middle values if their number is even.

    Equal values are counted before the shuffle. A running count over the different values then finds the
    middle, so a large group is sorted (and spilled if need be) but never held in memory.
    """
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    running = counted.withColumns({"up_to": F.sum("n").over(group.orderBy(value)), "total": F.sum("n").over(group)})
    middle = [F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1]
    low, high = (F.max(F.when((F.col("up_to") >= rank) & (F.col("up_to") - F.col("n") < rank), F.col(value))) for rank in middle)
    return running.groupBy(*keys).agg(((low + high) / 2).alias(name))


def checked_fares(flights: DataFrame, times_typical: float = 10.0) -> DataFrame:
    """Flights with a fare, exact copies once, with ``typical_fare_per_seat_usd`` and ``implausible``.

    Typical is the median fare per seat among flights to the same airport, with and without return apart. A fare
    is implausible if it is more than ``times_typical`` times as much per seat. Flights without a fare or with
    less than one seat are left out.
    """
    per_seat = F.col("base_fare_usd") / F.col("seats")
    priced = flights.filter("base_fare_usd is not null and not isnan(base_fare_usd) and seats >= 1").distinct().withColumn("__per_seat", per_seat)
    typical = _medians(priced, SIMILAR, "__per_seat", "typical_fare_per_seat_usd")
    return (priced.join(typical, SIMILAR).withColumn("implausible", F.col("__per_seat") > times_typical * F.col("typical_fare_per_seat_usd"))
            .select(*flights.columns, "typical_fare_per_seat_usd", "implausible"))


def implausible_fares(checked: DataFrame) -> DataFrame:
    """Per airport and kind of flight: fares, the typical one per seat, and number and sum of the implausible ones."""
    return checked.groupBy(*SIMILAR).agg(
        F.count(F.lit(1)).alias("fares"), F.first("typical_fare_per_seat_usd").alias("typical_fare_per_seat_usd"),
        F.count_if("implausible").alias("implausible_fares"),
        F.sum(F.when(F.col("implausible"), F.col("base_fare_usd")).otherwise(0.0)).alias("implausible_usd"))
