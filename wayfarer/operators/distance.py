"""Airport positions from the tables that mention them, and the distances that travellers fly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def airport_positions(users: DataFrame, flights: DataFrame) -> DataFrame:
    """(airport, lat, lon): the coordinates most often stored with each airport's code.

    Users vote with their home airport and flights with their destination; rows that lack a coordinate
    don't. Ties go to the lower latitude, then to the lower longitude.
    """
    votes = users.select(F.col("home_airport").alias("airport"), F.col("home_airport_lat").alias("lat"), F.col("home_airport_lon").alias("lon")).unionAll(
        flights.select("destination_airport", "destination_airport_lat", "destination_airport_lon")).dropna()
    counted = votes.groupBy("airport", "lat", "lon").agg(F.count(F.lit(1)).alias("votes"))
    best = F.min_by(F.struct("lat", "lon"), F.struct(-F.col("votes"), "lat", "lon"))
    return counted.groupBy("airport").agg(best.alias("at")).select("airport", "at.lat", "at.lon")


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Shortest distance over the surface between two points in degrees, by the haversine formula."""
    a, b = F.radians(lat1), F.radians(lat2)
    half_lat, half_lon = F.sin((b - a) / 2), F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    chord = half_lat * half_lat + F.cos(a) * F.cos(b) * half_lon * half_lon
    # Rounding may lift the value for opposite points above 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def with_flight_distance(base: DataFrame, positions: DataFrame) -> DataFrame:
    """``base`` with ``flight_distance_km`` from origin to destination; null if either has no known position.

    Distances are computed once per route that occurs, then joined to the rows by route.
    """
    route = ["origin_airport", "destination_airport"]
    ends = [positions.select(F.col("airport").alias(name), F.col("lat").alias(f"lat{i}"), F.col("lon").alias(f"lon{i}")) for i, name in enumerate(route)]
    distances = base.select(route).dropna().distinct().join(ends[0], route[0]).join(ends[1], route[1]).select(
        *route, great_circle_km("lat0", "lon0", "lat1", "lon1").alias("flight_distance_km"))
    return base.join(distances, route, "left").select(*base.columns, "flight_distance_km")


def user_flight_distance(base: DataFrame, positions: DataFrame) -> DataFrame:
    """(user_id, avg_km_flown, flights_measured) of every user of the base table."""
    measured = with_flight_distance(base.select("user_id", "origin_airport", "destination_airport"), positions)
    return measured.groupBy("user_id").agg(F.avg("flight_distance_km").alias("avg_km_flown"), F.count("flight_distance_km").alias("flights_measured"))
