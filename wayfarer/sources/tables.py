"""Declared schemas of the four source tables and readers that apply them.

Operators take DataFrames, so any source works; these readers cover the Parquet layout
(``<folder>/<table>.parquet``) with the declared column types enforced on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.StringType()),
    T.StructField("page_clicks", T.LongType()),
    T.StructField("flight_discount", T.BooleanType()),
    T.StructField("hotel_discount", T.BooleanType()),
    T.StructField("flight_discount_amount", T.DoubleType()),
    T.StructField("hotel_discount_amount", T.DoubleType()),
    T.StructField("flight_booked", T.BooleanType()),
    T.StructField("hotel_booked", T.BooleanType()),
    T.StructField("cancellation", T.BooleanType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("birthdate", T.TimestampNTZType()),
    T.StructField("gender", T.StringType()),
    T.StructField("married", T.BooleanType()),
    T.StructField("has_children", T.BooleanType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("home_airport", T.StringType()),
    T.StructField("home_airport_lat", T.DoubleType()),
    T.StructField("home_airport_lon", T.DoubleType()),
    T.StructField("sign_up_date", T.TimestampNTZType()),
])

FLIGHTS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("origin_airport", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("return_flight_booked", T.BooleanType()),
    T.StructField("departure_time", T.TimestampNTZType()),
    T.StructField("return_time", T.TimestampNTZType()),
    T.StructField("checked_bags", T.IntegerType()),
    T.StructField("trip_airline", T.StringType()),
    T.StructField("destination_airport_lat", T.DoubleType()),
    T.StructField("destination_airport_lon", T.DoubleType()),
    T.StructField("base_fare_usd", T.DoubleType()),
])

HOTELS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("nights", T.IntegerType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("check_in_time", T.TimestampNTZType()),
    T.StructField("check_out_time", T.TimestampNTZType()),
    T.StructField("hotel_per_room_usd", T.DoubleType()),
])

SCHEMAS = {
    "sessions": SESSIONS_SCHEMA,
    "users": USERS_SCHEMA,
    "flights": FLIGHTS_SCHEMA,
    "hotels": HOTELS_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Floating-point NaN is read as a missing value, so averages skip it as they skip null.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``<folder>/<name>.parquet`` with its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name])


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four source tables as DataFrames keyed by name."""
    return {name: read_table(spark, folder, name) for name in SCHEMAS}
