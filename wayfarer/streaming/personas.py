"""Keep the persona table current as sessions arrive.

Two streaming queries over the session stream keep their state in Spark's state store:

- ``user_rows``: recent rows per user, repeated rows counted (cohort membership), a keyed
  aggregation upserted after each micro-batch;
- ``user_sums``: distinct recent sessions (streaming deduplication by ``session_id``, no watermark,
  so a copy arriving much later is still recognised) joined to their trip's chosen flight and hotel,
  then summed per user (revenue, cancellations, nights, rooms, bags, hotel bookings, discounts).

After each micro-batch of the second query the persona inputs (ratios of the sums) are rebuilt for
the cohort, the quantile thresholds and ordered rules are applied, and the result is written as the
next version of the persona table; users outside the cohort are absent. The inputs equal the batch
job's inputs once all rows are processed, so the final table equals the batch assignment. Every
table version is derived from committed versions only, so a batch replayed after a restart
rewrites the same versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.values import nz
from wayfarer.operators.cohort import DEFAULT_CUTOFF, DEFAULT_MIN_SESSIONS, sessions_since, trip_details
from wayfarer.operators.personas import PersonaRules, assign_personas, persona_thresholds
from wayfarer.session import materialize
from wayfarer.streaming import tables

SUM_COLUMNS = ["fare_sum", "hotel_spend_sum", "sessions", "cancel_true", "cancel_known", "nights_sum",
               "nights_n", "rooms_sum", "rooms_n", "bags_sum", "bags_n", "hotel_sum", "disc_count"]
SUMS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType())] + [
    T.StructField(c, T.DoubleType() if c.endswith("_sum") and c != "hotel_sum" else T.LongType())
    for c in SUM_COLUMNS
])
ROWS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("rows", T.LongType())])
PERSONA_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("persona", T.StringType()),
                               T.StructField("perk", T.StringType())])


def _session_sums(sessions: DataFrame, trips: DataFrame) -> DataFrame:
    """Per-user sums over distinct sessions enriched with their trip's flight and hotel."""
    # Sessions without a trip are keyed by their own id so they do not all meet in one partition.
    t = trips.select(F.lit(False).alias("__no_trip"), F.col("trip_id").alias("__trip_key"), "base_fare_usd",
                     "hotel_price_per_room_night_usd", "nights", "rooms", "checked_bags")
    keyed = sessions.select("*", F.col("trip_id").isNull().alias("__no_trip"),
                            F.coalesce("trip_id", "session_id").alias("__trip_key"))
    with_trip = keyed.join(t, ["__no_trip", "__trip_key"], "left")
    spend = F.col("hotel_price_per_room_night_usd") * nz("nights") * nz("rooms")
    return with_trip.groupBy("user_id").agg(
        nz(F.sum("base_fare_usd")).cast("double").alias("fare_sum"),
        nz(F.sum(spend)).cast("double").alias("hotel_spend_sum"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("cancellation")).alias("cancel_true"),
        F.count("cancellation").alias("cancel_known"),
        nz(F.sum("nights")).cast("double").alias("nights_sum"), F.count("nights").alias("nights_n"),
        nz(F.sum("rooms")).cast("double").alias("rooms_sum"), F.count("rooms").alias("rooms_n"),
        nz(F.sum("checked_bags")).cast("double").alias("bags_sum"), F.count("checked_bags").alias("bags_n"),
        F.count_if(F.col("hotel_booked")).alias("hotel_sum"),
        (F.count_if(F.col("flight_discount")) + F.count_if(F.col("hotel_discount"))).alias("disc_count"),
    )


def persona_inputs_from_sums(sums: DataFrame, rows: DataFrame, users: DataFrame, min_sessions: int) -> DataFrame:
    """Persona inputs of cohort users from the running sums, as the batch job computes them."""
    cohort = rows.filter(F.col("rows") > min_sessions).select("user_id")
    kids = users.select("user_id", F.col("has_children").alias("kids"))
    return (sums.join(cohort, "user_id").join(kids, "user_id", "left").select(
        "user_id",
        (F.col("fare_sum") + F.col("hotel_spend_sum")).alias("revenue"),
        F.col("sessions"),
        F.try_divide(F.col("cancel_true").cast("double"), F.col("cancel_known").cast("double")).alias("cancellation_rate"),
        F.try_divide(F.col("nights_sum"), F.col("nights_n").cast("double")).alias("nights_mean"),
        F.try_divide(F.col("rooms_sum"), F.col("rooms_n").cast("double")).alias("rooms_mean"),
        F.try_divide(F.col("bags_sum"), F.col("bags_n").cast("double")).alias("bags_mean"),
        F.col("hotel_sum"),
        F.col("kids"),
        F.try_divide(F.col("disc_count").cast("double"), F.col("sessions").cast("double")).alias("disc"),
    ))


def run_persona_refresh(stream: DataFrame, users: DataFrame, flights: DataFrame, hotels: DataFrame,
                        state_dir: str, checkpoint_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                        min_sessions: int = DEFAULT_MIN_SESSIONS, rules: PersonaRules = PersonaRules()) -> None:
    """Process all available sessions and refresh the persona table after each micro-batch.

    ``stream`` is the raw session stream; it is consumed by two queries with their own checkpoints
    under ``checkpoint_dir``. The row-count query runs first, so the persona refresh of the last
    micro-batch sees every row.
    """
    trips = materialize(trip_details(flights, hotels))
    users_small = materialize(users.select("user_id", "has_children").dropDuplicates(["user_id"]))
    rows_dir, sums_dir = f"{state_dir}/user_rows", f"{state_dir}/user_sums"
    persona_dir = f"{state_dir}/personas"
    spark = stream.sparkSession
    recent = sessions_since(stream, cutoff).filter(F.col("session_id").isNotNull())

    counts = recent.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))

    def save_counts(batch: DataFrame, batch_id: int) -> None:
        tables.upsert(batch, rows_dir, ["user_id"], batch_id)

    _finish(counts.writeStream.outputMode("update").foreachBatch(save_counts)
            .option("checkpointLocation", f"{checkpoint_dir}/rows").trigger(availableNow=True).start())

    sums = _session_sums(recent.dropDuplicates(["session_id"]), trips)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        tables.upsert(batch, sums_dir, ["user_id"], batch_id)
        all_rows = tables.read_version(spark, rows_dir, ROWS_SCHEMA)
        all_sums = tables.read_version(spark, sums_dir, SUMS_SCHEMA, before=batch_id + 1)
        inputs = materialize(persona_inputs_from_sums(all_sums, all_rows, users_small, min_sessions))
        tables.write_version(assign_personas(inputs, persona_thresholds(inputs, rules)), persona_dir, batch_id)

    _finish(sums.writeStream.outputMode("update").foreachBatch(refresh)
            .option("checkpointLocation", f"{checkpoint_dir}/sums").trigger(availableNow=True).start())


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_personas(spark: SparkSession, state_dir: str) -> DataFrame:
    return tables.read_version(spark, f"{state_dir}/personas", PERSONA_SCHEMA)
