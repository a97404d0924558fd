"""Perk offers for incoming visits, from a persona table that was fixed before the stream starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.time import ntz_literal
from wayfarer.operators.personas import PERSONAS

OFFERS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.TimestampNTZType()), T.StructField("persona", T.StringType()), T.StructField("perk", T.StringType()),
])


def run_perk_offers(stream: DataFrame, personas: DataFrame, start: dt.datetime, sink_dir: str, checkpoint_dir: str) -> None:
    """Append one offer per visit that starts at or after ``start`` to the Parquet table ``sink_dir``.

    Users without a persona get the default one. A visit that arrives repeatedly, in whatever batches, gets one
    offer. Restarted on the same folders, the job goes on where it stopped and writes no offer twice.
    """
    visits = (stream.filter((F.col("session_start") >= ntz_literal(start)) & F.col("session_id").isNotNull())
              .select("session_id", "user_id", "session_start").dropDuplicates(["session_id"]))
    persona, perk = PERSONAS[-1]
    offers = visits.join(personas.select("user_id", "persona", "perk"), "user_id", "left").select(
        "session_id", "user_id", "session_start", F.coalesce("persona", F.lit(persona)).alias("persona"), F.coalesce("perk", F.lit(perk)).alias("perk"))
    query = (offers.writeStream.format("parquet").outputMode("append").option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
