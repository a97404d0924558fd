"""Which users will book in the coming month, learned from an earlier month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.clustering.points import feature_columns
from wayfarer.functions.time import ntz_literal
from wayfarer.functions.values import booked


def with_outcome(users: DataFrame, sessions: DataFrame, month: dt.datetime) -> DataFrame:
    """The users with ``booked``: whether they book in the calendar month that starts at ``month``."""
    following = (month + dt.timedelta(days=32)).replace(day=1)
    start = F.col("session_start")
    bookers = (sessions.filter((start >= ntz_literal(month)) & (start < ntz_literal(following)) & booked() & ~F.col("cancellation"))
               .select("user_id", F.lit(True).alias("booked")).distinct())
    return users.join(bookers, "user_id", "left").withColumn("booked", F.coalesce("booked", F.lit(False)))


def fit_booking_model(users: DataFrame) -> PipelineModel:
    """A logistic regression of ``booked`` on all other numeric columns but ``user_id``; some user is needed to learn from.

    Totals grow from month to month and a few users have very large ones, so features count by their logarithm;
    negative ones count as 0.
    """
    columns = feature_columns(users.drop("booked"), "user_id")
    labelled = users.withColumn("label", F.col("booked").cast("double"))
    logs = ", ".join(f"ln(1 + greatest(`{c}`, 0)) AS `log_{c}`" for c in columns)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"log_{c}" for c in columns], outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01),
    ]).fit(labelled)


def score_users(model: PipelineModel, users: DataFrame) -> DataFrame:
    """(user_id, probability, booked) of every user; equal features give equal probabilities."""
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("probability"), "booked")
