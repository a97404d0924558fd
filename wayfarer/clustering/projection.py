"""A reusable map of users: scaling and principal components that are fitted once and applied to later users."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wayfarer.clustering.points import Components, Scaler, feature_columns, fit_components, fit_scaler, project


@dataclass(frozen=True)
class ProjectionModel:
    """Means, deviations and the leading axes of the users that it was fitted on."""

    scaler: Scaler
    axes: np.ndarray  # one component per row

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row per feature, which also documents it."""
        rows = [(i, c, m, s, [float(w) for w in self.axes[:, i]])
                for i, (c, m, s) in enumerate(zip(self.scaler.columns, self.scaler.means, self.scaler.stds))]
        table = spark.createDataFrame(rows, "position int, feature string, mean double, deviation double, weights array<double>")
        table.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProjectionModel:
        rows = spark.read.parquet(path).orderBy("position").collect()  # one row per feature
        scaler = Scaler(tuple(r.feature for r in rows), tuple(r.mean for r in rows), tuple(r.deviation for r in rows))
        return cls(scaler, np.array([r.weights for r in rows]).T)

    def place(self, users: DataFrame, key: str = "user_id") -> DataFrame:
        """(key, pc1, pc2, ...) of every user, newcomers included, on the fitted map.

        A feature that was constant when the model was fitted doesn't move anyone.
        """
        flat = np.zeros(len(self.scaler.columns))
        axes = Components(self.scaler.columns, flat, self.axes, np.zeros(len(self.axes)))
        return project(self.scaler.transform(users, key), axes, len(self.axes), key)


def fit_projection(users: DataFrame, count: int = 2, key: str = "user_id") -> ProjectionModel:
    """Fit the map on all features of ``users``, which are read twice: pass a stored table."""
    columns = feature_columns(users, key)
    scaler = fit_scaler(users, columns)
    return ProjectionModel(scaler, fit_components(scaler.transform(users, key), columns).vectors[:count])
