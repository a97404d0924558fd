"""Feature points: standardisation, covariance and principal components.

Points stay as one double column per feature, so distance and projection expressions run in
whole-stage codegen. Only model-sized state (means, deviations, the p x p covariance, centres)
reaches the driver; the covariance is one aggregation of all pairwise products, combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)


def feature_columns(df: DataFrame, key: str = "user_id") -> list[str]:
    """Numeric columns other than the key: the coordinates of each point."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name != key]


@dataclass(frozen=True)
class Scaler:
    """Column means and population deviations; a column with deviation 0 maps to 0."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def transform(self, df: DataFrame, key: str = "user_id") -> DataFrame:
        cols = [F.col(key)]
        for c, m, s in zip(self.columns, self.means, self.stds):
            x = F.col(c).cast("double")
            scaled = (x - F.lit(m)) / F.lit(s) if s and s > 0 else F.lit(0.0)
            cols.append(scaled.cast("double").alias(c))
        return df.select(*cols)


def fit_scaler(df: DataFrame, columns: list[str]) -> Scaler:
    """Means and population deviations of ``columns`` in one aggregation."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means = tuple(float(row[f"m{i}"] or 0.0) for i in range(len(columns)))
    stds = tuple(float(row[f"s{i}"] or 0.0) for i in range(len(columns)))
    return Scaler(tuple(columns), means, stds)


def standardize(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Every feature column to zero mean and unit population deviation; constant columns become 0."""
    cols = feature_columns(df, key)
    return fit_scaler(df, cols).transform(df, key)


def covariance(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Population covariance matrix, column means and row count, in one pass over ``df``."""
    p = len(columns)
    x = [F.col(c).cast("double") for c in columns]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[i]).alias(f"s{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(p) for j in range(i, p)]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    sums = np.array([row[f"s{i}"] or 0.0 for i in range(p)], dtype=float)
    prods = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            prods[i, j] = prods[j, i] = row[f"p{i}_{j}"] or 0.0
    mean = sums / max(n, 1)
    cov = prods / max(n, 1) - np.outer(mean, mean)
    return cov, mean, n


@dataclass(frozen=True)
class Components:
    """Principal axes by descending variance; each axis's largest-magnitude entry is positive."""

    columns: tuple[str, ...]
    mean: np.ndarray
    vectors: np.ndarray  # one component per row
    variances: np.ndarray

    @property
    def ratios(self) -> np.ndarray:
        total = float(self.variances.sum())
        return self.variances / total if total > 0 else np.zeros_like(self.variances)

    def count_for(self, threshold: float) -> int:
        """Fewest leading components whose cumulative ratio is at least ``threshold``."""
        cum = np.cumsum(self.ratios)
        hits = np.nonzero(cum >= threshold - 1e-12)[0]
        return int(hits[0]) + 1 if len(hits) else len(self.columns)

    def scores(self, count: int, prefix: str = "pc") -> list[Column]:
        """Expressions for the first ``count`` scores of the centred point, named ``pc1..``."""
        exprs = []
        for k in range(count):
            terms = [F.lit(float(w)) * (F.col(c).cast("double") - F.lit(float(m)))
                     for c, m, w in zip(self.columns, self.mean, self.vectors[k])]
            total = terms[0]
            for t in terms[1:]:
                total = total + t
            exprs.append(total.alias(f"{prefix}{k + 1}"))
        return exprs


def fit_components(df: DataFrame, columns: list[str]) -> Components:
    """Eigen-decomposition of the covariance of ``columns`` (the data is centred by the covariance)."""
    cov, mean, _ = covariance(df, columns)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order].T.copy()
    for k in range(vectors.shape[0]):
        idx = int(np.argmax(np.abs(vectors[k])))
        if vectors[k, idx] < 0:
            vectors[k] = -vectors[k]
    return Components(tuple(columns), mean, vectors, values)


def project(df: DataFrame, comps: Components, count: int, key: str = "user_id", prefix: str = "pc") -> DataFrame:
    """Scores of every point on the first ``count`` components."""
    return df.select(F.col(key), *comps.scores(count, prefix))
