"""Segmentation jobs: standardised user points, projections, clusterings, scores and their outputs.

The per-user feature table is built once and written to the checkpoint folder before any model
sees it, so the many passes of model fitting read a small stored table instead of recomputing the
session joins, and a lost executor costs a re-read rather than a replan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.clustering import dbscan as dbscan_mod
from wayfarer.clustering import kmeans as km
from wayfarer.clustering import metrics
from wayfarer.clustering.mixture import gaussian_mixture as gaussian_mixture
from wayfarer.clustering.points import feature_columns, fit_components, fit_scaler, project
from wayfarer.clustering.ward import ward_clusters
from wayfarer.operators import cohort, features, personas
from wayfarer.session import materialize
from wayfarer.sources.tables import read_sources

VARIANCE_TARGET = 0.95
K_RANGE = range(2, 11)
METHODS = ("kmeans", "gmm", "agg", "dbscan")


@dataclass
class Points:
    raw: DataFrame  # key and feature columns as built
    scaled: DataFrame  # key and standardised features (double)
    columns: list[str]


def prepare_points(features_df: DataFrame, key: str = "user_id") -> Points:
    """Write the feature table, standardise every feature, and write the standardised table."""
    raw = materialize(features_df)
    cols = feature_columns(raw, key)
    scaled = materialize(fit_scaler(raw, cols).transform(raw, key))
    return Points(raw, scaled, cols)


def segmentation_points(spark: SparkSession, data_dir: str) -> Points:
    base = cohort.base_table_from(read_sources(spark, data_dir))
    return prepare_points(features.features_segmentation(base))


def activity_points(spark: SparkSession, data_dir: str) -> Points:
    base = cohort.base_table_from(read_sources(spark, data_dir))
    return prepare_points(features.features_activity(base))


# Projections

def pca_project_points(points: Points, count: int = 2) -> DataFrame:
    comps = fit_components(points.scaled, points.columns)
    return project(points.scaled, comps, count)


def pca_loadings_of(points: Points, threshold: float = VARIANCE_TARGET) -> DataFrame:
    comps = fit_components(points.scaled, points.columns)
    kept = comps.count_for(threshold)
    rows = [(c, k, float(comps.vectors[k][i])) for k in range(kept) for i, c in enumerate(points.columns)]
    return points.scaled.sparkSession.createDataFrame(rows, "feature string, component int, loading double")


def pca_variance_curve_of(points: Points, threshold: float = VARIANCE_TARGET) -> DataFrame:
    comps = fit_components(points.raw, points.columns)
    ratios = comps.ratios
    cum = np.cumsum(ratios)
    first = comps.count_for(threshold)
    rows = [(i + 1, float(ratios[i]), float(cum[i]), i + 1 == first) for i in range(len(ratios))]
    return points.raw.sparkSession.createDataFrame(
        rows, "component int, explained_ratio double, cumulative_ratio double, reaches_95 boolean")


def pca_choose_components_of(points: Points, threshold: float = VARIANCE_TARGET) -> DataFrame:
    comps = fit_components(points.scaled, points.columns)
    n = min(comps.count_for(threshold), len(points.columns))
    return points.scaled.sparkSession.createDataFrame([(n, len(points.columns))],
                                                      "n_components int, total_components int")


# Clusterings

def kmeans_labels(points: Points, k: int = 4, starts: int = 10) -> km.KMeansResult:
    return km.fit_kmeans(points.scaled, k, points.columns, starts=starts)


def dbscan_labels(points: Points, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    return dbscan_mod.dbscan(points.scaled, points.columns, eps=eps, min_samples=min_samples)


def method_labels(points: Points, method: str, n_clusters: int = 4, eps: float = 0.5,
                  min_samples: int = 5) -> DataFrame:
    """(user_id, cluster) for one method name: kmeans, gmm, agg or dbscan."""
    if method == "kmeans":
        return kmeans_labels(points, n_clusters).labels
    if method == "gmm":
        return gaussian_mixture(points.scaled, n_clusters, points.columns).select("user_id", "cluster")
    if method == "agg":
        return ward_clusters(points.scaled, n_clusters, points.columns)
    if method == "dbscan":
        return dbscan_labels(points, eps, min_samples).select("user_id", "cluster")
    raise ValueError(f"unknown clustering method {method!r}; expected one of {', '.join(METHODS)}")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def segmentation_run(points: Points, output_dir: str, methods: tuple[str, ...] = METHODS, n_clusters: int = 4,
                     eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """Cluster the users with each method, score each labelling, and write every output.

    Writes ``user_features_raw``, ``user_features_scaled``, ``labels_<method>``, ``pca_projection``
    and ``clustering_metrics`` under ``output_dir``; returns the metrics table.
    """
    for m in methods:
        if m not in METHODS:
            raise ValueError(f"unknown clustering method {m!r}; expected one of {', '.join(METHODS)}")
    spark = points.scaled.sparkSession
    _write(points.raw, f"{output_dir}/user_features_raw")
    _write(points.scaled, f"{output_dir}/user_features_scaled")
    wide = points.scaled.select("user_id")
    for m in methods:
        labels = method_labels(points, m, n_clusters, eps, min_samples).withColumnRenamed("cluster", f"cluster_{m}")
        _write(labels, f"{output_dir}/labels_{m}")
        wide = wide.join(spark.read.parquet(f"{output_dir}/labels_{m}"), "user_id")
    wide = materialize(wide)
    # One pass over the point pairs scores every method; noise (-1) is scored as one more cluster.
    sils = metrics.silhouettes(points.scaled, wide, points.columns, [f"cluster_{m}" for m in methods])
    rows = []
    for m in methods:
        labels = wide.select("user_id", F.col(f"cluster_{m}").alias("cluster"))
        n = labels.filter(F.col("cluster") != -1).select("cluster").distinct().count()
        if n < 2:
            rows.append((m, None, None, n))
            continue
        dbi = metrics.davies_bouldin(points.scaled, labels, points.columns).first()["davies_bouldin"]
        rows.append((m, sils[f"cluster_{m}"][0], dbi, n))
    _write(pca_project_points(points, 2), f"{output_dir}/pca_projection")
    result = spark.createDataFrame(rows, "method string, silhouette double, davies_bouldin double, n_clusters long")
    _write(result, f"{output_dir}/clustering_metrics")
    return spark.read.parquet(f"{output_dir}/clustering_metrics")


# Choosing k

def kmeans_sweep(points: DataFrame, columns: list[str], ks=K_RANGE, starts: int = 10) -> dict[int, km.KMeansResult]:
    return km.fit_kmeans_many(points, list(ks), columns, starts=starts)


def silhouette_sweep_of(points: Points, output_dir: str, ks=K_RANGE, starts: int = 10) -> DataFrame:
    """Silhouette of k-means for each k, the best k marked; labels for every k are written."""
    spark = points.scaled.sparkSession
    wide = points.scaled.select("user_id")
    fits = kmeans_sweep(points.scaled, points.columns, ks, starts)
    for k, res in fits.items():
        _write(res.labels, f"{output_dir}/labels_k{k}")
        wide = wide.join(spark.read.parquet(f"{output_dir}/labels_k{k}").withColumnRenamed("cluster", f"k{k}"), "user_id")
    # One pass over the point pairs scores every k.
    sils = metrics.silhouettes(points.scaled, materialize(wide), points.columns, [f"k{k}" for k in fits])
    rows = [(k, sils[f"k{k}"][0]) for k in fits]
    best = max(rows, key=lambda r: (r[1] if r[1] is not None else -np.inf, -r[0]))[0]
    return spark.createDataFrame([(k, s, k == best) for k, s in rows], "k int, silhouette double, best boolean")


def elbow_curve_of(points: Points, output_dir: str, ks=K_RANGE, starts: int = 10) -> DataFrame:
    """Inertia of k-means for each k; labels for every k are written. No knee is chosen."""
    spark = points.scaled.sparkSession
    rows = []
    for k, res in kmeans_sweep(points.scaled, points.columns, ks, starts).items():
        _write(res.labels, f"{output_dir}/labels_k{k}")
        rows.append((k, res.inertia))
    return spark.createDataFrame(rows, "k int, inertia double")


def k_selection_report(points: Points, output_dir: str, ks=K_RANGE, starts: int = 10,
                       threshold: float = VARIANCE_TARGET) -> DataFrame:
    """Cluster in the principal-component space reaching ``threshold`` of variance, score each k by
    silhouette in the full standardised space and by inertia in the projected space; write the score
    table and a cluster report (user_id, features, cluster, pc1, pc2) for the best k."""
    spark = points.scaled.sparkSession
    comps = fit_components(points.scaled, points.columns)
    n_comp = comps.count_for(threshold)
    projected = materialize(project(points.scaled, comps, n_comp))
    pcs = [f"pc{i + 1}" for i in range(n_comp)]
    fitted = km.fit_kmeans_many(projected, list(ks), pcs, starts=starts)
    wide = points.scaled.select("user_id")
    for k, res in fitted.items():
        wide = wide.join(res.labels.withColumnRenamed("cluster", f"k{k}"), "user_id")
    wide = materialize(wide)
    fits = {k: wide.select("user_id", F.col(f"k{k}").alias("cluster")) for k in fitted}
    # Silhouettes in the full standardised space, every k in one pass over the point pairs.
    sils = metrics.silhouettes(points.scaled, wide, points.columns, [f"k{k}" for k in fitted])
    rows = [(k, sils[f"k{k}"][0], res.inertia) for k, res in fitted.items()]
    best = max(rows, key=lambda r: (r[1] if r[1] is not None else -np.inf, -r[0]))[0]
    scores = spark.createDataFrame([(k, s, i, k == best) for k, s, i in rows],
                                   "k int, silhouette double, inertia double, best boolean")
    _write(scores.select("k", "silhouette", "inertia"), f"{output_dir}/cluster_scores")
    two = project(points.scaled, comps, 2)
    report = points.raw.join(fits[best], "user_id").join(two, "user_id")
    _write(report, f"{output_dir}/cluster_report")
    return scores


# A reusable scoring model

def pca_pipeline(columns: list[str], n_components: int = 2) -> Pipeline:
    """An unfitted assemble -> standardise -> PCA pipeline; ``fit`` it on users, ``transform``
    scores new rows into ``pcs`` (a vector of the first ``n_components`` components)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__scaled", withMean=True, withStd=True),
        PCA(k=n_components, inputCol="__scaled", outputCol="pcs"),
    ])


def cluster_scoring_model(train: DataFrame, columns: list[str], k: int = 2, seed: int = 42,
                          threshold: float = VARIANCE_TARGET) -> PipelineModel:
    """Fit assemble -> standardise -> PCA (components reaching ``threshold``) -> k-means as one
    MLlib pipeline that can be saved and used to score new rows.

    MLlib's scaler divides by the sample deviation; that rescales every column by the same factor,
    which changes neither the principal directions, the variance ratios nor the k-means labels.
    """
    comps = fit_components(fit_scaler(train, columns).transform(train, "user_id"), columns)
    n_comp = comps.count_for(threshold)
    stages = [
        VectorAssembler(inputCols=columns, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__scaled", withMean=True, withStd=True),
        PCA(k=n_comp, inputCol="__scaled", outputCol="__pcs"),
        KMeans(k=k, seed=seed, featuresCol="__pcs", predictionCol="cluster", maxIter=300, tol=1e-6),
    ]
    return Pipeline(stages=stages).fit(train)


def cluster_model_scoring(points: Points, model_dir: str, k: int = 2) -> DataFrame:
    """Fit the scoring pipeline, save it, reload it and label every user with the reloaded model."""
    model = cluster_scoring_model(points.raw, points.columns, k)
    model.write().overwrite().save(model_dir)
    loaded = PipelineModel.load(model_dir)
    return loaded.transform(points.raw).select("user_id", F.col("cluster").cast("int"))


def persona_labels(spark: SparkSession, data_dir: str) -> tuple[Points, DataFrame]:
    base = cohort.base_table_from(read_sources(spark, data_dir))
    pts = prepare_points(features.features_segmentation(base))
    labels = materialize(personas.persona_assignment(base).select("user_id", "persona"))
    return pts, labels


def segment_profiles(points: Points, k: int = 4, starts: int = 10) -> DataFrame:
    """Describe the k-means segments: per (cluster, feature) the mean of the unscaled feature over
    the cluster's users, and the cluster's size. Clusters as in :func:`kmeans_labels`."""
    labels = materialize(kmeans_labels(points, k, starts).labels)
    means = personas.cluster_numeric_profile(points.raw, labels, label="cluster")
    sizes = personas.cluster_sizes(labels, label="cluster")
    return means.join(sizes, "cluster").select("cluster", "feature", "mean", "users")
