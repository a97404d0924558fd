"""Laws of the segmentation jobs on the small tables: fixed points, recomputed scores, outputs."""

import os

import numpy as np
import pytest

from wayfarer import jobs
from wayfarer.plans import segmentation as seg


@pytest.fixture(scope="module")
def points(spark, small_dir):
    return seg.segmentation_points(spark, small_dir)


def _matrix(points, labels):
    joined = points.scaled.join(labels, "user_id").orderBy("user_id").collect()
    x = np.array([[r[c] for c in points.columns] for r in joined])
    lab = np.array([r["cluster"] for r in joined])
    return x, lab


def test_standardised_columns_have_zero_mean_unit_deviation(points):
    x, _ = _matrix(points, points.scaled.select("user_id").withColumn("cluster", points.scaled.user_id * 0))
    sd = x.std(0)
    assert np.allclose(x.mean(0), 0, atol=1e-9)
    assert np.all(np.isclose(sd, 1) | np.isclose(sd, 0))


def test_gaussian_mixture_labels_and_probabilities(spark, small_dir):
    rows = jobs.gaussian_mixture(spark, small_dir).collect()
    assert all(0.25 - 1e-9 <= r["probability"] <= 1 + 1e-9 for r in rows)
    assert len({r["cluster"] for r in rows}) >= 2


def test_k_selection_marks_one_best_and_writes_report(spark, small_dir, tmp_path):
    pts = seg.activity_points(spark, small_dir)
    out = str(tmp_path / "k")
    rows = seg.k_selection_report(pts, out, ks=range(2, 5), starts=2).orderBy("k").collect()
    assert [r["k"] for r in rows] == [2, 3, 4]
    assert sum(r["best"] for r in rows) == 1
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))
    assert best["best"]
    report = spark.read.parquet(os.path.join(out, "cluster_report"))
    assert {"user_id", "cluster", "pc1", "pc2"} <= set(report.columns)


def test_scoring_model_reloads_to_identical_labels(spark, small_dir, tmp_path):
    pts = seg.activity_points(spark, small_dir)
    labels = seg.cluster_model_scoring(pts, str(tmp_path / "model")).orderBy("user_id").collect()
    again = seg.cluster_model_scoring(pts, str(tmp_path / "model2")).orderBy("user_id").collect()
    assert {r["cluster"] for r in labels} == {0, 1}
    assert [r["cluster"] for r in labels] == [r["cluster"] for r in again]


def test_segment_profiles_match_pandas(points):
    prof = seg.segment_profiles(points, k=3, starts=2).toPandas()
    labels = seg.kmeans_labels(points, 3, starts=2).labels.toPandas()
    raw = points.raw.toPandas().merge(labels, on="user_id")
    expected = raw.groupby("cluster")[points.columns].mean()
    sizes = raw.groupby("cluster").size()
    assert len(prof) == 3 * len(points.columns)
    for _, row in prof.iterrows():
        assert row["mean"] == pytest.approx(expected.loc[row["cluster"], row["feature"]], rel=1e-9, abs=1e-12)
        assert row["users"] == sizes[row["cluster"]]
