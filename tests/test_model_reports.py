"""Reports on components and clusterings against NumPy, on planted groups of points."""

import numpy as np
import pytest

from tests.test_clustering import COLS, brute_silhouette
from wayfarer.plans import segmentation as seg


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(c, 0.5, size=(12, 3)) * (3, 2, 1) for c in ((0, 0, 0), (8, 0, 3), (0, 9, 3))])
    frame = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], "user_id long, x double, y double, z double").cache()
    return x, seg.Points(frame, frame, COLS)


def test_component_reports(planted):
    x, points = planted
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    ratios, vectors = values[::-1] / values.sum(), vectors[:, ::-1]
    count = int(np.argmax(np.cumsum(ratios) >= 0.95)) + 1
    curve = seg.pca_variance_curve_of(points).orderBy("component").collect()
    assert np.allclose([r.explained_ratio for r in curve], ratios) and np.allclose([r.cumulative_ratio for r in curve], np.cumsum(ratios))
    assert [r.component for r in curve if r.reaches_95] == [count]
    assert tuple(seg.pca_choose_components_of(points).first()) == (count, 3)
    loadings = {(r.feature, r.component): r.loading for r in seg.pca_loadings_of(points).collect()}
    assert len(loadings) == 3 * count
    for k in range(count):
        axis = [loadings[c, k] for c in COLS]
        assert max(axis, key=abs) > 0 and abs(np.dot(axis, vectors[:, k])) == pytest.approx(1)


def test_cluster_counts_are_compared(spark, planted, tmp_path):
    x, points = planted
    truth = np.repeat(range(3), 12)
    sweep = {r.k: r for r in seg.silhouette_sweep_of(points, str(tmp_path / "sweep"), ks=(2, 3), starts=2).collect()}
    assert [sweep[k].best for k in (2, 3)] == [False, True]
    assert sweep[3].silhouette == pytest.approx(brute_silhouette(x, truth))
    elbow = {r.k: r.inertia for r in seg.elbow_curve_of(points, str(tmp_path / "elbow"), ks=(3,), starts=2).collect()}
    assert elbow[3] == pytest.approx(sum(((x[truth == c] - x[truth == c].mean(0)) ** 2).sum() for c in range(3)))
