"""Clustering operators against brute-force NumPy computations on small planted data."""

import itertools

import numpy as np
import pytest
from wayfarer.clustering.points import fit_components, fit_scaler

COLS = ["x", "y", "z"]


def _frame(spark, pts, labels=None):
    rows = [(i + 1, *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "user_id long, x double, y double, z double")
    if labels is None:
        return df
    lab = spark.createDataFrame([(i + 1, int(v)) for i, v in enumerate(labels)], "user_id long, cluster int")
    return df, lab


def _planted(seed=0, n=60):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0, 0], [6, 6, 0], [0, 6, 6]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.6, size=(n // 3, 3)) for c in centers])
    truth = np.repeat(np.arange(3), n // 3)
    return pts, truth


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in np.unique(lab) if c != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def brute_davies_bouldin(x, lab):
    cs = np.unique(lab)
    cent = np.array([x[lab == c].mean(0) for c in cs])
    spread = np.array([np.sqrt(((x[lab == c] - cent[i]) ** 2).sum(1)).mean() for i, c in enumerate(cs)])
    worst = []
    for i in range(len(cs)):
        r = [(spread[i] + spread[j]) / np.linalg.norm(cent[i] - cent[j]) for j in range(len(cs)) if j != i]
        worst.append(max(r))
    return float(np.mean(worst))


def test_population_scaling_and_constant_column(spark):
    pts = np.array([[0, 7, 1], [1, 7, 2], [4, 7, 3], [5, 7, 4]], dtype=float)
    df = _frame(spark, pts)
    scaler = fit_scaler(df, COLS)
    assert scaler.stds[0] == pytest.approx(2.061553, abs=1e-6)
    scaled = scaler.transform(df).orderBy("user_id").collect()
    assert all(r["y"] == 0.0 for r in scaled)


def test_principal_components_centre_the_data(spark):
    pts = np.array([[0, 0, 0], [1, 0, 0], [4, 0, 0], [5, 0, 0]], dtype=float)
    comps = fit_components(_frame(spark, pts), COLS)
    first = pts @ comps.vectors[0] - comps.mean @ comps.vectors[0]
    assert np.allclose(first, [-2.5, -1.5, 1.5, 2.5])


def brute_dbscan(x, eps, min_samples):
    n = len(x)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= min_samples
    comp = -np.ones(n, dtype=int)
    ids = np.arange(n) + 1
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack, members = [i], []
            comp[i] = i
            while stack:
                j = stack.pop()
                members.append(j)
                for m in np.nonzero(nb[j] & core)[0]:
                    if comp[m] < 0:
                        comp[m] = i
                        stack.append(m)
    roots = sorted({c for c in comp if c >= 0}, key=lambda r: ids[comp == r].min())
    number = {r: k for k, r in enumerate(roots)}
    labels = np.array([number[c] if c >= 0 else -1 for c in comp])
    for i in range(n):
        if not core[i]:
            near = [labels[j] for j in np.nonzero(nb[i] & core)[0]]
            labels[i] = min(near) if near else -1
    return labels, core


def brute_ward(x, k):
    groups = [[i] for i in range(len(x))]
    while len(groups) > k:
        best = None
        for a, b in itertools.combinations(range(len(groups)), 2):
            ga, gb = x[groups[a]], x[groups[b]]
            cost = len(ga) * len(gb) / (len(ga) + len(gb)) * ((ga.mean(0) - gb.mean(0)) ** 2).sum()
            if best is None or cost < best[0]:
                best = (cost, a, b)
        _, a, b = best
        groups[a] = groups[a] + groups[b]
        del groups[b]
    return sorted(sorted(g) for g in groups)
