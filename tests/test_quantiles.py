"""Exact quantiles against NumPy, including when the approximate bracket misses the rank."""

import numpy as np
import pytest

from wayfarer.operators import quantiles
from wayfarer.operators.quantiles import exact_quantile, exact_quantiles


@pytest.mark.parametrize("accuracy,last", [(100_000, 1_000), (50, 1_000), (50, 20), (10, 3)])
def test_grouped_quantiles_match_numpy(spark, monkeypatch, accuracy, last):
    monkeypatch.setattr(quantiles, "LAST_VALUES", last)
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=1500), np.full(300, 2.0), rng.integers(0, 5, 900)])
    groups = rng.integers(0, 3, len(vals))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999, 1.0]
    res = exact_quantiles(df, "v", qs, by=["g"], accuracy=accuracy)
    for g in range(3):
        for q in qs:
            assert res[(g,)][q] == pytest.approx(np.quantile(vals[groups == g], q), abs=1e-12)


def test_single_value_nulls_and_empty(spark):
    df = spark.createDataFrame([(None,), (4.0,), (None,)], "v double")
    assert exact_quantile(df, "v", 0.9) == 4.0
    assert exact_quantile(df.filter("v IS NULL"), "v", 0.5) is None


def test_groups_named_null_and_values_without_a_number(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", float("nan")), ("a", 2.0), ("a", 2.0)], "g string, v double")
    got = exact_quantiles(df, "v", [0.5, 1.0], by=["g"])
    assert got[None,] == {0.5: 2.0, 1.0: 3.0}
    assert got["a",][0.5] == 2.0 and np.isnan(got["a",][1.0])
