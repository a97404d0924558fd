"""Properties: results do not depend on partitioning; quantiles agree with NumPy on random data;
one persona per user; histogram counts add up."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same
from wayfarer import jobs
from wayfarer.operators import features, personas, reports
from wayfarer.operators.quantiles import exact_quantiles


@pytest.fixture(scope="module")
def base(spark, small_dir):
    return jobs.cohort_base_table(spark, small_dir).cache()


def test_features_do_not_depend_on_partitioning(base):
    a = features.features_value(base)
    b = features.features_value(base.repartition(7, "session_id"))
    assert_same(a, b.toPandas(), ["user_id"])


def test_one_persona_per_user(base):
    labels = personas.persona_assignment(base)
    users = base.select("user_id").distinct().count()
    assert labels.count() == users == labels.select("user_id").distinct().count()


def test_histogram_counts_add_up(base):
    bins = reports.nights_histogram(base).collect()
    assert len(bins) == 20
    assert sum(r["rows"] for r in bins) == base.filter("nights IS NOT NULL").count()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.1, 0.5, 0.9, 1.0]))
def test_quantiles_match_numpy(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_quantiles(df, "v", [q], accuracy=10)[()][q]
    assert got == pytest.approx(float(np.quantile(np.array(values, dtype=float), q)), abs=1e-9)


def test_aggregate_spec_names_and_values(spark):
    from wayfarer.operators.aggregates import aggregate_spec

    df = spark.createDataFrame([(1, 2.0, True, "a"), (1, None, False, "b"), (1, 4.0, True, "b"), (2, None, None, None)],
                               "k int, x double, f boolean, s string")
    out = {r["k"]: r for r in aggregate_spec(df, ["k"], {"x": ["sum", "mean", "count"], "f": ["sum"],
                                                        "s": ["mode", "nunique"], "absent": ["sum"]}).collect()}
    assert list(out[1].asDict()) == ["k", "x_sum", "x_mean", "x_count", "f_sum", "s_mode", "s_nunique"]
    assert (out[1]["x_sum"], out[1]["x_mean"], out[1]["x_count"], out[1]["f_sum"]) == (6.0, 3.0, 2, 2.0)
    assert (out[1]["s_mode"], out[1]["s_nunique"]) == ("b", 2)
    assert (out[2]["x_sum"], out[2]["x_mean"], out[2]["s_mode"]) == (0.0, None, None)


def test_sorted_preview(spark):
    from pyspark.sql import functions as F

    from wayfarer.operators.reports import sorted_preview

    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "a int, b int")
    rows = sorted_preview(df, [F.col("b").desc(), "a"], 3).collect()
    assert [(r["a"], r["b"]) for r in rows] == [(2, 2), (5, 2), (8, 2)]
