"""Bounded-error summaries against exact answers, the CSV round trip, subsets and ids."""

import datetime as dt
import math

import numpy as np
import pytest

from tests.compare import duck
from wayfarer import jobs
from wayfarer.operators import subsets
from wayfarer.sources.csv_io import round_trip


def test_fare_quantiles_rank_error(spark, odd_dir):
    got = {r["destination_airport"]: r for r in jobs.approx_fare_quantiles(spark, odd_dir).collect()}
    exact = duck(odd_dir, "SELECT destination_airport, list(base_fare_usd ORDER BY base_fare_usd) AS v FROM flights "
                          "WHERE base_fare_usd IS NOT NULL AND destination_airport IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for _, row in exact.iterrows():
        values = np.array(row["v"], dtype=float)
        n = len(values)
        g = got[row["destination_airport"]]
        assert g["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = np.searchsorted(values, g[name], side="left")
            hi = np.searchsorted(values, g[name], side="right")
            assert g[name] in values
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_users_within_five_percent(spark, odd_dir):
    got = {r["day"]: r for r in jobs.approx_distinct_users_daily(spark, odd_dir).collect()}
    exact = duck(odd_dir, "SELECT CAST(session_start AS DATE) AS day, count(DISTINCT session_id) AS s, "
                          "count(DISTINCT user_id) AS u FROM sessions GROUP BY 1")
    assert len(got) == len(exact)
    for _, row in exact.iterrows():
        g = got[row["day"].date() if hasattr(row["day"], "date") else row["day"]]
        assert g["sessions"] == row["s"]
        assert abs(g["users"] - row["u"]) <= 0.05 * row["u"]


def test_sessions_carry_no_sketches(spark, odd_dir):
    plan = jobs.approx_distinct_users_daily(spark, odd_dir)._jdf.queryExecution().sparkPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not [line for line in sketches if "session_id" in line]


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up rows with commas, quotes, line breaks, spaces, accents, empty text and nulls.
    rows = [
        ("a,b", None, 1.0000000000000002, dt.datetime(2023, 1, 2, 3, 4, 5, 123456), True, 5),
        ('say "hi"', "", 0.1, dt.datetime(2023, 1, 2, 3, 4, 5), False, None),
        ("line\nbreak", "  spaced  ", -0.0, None, None, -3),
        ("ümlaut ñ 東京", " ", 1e308, dt.datetime(1999, 12, 31, 23, 59, 59, 1), True, 0),
        ("", None, 5e-324, None, None, None),
    ]
    df = spark.createDataFrame(rows, "s string, t string, d double, ts timestamp_ntz, b boolean, i int")
    back = round_trip(df, str(tmp_path / "csv"))
    assert back.schema == df.schema
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[0])
    want = sorted(rows, key=lambda r: r[0])
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[3:] == w[3:]
        assert math.copysign(1, g[2]) == math.copysign(1, w[2]) and g[2] == w[2]


def test_surrogate_ids_are_distinct_and_keep_every_row(spark, odd_dir):
    ids = jobs.surrogate_session_ids(spark, odd_dir)
    rows = ids.collect()
    raw = duck(odd_dir, "SELECT session_id FROM sessions")
    assert len(rows) == len(raw)
    assert len({r["row_id"] for r in rows}) == len(rows)
    assert sorted(r["session_id"] for r in rows) == sorted(raw["session_id"])


def test_groups_cover_booked_sessions_once(spark, small_dir):
    base = jobs.cohort_base_table(spark, small_dir)
    tags = subsets.booking_groups(base)
    booked = base.filter("flight_booked OR hotel_booked").count()
    assert tags.count() == booked == tags.select("session_id").distinct().count()


@pytest.mark.parametrize("name", ["table_overview"])
def test_table_overview_counts(spark, odd_dir, name):
    got = {r["column_name"]: r for r in jobs.table_overview(spark, odd_dir).collect()}
    base = jobs.cohort_base_table(spark, odd_dir)
    assert list(got) == base.columns
    assert got["session_id"]["data_type"] == "string" and got["session_start"]["data_type"] == "timestamp_ntz"
    assert got["user_id"]["rows"] == base.count()
    assert got["birthdate"]["non_null"] == base.filter("birthdate IS NOT NULL").count()


def test_validation_writes_clean_and_quarantine_tables(spark, odd_dir, tmp_path):
    from wayfarer.plans.validation import validate_sessions
    from wayfarer.sources.tables import read_table

    out = str(tmp_path / "validated")
    problems = validate_sessions(read_table(spark, odd_dir, "sessions"), read_table(spark, odd_dir, "users"), out)
    blocking = {r["session_id"] for r in problems.collect()
                if r["problem"] in ("bad_end", "end_before_start", "unknown_user")}
    clean = spark.read.parquet(f"{out}/clean_sessions")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    clean_ids = [r["session_id"] for r in clean.select("session_id").collect()]
    assert len(clean_ids) == len(set(clean_ids))
    assert not blocking & set(clean_ids)
    assert {r["session_id"] for r in quarantine.select("session_id").collect()} == blocking
    assert dict(clean.dtypes)["session_end"] == "timestamp_ntz"
    total = duck(odd_dir, "SELECT count(DISTINCT session_id) AS n FROM sessions")["n"][0]
    assert len(clean_ids) + len(blocking) == total


def test_eda_bundle_writes_every_report(spark, small_dir, tmp_path):
    from wayfarer.plans.eda import REPORTS, eda_report_bundle

    out = str(tmp_path / "eda")
    index = {r["report"]: r for r in eda_report_bundle(spark, jobs.cohort_base_table(spark, small_dir), out).collect()}
    assert set(index) == set(REPORTS)
    assert index["booking_heatmap"]["rows"] == 168
    assert index["conversion_rate"]["rows"] == 1


def test_pivot_counts_leave_empty_cells_null(spark):
    from wayfarer.operators.reports import pivot_counts

    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 2), (None, 1), ("b", None)], "r string, c int")
    got = {r["r"]: (r["1"], r["2"]) for r in pivot_counts(df, "r", "c", [1, 2]).collect()}
    assert got == {"a": (2, 1), "b": (None, 1)}


def test_pca_pipeline_projects_onto_leading_component(spark):
    import numpy as np

    from wayfarer.plans.segmentation import pca_pipeline

    df = spark.createDataFrame([(1, 0.0, 1.0), (2, 1.0, 2.0), (3, 4.0, 3.0), (4, 5.0, 4.0)], "user_id long, x double, y double")
    model = pca_pipeline(["x", "y"], 1).fit(df)
    scores = np.array([r["pcs"][0] for r in model.transform(df).orderBy("user_id").collect()])
    assert abs(scores.mean()) < 1e-9
    assert abs(np.corrcoef(scores, [0, 1, 4, 5])[0, 1]) > 0.9


def test_density_curve_matches_numpy_kernel_sum(spark, small_dir):
    import numpy as np

    from wayfarer.operators.reports import density_curve

    base = jobs.cohort_base_table(spark, small_dir)
    got = density_curve(base, "page_clicks", "flight_booked", points=11).toPandas()
    raw = base.select("flight_booked", "page_clicks").toPandas()
    for flag, part in raw.groupby("flight_booked"):
        x = part["page_clicks"].to_numpy(dtype=float)
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min(), x.max(), 11)
        want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
        curve = got[got["flight_booked"] == flag].sort_values("grid_index")
        assert np.allclose(curve["x"], grid)
        assert np.allclose(curve["density"], want, rtol=1e-9)
