"""Foreign CSV files, partial exports and the saved projection model, on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer import jobs
from wayfarer.clustering.projection import ProjectionModel, fit_projection
from wayfarer.operators import features
from wayfarer.operators.export_features import features_from_export, find_roles
from wayfarer.sources.csv_import import import_csv

CSV = '''"",When, FLAG ,text,n,big,x,when,unused
0,2023-01-02 03:04:05.123456,True,"a,b ""c""
next  ",3.0,9007199254740993,0.1,later,1
1,2023-01-02T03:04:05,no,"",3.5,1e3,NaN,,1
2,yesterday,maybe,  é ,,12.0,1e400,,1
3,1999-12-31,0.0,x,-7,99999999999999999999,-0.0,,1
'''


def test_foreign_csv_is_matched_by_header_and_parsed_leniently(spark, tmp_path):
    (tmp_path / "export.csv").write_text(CSV, encoding="utf-8")
    schema = T._parse_datatype_string("big long, n int, x double, flag boolean, text string, when timestamp_ntz, absent string")
    got = import_csv(spark, str(tmp_path / "export.csv"), schema)
    assert got.schema == schema
    assert [tuple(r) for r in got.collect()] == [
        (9007199254740993, 3, 0.1, True, 'a,b "c"\nnext  ', dt.datetime(2023, 1, 2, 3, 4, 5, 123456), None),
        (1000, None, None, False, None, dt.datetime(2023, 1, 2, 3, 4, 5), None),
        (12, None, float("inf"), None, "  é ", None, None),
        (None, -7, -0.0, False, "x", dt.datetime(1999, 12, 31), None)]
    own = import_csv(spark, str(tmp_path / "export.csv"), schema, {"when": lambda text: F.lit(None).cast("timestamp_ntz")})
    assert {r.when for r in own.collect()} == {None}


def test_roles_take_the_first_column_that_fits():
    assert find_roles(["Source", "os", "Dest_Airport", "to_city", "isCancelled"]) == {"channel": "Source", "destination": "Dest_Airport", "cancellation": "isCancelled"}
    assert find_roles(["user_id"]) == {}


def test_a_full_export_gives_the_usual_value_features(spark, small_dir):
    base = jobs.cohort_base_table(spark, small_dir)
    usual, got = features.features_value(base), features_from_export(base)
    assert got.columns == usual.columns
    left, right = (df.toPandas().sort_values("user_id").reset_index(drop=True) for df in (usual, got))
    for name in usual.columns:
        if left[name].dtype.kind == "f":
            assert left[name].tolist() == pytest.approx(right[name].tolist(), nan_ok=True), name
        else:
            assert left[name].astype(str).tolist() == right[name].astype(str).tolist(), name


def test_features_vanish_with_their_columns(spark):
    rows = spark.createDataFrame(
        [(1, "a", True, 10.0, 5, "web", "Rome"), (1, "b", False, None, None, "app", "Rome"), (1, "c", True, 2.0, 7, "app", None), (2, "d", None, None, None, None, None)],
        "user_id long, session_id string, was_cancelled boolean, hotel_price_per_room_night_usd double, clicks long, browser string, arrival_city string")
    got = features_from_export(rows)
    assert got.columns == ["user_id", "sessions_count", "was_cancelled_sum", "hotel_price_per_room_night_usd_mean", "hotel_price_per_room_night_usd_sum",
                           "nights_mean", "rooms_mean", "clicks_mean", "clicks_sum", "booking_count", "booking_rate", "total_revenue_usd",
                           "unique_destinations_count", "top_destination", "top_device", "family_flag", "high_value_flag", "frequent_flag"]
    assert {r.user_id: tuple(r)[1:] for r in got.collect()} == {
        1: (3, 2, 6.0, 12.0, 0.0, 0.0, 6.0, 12, 0, 0.0, 12.0, 1, "Rome", "app", 0, 1, 1), 2: (1, 0, None, 0.0, 0.0, 0.0, None, 0, 0, 0.0, 0.0, 0, None, None, 0, 0, 0)}


def test_projection_model_is_reloaded_exactly(spark, tmp_path):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 3)) @ np.array([[3, 1, 0], [0, 1, 0.5], [0, 0, 0.1]])
    users = spark.createDataFrame([(i, *map(float, p), 7.0) for i, p in enumerate(points)], "user_id long, a double, b double, c double, same double")
    model = fit_projection(users)
    model.save(spark, str(tmp_path / "model"))
    loaded = ProjectionModel.load(spark, str(tmp_path / "model"))
    newcomers = users.withColumns({"user_id": F.col("user_id") + 1000, "same": F.lit(9.0)})
    got = loaded.place(users.unionAll(newcomers)).toPandas().set_index("user_id").sort_index()
    assert got.equals(model.place(users.unionAll(newcomers)).toPandas().set_index("user_id").sort_index())
    scaled = (points - points.mean(0)) / points.std(0)
    values, vectors = np.linalg.eigh(np.cov(scaled.T, bias=True))
    axes = vectors[:, np.argsort(-values)[:2]]
    axes *= np.sign(axes[np.abs(axes).argmax(0), [0, 1]])
    assert np.allclose(got[:200], scaled @ axes) and np.allclose(got[200:], scaled @ axes)
    assert np.allclose(got[:200].mean(), 0) and abs(np.corrcoef(got[:200].T)[0, 1]) < 1e-9
