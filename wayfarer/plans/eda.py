"""The whole exploratory profile of the base table, written as one folder of summary tables.

The base table is built once and written to the checkpoint folder; every report then reads that
stored table, so the session joins run once for the twenty-odd summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import profiling, reports
from wayfarer.session import materialize

REPORTS = {
    "table_overview": profiling.table_overview,
    "missing_values": profiling.missing_values,
    "describe_numeric": profiling.describe_numeric,
    "describe_categorical": profiling.describe_categorical,
    "discount_consistency": reports.discount_consistency,
    "conversion_rate": reports.conversion_rate,
    "discount_conversion": reports.discount_conversion,
    "daily_sessions": reports.daily_sessions,
    "monthly_sessions": reports.monthly_sessions,
    "bookings_by_weekday": reports.bookings_by_weekday,
    "bookings_by_hour": reports.bookings_by_hour,
    "bookings_by_month": reports.bookings_by_month,
    "booking_heatmap": reports.booking_heatmap,
    "unbooked_engagement": reports.unbooked_engagement,
    "flight_booking_trend": reports.flight_booking_trend,
    "click_distribution": reports.click_distribution,
    "age_histogram": reports.age_histogram,
    "children_booking_share": reports.children_booking_share,
    "top_destinations": reports.top_destinations,
    "nights_histogram": reports.nights_histogram,
    "lead_time_histogram": reports.lead_time_histogram,
    "priciest_destinations": reports.priciest_destinations,
    "top_routes": reports.top_routes,
    "departures_by_month": reports.departures_by_month,
    "nights_by_month": reports.nights_by_month,
    "top_origins": reports.top_origins,
    "destination_seasonality": reports.destination_seasonality,
}


def eda_report_bundle(spark: SparkSession, base: DataFrame, output_dir: str) -> DataFrame:
    """Write every report under ``output_dir/<name>`` and return an index (report, rows, path)."""
    stored = materialize(base)
    index = []
    for name, report in REPORTS.items():
        path = f"{output_dir}/{name}"
        report(stored).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        index.append((name, rows, path))
    return spark.createDataFrame(index, "report string, rows long, path string")
