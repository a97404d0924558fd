"""Exploratory reports over the session base table: conversion, seasonality, destinations, histograms.

Each report returns the small table a chart would draw. Grouped counts are one aggregation
(combined map-side); top-k uses a distributed ordered limit; fixed grids (weekday x hour, the twelve
months, histogram bins) are tiny generated tables left-joined to the counts.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.time import (
    WEEKDAY_NAMES, elapsed_days, minutes_between, ntz_literal, month_name_of, month_start,
    weekday_index, weekday_name,
)
from wayfarer.functions.values import booked, ratio, route_label
from wayfarer.operators.quantiles import exact_quantiles
from wayfarer.session import materialize

DEFAULT_AS_OF = dt.datetime(2023, 8, 1)


def _spark(df: DataFrame):
    return df.sparkSession


def conversion_rate(base: DataFrame) -> DataFrame:
    """Sessions, booked sessions and their ratio (null for an empty table)."""
    return base.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(booked()).alias("booked_sessions"),
    ).withColumn("conversion_rate", ratio("booked_sessions", "sessions"))


def discount_conversion(base: DataFrame) -> DataFrame:
    """Conversion with and without each discount type: always four rows.

    Any booking counts, whichever product was discounted.
    """
    cells = []
    for kind in ("flight_discount", "hotel_discount"):
        for flag in (True, False):
            in_cell = F.col(kind) == F.lit(flag)
            cells.append((kind, flag, F.count_if(in_cell), F.count_if(in_cell & booked())))
    aggs = []
    for i, (_, _, n, b) in enumerate(cells):
        aggs += [n.alias(f"n{i}"), b.alias(f"b{i}")]
    wide = base.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("discount_type"), F.lit(flag).alias("discounted"),
                 F.col(f"n{i}").alias("sessions"), F.col(f"b{i}").alias("booked_sessions"))
        for i, (kind, flag, _, _) in enumerate(cells)
    ])).alias("r")
    return wide.select(rows).select("r.*").withColumn("conversion_rate", ratio("booked_sessions", "sessions"))


def discount_consistency(base: DataFrame) -> DataFrame:
    """Sessions flagged as discounted, and those of them with no discount amount."""
    wide = base.agg(
        F.count_if(F.col("flight_discount")).alias("ff"),
        F.count_if(F.col("flight_discount") & F.col("flight_discount_amount").isNull()).alias("fm"),
        F.count_if(F.col("hotel_discount")).alias("hf"),
        F.count_if(F.col("hotel_discount") & F.col("hotel_discount_amount").isNull()).alias("hm"),
    )
    rows = F.explode(F.array(
        F.struct(F.lit("flight").alias("discount_type"), F.col("ff").alias("flagged"), F.col("fm").alias("missing_amount")),
        F.struct(F.lit("hotel").alias("discount_type"), F.col("hf").alias("flagged"), F.col("hm").alias("missing_amount")),
    )).alias("r")
    return wide.select(rows).select("r.*")


def daily_sessions(base: DataFrame) -> DataFrame:
    """Sessions per calendar day of the session start (local time, no zone)."""
    return base.groupBy(F.to_date("session_start").alias("day")).agg(F.count(F.lit(1)).alias("sessions"))


def monthly_sessions(base: DataFrame) -> DataFrame:
    """Sessions per calendar month, keyed by the month's first day."""
    return base.groupBy(month_start("session_start").alias("month_start")).agg(F.count(F.lit(1)).alias("sessions"))


def _booked_rows(base: DataFrame) -> DataFrame:
    return base.filter(booked())


def bookings_by_weekday(base: DataFrame) -> DataFrame:
    """Booked sessions per weekday name."""
    return (_booked_rows(base).groupBy(weekday_name("session_start").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("booked_sessions")))


def bookings_by_hour(base: DataFrame) -> DataFrame:
    """Booked sessions per start hour 0-23."""
    return (_booked_rows(base).groupBy(F.hour("session_start").alias("hour"))
            .agg(F.count(F.lit(1)).alias("booked_sessions")))


def bookings_by_month(base: DataFrame) -> DataFrame:
    """Booked sessions per month of the year across all years, with the month name."""
    counts = (_booked_rows(base).groupBy(F.month("session_start").alias("month"))
              .agg(F.count(F.lit(1)).alias("booked_sessions")))
    return counts.select("month", month_name_of(F.col("month")).alias("month_name"), "booked_sessions")


def booking_heatmap(base: DataFrame) -> DataFrame:
    """Booked sessions on the full weekday x hour grid (168 rows, Monday first); empty cells are null."""
    counts = (_booked_rows(base)
              .groupBy(weekday_index("session_start").alias("weekday_index"), F.hour("session_start").alias("hour"))
              .agg(F.count(F.lit(1)).alias("booked_sessions")))
    grid = _spark(base).range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday_index"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday_index"))
    return (grid.join(F.broadcast(counts), ["weekday_index", "hour"], "left")
            .select(names.alias("weekday"), "weekday_index", "hour", "booked_sessions"))


def unbooked_engagement(base: DataFrame) -> DataFrame:
    """Clicks and minutes of every session that booked nothing."""
    return base.filter(~booked()).select(
        "session_id", "page_clicks", minutes_between("session_start", "session_end").alias("session_minutes"))


def flight_booking_trend(base: DataFrame) -> DataFrame:
    """Rows with a flight booking per calendar month (cancellation rows with the flag count too)."""
    return (base.filter(F.col("flight_booked"))
            .groupBy(month_start("session_start").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("flight_bookings")))


def click_distribution(base: DataFrame) -> DataFrame:
    """Page-click distribution per ``flight_booked`` value: n, min, quartiles, max and the kernel
    bandwidth by Scott's rule (sample deviation x n^(-1/5); null below two rows).

    The two columns are stored once; the statistics and the quantile passes read that copy.
    """
    base = materialize(base.select("flight_booked", "page_clicks"))
    stats = base.groupBy("flight_booked").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("page_clicks").alias("min"),
        F.max("page_clicks").alias("max"),
        F.stddev_samp("page_clicks").alias("__sd"),
    )
    qs = exact_quantiles(base, "page_clicks", [0.25, 0.5, 0.75], by=["flight_booked"])
    quart = _spark(base).createDataFrame(
        [(k[0], v[0.25], v[0.5], v[0.75]) for k, v in qs.items()],
        "flight_booked boolean, p25 double, p50 double, p75 double",
    )
    bandwidth = F.when(F.col("n") >= 2, F.col("__sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    return (stats.join(F.broadcast(quart), stats["flight_booked"].eqNullSafe(quart["flight_booked"]), "left")
            .select(stats["flight_booked"], "n", "min", "p25", "p50", "p75", "max", bandwidth.alias("bandwidth")))


def _bins(values: DataFrame, value: str, n_bins: int, keep_empty: bool, by: list[str] = ()) -> DataFrame:
    """Equal-width bins between the minimum and maximum value; the maximum falls in the last bin,
    and a constant column puts every value in bin 1."""
    spark = _spark(values)
    bounds = F.broadcast(values.agg(F.min(value).cast("double").alias("__lo"), F.max(value).cast("double").alias("__hi")))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(n_bins)
    bin_of = F.when(F.col("__hi") == F.col("__lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(value).cast("double") - F.col("__lo")) / width) + 1, F.lit(n_bins))).cast("int")
    counted = (values.crossJoin(bounds).groupBy(bin_of.alias("bin"), *by)
               .agg(F.count(F.lit(1)).alias("rows")))
    if keep_empty:
        all_bins = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
        counted = (all_bins.join(counted, "bin", "left")
                   .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0).cast("bigint"))))
    return (counted.crossJoin(bounds).filter(F.col("__lo").isNotNull())
            .withColumn("bin_start", F.col("__lo") + (F.col("bin") - 1) * width)
            .withColumn("bin_end", F.col("__lo") + F.col("bin") * width))


def nights_histogram(base: DataFrame, n_bins: int = 20) -> DataFrame:
    """Equal-width bins of hotel nights over rows that have nights; empty bins count 0."""
    values = materialize(base.select("nights").filter(F.col("nights").isNotNull()))
    return _bins(values, "nights", n_bins, keep_empty=True).select("bin", "bin_start", "bin_end", "rows")


def lead_time_histogram(base: DataFrame, n_bins: int = 10) -> DataFrame:
    """Equal-width bins of lead days (session start to departure, rounded down; negative allowed)."""
    values = materialize(base.select(elapsed_days("session_start", "departure_time").alias("lead"))
                         .filter(F.col("lead").isNotNull()))
    return _bins(values, "lead", n_bins, keep_empty=True).select("bin", "bin_start", "bin_end", "rows")


def age_histogram(base: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, n_bins: int = 20) -> DataFrame:
    """Sessions per age bin split by ``flight_booked``, with bins shared by both groups.

    Age is whole days from birthdate to ``as_of`` divided by 365, rounded down.
    """
    values = materialize(
        base.select(F.floor(elapsed_days("birthdate", ntz_literal(as_of)) / 365).alias("age"),
                    "flight_booked")
        .filter(F.col("age").isNotNull()))
    return (_bins(values, "age", n_bins, keep_empty=False, by=["flight_booked"])
            .select("bin", "bin_start", "bin_end", "flight_booked", F.col("rows").alias("sessions")))


def children_booking_share(base: DataFrame) -> DataFrame:
    """Share of sessions with and without a flight booking within each ``has_children`` value."""
    counts = (base.filter(F.col("has_children").isNotNull())
              .groupBy("has_children", "flight_booked").agg(F.count(F.lit(1)).alias("__n")))
    total = F.sum("__n").over(Window.partitionBy("has_children"))
    return counts.select("has_children", "flight_booked", (F.col("__n") / total).alias("share"))


def _top(counts: DataFrame, metric: str, key: str, k: int, rank_name: str = "rank") -> DataFrame:
    """The k rows with the highest ``metric`` (ties to the lower ``key``), ranked 1..k without gaps.

    The ordered limit keeps k rows per task before merging, so no task sees every group.
    """
    top = counts.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(metric).desc(), F.col(key).asc())
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_destinations(base: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent destinations over rows that have one (exact text)."""
    counts = (base.filter(F.col("destination").isNotNull()).groupBy("destination")
              .agg(F.count(F.lit(1)).alias("sessions")))
    return _top(counts, "sessions", "destination", k).select("rank", "destination", "sessions")


def priciest_destinations(base: DataFrame, k: int = 10) -> DataFrame:
    """The k destinations with the highest mean base fare (each row counts)."""
    means = (base.filter(F.col("destination").isNotNull() & F.col("base_fare_usd").isNotNull())
             .groupBy("destination").agg(F.avg("base_fare_usd").alias("avg_fare")))
    return _top(means, "avg_fare", "destination", k).select("rank", "destination", "avg_fare")


def top_routes(base: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent ``origin -> destination`` airport routes."""
    counts = (base.select(route_label("origin_airport", "destination_airport").alias("route"))
              .filter(F.col("route").isNotNull()).groupBy("route").agg(F.count(F.lit(1)).alias("sessions")))
    return _top(counts, "sessions", "route", k).select("rank", "route", "sessions")


def _months(spark) -> DataFrame:
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"))


def departed_rows(base: DataFrame) -> DataFrame:
    """Rows of the base table with a departure time."""
    return base.filter(F.col("departure_time").isNotNull())


def _departures(base: DataFrame) -> DataFrame:
    """The departure rows' destination, home city and month, stored once for the two passes of a
    top-destination report (ranking, then counting within the top)."""
    return materialize(departed_rows(base).select("destination", "home_city", "departure_time"))


def departures_by_month(base: DataFrame) -> DataFrame:
    """Departure rows per departure month, all twelve months; a month with none is null."""
    counts = (departed_rows(base).groupBy(F.month("departure_time").alias("month"))
              .agg(F.count(F.lit(1)).alias("departures")))
    return (_months(_spark(base)).join(F.broadcast(counts), "month", "left")
            .select("month", month_name_of(F.col("month")).alias("month_name"), "departures"))


def nights_by_month(base: DataFrame) -> DataFrame:
    """Mean nights of departure rows per departure month, all twelve months."""
    means = (departed_rows(base).groupBy(F.month("departure_time").alias("month"))
             .agg(F.avg("nights").alias("avg_nights")))
    return (_months(_spark(base)).join(F.broadcast(means), "month", "left")
            .select("month", month_name_of(F.col("month")).alias("month_name"), "avg_nights"))


def _top_departure_destinations(base: DataFrame, k: int) -> DataFrame:
    counts = (departed_rows(base).groupBy("destination").agg(F.count(F.lit(1)).alias("__rows"))
              .filter(F.col("destination").isNotNull()))
    return _top(counts, "__rows", "destination", k, rank_name="dest_rank").select("dest_rank", "destination")


def top_origins(base: DataFrame, n_destinations: int = 3, n_origins: int = 5) -> DataFrame:
    """The most common home cities of travellers to each of the top departure destinations."""
    base = _departures(base)
    top = F.broadcast(_top_departure_destinations(base, n_destinations))
    pairs = (departed_rows(base).filter(F.col("home_city").isNotNull())
             .join(top, "destination").groupBy("dest_rank", "destination", "home_city")
             .agg(F.count(F.lit(1)).alias("sessions")))
    w = Window.partitionBy("dest_rank").orderBy(F.col("sessions").desc(), F.col("home_city").asc())
    return (pairs.withColumn("origin_rank", F.row_number().over(w).cast("int"))
            .filter(F.col("origin_rank") <= n_origins)
            .select("dest_rank", "destination", "origin_rank", "home_city", "sessions"))


def destination_seasonality(base: DataFrame, n_destinations: int = 5) -> DataFrame:
    """Departure month x top destination counts. A cell is 0 when its month has departures to
    another top destination, and null when the month has none to any of them."""
    base = _departures(base)
    top = F.broadcast(_top_departure_destinations(base, n_destinations))
    counts = (departed_rows(base).join(top, "destination")
              .groupBy(F.month("departure_time").alias("month"), "destination")
              .agg(F.count(F.lit(1)).alias("__n")))
    grid = _months(_spark(base)).crossJoin(top.select("destination"))
    month_has = F.sum("__n").over(Window.partitionBy("month"))
    return (grid.join(counts, ["month", "destination"], "left")
            .withColumn("__month_total", month_has)
            .select("month", "destination",
                    F.when(F.col("__month_total").isNotNull(), F.coalesce(F.col("__n"), F.lit(0).cast("bigint")))
                    .alias("departures")))


def pivot_counts(df: DataFrame, rows: str, columns: str, values: list | None = None) -> DataFrame:
    """Two-way counts: one row per ``rows`` value, one column per ``columns`` value (nulls left out).

    An empty cell is null, as in a pivot table; pass ``values`` to fix the column set and order
    (otherwise Spark finds the distinct values first). Use ``na.fill(0)`` for a crosstab.
    """
    kept = df.filter(F.col(rows).isNotNull() & F.col(columns).isNotNull())
    return kept.groupBy(rows).pivot(columns, values).count()


def density_curve(df: DataFrame, value: str, by: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``by`` group on ``points`` evenly spaced grid points
    from the group's minimum to its maximum, with Scott's bandwidth (sample deviation x n^(-1/5)).

    Values are first reduced to (group, value, count), so the kernel sum runs over distinct values
    only; the grid (groups x points rows, broadcast) is a small generated table, so ``by`` must have
    few values, such as a flag. Groups with fewer than two values or no spread get
    no curve. Columns: ``by``, ``grid_index``, ``x``, ``density``.
    """
    spark = _spark(df)
    vals = df.select(by, F.col(value).cast("double").alias("__x")).filter(F.col("__x").isNotNull())
    counts = vals.groupBy(by, "__x").agg(F.count(F.lit(1)).alias("__c"))
    stats = vals.groupBy(by).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__x").alias("__lo"), F.max("__x").alias("__hi"),
        F.stddev_samp("__x").alias("__sd"),
    ).filter((F.col("__n") >= 2) & (F.col("__sd") > 0) & (F.col("__hi") > F.col("__lo")))
    stats = stats.withColumn("__h", F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    grid = spark.range(points).select(F.col("id").cast("int").alias("grid_index"))
    at = F.broadcast(stats.crossJoin(F.broadcast(grid)).withColumn(
        "x", F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("grid_index") / F.lit(points - 1)))
    z = (F.col("x") - F.col("__x")) / F.col("__h")
    kernel = F.col("__c") * F.exp(-0.5 * z * z)
    norm = F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi))
    return (counts.join(at, by).groupBy(by, "grid_index", "x", "__n", "__h")
            .agg(F.sum(kernel).alias("__k"))
            .select(by, "grid_index", "x", (F.col("__k") / norm).alias("density")))


def sorted_preview(df: DataFrame, order_by: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (column names or sort expressions)."""
    return df.orderBy(*order_by).limit(n)
