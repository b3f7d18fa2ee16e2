"""Daily weather time series by point and by geohash cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.config import GEO, GeoSettings
from perkmill.functions.geo import geohash, valid_coordinates
from perkmill.functions.times import parse_date
from perkmill.plans.barriers import with_column_once


def get_valid_readings(weather: DataFrame) -> DataFrame:
    """Return readings with valid coordinates, a finite temperature and a valid ``weather_date``."""
    filtered = weather.filter(valid_coordinates()).filter(
        "abs(avg_tmpr_c) < double('inf')"
    )
    parsed = with_column_once(filtered, "weather_date", parse_date("wthr_date"))
    return parsed.filter("weather_date IS NOT NULL").drop("wthr_date")


def with_geohash(df: DataFrame, settings: GeoSettings = GEO) -> DataFrame:
    """Add a ``geohash`` column computed from ``lat`` and ``lng``."""
    return with_column_once(df, "geohash", geohash("lat", "lng", settings.cell_length))


def aggregate_daily_by_cell(
    weather: DataFrame, settings: GeoSettings = GEO
) -> DataFrame:
    """Compute the count and min, max and mean temperature of distinct readings per cell and day."""
    return (
        with_geohash(get_valid_readings(weather).distinct(), settings)
        .groupBy("geohash", "weather_date")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("min(avg_tmpr_c) AS min_c"),
            F.expr("max(avg_tmpr_c) AS max_c"),
            F.expr("avg(avg_tmpr_c) AS mean_c"),
        )
    )


def with_prior_week(daily_weather: DataFrame) -> DataFrame:
    """Add the count of days with readings and their mean temperature over the prior seven days.

    Expects the output of :func:`aggregate_daily_by_cell`.
    """
    window = """OVER (PARTITION BY geohash ORDER BY unix_date(weather_date)
                    RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)"""
    return daily_weather.selectExpr(
        "*", f"count(*) {window} AS prior_days", f"avg(mean_c) {window} AS prior_mean_c"
    )


def get_latest_by_cell(weather: DataFrame, settings: GeoSettings = GEO) -> DataFrame:
    """Return each cell's latest date and that day's temperature range. Also supports streaming."""
    return (
        with_geohash(get_valid_readings(weather), settings)
        .groupBy("geohash")
        .agg(
            F.expr("max(weather_date) AS weather_date"),
            F.expr("max_by(avg_tmpr_c, struct(weather_date, -avg_tmpr_c)) AS min_c"),
            F.expr("max_by(avg_tmpr_c, struct(weather_date, avg_tmpr_c)) AS max_c"),
        )
    )


def fill_gaps(weather: DataFrame) -> DataFrame:
    """Return each point's daily temperature from its first to last reading, interpolating gaps."""
    window = "OVER (PARTITION BY lat, lng ORDER BY weather_date)"
    return (
        get_valid_readings(weather)
        .groupBy("lat", "lng", "weather_date")
        .agg(F.expr("avg(DISTINCT avg_tmpr_c) AS observed"))
        .selectExpr(
            "*",
            f"coalesce(datediff(lead(weather_date) {window}, weather_date), 1) AS days_to_next",
            f"coalesce(lead(observed) {window} - observed, 0) AS change",
        )
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS days_on")
        .selectExpr(
            "lat",
            "lng",
            "date_add(weather_date, days_on) AS weather_date",
            "observed + change * days_on / days_to_next AS temperature_c",
            "days_on > 0 AS interpolated",
        )
    )
