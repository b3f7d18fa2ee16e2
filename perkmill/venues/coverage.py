"""Reports that combine venue and weather data by geohash cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.config import GEO, GeoSettings
from perkmill.operators.keyed import union_all
from perkmill.plans.skew import skew_join
from perkmill.venues.sites import get_distinct_sites
from perkmill.venues.weather import (
    aggregate_daily_by_cell,
    get_valid_readings,
    with_geohash,
)


def aggregate_franchise_weather(
    venues: DataFrame, weather: DataFrame, settings: GeoSettings = GEO
) -> DataFrame:
    """Aggregate daily temperatures per franchise, weighting each site equally."""
    franchise_venues = venues.filter("franchise_name IS NOT NULL")
    site_counts = (
        with_geohash(get_distinct_sites(franchise_venues, "franchise_name"), settings)
        .groupBy("franchise_name", "geohash")
        .agg(F.expr("count(*) AS cell_sites"))
    )
    daily_weather = aggregate_daily_by_cell(weather, settings).selectExpr(
        "geohash", "weather_date", "mean_c AS cell_c"
    )
    return (
        skew_join(site_counts, daily_weather, "geohash", "inner")
        .groupBy("franchise_name", "weather_date")
        .agg(
            F.expr("sum(cell_sites) AS sites"),
            F.expr("sum(cell_c * cell_sites) / sum(cell_sites) AS mean_c"),
            F.expr("min(cell_c) AS min_c"),
            F.expr("max(cell_c) AS max_c"),
        )
    )


def roll_up_by_geohash(
    venues: DataFrame, weather: DataFrame, max_precision: int = 6
) -> DataFrame:
    """Aggregate venue, weather point and reading counts and mean temperature per geohash.

    Covers every precision up to ``max_precision``. Readings are pre-aggregated per point before
    the points are exploded into one row per precision.
    """

    def explode_geohash_prefixes(df: DataFrame) -> DataFrame:
        prefixes = f"explode(array({', '.join(f'left(geohash, {n + 1})' for n in range(max_precision))}))"
        geohashed_df = with_geohash(df, GeoSettings(cell_length=max_precision))
        return geohashed_df.withColumn("geohash", F.expr(prefixes)).drop("lat", "lng")

    venue_cells = explode_geohash_prefixes(get_distinct_sites(venues)).distinct()
    point_totals = (
        get_valid_readings(weather)
        .distinct()
        .groupBy("lat", "lng")
        .agg(F.expr("count(*) AS readings"), F.expr("sum(avg_tmpr_c) AS degrees"))
    )
    return (
        union_all([venue_cells, explode_geohash_prefixes(point_totals)])
        .groupBy("geohash")
        .agg(
            F.expr("length(geohash) AS cell_length"),
            F.expr("count(id) AS venues"),
            F.expr("count(readings) AS points"),
            F.expr("coalesce(sum(readings), 0) AS readings"),
            F.expr("sum(degrees) / sum(readings) AS mean_c"),
        )
    )
