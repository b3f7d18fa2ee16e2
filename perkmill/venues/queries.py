"""Venue jobs exposed as queries over a data directory. Any writes go to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.sources.files import write_csv
from perkmill.sources.folders import new_scratch_path
from perkmill.sources.inputs import input_path, read_input, read_inputs
from perkmill.sources.lookups import Lookups
from perkmill.venues import coverage, enrichment, sites, weather


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based enrichment job on a CSV export of the venues."""
    scratch_dir = new_scratch_path(spark, "venues")
    write_csv(read_input(spark, data_dir, "restaurants"), f"{scratch_dir}/export")
    return enrichment.enrich_venue_files(
        spark,
        venue_folder=f"{scratch_dir}/export",
        weather_folder=input_path(data_dir, "weather"),
        lookups=Lookups.read(spark, data_dir),
        output_folder=f"{scratch_dir}/enriched",
        save_mode="overwrite",
    )


def geo_fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing venue coordinates with a default location."""
    venues = read_input(spark, data_dir, "restaurants")
    return enrichment.fill_coordinates_with_defaults(venues.drop("franchise_name"))


def geo_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enrichment quality: imputed coordinates, cells, weather coverage and row counts."""
    return enrichment.compute_quality_counts(
        *_read_venues_and_weather(spark, data_dir), Lookups.read(spark, data_dir)
    )


def geo_misplaced_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the venues located more than 50 km from their city centre."""
    venues = read_input(spark, data_dir, "restaurants")
    return enrichment.find_misplaced_venues(venues, Lookups.read(spark, data_dir))


def geo_cell_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up venue density and weather coverage at geohash lengths one to six."""
    return coverage.roll_up_by_geohash(*_read_venues_and_weather(spark, data_dir))


def weather_cell_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by cell and day, with rolling statistics for the prior seven days."""
    return weather.with_prior_week(
        weather.aggregate_daily_by_cell(read_input(spark, data_dir, "weather"))
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing days in each weather point's time series."""
    return weather.fill_gaps(read_input(spark, data_dir, "weather"))


def franchise_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather across each franchise's venues."""
    return coverage.aggregate_franchise_weather(
        *_read_venues_and_weather(spark, data_dir)
    )


def venue_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each venue to the latest reading from the nearest weather point within 50 km."""
    return sites.join_nearest_weather(*_read_venues_and_weather(spark, data_dir))


def venue_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-franchise and rival venues within 500 metres of each venue."""
    return sites.find_competitors(read_input(spark, data_dir, "restaurants"))


def venue_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster venues into dining districts by linking those at most 300 metres apart."""
    return sites.cluster_districts(read_input(spark, data_dir, "restaurants"))


def _read_venues_and_weather(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "restaurants", "weather")
