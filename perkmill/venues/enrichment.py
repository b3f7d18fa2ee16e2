"""Enrich venues with coordinates, a geohash cell and the latest weather for that cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.config import GEO, GeoSettings
from perkmill.functions.geo import distance_km, geohash, valid_coordinates
from perkmill.operators.keyed import first_per_key, last_per_key
from perkmill.plans.concurrent import run_concurrently
from perkmill.plans.lineage import materialize_counted
from perkmill.plans.skew import skew_join
from perkmill.sources.files import read_csv, read_partitioned, write_partitioned
from perkmill.sources.lookups import Lookups
from perkmill.sources.schemas import INPUT_SCHEMAS
from perkmill.venues.weather import with_geohash


class RowCountMismatchError(RuntimeError):
    """Raised when enrichment drops or duplicates venue rows."""


def fill_coordinates_from_city(
    venues: DataFrame, lookups: Lookups, settings: GeoSettings = GEO
) -> DataFrame:
    """Replace ``lat`` and ``lng`` with ``latitude``, ``longitude`` and ``geohash``.

    If either coordinate is null, both are taken from the city's top-ranked gazetteer entry, because
    mixing an original and an imputed coordinate would produce a meaningless location.
    """
    coordinates_expr = "IF(lat IS NULL OR lng IS NULL, _centre, struct(lat, lng))"
    geocoded = _with_city_centre(venues, lookups).selectExpr(
        *[f"`{name}`" for name in venues.drop("lat", "lng").columns],
        f"{coordinates_expr}.lat AS latitude",
        f"{coordinates_expr}.lng AS longitude",
    )
    return geocoded.withColumn(
        "geohash", geohash("latitude", "longitude", settings.cell_length)
    )


def fill_coordinates_with_defaults(
    venues: DataFrame, settings: GeoSettings = GEO
) -> DataFrame:
    """Like :func:`fill_coordinates_from_city`, but fill each null coordinate with a default."""
    filled = venues.selectExpr(
        "* EXCEPT (lat, lng)",
        f"coalesce(lat, {settings.default_latitude}D) AS latitude",
        f"coalesce(lng, {settings.default_longitude}D) AS longitude",
        "lat IS NULL OR lng IS NULL AS was_filled",
    )
    return filled.withColumn(
        "geohash", geohash("latitude", "longitude", settings.cell_length)
    )


def attach_weather(
    venues: DataFrame, weather: DataFrame, settings: GeoSettings = GEO
) -> DataFrame:
    """Left join each venue to the latest weather row for its geohash cell.

    Weather is deduplicated to one row per cell first, so the join cannot fan out. Weather columns
    other than the join key are prefixed with ``weather_`` if they collide with a venue column.
    """
    readings = weather.drop("geohash").withColumnsRenamed(
        {name: f"weather_{name}" for name in venues.columns}
    )
    cell_readings = with_geohash(readings.filter(valid_coordinates()), settings)
    latest_readings = last_per_key(
        cell_readings,
        ["geohash"],
        ["wthr_date", "lat", "lng", "avg_tmpr_c", "avg_tmpr_f"],
    )
    columns = [f"`{name}`" for name in (*venues.columns, *readings.columns)]
    return skew_join(venues, latest_readings, "geohash").selectExpr(*columns)


def enrich_venue_files(
    spark: SparkSession,
    venue_folder: str,
    weather_folder: str,
    lookups: Lookups,
    output_folder: str,
    save_mode: str = "errorifexists",
    settings: GeoSettings = GEO,
) -> DataFrame:
    """Enrich CSV venues with Parquet weather data and write them partitioned by geohash.

    Nothing is written if any record is malformed or the input and output row counts differ. With
    ``save_mode="overwrite"``, a rerun replaces all previous output. Returns the rows read back from
    the output folder.
    """
    venues = read_csv(
        spark, venue_folder, INPUT_SCHEMAS["restaurants"], settings.csv_line_breaks
    )
    geocoded = fill_coordinates_from_city(venues, lookups, settings)
    with_weather = attach_weather(
        geocoded, spark.read.parquet(weather_folder), settings
    )
    venue_count, (enriched, enriched_count) = run_concurrently(
        spark, venues.count, lambda: materialize_counted(with_weather, "enriched")
    )
    if enriched_count != venue_count:
        raise RowCountMismatchError(f"{venue_count} venue rows became {enriched_count}")
    if settings.folder_length is None:
        write_partitioned(enriched, output_folder, "geohash", save_mode)
    else:
        with_prefix = enriched.selectExpr(
            "*", f"left(geohash, {settings.folder_length}) AS geoprefix"
        )
        write_partitioned(with_prefix, output_folder, "geoprefix", save_mode)
    return read_partitioned(spark, output_folder, enriched.schema)


def compute_quality_counts(
    venues: DataFrame, weather: DataFrame, lookups: Lookups, settings: GeoSettings = GEO
) -> DataFrame:
    """Return one row of data quality counts for coordinate imputation and weather enrichment.

    ``unreduced_rows`` is the row count the join would produce without deduplicating weather first.
    """
    enriched = attach_weather(
        fill_coordinates_from_city(venues, lookups, settings), weather, settings
    )
    reading_counts = (
        with_geohash(weather.filter(valid_coordinates()), settings)
        .groupBy("geohash")
        .count()
    )
    output_metrics = skew_join(enriched, reading_counts, "geohash").selectExpr(
        "count(*) AS enriched_rows",
        "count_if(latitude IS NULL OR longitude IS NULL) AS missing_after",
        "count_if(latitude + longitude IS NOT NULL AND geohash IS NULL) AS out_of_range",
        f"count_if(length(geohash) != {settings.cell_length}) AS bad_cells",
        "count(lat) AS with_weather",
        "count(DISTINCT geohash) AS cells",
        "coalesce(sum(coalesce(count, 1)), 0) AS unreduced_rows",
    )
    input_metrics = venues.selectExpr(
        "struct(count(*) AS venue_rows, count_if(lat IS NULL OR lng IS NULL) AS missing_before)"
    )
    return output_metrics.withColumn("before", input_metrics.scalar()).selectExpr(
        "before.*", *output_metrics.columns
    )


def find_misplaced_venues(
    venues: DataFrame, lookups: Lookups, max_distance_km: float = 50.0
) -> DataFrame:
    """Return venues located far from their city centre, which would get the wrong weather."""
    sites = venues.filter(valid_coordinates()).select("id", "city", "lat", "lng")
    return (
        _with_city_centre(sites, lookups)
        .withColumn(
            "distance_km", distance_km("lat", "lng", "_centre.lat", "_centre.lng")
        )
        .filter(f"distance_km > {max_distance_km}")
        .select(*sites.columns, "distance_km")
        .distinct()
    )


def _with_city_centre(venues: DataFrame, lookups: Lookups) -> DataFrame:
    entries = lookups.of(
        "city", "code AS city", "match_rank", "struct(lat, lng) AS _centre"
    )
    centres = first_per_key(entries, ["city"], ["match_rank IS NULL", "match_rank"])
    return lookups.attach(venues, centres.drop("match_rank"), "city")
