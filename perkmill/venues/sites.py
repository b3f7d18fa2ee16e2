"""Proximity queries on venue sites. A site is a distinct ``id`` and valid coordinate pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.geo import distance_km, valid_coordinates
from perkmill.operators.keyed import with_match_flag, last_per_key, top_n_per_key
from perkmill.operators.spatial import (
    AXES,
    find_nearest_within_radius,
    sum_weights_within_radius,
    with_cluster,
    with_cartesian_coordinates,
)
from perkmill.plans.lineage import materialize
from perkmill.plans.skew import skew_join
from perkmill.venues.weather import get_valid_readings

SITE_KEY = ("id", "lat", "lng")


def get_distinct_sites(venues: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate sites on ``SITE_KEY`` and ``extra_columns``, without imputing coordinates."""
    return (
        venues.filter(valid_coordinates()).select(*SITE_KEY, *extra_columns).distinct()
    )


def join_nearest_weather(
    venues: DataFrame, weather: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Join each site to the latest reading from the nearest weather point within ``radius_km``.

    The search is not restricted to the site's geohash cell.
    """
    readings = get_valid_readings(weather).select(
        "lat", "lng", "weather_date", "avg_tmpr_c"
    )
    latest_readings = last_per_key(
        readings, ["lat", "lng"], ["weather_date", "avg_tmpr_c"]
    )
    return (
        find_nearest_within_radius(
            with_cartesian_coordinates(get_distinct_sites(venues)),
            with_cartesian_coordinates(latest_readings),
            radius_km,
        )
        .withColumn(
            "distance_km", distance_km("lat", "lng", "nearest.lat", "nearest.lng")
        )
        .selectExpr(
            *SITE_KEY,
            "nearest.lat AS point_lat",
            "nearest.lng AS point_lng",
            "distance_km",
            "nearest.weather_date AS weather_date",
            "nearest.avg_tmpr_c AS avg_tmpr_c",
        )
    )


def find_competitors(venues: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Return each site's same-franchise and rival neighbour counts and nearest rival distance.

    Sites with the same ``id`` belong to one venue and are not counted as neighbours. A site with a
    null franchise is treated as a rival of every other venue.
    """
    grouped = venues.filter(valid_coordinates()).groupBy(*SITE_KEY)
    sites = materialize(
        with_cartesian_coordinates(
            grouped.agg(F.expr("min(franchise_name) AS franchise"))
        ),
        "sites",
    )
    nearest_rivals = find_nearest_within_radius(
        sites, _get_rival_candidates(sites), radius_km, differing_in=["franchise", "id"]
    )
    rival_distance_km = distance_km(
        "lat", "lng", "nearest.spot.lat", "nearest.spot.lng"
    )
    return _count_neighbours(sites, radius_km).join(
        nearest_rivals.select(*SITE_KEY, rival_distance_km.alias("nearest_rival_km")),
        list(SITE_KEY),
    )


def cluster_districts(venues: DataFrame, radius_km: float = 0.3) -> DataFrame:
    """Cluster sites into connected components, linking those within ``radius_km`` of each other.

    Returns each site with its cluster's size and anchor, the site with the minimum ``SITE_KEY``.
    """
    sites = materialize(with_cartesian_coordinates(get_distinct_sites(venues)), "sites")
    clustered = with_cluster(sites, radius_km)
    anchors = clustered.groupBy("cluster").agg(
        F.expr(f"min(struct({', '.join(SITE_KEY)})) AS anchor"),
        F.expr("count(*) AS district_size"),
    )
    return skew_join(clustered, anchors, "cluster").selectExpr(
        *SITE_KEY,
        *[f"anchor.{name} AS anchor_{name}" for name in SITE_KEY],
        "district_size",
    )


def _count_neighbours(sites: DataFrame, radius_km: float) -> DataFrame:
    """Count same-franchise and rival sites within ``radius_km``, excluding the venue's own sites.

    Each count is a radius search scoped by franchise and id, where null acts as a wildcard. The
    rival count is the total minus the same-franchise count.
    """
    duplicate_ids = sites.groupBy("id").count().filter("count > 1")
    scope_columns = ("of_franchise", "of_id")
    scoped_sites = (
        with_match_flag(sites, duplicate_ids, ["id"], "has_twin")
        .selectExpr(
            "*", "explode(array_distinct(array(NULL, franchise))) AS of_franchise"
        )
        .selectExpr("*", "explode(IF(has_twin, array(NULL, id), array(NULL))) AS of_id")
        .withColumn("scope", F.struct(*scope_columns))
    )
    weighted_points = scoped_sites.groupBy("scope", *AXES).agg(
        F.expr("count(*) AS weight")
    )
    neighbour_count_expr = (
        "IF(has_twin, IF(of_id IS NULL, nearby, -nearby), nearby - 1)"
    )
    return (
        skew_join(
            scoped_sites,
            sum_weights_within_radius(weighted_points, radius_km, ["scope"]),
            ["scope", *AXES],
        )
        .groupBy(*SITE_KEY)
        .agg(
            F.expr(
                f"sum(IF(of_franchise IS NULL, 0, {neighbour_count_expr})) AS own_nearby"
            ),
            F.expr(
                f"sum(IF(of_franchise IS NULL, 1, -1) * {neighbour_count_expr}) AS rivals_nearby"
            ),
        )
    )


def _get_rival_candidates(sites: DataFrame) -> DataFrame:
    """Keep at most three candidates per location, enough to match a rival there if one exists.

    Multiple ids or franchises are collapsed to null, which is treated as distinct from any value.
    No two rows at a location then share an id or a franchise, so a site excludes at most two.
    """
    per_franchise = sites.groupBy(*AXES, "franchise").agg(
        F.expr("IF(min(id) = max(id), min(id), NULL) AS id"),
        F.expr("min(struct(lat, lng)) AS spot"),
    )
    per_id = per_franchise.groupBy(*AXES, "id").agg(
        F.expr("IF(count(*) = 1, min(franchise), NULL) AS franchise"),
        F.expr("min(spot) AS spot"),
    )
    return top_n_per_key(per_id, AXES, "id", 3).select("franchise", "id", "spot", *AXES)
