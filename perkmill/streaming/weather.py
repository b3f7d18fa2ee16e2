"""Streaming job that maintains the latest weather for each venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkmill.config import GEO, GeoSettings
from perkmill.plans.lineage import materialize
from perkmill.plans.skew import skew_join
from perkmill.sources.inputs import read_inputs
from perkmill.sources.schemas import conform_to_schema
from perkmill.sources.tables import KeyedTable
from perkmill.streaming.job import StreamJob
from perkmill.venues.sites import SITE_KEY, get_distinct_sites
from perkmill.venues.weather import get_latest_by_cell, with_geohash

_SITE_WEATHER_SCHEMA = """
    id bigint, lat double, lng double, geohash string, weather_date date, min_c double,
    max_c double"""


class VenueWeatherStream(StreamJob):
    """Enriches each site with the latest daily temperatures in its geohash cell.

    Readings may arrive in any order. State is one row per cell, and only sites in the cells
    updated by a batch are upserted.
    """

    source_table = "weather"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        venues: DataFrame,
        settings: GeoSettings = GEO,
    ):
        super().__init__(spark, inbox, folder)
        self.settings = settings
        self.sites = materialize(
            with_geohash(get_distinct_sites(venues), settings), "sites"
        )
        self.table = KeyedTable(
            spark, f"{folder}/venue_weather", _SITE_WEATHER_SCHEMA, SITE_KEY
        )
        self.table.start_with(conform_to_schema(self.sites, _SITE_WEATHER_SCHEMA))

    @classmethod
    def static_inputs(cls, spark: SparkSession, data_dir: str) -> list:
        return read_inputs(spark, data_dir, "restaurants")

    def transform(self, df: DataFrame) -> DataFrame:
        return get_latest_by_cell(df, self.settings)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        # A join may skip rows, and Spark commits state only for fully consumed partitions.
        cell_weather = materialize(batch_df, "cells")
        self.table.upsert(
            skew_join(self.sites, cell_weather, "geohash", "inner"), batch_name
        )

    def result(self) -> DataFrame:
        return self.table.read()
