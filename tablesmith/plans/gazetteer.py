"""Jobs over the gazetteers: load country features and region names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.sources.gazetteer import read_gazetteer, region_names
from tablesmith.tables import load


def countries_from_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Each feature's name, code and shape kind from GeoJSON FeatureCollection files."""
    return read_gazetteer(spark, path).select("admin", "iso_a3", "geometry_type")


def region_names_load(spark: SparkSession, folder: str) -> DataFrame:
    return region_names(load(spark, folder, "regions"))
