"""Gazetteers: country and region names with codes and shapes.

Country gazetteers come as GeoJSON ``FeatureCollection`` files whose features
carry a name and an ISO-3 code in their properties.  Region gazetteers carry
names in several languages under the keys ``name`` (the native name) and
``name:<lang>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        # Read as text: the geometry object stays raw GeoJSON.
        T.StructField("geometry", T.StringType()),
    ]))),
])


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """``(properties map, geometry text)`` for every feature of the GeoJSON files under ``path``."""
    fc = spark.read.schema(FEATURES_SCHEMA).option("multiLine", True).json(path)
    return fc.select(F.inline("features")).select("properties", "geometry")


def read_gazetteer(spark: SparkSession, path: str, name: str = "ADMIN", code: str = "ISO_A3") -> DataFrame:
    """Countries from GeoJSON: ``admin, iso_a3, geometry, geometry_type``.

    Names keep case, accents and spaces exactly.  ``geometry_type`` is the
    geometry's ``type`` member (Polygon or MultiPolygon), null without a geometry.
    """
    feats = read_features(spark, path)
    return feats.select(
        F.col("properties")[name].alias("admin"),
        F.col("properties")[code].alias("iso_a3"),
        "geometry",
        F.get_json_object("geometry", "$.type").alias("geometry_type"),
    )


def _names_from_pairs(key, value):
    lang = F.when(key == "name", F.lit("native")).otherwise(F.substring_index(key, ":", -1))
    keep = ((key == "name") | key.startswith("name:")) & value.isNotNull() & (value != "")
    return lang, keep


def region_names(regions: DataFrame) -> DataFrame:
    """``(region_id, country_id, lang, name)`` for each name entry of a region's properties.

    ``lang`` is ``native`` for the key ``name`` and the suffix of ``name:<lang>``
    otherwise.  Empty and missing names give no row; other keys are ignored.
    """
    entries = regions.select("region_id", "country_id", F.inline("props"))
    lang, keep = _names_from_pairs(F.col("key"), F.col("value"))
    return entries.where(keep).select(
        "region_id", "country_id",
        F.when(F.col("key") == "name", F.lit("native"))
        .otherwise(F.expr("substring(key, 6)")).alias("lang"),
        F.col("value").alias("name"))


def read_region_names(spark: SparkSession, path: str) -> DataFrame:
    """Region names per language from GeoJSON features: ``(feature_id, lang, name)``."""
    feats = read_features(spark, path).withColumn("feature_id", F.monotonically_increasing_id())
    entries = feats.select("feature_id", F.explode("properties").alias("key", "value"))
    _, keep = _names_from_pairs(F.col("key"), F.col("value"))
    return entries.where(keep).select(
        "feature_id",
        F.when(F.col("key") == "name", F.lit("native")).otherwise(F.expr("substring(key, 6)")).alias("lang"),
        F.col("value").alias("name"))
