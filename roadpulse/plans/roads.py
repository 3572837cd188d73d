"""Jobs over road features and the road-status map."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import predictions as pr
from roadpulse.operators import roads as rs
from roadpulse.plans.common import road_features
from roadpulse.plans.predictions import parsed_predictions
from roadpulse.plans.sql_common import PREDICTIONS_CTE, ROADS_CTE
from roadpulse.session import scratch_path
from roadpulse.sources.geojson import read_road_features, write_features

log = logging.getLogger(__name__)


def parsed_features(spark: SparkSession, base: str) -> DataFrame:
    return rs.parse_features(road_features(spark, base))


def merged_roads(spark: SparkSession, base: str) -> DataFrame:
    return rs.dissolve_roads(parsed_features(spark, base))


def road_feature_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every feature with its geometry parsed by type."""
    return parsed_features(spark, base).drop("lines")


def road_dissolve(spark: SparkSession, base: str) -> DataFrame:
    """Segments merged into roads by exact name."""
    return merged_roads(spark, base).drop("first_feature")


def road_geometry_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each road's lines in feature order."""
    parsed = parsed_features(spark, base)
    return rs.road_lines(parsed, rs.dissolve_roads(parsed)).drop("line")


def road_extent(spark: SparkSession, base: str) -> DataFrame:
    """Bounding box of all road lines."""
    return rs.road_extent(parsed_features(spark, base))


def road_labels(spark: SparkSession, base: str) -> DataFrame:
    """Popup text per road."""
    return rs.road_labels(merged_roads(spark, base))


def road_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Road names that differ only by case, white space or Unicode form."""
    return rs.road_name_variants(parsed_features(spark, base))


def road_status(spark: SparkSession, base: str) -> DataFrame:
    """Colour of each road with a sensor prediction."""
    latest = pr.latest_status(parsed_predictions(spark, base))
    return rs.road_status(latest, merged_roads(spark, base))


def road_status_map(spark: SparkSession, base: str) -> DataFrame:
    """Every road coloured by its sensor's newest labelled prediction.

    The map is stored once in a new folder under the shared one; the number of
    sensors without a road is taken from the same pass and logged.  If the road
    features can't be read, the map is empty.
    """
    unmatched, stored = Observation("unmatched"), scratch_path(spark, "road-map")
    latest = pr.latest_status(parsed_predictions(spark, base))
    rs.road_map(latest, merged_roads(spark, base), unmatched).write.parquet(stored)
    log.info("%d sensors have no road", unmatched.get["sensors"])
    return spark.read.parquet(stored)


def road_map_layer(spark: SparkSession, base: str, geojson: str, out: str | None = None, files: int | None = None) -> DataFrame:
    """The segments of a GeoJSON file merged into coloured roads, also written as a GeoJSON layer to ``out``."""
    parsed = rs.parse_features(read_road_features(spark, geojson))
    layer = rs.road_layer(parsed, rs.dissolve_roads(parsed), pr.latest_status(parsed_predictions(spark, base)))
    path = scratch_path(spark, "road-layer")
    layer.write.parquet(path)
    layer = spark.read.parquet(path)
    properties = F.struct("name", "id", "total_length", "label", "colour").alias("properties")
    geometry = F.struct(F.lit("MultiLineString").alias("type"), "coordinates").alias("geometry")
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"), properties, geometry), {"ignoreNullFields": "false"})
    write_features(layer, F.col("ordinal"), feature, out or scratch_path(spark, "road-layer-geojson"), files)
    return layer.drop("ordinal")


def unmatched_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Sensors whose id matches no road."""
    return rs.unmatched_sensors(parsed_predictions(spark, base), merged_roads(spark, base))


def road_status_history(spark: SparkSession, base: str) -> DataFrame:
    """From when to when each road showed which status."""
    return rs.road_status_history(pr.labelled(parsed_predictions(spark, base)), merged_roads(spark, base))


def road_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Labelled predictions per road and label."""
    labelled = pr.labelled(parsed_predictions(spark, base))
    return rs.road_label_counts(labelled, merged_roads(spark, base))


def road_congestion_ranking(spark: SparkSession, base: str) -> DataFrame:
    """The ten roads most often predicted congested."""
    windows = pr.prediction_windows(parsed_predictions(spark, base))
    return rs.road_congestion_ranking(windows, merged_roads(spark, base))


# DuckDB statements stating what the jobs above return; tests compare each with its job.

ROAD_DISSOLVE_SQL = f"""
WITH {ROADS_CTE}, lines AS (
  SELECT name,
         CASE gtype WHEN 'LineString' THEN 1
                    WHEN 'MultiLineString' THEN json_array_length(coords) ELSE 0 END AS nl,
         CASE gtype WHEN 'LineString' THEN json_array_length(coords)
                    WHEN 'MultiLineString' THEN (SELECT sum(json_array_length(x))
                                                 FROM unnest(CAST(json(coords) AS JSON[])) t(x))
                    ELSE 0 END AS np
  FROM named)
SELECT 'LOC_' || CAST(ordinal AS VARCHAR) AS id, CAST(ordinal AS BIGINT) AS ordinal, i.name,
       i.total_length, i.n_features, CAST(sum(l.nl) AS BIGINT) AS n_lines,
       CAST(sum(l.np) AS BIGINT) AS n_points
FROM ids i JOIN lines l USING (name) GROUP BY ALL
"""
ROAD_STATUS_SQL = f"""
WITH {ROADS_CTE}, {PREDICTIONS_CTE}, latest AS (
  SELECT sensor_id, label FROM pred WHERE sensor_id <> '' AND label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY broker_time DESC, msg_offset DESC) = 1)
SELECT 'LOC_' || CAST(ordinal AS VARCHAR) AS id, name, label,
       CASE label WHEN 0 THEN '#00FF00' WHEN 1 THEN '#FFA500' WHEN 2 THEN '#FF0000'
            ELSE '#0000FF' END AS colour
FROM ids JOIN latest ON latest.sensor_id = 'LOC_' || CAST(ordinal AS VARCHAR)
"""
UNMATCHED_SENSORS_SQL = f"""
WITH {ROADS_CTE}, {PREDICTIONS_CTE}
SELECT sensor_id, count(*) AS messages FROM pred
WHERE sensor_id <> '' AND sensor_id NOT IN (SELECT 'LOC_' || CAST(ordinal AS VARCHAR) FROM ids)
GROUP BY sensor_id
"""
