"""GeoJSON feature collections, read as rows and written from rows."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.ordered import running_total
from roadpulse.sources.tables import ROAD_FEATURES, SCHEMAS

log = logging.getLogger(__name__)

FEATURES = ("array<struct<properties:struct<name:string,length:double>,"
            "geometry:struct<type:string,coordinates:string>>>")
# Lines of a collection that is written with whole features on each line.
OPENING = r'^\s*\{.*"features"\s*:\s*\[\s*$'
WHOLE = r'^\s*,?\s*\{\s*"type"\s*:\s*"Feature"\s*,.*\}\s*,?\s*$'
CLOSING = r'^\s*\]\s*\}\s*$'


def read_road_features(spark: SparkSession, path: str) -> DataFrame:
    """The road features of a collection in file order, coordinates as JSON text.

    A collection with whole features on each line, as most tools write it, is
    read by many tasks; it may be a folder of parts that make up the document in
    the order of their names.  Any other is one JSON document that one task reads.
    If there is none, that is logged and there are no features.
    """
    try:
        text = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as e:
        log.warning("%s can't be read: %s", path, e.getCondition())
        return spark.createDataFrame([], SCHEMAS[ROAD_FEATURES])
    value = F.col("value")
    kinds = [value.rlike(OPENING), value.rlike(CLOSING), value.rlike(WHOLE) | value.rlike(r"^\s*$")]
    opening, closing, rest, lines = text.agg(*map(F.count_if, kinds), F.count(F.lit(1))).first()
    if (opening, closing, rest) != (1, 1, lines - 2):
        collection = spark.read.schema(f"features {FEATURES}").option("multiLine", True).json(path)
        return collection.select(F.posexplode("features").alias("place", "feature")).select(
            F.col("place").cast("bigint").alias("feature_no"), "feature.properties", "feature.geometry")
    found = F.from_json(F.concat(F.lit("["), F.regexp_replace(value, r"^\s*,|,\s*$", ""), F.lit("]")), FEATURES)
    features = text.select(value, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                           F.monotonically_increasing_id().alias("line")).filter(value.rlike(WHOLE)).select(
        "file_path", "block", "line", F.posexplode(found).alias("place", "feature"))
    numbered = running_total(features, [], ["file_path", "block", "line", "place"], F.struct("file_path", "block"),
                             F.lit(1).cast("bigint"), "number")
    return numbered.select((F.col("number") - 1).alias("feature_no"), "feature.properties", "feature.geometry")


def write_features(features: DataFrame, order: Column, feature: Column, path: str, files: int | None = None) -> None:
    """Write the JSON texts ``feature`` in ``order`` as one feature collection.

    Its parts are written by many tasks and make up the document when joined in
    the order of their names; ``files`` limits their number.
    """
    body = features.select(F.lit(1).alias("part"), order.cast("bigint").alias("place"), feature.alias("text"))
    first = body.agg(F.min("place")).first()[0]
    comma = F.when(F.col("place") == F.lit(first), "").otherwise(",")
    edges = features.sparkSession.createDataFrame(
        [(0, 0, '{"type":"FeatureCollection","features":['), (2, 0, "]}")], "part int, place bigint, text string")
    whole = body.withColumn("text", F.concat(comma, "text")).union(edges).orderBy("part", "place")
    (whole.coalesce(files) if files else whole).select("text").write.text(path)
