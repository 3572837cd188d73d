"""Landed tables: one Parquet file or folder per table under a base folder."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TELEMETRY_LINES = "reading_rows"
TELEMETRY_TOPIC = "reading_messages"
PREDICTION_TOPIC = "prediction_messages"
ROAD_FEATURES = "road_features"
MODEL_PARAMS = "model_params"
CANDIDATE_PARAMS = "candidate_params"
SCALER_PARAMS = "scaler_params"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table as a batch DataFrame."""
    return spark.read.parquet(table_path(base, name))


LINE_FIELDS = ["timestamp", "location_id", "traffic_volume", "avg_vehicle_speed", "vehicle_count_cars",
               "vehicle_count_trucks", "vehicle_count_bikes", "weather_condition", "temperature", "humidity",
               "accident_reported", "signal_status"]
SCHEMAS = {
    TELEMETRY_LINES: "line_id bigint, file_name string, " + ", ".join(f"`{f}` string" for f in LINE_FIELDS),
    ROAD_FEATURES: "feature_no bigint, properties struct<name:string,length:double>, "
                   "geometry struct<type:string,coordinates:string>",
}


def read_table_if_there(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of SCHEMAS; if it can't be read, that is logged and the table is empty."""
    try:
        return read_table(spark, base, name)
    except AnalysisException as e:
        log.warning("%s can't be read: %s", table_path(base, name), e.getCondition())
        return spark.createDataFrame([], SCHEMAS[name])


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Telemetry CSV files (with a header) as text columns and their file's name, nothing trimmed or converted.

    Quoted values may hold commas, quotes and line breaks.  Missing files give no rows.
    """
    schema = ", ".join(f"`{f}` string" for f in LINE_FIELDS)
    try:
        lines = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
                 .option("emptyValue", "").option("nullValue", "\u0000").csv(path))
    except AnalysisException as e:
        log.warning("%s can't be read: %s", path, e.getCondition())
        return spark.createDataFrame([], f"file_name string, {schema}")
    return lines.select(F.col("_metadata.file_name").alias("file_name"), *LINE_FIELDS)


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a file stream: each new file of the table is new input.

    A table may be a single Parquet file or a folder of them.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, file = path.rsplit("/", 1)
    return reader.option("basePath", folder).parquet(f"{folder}/{file[:-1]}[{file[-1]}]")   # a pattern for this name only
