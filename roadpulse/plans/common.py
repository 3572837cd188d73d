"""Loaders shared by the jobs: landed tables, the checked model and the scaler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import readings as rd
from roadpulse.operators import windows as win
from roadpulse.operators.scoring import WindowModel, load_window_model, read_scaler
from roadpulse.sources import tables


def telemetry_lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, tables.TELEMETRY_LINES)


def telemetry_topic(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, tables.TELEMETRY_TOPIC)


def prediction_topic(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, tables.PREDICTION_TOPIC)


def road_features(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table_if_there(spark, base, tables.ROAD_FEATURES)


def window_model(spark: SparkSession, base: str) -> WindowModel:
    return load_window_model(spark, tables.read_table(spark, base, tables.MODEL_PARAMS))


def scaler(spark: SparkSession, base: str) -> list[tuple[float, float]]:
    return read_scaler(tables.read_table(spark, base, tables.SCALER_PARAMS))


def topic_windows(spark: SparkSession, base: str, seconds: int = win.WINDOW_SECONDS) -> DataFrame:
    """Valid telemetry records with their window, one row per record, clustered by window."""
    readings = rd.valid_readings(telemetry_topic(spark, base), dedupe=False)
    return win.windowed_readings(readings, seconds)


def topic_ranked(spark: SparkSession, base: str, seconds: int = win.WINDOW_SECONDS) -> DataFrame:
    return win.ranked_windows(topic_windows(spark, base, seconds))
