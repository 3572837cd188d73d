"""Jobs over the landed prediction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import predictions as pr
from roadpulse.plans.common import prediction_topic
from roadpulse.plans.sql_common import PREDICTIONS_CTE, PREDICTION_WINDOWS_CTE


def parsed_predictions(spark: SparkSession, base: str) -> DataFrame:
    return pr.parse_predictions(prediction_topic(spark, base))


def prediction_message_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every complete prediction message, parsed."""
    return parsed_predictions(spark, base).select(*pr.PARSED_COLUMNS)


def prediction_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One message per sensor and window, the newest kept."""
    return pr.dedupe_predictions(parsed_predictions(spark, base)).drop("window_time")


def latest_sensor_status(spark: SparkSession, base: str) -> DataFrame:
    """Newest labelled prediction of each sensor."""
    return pr.latest_status(parsed_predictions(spark, base))


def status_text(spark: SparkSession, base: str) -> DataFrame:
    """Status text of each message's label."""
    return pr.status_texts(parsed_predictions(spark, base))


def status_colour(spark: SparkSession, base: str) -> DataFrame:
    """Map colour of each message's label."""
    return pr.status_colours(parsed_predictions(spark, base))


def prediction_text_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose status text disagrees with their label."""
    return pr.text_mismatches(parsed_predictions(spark, base))


def prediction_partition_columns(spark: SparkSession, base: str) -> DataFrame:
    """Date partition text of each message."""
    return pr.partition_columns(parsed_predictions(spark, base))


def prediction_partition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per date partition and label."""
    return pr.partition_counts(parsed_predictions(spark, base))


def prediction_latency(spark: SparkSession, base: str) -> DataFrame:
    """Delay from window end to landing, per sensor."""
    return pr.prediction_latency(parsed_predictions(spark, base))


def label_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Label changes between consecutive windows of each sensor."""
    return pr.label_transitions(pr.prediction_windows(parsed_predictions(spark, base)))


def hourly_label_mix(spark: SparkSession, base: str) -> DataFrame:
    """Congestion mix per hour of window end."""
    return pr.hourly_label_mix(pr.prediction_windows(parsed_predictions(spark, base)))


def sensor_window_trend(spark: SparkSession, base: str) -> DataFrame:
    """How the shares of each sensor's predicted labels move from hour to hour."""
    return pr.sensor_window_trend(pr.prediction_windows(parsed_predictions(spark, base)))


# DuckDB statements stating what the jobs above return; tests compare each with its job.

LATEST_SENSOR_STATUS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT sensor_id, label, prediction, window_end, broker_time FROM pred
WHERE sensor_id <> '' AND label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY broker_time DESC, msg_offset DESC) = 1
"""
PREDICTION_DEDUPE_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT sensor_id, window_end, topic_partition, msg_offset, label,
       count(*) OVER (PARTITION BY sensor_id, window_end) AS copies
FROM pred WHERE sensor_id <> '' AND window_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, window_end ORDER BY broker_time DESC, msg_offset DESC) = 1
"""
STATUS_TEXT_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT topic_partition, msg_offset, coalesce(label, -1) AS label,
       CASE coalesce(label, -1) WHEN 0 THEN 'Thông thoáng' WHEN 1 THEN 'Bình thường'
            WHEN 2 THEN 'TẮC NGHẼN' ELSE 'Unknown' END AS status
FROM pred
"""
STATUS_COLOUR_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT topic_partition, msg_offset, label,
       CASE label WHEN 0 THEN '#00FF00' WHEN 1 THEN '#FFA500' WHEN 2 THEN '#FF0000'
            ELSE '#0000FF' END AS colour
FROM pred
"""
LABEL_TRANSITIONS_SQL = f"""
WITH {PREDICTION_WINDOWS_CTE}, t AS (
  SELECT sensor_id, lag(label) OVER (PARTITION BY sensor_id ORDER BY wt) AS from_label, label AS to_label FROM pwk)
SELECT sensor_id, from_label, to_label, count(*) AS transitions FROM t
WHERE from_label IS NOT NULL GROUP BY ALL
"""
HOURLY_LABEL_MIX_SQL = f"""
WITH {PREDICTION_WINDOWS_CTE}
SELECT date_trunc('hour', wt) AS hour, label, count(*) AS windows, count(DISTINCT sensor_id) AS sensors
FROM pwk GROUP BY ALL
"""
