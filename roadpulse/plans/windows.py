"""Jobs over per-sensor 28-second windows of the telemetry topic, and window scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.status import status_text
from roadpulse.functions.times import epoch_millis_text
from roadpulse.operators import predictions as pr
from roadpulse.operators import readings as rd
from roadpulse.operators import scoring as sc
from roadpulse.operators import telemetry_lines as tl
from roadpulse.operators import windows as win
from roadpulse.plans.common import (prediction_topic, scaler, telemetry_lines, telemetry_topic, topic_ranked,
                                    topic_windows, window_model)
from roadpulse.plans.sql_common import VALID_READINGS_CTE, WINDOW_END_TEXT
from roadpulse.session import scratch_path
from roadpulse.sinks.topic import TopicTarget, keyed, write_keyed
from roadpulse.sources import tables

log = logging.getLogger(__name__)


def _end_text(col: str = "window_end"):
    return epoch_millis_text(F.col(col)).alias("window_end")


def window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per sensor and window."""
    counts = win.window_counts(topic_windows(spark, base))
    return counts.select("sensor_id", _end_text(), "n_raw")


def window_collect(spark: SparkSession, base: str) -> DataFrame:
    """Every window's records in reading-time order."""
    return win.window_collect(win.ranked_windows(topic_windows(spark, base), newest=None))


def window_last(spark: SparkSession, base: str) -> DataFrame:
    """Newest record's volume and time per window."""
    return win.window_last(topic_ranked(spark, base))


def window_latest5(spark: SparkSession, base: str) -> DataFrame:
    """The five newest records of each window."""
    return win.window_latest5(topic_ranked(spark, base))


def window_pad_trim(spark: SparkSession, base: str) -> DataFrame:
    """Each kept window fixed to five ordered slots."""
    slots = win.pad_trim_slots(topic_ranked(spark, base))
    return slots.select("sensor_id", _end_text(), "slot", "n_raw", "topic_partition", "msg_offset")


def window_features(spark: SparkSession, base: str) -> DataFrame:
    """The 5x5 feature matrix of each kept window, one row per slot."""
    slots = win.pad_trim_slots(topic_ranked(spark, base))
    return slots.select("sensor_id", _end_text(), "slot", *win.feature_values())


def skipped_windows(spark: SparkSession, base: str) -> DataFrame:
    """Windows with one or two records."""
    return win.skipped_windows(topic_ranked(spark, base))


def sensor_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: skipped, padded, exact and trimmed windows."""
    return win.sensor_window_summary(win.window_counts(topic_windows(spark, base)))


def accident_windows(spark: SparkSession, base: str) -> DataFrame:
    """Windows with an accident report and their traffic."""
    return win.accident_windows(topic_windows(spark, base))


def window_scaling(spark: SparkSession, base: str) -> DataFrame:
    """Each kept window's slots standardised with the stored scaler."""
    params = scaler(spark, base)
    slots = win.pad_trim_slots(topic_ranked(spark, base))
    scaled = [((F.col(f).cast("double") - mean) / scale).alias(name)
              for f, (mean, scale), name in zip(
                  win.FEATURES, params, ["s_volume", "s_speed", "s_cars", "s_trucks", "s_bikes"])]
    return slots.select("sensor_id", _end_text(), "slot", *scaled)


def scaled_range(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest standardised value of each fully usable window."""
    matrices = win.window_matrices(topic_ranked(spark, base))
    clean = matrices.filter(win.bad_feature_count(F.col("features")) == 0)
    scaled = sc.scale_features(F.col("features"), scaler(spark, base))
    return clean.select("sensor_id", _end_text(), F.array_min(scaled).alias("min_value"),
                        F.array_max(scaled).alias("max_value"))


def scaler_fit(spark: SparkSession, base: str) -> DataFrame:
    """Standardisation parameters fitted on the valid readings."""
    return sc.fit_scaler(rd.valid_readings(telemetry_topic(spark, base)))


def scoring_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Kept windows that cannot be scored."""
    return win.scoring_rejects(win.window_matrices(topic_ranked(spark, base)))


def model_load_check(spark: SparkSession, base: str) -> DataFrame:
    """Shape and value-count check of every stored classifier parameter."""
    return sc.model_load_check(tables.read_table(spark, base, tables.MODEL_PARAMS))


def scored_topic_windows(spark: SparkSession, base: str,
                         seconds: int = win.WINDOW_SECONDS) -> DataFrame:
    """Scored kept windows of the telemetry topic."""
    model = window_model(spark, base)
    matrices = win.window_matrices(topic_ranked(spark, base, seconds))
    return pr.scored_windows(matrices, model, scaler(spark, base))


def gru_window_scores(spark: SparkSession, base: str) -> DataFrame:
    """Class probabilities and label of every scorable window."""
    scored = scored_topic_windows(spark, base)
    return scored.select("sensor_id", _end_text(), "p0", "p1", "p2", "label")


def window_label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Share of scored windows per predicted class."""
    per_label = scored_topic_windows(spark, base).groupBy("label").agg(
        F.count(F.lit(1)).alias("windows"))
    total = F.sum("windows").over(Window.partitionBy())
    return per_label.select("label", "windows", (F.col("windows") / total).alias("share"))


def raw_window_scores(spark: SparkSession, base: str) -> DataFrame:
    """Windows scored as they are: -1 unless exactly five records."""
    ranked = topic_ranked(spark, base)
    counts = ranked.filter(F.col("rank_from_newest") == 1).select(
        "sensor_id", "window_start", "window_end", "n_raw")
    exact = win.window_matrices(ranked.filter(F.col("n_raw") == win.SLOTS), min_rows=win.SLOTS)
    labels = pr.scored_windows(exact, window_model(spark, base), scaler(spark, base)).select(
        "sensor_id", "window_start", F.col("label").alias("_label"))
    joined = counts.join(labels, ["sensor_id", "window_start"], "left")
    label = F.when(F.col("n_raw") != win.SLOTS, F.lit(-1)).otherwise(F.col("_label"))
    return joined.select("sensor_id", _end_text(), "n_raw", label.cast("int").alias("label"))


def window_predictions(spark: SparkSession, base: str,
                       seconds: int = win.WINDOW_SECONDS) -> DataFrame:
    """Prediction message fields of every scorable window of the telemetry topic."""
    return pr.prediction_rows(scored_topic_windows(spark, base, seconds)).drop("last_time")


def prediction_message_json(spark: SparkSession, base: str) -> DataFrame:
    """The JSON message text of every window prediction."""
    rows = pr.prediction_rows(scored_topic_windows(spark, base))
    return rows.select("sensor_id", "window_end", pr.prediction_message(rows).alias("msg"))


def telemetry_csv_window_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Backfill: windows of CSV readings by source time, scored end to end."""
    shaped = tl.shape_readings(tl.valid_lines(telemetry_lines(spark, base)))
    ranked = win.ranked_windows(win.windowed_readings(tl.csv_window_rows(shaped)))
    matrices = win.window_matrices(ranked)
    scored = pr.scored_windows(matrices, window_model(spark, base), scaler(spark, base))
    return scored.select("sensor_id", _end_text(), F.col("n_raw").alias("n_rows"), "label",
                         status_text(F.col("label")).alias("prediction"),
                         F.col("volume").cast("int").alias("volume"))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each hour's readings have moved from the stored standardisation."""
    readings = rd.valid_readings(telemetry_topic(spark, base))
    return sc.feature_drift(readings, tables.read_table(spark, base, tables.SCALER_PARAMS))


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Labels of every scored window under the stored and a retrained classifier.

    A missing or malformed parameter of either ends the job before it scores;
    the number of windows per pair of labels is logged.
    """
    candidate = sc.load_window_model(spark, tables.read_table(spark, base, tables.CANDIDATE_PARAMS))
    stored = window_model(spark, base)
    known = scaler(spark, base)
    windows = pr.scored_windows(win.window_matrices(topic_ranked(spark, base)), stored, known)
    both = windows.withColumn("candidate", sc.score_column(candidate, sc.scale_features(F.col("features"), known)))
    compared = both.select(
        "sensor_id", _end_text(), F.col("label").alias("stored_label"), F.col("candidate.label").alias("candidate_label"),
        F.greatest("p0", "p1", "p2").alias("stored_p"),
        F.greatest("candidate.p0", "candidate.p1", "candidate.p2").alias("candidate_p"))
    path = scratch_path(spark, "model-comparison")
    compared.write.parquet(path)
    compared = spark.read.parquet(path)
    for pair in compared.groupBy("stored_label", "candidate_label").count().collect():
        log.info("stored %s, candidate %s: %s windows", *pair)
    return compared


def prediction_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Messages of the windows whose prediction never reached the topic, also written in the topic's form."""
    due = window_predictions(spark, base)
    published = pr.published_windows(pr.parse_predictions(prediction_topic(spark, base)))
    path = scratch_path(spark, "backfill")
    due.join(published, ["sensor_id", "window_end"], "left_anti").select(*pr.MESSAGE_FIELDS).write.parquet(path)
    missing = spark.read.parquet(path)
    messages = missing.withColumn("msg", pr.prediction_message(missing))
    write_keyed(keyed(messages, "sensor_id", "msg"), TopicTarget(folder=f"{path}-topic"))
    return missing


def late_record_effect(spark: SparkSession, base: str, allowance_s: float = 30.0) -> DataFrame:
    """Windows whose label differs without the records that landed later than the allowance."""
    model, known = window_model(spark, base), scaler(spark, base)
    path = scratch_path(spark, "late-records")
    late = rd.delay_seconds(F.col("broker_time"), F.col("reading_time")) > allowance_s
    (rd.valid_readings(telemetry_topic(spark, base), dedupe=False)
     .select("sensor_id", "reading_time", "topic_partition", "msg_offset", *win.FEATURES, late.alias("late"))
     .write.parquet(f"{path}/readings"))                                 # parsed once
    all_records = win.windowed_readings(spark.read.parquet(f"{path}/readings"))
    key = ["sensor_id", "window_start"]
    touched = all_records.filter("late").select(key).distinct()          # other windows can't differ
    all_records.join(touched, key, "left_semi").write.parquet(f"{path}/windows")
    all_records = spark.read.parquet(f"{path}/windows")
    counts = all_records.groupBy("sensor_id", "window_start", "window_end").agg(
        F.count_if(~F.col("late")).alias("on_time_records"), F.count_if("late").alias("late_records"))

    def labels(records: DataFrame, name: str) -> DataFrame:
        scored = pr.scored_windows(win.window_matrices(win.ranked_windows(records)), model, known)
        return scored.select("sensor_id", "window_start", F.col("label").alias(name))

    joined = (counts.join(labels(all_records.filter(~F.col("late")), "on_time_label"), key, "left")
              .join(labels(all_records, "full_label"), key, "left"))
    return joined.filter(~F.col("on_time_label").eqNullSafe(F.col("full_label"))).select(
        "sensor_id", _end_text(), "on_time_label", "full_label", "on_time_records", "late_records")


# DuckDB statements stating what the jobs above return; tests compare each with its job.

WINDOW_COUNTS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT sensor_id, {WINDOW_END_TEXT} AS window_end, count(*) AS n_raw FROM win GROUP BY sensor_id, ws
"""
WINDOW_LAST_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT sensor_id, {WINDOW_END_TEXT} AS window_end, traffic_volume AS last_volume,
       strftime(reading_time, '%d/%m/%Y %H:%M:%S') AS last_time
FROM counted WHERE rk = 1
"""
WINDOW_LATEST5_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT sensor_id, {WINDOW_END_TEXT} AS window_end, CAST(rk AS INTEGER) AS rank_from_newest,
       topic_partition, msg_offset
FROM counted WHERE rk <= 5
"""
# Slot s (1..5) of a kept window holds the record ranked from the newest
# max(least(n,5) - s + 1, 1): the oldest of the newest five first, the newest repeated.
WINDOW_PAD_TRIM_SQL = f"""
WITH {VALID_READINGS_CTE}, slots AS (SELECT unnest(range(1, 6)) AS slot)
SELECT c.sensor_id, {WINDOW_END_TEXT} AS window_end, CAST(s.slot AS INTEGER) AS slot, c.n_raw,
       c.topic_partition, c.msg_offset
FROM counted c JOIN slots s ON c.rk = greatest(least(c.n_raw, 5) - s.slot + 1, 1)
WHERE c.n_raw >= 3
"""
SKIPPED_WINDOWS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT sensor_id, {WINDOW_END_TEXT} AS window_end, count(*) AS n_raw
FROM win GROUP BY sensor_id, ws HAVING count(*) < 3
"""
SENSOR_WINDOW_SUMMARY_SQL = f"""
WITH {VALID_READINGS_CTE}, wc AS (SELECT sensor_id, ws, count(*) AS n FROM win GROUP BY ALL)
SELECT sensor_id, CAST(sum(n) AS BIGINT) AS records, count(*) AS windows,
       count(*) FILTER (WHERE n < 3) AS skipped, count(*) FILTER (WHERE n BETWEEN 3 AND 4) AS padded,
       count(*) FILTER (WHERE n = 5) AS exact, count(*) FILTER (WHERE n > 5) AS trimmed
FROM wc GROUP BY sensor_id
"""
ACCIDENT_WINDOWS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT sensor_id, {WINDOW_END_TEXT} AS window_end, count(*) AS records,
       count(*) FILTER (WHERE accident_reported) AS accident_records,
       max(traffic_volume) AS max_volume,
       min(avg_vehicle_speed) FILTER (WHERE NOT isnan(avg_vehicle_speed)) AS min_speed
FROM win GROUP BY sensor_id, ws HAVING count(*) FILTER (WHERE accident_reported) > 0
"""
SCALER_FIT_SQL = f"""
WITH {VALID_READINGS_CTE}, f AS (
  SELECT 0 AS feature_pos, 'traffic_volume' AS feature, CAST(traffic_volume AS DOUBLE) AS x FROM valid
  UNION ALL SELECT 1, 'avg_vehicle_speed', avg_vehicle_speed FROM valid
  UNION ALL SELECT 2, 'vehicle_count_cars', CAST(cars AS DOUBLE) FROM valid
  UNION ALL SELECT 3, 'vehicle_count_trucks', CAST(trucks AS DOUBLE) FROM valid
  UNION ALL SELECT 4, 'vehicle_count_bikes', CAST(bikes AS DOUBLE) FROM valid)
SELECT CAST(feature_pos AS INTEGER) AS feature_pos, feature, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM f WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY feature_pos, feature
"""
