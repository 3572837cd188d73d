"""Window predictions and the prediction topic.

``window_predictions`` turns window matrices into prediction rows.  The other
functions read the landed prediction topic (``msg_key``, ``msg_value`` JSON,
``topic_partition``, ``msg_offset``, ``broker_time``): parsing, deduplication,
the newest status per sensor, partitioning and data checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.status import status_colour, status_text
from roadpulse.functions.times import (date_partition, epoch_millis_text, format_message_time,
                                       millis_text_to_time)
from roadpulse.operators.ordered import previous_row, time_bucket
from roadpulse.operators.readings import delay_seconds, distinct_records, json_object, variant_time
from roadpulse.operators.scoring import WindowModel, scale_features, score_column
from roadpulse.operators.windows import bad_feature_count

# ---------------------------------------------------------------- scoring windows


def scored_windows(matrices: DataFrame, model: WindowModel,
                   scaler: list[tuple[float, float]]) -> DataFrame:
    """Kept windows with no null or NaN feature, with class probabilities and label."""
    clean = matrices.filter(bad_feature_count(F.col("features")) == 0)
    scaled = clean.withColumn("scaled", scale_features(F.col("features"), scaler))
    return (scaled.withColumn("_score", score_column(model, F.col("scaled")))
            .select("*", "_score.p0", "_score.p1", "_score.p2", "_score.label")
            .drop("_score"))


def prediction_rows(scored: DataFrame) -> DataFrame:
    """Prediction message fields of scored windows."""
    return scored.select(
        "sensor_id",
        epoch_millis_text(F.col("window_end")).alias("window_end"),
        status_text(F.col("label")).alias("prediction"),
        "label",
        F.col("volume").cast("int").alias("volume"),
        format_message_time(F.col("last_time")).alias("timestamp"),
        "last_time")


MESSAGE_FIELDS = ["sensor_id", "window_end", "prediction", "label", "volume", "timestamp"]
FILE_MESSAGE_FIELDS = ["sensor_id", "window_end", "prediction", "label", "timestamp"]


def prediction_message(predictions: DataFrame, fields: list[str] = MESSAGE_FIELDS) -> Column:
    """JSON message text of a prediction row with the given fields (null fields written)."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- landed predictions

PREDICTION_FIELDS = ["sensor_id", "window_end", "prediction", "label", "volume", "timestamp"]
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def _as_text(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) != "VOID", F.try_variant_get(v, "$", "string"))


def _as_int(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).rlike(_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def parse_predictions(landed: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per landed prediction record that is one complete JSON object.

    Without ``dedupe`` landed copies are kept (they carry equal values, broker
    time and offset, so newest-record aggregates are unaffected); streams use this.
    """
    records = distinct_records(landed) if dedupe else landed
    # one-row generator: filters don't cross it, so each value is parsed once
    parsed = records.select("topic_partition", "msg_offset", "msg_key", "broker_time",
                            F.explode(F.array(json_object(F.col("msg_value"), PREDICTION_FIELDS))).alias("_j"))
    return parsed.filter(F.col("_j").isNotNull()).select(
        "topic_partition", "msg_offset", "msg_key", "broker_time",
        _as_text(F.col("_j.sensor_id")).alias("sensor_id"),
        _as_text(F.col("_j.window_end")).alias("window_end"),
        millis_text_to_time(_as_text(F.col("_j.window_end"))).alias("window_time"),
        _as_text(F.col("_j.prediction")).alias("prediction"),
        _as_int(F.col("_j.label")).alias("label"),
        _as_int(F.col("_j.volume")).alias("volume"),
        _as_text(F.col("_j.timestamp")).alias("timestamp"),
        variant_time(F.col("_j.timestamp")).alias("message_time"))


PARSED_COLUMNS = ["topic_partition", "msg_offset", "msg_key", "broker_time", "sensor_id",
                  "window_end", "window_time", "prediction", "label", "volume", "timestamp"]


def labelled(parsed: DataFrame) -> DataFrame:
    """Records with a non-empty sensor id and an integer label (label 0 counts)."""
    return parsed.filter((F.col("sensor_id") != "") & F.col("label").isNotNull())


def _newest_order() -> Column:
    return F.struct("broker_time", "msg_offset", "topic_partition")


def latest_status(parsed: DataFrame) -> DataFrame:
    """Newest labelled record of each sensor: latest broker time, then larger offset."""
    newest = F.max_by(F.struct("label", "prediction", "window_end", "broker_time"), _newest_order())
    return (labelled(parsed).groupBy("sensor_id").agg(newest.alias("_n"))
            .select("sensor_id", "_n.label", "_n.prediction", "_n.window_end", "_n.broker_time"))


def dedupe_predictions(parsed: DataFrame) -> DataFrame:
    """One record per (sensor_id, window_end), the newest kept, with the number of copies."""
    newest = F.max_by(F.struct("topic_partition", "msg_offset", "label", "window_time"),
                      _newest_order())
    return (parsed.filter((F.col("sensor_id") != "") & F.col("window_end").isNotNull())
            .groupBy("sensor_id", "window_end")
            .agg(newest.alias("_n"), F.count(F.lit(1)).alias("copies"))
            .select("sensor_id", "window_end", "_n.topic_partition", "_n.msg_offset",
                    "_n.label", "copies", "_n.window_time"))


def prediction_windows(parsed: DataFrame) -> DataFrame:
    """Deduplicated prediction windows with a label and an epoch-millisecond window end."""
    return (dedupe_predictions(parsed)
            .filter(F.col("label").isNotNull() & F.col("window_time").isNotNull()))


def status_texts(parsed: DataFrame) -> DataFrame:
    """Status text of each record's label (missing label read as -1)."""
    label = F.coalesce(F.col("label"), F.lit(-1))
    return parsed.select("topic_partition", "msg_offset", label.alias("label"),
                         status_text(label).alias("status"))


def status_colours(parsed: DataFrame) -> DataFrame:
    """Map colour of each record's label."""
    return parsed.select("topic_partition", "msg_offset", "label",
                         status_colour(F.col("label")).alias("colour"))


def text_mismatches(parsed: DataFrame) -> DataFrame:
    """Records whose status text is missing or differs from the text of their label."""
    expected = status_text(F.coalesce(F.col("label"), F.lit(-1)))
    return (parsed.withColumn("expected", expected)
            .filter(F.col("prediction").isNull() | (F.col("prediction") != F.col("expected")))
            .select("topic_partition", "msg_offset", "sensor_id", "label", "prediction", "expected"))


def partition_columns(parsed: DataFrame) -> DataFrame:
    """Year, month and day text of each record's message time (null when unusable)."""
    y, m, d = date_partition(F.col("message_time"))
    return parsed.select("topic_partition", "msg_offset", y.alias("y"), m.alias("m"), d.alias("d"))


def partition_counts(parsed: DataFrame) -> DataFrame:
    """Messages per date partition and label (-1 when missing)."""
    y, m, d = date_partition(F.col("message_time"))
    return (parsed.filter(F.col("message_time").isNotNull())
            .groupBy(y.alias("y"), m.alias("m"), d.alias("d"),
                     F.coalesce(F.col("label"), F.lit(-1)).alias("label"))
            .agg(F.count(F.lit(1)).alias("messages")))


def prediction_latency(parsed: DataFrame) -> DataFrame:
    """Per sensor: seconds from window end to landing, over all its messages."""
    delay = delay_seconds(F.col("broker_time"), F.col("window_time"))
    return (parsed.filter((F.col("sensor_id") != "") & F.col("window_time").isNotNull())
            .withColumn("_delay", delay)
            .groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("_delay").alias("min_delay_s"),
                 F.avg("_delay").alias("avg_delay_s"),
                 F.max("_delay").alias("max_delay_s")))


def label_transitions(windows: DataFrame, bucket_s: int = 86400) -> DataFrame:
    """Counts of label changes between consecutive prediction windows of a sensor."""
    with_prev = previous_row(windows, ["sensor_id"], ["window_time"],
                             time_bucket(F.col("window_time"), bucket_s), ["label"])
    return (with_prev.filter(F.col("prev_label").isNotNull())
            .groupBy("sensor_id", F.col("prev_label").alias("from_label"),
                     F.col("label").alias("to_label"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def hourly_label_mix(windows: DataFrame) -> DataFrame:
    """Prediction windows and distinct sensors per hour of window end and label."""
    return (windows.groupBy(F.date_trunc("hour", "window_time").alias("hour"), "label")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.countDistinct("sensor_id").alias("sensors")))


def sensor_window_trend(windows: DataFrame) -> DataFrame:
    """Per sensor and hour: the share of each label, and its change from the hour directly before."""
    names = {0: "free", 1: "normal", 2: "congested"}
    shares = [F.avg((F.col("label") == label).cast("double")).alias(f"{n}_share") for label, n in names.items()]
    hourly = (windows.groupBy("sensor_id", F.date_trunc("hour", "window_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("windows"), *shares))
    order = Window.partitionBy("sensor_id").orderBy("hour")       # one row per hour
    adjacent = F.lag("hour").over(order) == F.col("hour") - F.expr("INTERVAL 1 HOUR")
    return hourly.select("*", *[F.when(adjacent, F.col(f"{n}_share") - F.lag(f"{n}_share").over(order))
                                .alias(f"{n}_change") for n in names.values()])


def published_windows(parsed: DataFrame) -> DataFrame:
    """(sensor_id, window_end) of the windows with at least one message that carries a class."""
    return parsed.filter(F.col("label").isin(0, 1, 2)).select("sensor_id", "window_end").distinct()
