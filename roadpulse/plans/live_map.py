"""The whole way of a reading, as three streams that feed each other: replay, classification, road map.

The first stream sends the telemetry file batch by batch as keyed JSON records.
The second reads what was sent and publishes a prediction message for each
window once it has closed.  The third reads these messages and keeps every
sensor's newest label.  Each ends when it has drained its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.status import BLUE, status_colour
from roadpulse.functions.times import millis_text_to_time
from roadpulse.operators.windows import WINDOW_SECONDS
from roadpulse.plans.common import telemetry_lines
from roadpulse.plans.roads import merged_roads
from roadpulse.plans.streams import run_window_predictions
from roadpulse.session import scratch_path
from roadpulse.sources.topics import CLOSING_SENSOR, closing_message
from roadpulse.streaming import replay, status
from roadpulse.streaming.windows import await_all, newest_versions

START = "2026-01-01 00:00:00"
SECONDS_APART = 5
SENT_SCHEMA = "batch_no bigint, line_id bigint, msg_key string, traffic_volume int, msg_value string"
TOPIC_SCHEMA = "msg_key string, msg_value string, topic_partition int"


def sending_time(batch_no: Column, start: str = START, seconds: int = SECONDS_APART) -> Column:
    """When a send batch leaves, if one does every ``seconds``."""
    return F.timestamp_seconds(F.unix_timestamp(F.lit(start)) + batch_no * seconds)


def send_readings(spark: SparkSession, base: str, root: str, batches_per_trigger: int | None) -> str:
    """Replay the telemetry file into ``root`` and return the folder of sent records; invalid lines lie beside it."""
    replay.write_replay_units(telemetry_lines(spark, base), f"{root}/units")
    replay.run_replay(spark, f"{root}/units", f"{root}/sent", batches_per_trigger, sent_at=sending_time(F.col("batch_no")))
    last = spark.read.parquet(f"{root}/units").agg((F.max("batch_no") + 1 + -(-WINDOW_SECONDS // SECONDS_APART)).alias("batch_no"))
    closing = last.filter("batch_no is not null").select(
        "batch_no", F.lit(-1).cast("bigint").alias("line_id"), F.lit(CLOSING_SENSOR).alias("msg_key"),
        F.lit(None).cast("int").alias("traffic_volume"), closing_message(sending_time(F.col("batch_no"))).alias("msg_value"))
    closing.write.parquet(f"{root}/sent/records/trigger=closing")
    return f"{root}/sent/records"


def csv_replay_road_map(spark: SparkSession, base: str, batches_per_trigger: int | None = None) -> DataFrame:
    """Every road with the label and colour of its sensor's latest window, after a replay of the telemetry file."""
    root = scratch_path(spark, "live-map")
    sent = spark.readStream.schema(f"{SENT_SCHEMA}, trigger string").parquet(send_readings(spark, base, root, batches_per_trigger))
    landed = sent.select("msg_key", "msg_value", F.lit(0).alias("topic_partition"), F.col("line_id").alias("msg_offset"),
                         sending_time(F.col("batch_no")).alias("broker_time"))
    job = run_window_predictions(spark, base, watermark="0 seconds", landed=landed, root=f"{root}/windows", name="live-map")

    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{job.topic.folder}/batch=-1")      # there may be no prediction
    published = spark.readStream.schema(f"{TOPIC_SCHEMA}, batch bigint").parquet(job.topic.folder)
    closed = millis_text_to_time(F.get_json_object("msg_value", "$.window_end"))
    await_all([status.start_status_view(published.select(
        "msg_key", "msg_value", "topic_partition", F.col("batch").alias("msg_offset"), closed.alias("broker_time")), f"{root}/view")])
    latest = newest_versions(spark, f"{root}/view/sensors", status.SENSOR_SCHEMA, ["sensor_id"]).select(
        F.col("sensor_id").alias("id"), "window_end", "label")
    return merged_roads(spark, base).join(latest, "id", "left").select(
        "id", "name", "window_end", "label", F.coalesce(status_colour(F.col("label")), F.lit(BLUE)).alias("colour"))
