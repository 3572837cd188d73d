"""Live status views over the prediction topic read from its beginning.

Each sensor's newest labelled prediction (latest broker time, then larger
offset) is kept in Spark's state store; every micro-batch writes the sensors it
changed, and the road view joins them with the static merged roads.  The
newest batch's row of each key is the current view.  Progress lives in the
checkpoint, so a restarted view resumes from the last processed offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.status import status_colour
from roadpulse.operators import predictions as pr

SENSOR_SCHEMA = "sensor_id string, label int, prediction string, window_end string, broker_time timestamp"
ROAD_SCHEMA = "id string, label int, colour string"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(root))


def start_status_view(landed: DataFrame, root: str, roads: DataFrame | None = None,
                      trigger_seconds: int | None = None) -> StreamingQuery:
    """Start the newest-status view; with ``roads`` also keep each road's colour."""
    latest = pr.latest_status(pr.parse_predictions(landed, dedupe=False))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch, f"{root}/sensors", batch_id)
        if roads is not None:
            colours = (batch.join(roads.select("id"), F.col("sensor_id") == F.col("id"))
                       .select("id", "label", status_colour(F.col("label")).alias("colour")))
            _write_batch(colours, f"{root}/roads", batch_id)
        batch.unpersist()

    writer = (latest.writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/_checkpoints/status")
              .foreachBatch(write))
    writer = (writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds
              else writer.trigger(availableNow=True))
    return writer.start()
