"""Replay of the time-sorted telemetry file as a stream of send batches.

The send batches (runs of lines with identical time text, in time order) are
written once as a unit table, range-partitioned and sorted by ``batch_no`` so
that each file holds a contiguous run of batches and its footer statistics
bound them.  A ``rate-micro-batch`` stream then hands out batch numbers in
order, a fixed count per trigger, and every trigger reads exactly its range of
batches (a pushed-down range filter, so files outside it are skipped).  The
replay ends at the first trigger whose range holds no lines.  The stream's
checkpoint records which batches were delivered, so a restarted replay resumes
after the last committed trigger; a retried trigger overwrites its own output.

Pacing is a parameter: one unit per trigger at a fixed interval replays the
file as the sender would.  A replay without a pace takes as many units per
trigger as hold about ``LINES_PER_TRIGGER`` lines, so the number of triggers
follows from the size of the file and not from how finely its times are cut.  Valid lines become keyed reading records; invalid lines are
quarantined with the first failing column.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import telemetry_lines as tl


LINES_PER_TRIGGER = 2_000_000


def write_replay_units(lines: DataFrame, units_root: str) -> None:
    """Write every timed line with its send batch number, clustered by batch."""
    batches = tl.replay_batches(lines).drop("reading_time", "batch_text", "batch_size")
    (batches.repartitionByRange("batch_no").sortWithinPartitions("batch_no", "line_id")
     .write.mode("errorifexists").parquet(units_root))


def units_at_full_speed(spark: SparkSession, units_root: str) -> int:
    """The number of send batches that hold LINES_PER_TRIGGER lines on average."""
    lines, last = spark.read.parquet(units_root).agg(F.count(F.lit(1)), F.max("batch_no")).first()
    return max(1, LINES_PER_TRIGGER * (last + 1) // lines) if lines else 1


def _records_and_rejects(units: DataFrame, sent_at: Column | None) -> tuple[DataFrame, DataFrame]:
    converted = tl.convert_lines(units)
    shaped = tl.stamp_sent_time(tl.shape_readings(converted.filter(F.col("reason").isNull()),
                                                  keep=("batch_no",)), sent_at)
    records = shaped.select("batch_no", "line_id", F.col("sensor_id").alias("msg_key"),
                            "traffic_volume", F.to_json(tl.reading_record(shaped)).alias("msg_value"))
    rejects = converted.filter(F.col("reason").isNotNull()).select("batch_no", "line_id", "file_name", "reason")
    return records, rejects


def start_replay(spark: SparkSession, units_root: str, out_root: str,
                 units_per_trigger: int = 1, trigger_seconds: int | None = None,
                 sent_at: Column | None = None) -> tuple[StreamingQuery, dict]:
    """Start the replay; records go to ``out_root/records``, rejects to ``out_root/rejects``.

    Records carry the job's clock as their sending time, or ``sent_at``, which may
    use ``batch_no``.

    Returns the query and a progress dict whose ``done`` turns true at the
    first trigger past the last send batch.
    """
    progress = {"done": False, "delivered": -1}
    ticks = (spark.readStream.format("rate-micro-batch")
             .option("rowsPerBatch", units_per_trigger).option("numPartitions", 1).load())

    def deliver(tick: DataFrame, trigger_id: int) -> None:
        if progress["done"]:
            return
        lo, hi = tick.agg(F.min("value"), F.max("value")).first()
        units = spark.read.parquet(units_root).filter(F.col("batch_no").between(lo, hi))
        if units.isEmpty():
            progress["done"] = True
            return
        records, rejects = _records_and_rejects(units, sent_at)
        for name, out in (("records", records), ("rejects", rejects)):
            (out.sortWithinPartitions("batch_no", "line_id").write.mode("overwrite")
             .parquet(f"{out_root}/{name}/trigger={trigger_id}"))
        progress["delivered"] = hi

    writer = (ticks.writeStream.foreachBatch(deliver)
              .option("checkpointLocation", f"{out_root}/_checkpoints/replay"))
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start(), progress


def run_replay(spark: SparkSession, units_root: str, out_root: str,
               units_per_trigger: int | None = None, trigger_seconds: int | None = None,
               sent_at: Column | None = None) -> None:
    """Replay every send batch, at full speed unless ``units_per_trigger`` is given, then stop the stream."""
    units_per_trigger = units_per_trigger or units_at_full_speed(spark, units_root)
    query, progress = start_replay(spark, units_root, out_root, units_per_trigger,
                                   trigger_seconds, sent_at)
    try:
        while not progress["done"]:
            if query.exception() is not None:
                raise query.exception()
            if not query.isActive:
                raise RuntimeError("replay stream stopped before the last send batch")
            time.sleep(0.2)
    finally:
        query.stop()
