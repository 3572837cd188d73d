"""Jobs over the date-partitioned prediction file output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import date_partition
from roadpulse.operators import predictions as pr
from roadpulse.plans.common import prediction_topic
from roadpulse.session import scratch_path
from roadpulse.sinks import files as fs
from roadpulse.sinks.rolling import MAX_BYTES, MAX_MINUTES, rolled_files, write_rolled_json
from roadpulse.sources.tables import PREDICTION_TOPIC
from roadpulse.sources.topics import stream_slices
from roadpulse.streaming.windows import await_all

READBACK_SCHEMA = ("topic_partition int, msg_offset bigint, sensor_id string, "
                   "window_end string, label int")


def _dated(landed: DataFrame, *more: str) -> DataFrame:
    """Complete messages of a landed prediction topic with their date and the columns ``more``."""
    y, m, d = date_partition(F.col("message_time"))
    return pr.parse_predictions(landed).select("topic_partition", "msg_offset", "sensor_id", "window_end", "label", *more,
                                               y.alias("y"), m.alias("m"), d.alias("d"))


def _dated_records(spark: SparkSession, base: str) -> DataFrame:
    return _dated(prediction_topic(spark, base))


def write_dated_predictions(records: DataFrame, root: str, files_per_partition: int = 1) -> None:
    """Write dated records partitioned by y, m, d; records without a date go to quarantine."""
    records = records.persist()
    records.filter(F.col("y").isNull()).write.mode("errorifexists").parquet(f"{root}/quarantine")
    dated = records.filter(F.col("y").isNotNull())
    if files_per_partition > 1:
        spread = F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.lit(files_per_partition))
        dated = dated.repartition(*fs.DATE_COLUMNS, spread)
    else:
        dated = dated.repartition(*fs.DATE_COLUMNS)
    (dated.write.mode("errorifexists").option("ignoreNullFields", "false")
     .partitionBy(*fs.DATE_COLUMNS).json(f"{root}/files"))
    records.unpersist()


def prediction_file_readback(spark: SparkSession, base: str) -> DataFrame:
    """Landed predictions written as date-partitioned JSON and read back, dates kept as text."""
    root = scratch_path(spark, "readback")
    write_dated_predictions(_dated_records(spark, base), root)
    return fs.read_partitioned_json(spark, f"{root}/files", READBACK_SCHEMA)


def prediction_file_compaction(spark: SparkSession, base: str, target_files: int = 1,
                               small_files: int = 4) -> DataFrame:
    """Rows and files per date partition after compacting a small-file prediction output.

    Fails if any partition's row count changed.
    """
    root = scratch_path(spark, "compaction-input")
    write_dated_predictions(_dated_records(spark, base), root, files_per_partition=small_files)
    before = fs.files_per_partition(spark, f"{root}/files", READBACK_SCHEMA).select(
        *fs.DATE_COLUMNS, F.col("rows").alias("rows_before")).persist()
    before.count()
    fs.compact_partitions(spark, f"{root}/files", READBACK_SCHEMA, target_files)
    after = fs.files_per_partition(spark, f"{root}/files", READBACK_SCHEMA)
    changed = (before.join(after, fs.DATE_COLUMNS, "full_outer")
               .filter(~F.col("rows_before").eqNullSafe(F.col("rows"))).count())
    if changed:
        raise RuntimeError(f"compaction changed the rows of {changed} partitions")
    return after.select(*fs.DATE_COLUMNS, "rows", "files")


def roll_prediction_files(landed: DataFrame, root: str, max_bytes: int = MAX_BYTES, minutes: int = MAX_MINUTES,
                          until_stopped: bool = False) -> StreamingQuery:
    """Start writing a stream of landed predictions to files below ``root`` that close by size and age.

    Messages without a date go to ``root/quarantine``.  With ``until_stopped``
    the job goes on and closes its files every ``minutes``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        records = _dated(batch, "prediction", "timestamp", "broker_time").persist()
        try:
            write_rolled_json(records.filter("y is not null"), f"{root}/files", batch_id, max_bytes, minutes)
            records.filter("y is null").write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        finally:
            records.unpersist()

    every = {"processingTime": f"{minutes} minutes"} if until_stopped else {"availableNow": True}
    return (landed.writeStream.trigger(**every).option("checkpointLocation", f"{root}/_checkpoint")
            .foreachBatch(write).start())


def prediction_file_rolling(spark: SparkSession, base: str, slice_minutes: int = 120) -> DataFrame:
    """Per day, the files of a prediction output whose files close by size and age, with their rows and bounds.

    The topic is streamed in the order of arrival, ``slice_minutes`` of broker time a trigger.
    """
    root = scratch_path(spark, "rolling")
    await_all([roll_prediction_files(stream_slices(spark, base, PREDICTION_TOPIC, slice_minutes), root)])
    return rolled_files(spark, f"{root}/files")
