"""Date-partitioned JSON files that are closed by size and age.

A micro-batch's files are complete as soon as it has ended, so no file stays open
longer than the interval between triggers.  Within a micro-batch, each day's
records are cut into files by the time of their arrival and by their size: a file
takes records of one stretch of ``minutes`` and ends with the record that takes it
to ``max_bytes``.  Every file lies in a folder of its own below its day, named by
stretch, part and micro-batch, so a micro-batch that is tried again replaces its
own files and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.ordered import running_total, time_bucket
from roadpulse.sinks.files import BATCH_COLUMN, DATE_COLUMNS, read_partitioned_json

MAX_BYTES = 128 << 20
MAX_MINUTES = 15
ARRIVAL_ORDER = ["broker_time", "topic_partition", "msg_offset"]
WRITTEN_AS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_rolled_json(records: DataFrame, root: str, batch_id: int, max_bytes: int = MAX_BYTES, minutes: int = MAX_MINUTES) -> None:
    """Write a micro-batch of records with y, m, d and the columns of ARRIVAL_ORDER as rolled files.

    A file is larger than ``max_bytes`` by less than one record.
    """
    fields = [c for c in records.columns if c not in DATE_COLUMNS]
    stretch = F.date_format(F.window("broker_time", f"{minutes} minutes")["start"], "yyyyMMddHHmm")
    size = F.octet_length(F.to_json(F.struct(*fields), WRITTEN_AS)) + 1
    keys = [*DATE_COLUMNS, "stretch"]
    placed = running_total(records.withColumn("stretch", stretch), keys, ARRIVAL_ORDER, time_bucket(F.col("broker_time"), 1),
                           size.cast("bigint"), "bytes_before", include_current=False)
    folders = [*keys, "part", BATCH_COLUMN]
    numbered = placed.withColumn("part", F.floor(F.col("bytes_before") / max_bytes)).withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
    (numbered.drop("bytes_before").repartition(*folders).write.mode("overwrite").options(**WRITTEN_AS)
     .option("partitionOverwriteMode", "dynamic").partitionBy(*folders).json(root))


def rolled_files(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows, files, the largest file's size and the longest time between a file's first and last arrival."""
    written = read_partitioned_json(spark, root, "broker_time timestamp").select(
        *DATE_COLUMNS, "broker_time", "_metadata.file_path", "_metadata.file_size")
    micros = F.unix_micros("broker_time")
    files = written.groupBy(*DATE_COLUMNS, "file_path").agg(
        F.count(F.lit(1)).alias("n"), F.max("file_size").alias("bytes"), ((F.max(micros) - F.min(micros)) / 1e6).alias("span_s"))
    return files.groupBy(*DATE_COLUMNS).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"),
                                            F.max("bytes").alias("max_bytes"), F.max("span_s").alias("max_span_s"))
