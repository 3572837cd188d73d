"""CSV files as numbered records, read by as many tasks as the files have blocks.

A record may hold line breaks inside quotes, so a line alone doesn't tell whether
it begins a record.  It does if an even number of quotes stands before it in its
file, which is a running total over the file's lines.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.ordered import running_total

log = logging.getLogger(__name__)

OPTIONS = {"escape": '"', "emptyValue": "", "nullValue": "\u0000", "multiLine": "true", "maxCharsPerColumn": "-1"}


def read_numbered_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """(file_path, line_no, *fields) of each record below its file's header, numbered from 1, all values as stored.

    An empty field is an empty text.  Blank lines between records don't count.
    If there is no file, that is logged and there are no rows.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    try:
        text = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as e:
        log.warning("%s can't be read: %s", path, e.getCondition())
        return spark.createDataFrame([], f"file_path string, line_no bigint, {schema}")
    lines = text.select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("line"))
    order, block = ["block", "line"], F.col("block")
    quotes = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("bigint")
    opened = running_total(lines, ["file_path"], order, block, quotes, "quotes_before", include_current=False)
    begins = F.col("quotes_before") % 2 == 0
    filled = opened.filter(~begins | ~F.col("value").isin("", "\r"))
    numbered = running_total(filled, ["file_path"], order, block, begins.cast("bigint"), "record")
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    records = numbered.filter("record > 1").groupBy("file_path", "record").agg(
        F.regexp_replace(F.array_join(F.transform(parts, lambda p: p["value"]), "\n"), "\r$", "").alias("text"))
    return records.select("file_path", (F.col("record") - 1).alias("line_no"), F.from_csv("text", schema, OPTIONS).alias("f")).select(
        "file_path", "line_no", "f.*")
