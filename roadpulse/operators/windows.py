"""Per-sensor tumbling windows over valid readings.

Windows are epoch-aligned tumbling intervals by reading time, start inclusive
and end exclusive (28 seconds by default).  Inside a window, readings are
ordered by reading time, ties by (topic_partition, msg_offset).

Plan shape: readings are hash partitioned once by (sensor_id, window_start).
Removing landed copies, counting, ranking and gathering the five newest rows
all reuse that partitioning, so the whole window stage costs one exchange.  A
group is one sensor's readings inside one short window, so a sensor holding a
large share of all rows is still spread over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.times import epoch_millis_text, format_message_time

WINDOW_SECONDS = 28
SLOTS = 5
MIN_ROWS = 3
SHARES = 16
WINDOW_KEY = ["sensor_id", "window_start"]
FEATURES = ["traffic_volume", "avg_vehicle_speed", "cars", "trucks", "bikes"]


def assign_windows(readings: DataFrame, seconds: int = WINDOW_SECONDS,
                   time_col: str = "reading_time") -> DataFrame:
    """Add window_start and window_end of the tumbling window holding ``time_col``."""
    w = F.window(time_col, f"{seconds} seconds")
    return (readings.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def windowed_readings(readings: DataFrame, seconds: int = WINDOW_SECONDS,
                      time_col: str = "reading_time") -> DataFrame:
    """Readings with their window, one row per landed record.

    ``readings`` may still hold landed copies; copies have one offset.  Rows are
    spread by window and ``share``, a few bits of the offset, so that a window
    with very many records is dealt to several tasks.
    """
    return (assign_windows(readings, seconds, time_col)
            .withColumn("share", F.pmod(F.col("msg_offset"), F.lit(SHARES)))
            .repartition(*WINDOW_KEY, "share")
            .dropDuplicates([*WINDOW_KEY, "share", "topic_partition", "msg_offset"]))


def _newest_first(time_col: str, *key: str):
    return Window.partitionBy(*WINDOW_KEY, *key).orderBy(
        F.col(time_col).desc(), F.col("topic_partition").desc(), F.col("msg_offset").desc())


def ranked_windows(windowed: DataFrame, time_col: str = "reading_time", newest: int | None = SLOTS) -> DataFrame:
    """The ``newest`` records of each window (or all, if None) with rank_from_newest (1 = newest)
    and n_raw, the number of records in the window.

    Each share of a window is cut to its newest records before the shares meet.
    """
    if newest:
        order = _newest_first(time_col, "share")
        whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        windowed = (windowed.withColumn("rank_in_share", F.row_number().over(order))
                    .withColumn("n_share", F.count(F.lit(1)).over(whole)).filter(F.col("rank_in_share") <= newest))
        records = F.when(F.col("rank_in_share") == 1, F.col("n_share")).otherwise(0)
    else:
        records = F.lit(1)
    order = _newest_first(time_col)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (windowed.withColumn("rank_from_newest", F.row_number().over(order))
              .withColumn("n_raw", F.sum(records.cast("bigint")).over(whole)).drop("share", "rank_in_share", "n_share"))
    return ranked.filter(F.col("rank_from_newest") <= newest) if newest else ranked


def window_counts(windowed: DataFrame) -> DataFrame:
    """Records per (sensor_id, window)."""
    return (windowed.groupBy("sensor_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_raw")))


def window_collect(ranked: DataFrame) -> DataFrame:
    """Every record of every window with its 1-based position by reading time."""
    pos = (F.col("n_raw") - F.col("rank_from_newest") + 1).cast("int")
    return ranked.select("sensor_id", "window_start", "window_end", pos.alias("pos"),
                         "topic_partition", "msg_offset", "reading_time")


def window_latest5(ranked: DataFrame) -> DataFrame:
    """The five newest records of each window, ranked from the newest."""
    return (ranked.filter(F.col("rank_from_newest") <= SLOTS)
            .select("sensor_id", epoch_millis_text(F.col("window_end")).alias("window_end"),
                    F.col("rank_from_newest").cast("int").alias("rank_from_newest"),
                    "topic_partition", "msg_offset"))


def window_last(ranked: DataFrame) -> DataFrame:
    """Volume and time of the newest record of each window."""
    return (ranked.filter(F.col("rank_from_newest") == 1)
            .select("sensor_id", epoch_millis_text(F.col("window_end")).alias("window_end"),
                    F.col("traffic_volume").alias("last_volume"),
                    format_message_time(F.col("reading_time")).alias("last_time")))


def skipped_windows(ranked: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Windows with too few records to score."""
    return (ranked.filter((F.col("rank_from_newest") == 1) & (F.col("n_raw") < min_rows))
            .select("sensor_id", epoch_millis_text(F.col("window_end")).alias("window_end"),
                    "n_raw"))


def pad_trim_slots(ranked: DataFrame, min_rows: int = MIN_ROWS, slots: int = SLOTS) -> DataFrame:
    """One row per (window, slot 1..5): windows under ``min_rows`` dropped, shorter
    windows padded by repeating their newest record, longer ones trimmed to the
    newest five; slots run in time order."""
    kept = ranked.filter((F.col("n_raw") >= min_rows) & (F.col("rank_from_newest") <= slots))
    base = F.least(F.col("n_raw"), F.lit(slots)) - F.col("rank_from_newest") + 1
    last = F.when(F.col("rank_from_newest") == 1, F.lit(slots)).otherwise(base)
    return (kept.withColumn("slot", F.explode(F.sequence(base, last)))
            .withColumn("slot", F.col("slot").cast("int")))


def feature_values(prefix: str = "") -> list[Column]:
    """The five features of a reading as doubles, in model order."""
    return [F.col(prefix + f).cast("double").alias(f) for f in FEATURES]


def window_matrices(ranked: DataFrame, min_rows: int = MIN_ROWS, slots: int = SLOTS) -> DataFrame:
    """One row per kept window: ``features`` = the 5x5 matrix flattened slot by slot,
    plus n_raw and the newest record's volume and time.

    Reuses the window partitioning of ``ranked``: no further exchange.
    """
    kept = ranked.filter((F.col("n_raw") >= min_rows) & (F.col("rank_from_newest") <= slots))
    row = F.struct(F.col("rank_from_newest"), F.array(*feature_values()).alias("x"),
                   F.col("traffic_volume"), F.col("reading_time"))
    grouped = (kept.groupBy("sensor_id", "window_start", "window_end", "n_raw")
               .agg(F.sort_array(F.collect_list(row), asc=False).alias("_rows")))
    newest = F.element_at(F.col("_rows"), -1)
    padded = F.concat(F.col("_rows"),
                      F.array_repeat(newest, F.lit(slots) - F.size(F.col("_rows"))))
    return grouped.select(
        "sensor_id", "window_start", "window_end", "n_raw",
        F.flatten(F.transform(padded, lambda r: r["x"])).alias("features"),
        newest["traffic_volume"].alias("volume"),
        newest["reading_time"].alias("last_time"))


def bad_feature_count(features: Column) -> Column:
    """Number of null or NaN values in a flattened matrix."""
    return F.size(F.filter(features, lambda v: v.isNull() | F.isnan(v)))


def scoring_rejects(matrices: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Kept windows whose matrix holds a null or NaN value, with the first slot holding one."""
    width = len(FEATURES)
    bad_pos = F.filter(F.sequence(F.lit(1), F.lit(slots * width)),
                       lambda i: F.element_at(F.col("features"), i).isNull()
                       | F.isnan(F.element_at(F.col("features"), i)))
    first_slot = ((F.array_min(bad_pos) - 1) / width).cast("int") + 1
    return (matrices.withColumn("bad_values", bad_feature_count(F.col("features")).cast("int"))
            .filter(F.col("bad_values") > 0)
            .select("sensor_id", epoch_millis_text(F.col("window_end")).alias("window_end"),
                    "bad_values", first_slot.alias("first_slot")))


def sensor_window_summary(counts: DataFrame) -> DataFrame:
    """Per sensor: windows split into skipped (<3), padded (3-4), exact (5), trimmed (>5)."""
    n = F.col("n_raw")
    return (counts.groupBy("sensor_id")
            .agg(F.sum("n_raw").alias("records"),
                 F.count(F.lit(1)).alias("windows"),
                 F.count(F.when(n < 3, 1)).alias("skipped"),
                 F.count(F.when((n >= 3) & (n <= 4), 1)).alias("padded"),
                 F.count(F.when(n == 5, 1)).alias("exact"),
                 F.count(F.when(n > 5, 1)).alias("trimmed")))


def accident_windows(windowed: DataFrame) -> DataFrame:
    """Windows with at least one accident report, with the window's traffic."""
    speed = F.when(~F.isnan("avg_vehicle_speed"), F.col("avg_vehicle_speed"))
    return (windowed.groupBy("sensor_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("accident_reported"), 1)).alias("accident_records"),
                 F.max("traffic_volume").alias("max_volume"),
                 F.min(speed).alias("min_speed"))
            .filter(F.col("accident_records") > 0)
            .select("sensor_id", epoch_millis_text(F.col("window_end")).alias("window_end"),
                    "records", "accident_records", "max_volume", "min_speed"))
