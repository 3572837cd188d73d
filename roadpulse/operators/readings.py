"""Landed telemetry records: parsing, quarantine and data checks.

A landed record is one row of the telemetry topic: ``msg_key``, ``msg_value``
(JSON text), ``topic_partition``, ``msg_offset`` and ``broker_time``.  Rows with
equal (topic_partition, msg_offset) are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.times import micros_to_time, parse_message_time
from roadpulse.operators.ordered import previous_row, running_total, time_bucket

RECORD_KEY = ["topic_partition", "msg_offset"]

# Fields the pipeline uses, each a variant, so that a value of another type
# leaves the rest of the record readable; unknown fields are ignored.
READING_FIELDS = ["sensor_id", "timestamp", "traffic_volume", "avg_vehicle_speed", "vehicle_breakdown", "weather",
                  "road_status"]

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per landed record (copies share topic_partition and msg_offset)."""
    return df.dropDuplicates(RECORD_KEY)


def json_object(text: Column, fields: list[str]) -> Column:
    """The named fields of a text that is exactly one JSON object, else null.

    The text is parsed as the only element of an array, so anything before or
    after the object makes it malformed.
    """
    schema = ", ".join(f"{f}: variant" for f in fields)
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>")
    return F.when(text.rlike(r"^\s*\{") & (F.size(found) == 1), found[0])


def number(v: Column, path: str = "$") -> Column:
    """The number at a path of a variant, also from text; null if there is none."""
    return F.try_variant_get(v, path, "double")


def whole_number(v: Column, path: str = "$") -> Column:
    """As ``number``, for whole numbers that fit 32 bits."""
    value = number(v, path)
    return F.when(value == F.floor(value), value.try_cast("int"))


def variant_text(v: Column) -> Column:
    """The variant's value when it is JSON text, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_time(v: Column) -> Column:
    """Reading time from JSON text ``dd/MM/yyyy HH:mm:ss`` or a JSON number of epoch seconds."""
    kind = F.schema_of_variant(v)
    text_time = parse_message_time(F.try_variant_get(v, "$", "string"))
    number_time = micros_to_time(F.round(F.try_variant_get(v, "$", "double") * F.lit(1_000_000)))
    return F.when(kind == "STRING", text_time).when(kind.rlike(_NUMBER_TYPES), number_time)


def classify_readings(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each landed row's value and name why it is unusable, if it is.

    Adds the typed reading columns and ``reason``: ``malformed`` (not one
    complete JSON object), ``no_sensor`` (sensor_id missing, null, not text or
    empty), ``bad_time`` (timestamp missing or neither message-form text with a
    real date nor a JSON number), or null for a valid record.  Null or NaN
    features do not make a record invalid.  Columns named in ``keep`` stay.
    """
    parsed = df.withColumn("_j", json_object(F.col("msg_value"), READING_FIELDS))
    complete = F.col("_j").isNotNull()
    sensor = variant_text(F.col("_j.sensor_id"))
    reading_time = variant_time(F.col("_j.timestamp"))
    reason = (F.when(~complete, F.lit("malformed"))
              .when(sensor.isNull() | (sensor == ""), F.lit("no_sensor"))
              .when(reading_time.isNull(), F.lit("bad_time")))
    classified = parsed.select(
        "topic_partition", "msg_offset", "msg_key", "broker_time",
        F.when(complete, sensor).alias("sensor_id"),
        F.when(complete, reading_time).alias("reading_time"),
        whole_number(F.col("_j.traffic_volume")).alias("traffic_volume"),
        number(F.col("_j.avg_vehicle_speed")).alias("avg_vehicle_speed"),
        *[whole_number(F.col("_j.vehicle_breakdown"), f"$.{c}").alias(c) for c in ("cars", "trucks", "bikes")],
        F.try_variant_get("_j.weather", "$.condition", "string").alias("weather_condition"),
        number(F.col("_j.weather"), "$.temperature").alias("temperature"),
        number(F.col("_j.weather"), "$.humidity").alias("humidity"),
        F.try_variant_get("_j.road_status", "$.accident_reported", "boolean").alias("accident_reported"),
        F.try_variant_get("_j.road_status", "$.signal_status", "string").alias("signal_status"),
        reason.alias("reason"), *keep,
    )
    # Filters on ``reason`` would otherwise be pushed below this projection with
    # the JSON parse copied into them, parsing every value twice; a one-row
    # generator is a boundary filters do not cross, so each value is parsed once.
    return classified.select(F.inline(F.array(F.struct(*classified.columns))))


READING_COLUMNS = [
    "topic_partition", "msg_offset", "sensor_id", "reading_time", "traffic_volume",
    "avg_vehicle_speed", "cars", "trucks", "bikes", "weather_condition", "temperature",
    "humidity", "accident_reported", "signal_status", "broker_time",
]


def valid_readings(landed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed reading rows of the valid landed records, one per record when ``dedupe``."""
    rows = classify_readings(landed).filter(F.col("reason").isNull())
    if dedupe:
        rows = distinct_records(rows)
    return rows.select(*READING_COLUMNS)


def reading_rejects(landed: DataFrame) -> DataFrame:
    """Invalid landed records, one row each, with the reason."""
    rows = classify_readings(landed).filter(F.col("reason").isNotNull())
    return distinct_records(rows).select("topic_partition", "msg_offset", "msg_key", "reason")


def landed_duplicates(landed: DataFrame) -> DataFrame:
    """Records that landed as two or more identical rows, with the number of copies."""
    return (landed.groupBy(*RECORD_KEY)
            .agg(F.first("msg_key").alias("msg_key"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("topic_partition", "msg_offset", "msg_key", "copies"))


def reading_resends(landed: DataFrame) -> DataFrame:
    """Groups of distinct records with byte-equal key and value (a reading sent again)."""
    records = distinct_records(landed.select("msg_key", "msg_value", *RECORD_KEY, "broker_time"))
    return (records.groupBy("msg_key", "msg_value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset"),
                 F.min("broker_time").alias("first_broker_time"),
                 F.max("broker_time").alias("last_broker_time"))
            .filter(F.col("copies") >= 2))


def partition_key_spread(landed: DataFrame) -> DataFrame:
    """Per message key: partitions used, records and the broker time span."""
    records = distinct_records(landed.select("msg_key", *RECORD_KEY, "broker_time"))
    return (records.groupBy("msg_key")
            .agg(F.countDistinct("topic_partition").alias("partitions"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("broker_time").alias("first_broker_time"),
                 F.max("broker_time").alias("last_broker_time")))


def delay_seconds(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double (negative when earlier is later)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def reading_arrival_delay(readings: DataFrame, late_after_s: float = 30.0) -> DataFrame:
    """Per sensor: valid records, largest landing delay and records later than ``late_after_s``."""
    delay = delay_seconds(F.col("broker_time"), F.col("reading_time"))
    return (readings.withColumn("_delay", delay)
            .groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.max("_delay").alias("max_delay_s"),
                 F.count(F.when(F.col("_delay") > late_after_s, 1)).alias("late_records")))


def _usable(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def sensor_hourly_traffic(landed: DataFrame) -> DataFrame:
    """Hourly traffic per sensor, a reading sent again under a new offset counted once."""
    # Copies and resends share key and value text: one row per distinct pair is one reading.
    one_per_reading = landed.dropDuplicates(["msg_key", "msg_value"])
    readings = classify_readings(one_per_reading).filter(F.col("reason").isNull())
    return (readings.withColumn("hour", F.date_trunc("hour", "reading_time"))
            .groupBy("sensor_id", "hour")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("traffic_volume").cast("bigint")).alias("total_volume"),
                 F.avg(_usable("avg_vehicle_speed")).alias("avg_speed"),
                 F.max("trucks").alias("max_trucks"),
                 F.count(F.when(F.col("accident_reported"), 1)).alias("accidents")))


def sensor_reading_gaps(readings: DataFrame, min_gap_s: float = 15.0,
                        bucket_s: int = 3600) -> DataFrame:
    """Stretches longer than ``min_gap_s`` between consecutive distinct reading times of a sensor."""
    times = readings.select("sensor_id", "reading_time").distinct()
    with_prev = previous_row(times, ["sensor_id"], ["reading_time"],
                             time_bucket(F.col("reading_time"), bucket_s), ["reading_time"])
    gap = delay_seconds(F.col("reading_time"), F.col("prev_reading_time"))
    return (with_prev.filter(F.col("prev_reading_time").isNotNull())
            .select("sensor_id", F.col("prev_reading_time").alias("gap_start"),
                    F.col("reading_time").alias("gap_end"), gap.alias("gap_s"))
            .filter(F.col("gap_s") > min_gap_s))


def sensor_reading_sessions(readings: DataFrame, max_silence_s: float = 60.0,
                            bucket_s: int = 3600) -> DataFrame:
    """Activity bursts per sensor: runs of readings no more than ``max_silence_s`` apart."""
    per_time = (readings.groupBy("sensor_id", "reading_time")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.sum(F.col("traffic_volume").cast("bigint")).alias("_vol"),
                     F.count("traffic_volume").alias("_nvol")))
    bucket = time_bucket(F.col("reading_time"), bucket_s)
    with_prev = previous_row(per_time, ["sensor_id"], ["reading_time"], bucket, ["reading_time"])
    starts = (F.col("prev_reading_time").isNull()
              | (delay_seconds(F.col("reading_time"), F.col("prev_reading_time")) > max_silence_s))
    marked = with_prev.withColumn("_start_time", F.when(starts, F.col("reading_time")))
    sessions = running_total(marked, ["sensor_id"], ["reading_time"], bucket,
                             F.col("_start_time"), "session_start", kind="max")
    return (sessions.groupBy("sensor_id", "session_start")
            .agg(F.max("reading_time").alias("session_end"),
                 F.sum("_n").alias("records"),
                 (F.sum("_vol") / F.sum("_nvol")).alias("mean_volume")))


def weather_condition_variants(readings: DataFrame) -> DataFrame:
    """Profile of the weather condition text after folding case and white space."""
    from roadpulse.functions.text import fold_free_text

    per_text = (readings.groupBy("weather_condition")
                .agg(F.count(F.lit(1)).alias("_records")))
    return (per_text.withColumn("folded", fold_free_text(F.col("weather_condition")))
            .groupBy("folded")
            .agg(F.sum("_records").alias("records"),
                 F.count("weather_condition").alias("variants"),
                 F.max(F.char_length("weather_condition")).alias("max_length")))
