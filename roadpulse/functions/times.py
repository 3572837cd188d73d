"""Time text parsing and formatting used by telemetry and prediction records.

All times are naive wall-clock values read as UTC; the session time zone must
be UTC (see ``roadpulse.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV reading time: day/month/year hour:minute, one or two digits for day,
# month and hour, two for minutes, four for the year.
CSV_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
CSV_TIME_PATTERN = "d/M/yyyy H:mm"

# Message time: zero-padded day/month/year hour:minute:second.
MESSAGE_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
MESSAGE_TIME_PATTERN = "dd/MM/yyyy HH:mm:ss"


def parse_csv_time(text: Column) -> Column:
    """Parsed CSV time, or null when the text is not that form or not a real date."""
    return F.when(text.rlike(CSV_TIME_SHAPE),
                  F.try_to_timestamp(text, F.lit(CSV_TIME_PATTERN)))


def parse_message_time(text: Column) -> Column:
    """Parsed ``dd/MM/yyyy HH:mm:ss`` text, or null when not that form or not a real date."""
    return F.when(text.rlike(MESSAGE_TIME_SHAPE),
                  F.try_to_timestamp(text, F.lit(MESSAGE_TIME_PATTERN)))


def format_message_time(ts: Column) -> Column:
    """Timestamp as the ``dd/MM/yyyy HH:mm:ss`` text that records carry."""
    return F.date_format(ts, MESSAGE_TIME_PATTERN)


def epoch_millis_text(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, as text."""
    return F.unix_millis(ts).cast("string")


def millis_text_to_time(text: Column) -> Column:
    """Timestamp of an epoch-milliseconds text, null unless it is integer text."""
    return F.when(text.rlike(r"^-?[0-9]+$"),
                  micros_to_time(text.try_cast("double") * 1000))


def micros_to_time(micros: Column) -> Column:
    """Timestamp of epoch microseconds, null outside the years 1 to 9999."""
    return F.when(micros.between(-62_135_596_800_000_000, 253_402_300_799_999_999),
                  F.timestamp_micros(micros.try_cast("bigint")))


def date_partition(ts: Column) -> tuple[Column, Column, Column]:
    """Year, zero-padded month and zero-padded day of a time, as text."""
    return (F.date_format(ts, "yyyy"), F.date_format(ts, "MM"), F.date_format(ts, "dd"))
