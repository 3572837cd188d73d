"""Congestion label to status text and map colour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status text of labels 0, 1, 2 as the prediction messages carry it
# (free-flowing, normal, congested); any other label reads 'Unknown'.
FREE_FLOWING = "Thông thoáng"
NORMAL = "Bình thường"
CONGESTED = "TẮC NGHẼN"
UNKNOWN = "Unknown"

# Map colours of labels 0, 1, 2 (green, orange, red); any other or no label is blue.
GREEN = "#00FF00"
ORANGE = "#FFA500"
RED = "#FF0000"
BLUE = "#0000FF"

# Console decorations of the status line for labels 0, 1, 2.
CONSOLE_STATUS = {0: "🟢 " + FREE_FLOWING, 1: "🟡 " + NORMAL, 2: "🔴 " + CONGESTED}


def status_text(label: Column) -> Column:
    """Status text of a label; null and unexpected labels give 'Unknown'."""
    return (F.when(label == 0, F.lit(FREE_FLOWING))
            .when(label == 1, F.lit(NORMAL))
            .when(label == 2, F.lit(CONGESTED))
            .otherwise(F.lit(UNKNOWN)))


def status_colour(label: Column) -> Column:
    """Road colour of a label; null and unexpected labels give blue."""
    return (F.when(label == 0, F.lit(GREEN))
            .when(label == 1, F.lit(ORANGE))
            .when(label == 2, F.lit(RED))
            .otherwise(F.lit(BLUE)))


def console_status(label: Column) -> Column:
    """Decorated status of a label for console lines; others read 'Label <n>'."""
    expr = F.concat(F.lit("Label "), label.cast("string"))
    for value in sorted(CONSOLE_STATUS, reverse=True):
        expr = F.when(label == value, F.lit(CONSOLE_STATUS[value])).otherwise(expr)
    return expr
