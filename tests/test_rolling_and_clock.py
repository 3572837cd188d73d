"""File rolling, replay rejects and windows by the job's clock; odd messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from roadpulse.plans import files
from tests.compare import assert_same

LANDED = "msg_key string, msg_value string, topic_partition int, msg_offset long, broker_time timestamp"


def message(offset: int, minute: float, day: str | None = "31/01/2026") -> tuple:
    value = {"sensor_id": "A", "window_end": "1", "label": 1, "timestamp": day and f"{day} 10:00:00"}
    return "A", json.dumps(value), 0, offset, dt.datetime(2026, 1, 31, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_rolled_files_hold_every_dated_message(spark, small_dir):
    got = files.prediction_file_rolling(spark, small_dir)
    assert {r.max_span_s <= 960 and r.max_bytes <= 128 << 20 for r in got.collect()} == {True}
    dated = """SELECT y, m, d, count(*) AS rows FROM (
        SELECT DISTINCT topic_partition, msg_offset, strftime(t, '%Y') AS y, strftime(t, '%m') AS m, strftime(t, '%d') AS d
        FROM (SELECT *, try_strptime(TRY_CAST(msg_value AS JSON) ->> 'timestamp', '%d/%m/%Y %H:%M:%S') AS t FROM prediction_messages)
        WHERE t IS NOT NULL) GROUP BY y, m, d"""
    assert assert_same(got.select("y", "m", "d", "rows"), small_dir, dated)
