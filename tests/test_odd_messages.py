"""Landed messages with odd JSON, made up for the test: each gives its row or its reason, and none ends a job."""

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import predictions as pr
from roadpulse.operators import readings as rd
from roadpulse.operators.roads import parse_features

HEAD = '"sensor_id": "LOC_1", "timestamp": "01/02/2026 00:00:05"'
READINGS = [
    ("{%s, \"traffic_volume\": 12.5}" % HEAD, None, None),
    ("{%s, \"traffic_volume\": \"612\"}" % HEAD, None, 612),
    ("{%s, \"weather\": \"Sunny\", \"traffic_volume\": 3}" % HEAD, None, 3),
    ("{%s, \"traffic_volume\": 99999999999}" % HEAD, None, None),
    ("{%s, \"traffic_volume\": 4, \"avg_vehicle_speed\": NaN}" % HEAD, None, 4),
    ("{%s} junk" % HEAD, "malformed", None),
    ("{%s}{%s}" % (HEAD, HEAD), "malformed", None),
    ("{%s},{%s}" % (HEAD, HEAD), "malformed", None),
    ("[{%s}]" % HEAD, "malformed", None),
    ("{%s" % HEAD, "malformed", None),
    ("null", "malformed", None), ("", "malformed", None), (None, "malformed", None), ("7", "malformed", None),
    ('{"timestamp": 5}', "no_sensor", None), ('{"sensor_id": 5, "timestamp": 5}', "no_sensor", None),
    ('{"sensor_id": "a", "timestamp": 1769904005000000}', "bad_time", None),
    ('{"sensor_id": "a", "timestamp": 1e300}', "bad_time", None),
    ('{"sensor_id": "a", "timestamp": "31/02/2026 00:00:05"}', "bad_time", None),
    ('{"sensor_id": "a", "timestamp": 1769904005, "traffic_volume": 5}', None, 5),
]


def landed(spark, values):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, msg_value string")
    return rows.select(F.lit("k").alias("msg_key"), "msg_value", F.lit(0).alias("topic_partition"), "msg_offset",
                       F.timestamp_seconds(F.lit(1769904010)).alias("broker_time"))


def test_readings(spark):
    got = rd.classify_readings(landed(spark, [r[0] for r in READINGS])).orderBy("msg_offset").collect()
    assert [(r.reason, r.traffic_volume if r.reason is None else None) for r in got] == [r[1:] for r in READINGS]


@pytest.mark.parametrize("value, kept, timed", [
    ('{"sensor_id": "a", "window_end": "1769904028000", "label": 1}', 1, 1),
    ('{"sensor_id": "a", "window_end": "17699040280000000", "label": 1}', 1, 0),
    ('{"sensor_id": "a", "window_end": "1769904028000", "label": 1} x', 0, 0),
])
def test_predictions(spark, value, kept, timed):
    got = pr.parse_predictions(landed(spark, [value])).collect()
    assert len(got) == kept and sum(r.window_time is not None for r in got) == timed


def test_unreadable_line_has_no_counts(spark):
    one = spark.sql("""select 1L as feature_no, named_struct('name', 'a', 'length', 1D) as properties,
                       named_struct('type', 'LineString', 'coordinates', '[[1,') as geometry""")
    got = parse_features(one).first()
    assert got.n_lines is None and got.n_points is None
