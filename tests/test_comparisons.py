"""Jobs that compare labels, hours and versions, on small tables made for the test or by laws of their results."""

import math

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import predictions as pr
from roadpulse.operators import roads as rs
from roadpulse.operators import scoring as sc
from roadpulse.operators import windows as win
from roadpulse.plans import windows
from roadpulse.plans.roads import road_status_map
from roadpulse.sources import tables


def test_a_window_that_holds_most_records(spark):
    """One window with 5,000 records, each landed twice, beside small ones."""
    rows = spark.range(10_000).selectExpr("'LOC_3' as sensor_id", "timestamp_seconds(280 + id % 5000 div 200) as reading_time",
                                          "0 as topic_partition", "id % 5000 as msg_offset")
    few = spark.range(4).selectExpr("'LOC_4'", "timestamp_seconds(280 + id)", "1", "id")
    ranked = win.ranked_windows(win.windowed_readings(rows.union(few)))
    got = {(r.sensor_id, r.rank_from_newest): (r.n_raw, r.msg_offset) for r in ranked.collect()}
    assert got == {("LOC_3", i + 1): (5000, 4999 - i) for i in range(5)} | {("LOC_4", i + 1): (4, 3 - i) for i in range(4)}


def test_window_trend(spark):
    rows = [("a", 0, 0), ("a", 10, 2), ("a", 3600, 2), ("a", 10_800, 1), ("a", 10_900, -1)]
    table = spark.createDataFrame(rows, "sensor_id string, t long, label int").withColumn("window_time", F.timestamp_seconds("t"))
    got = [tuple(r)[2:] for r in pr.sensor_window_trend(table).orderBy("hour").collect()]
    assert got == [(2, 0.5, 0.0, 0.5, None, None, None), (1, 0.0, 0.0, 1.0, -0.5, 0.0, 0.5),
                   (2, 0.0, 0.5, 0.0, None, None, None)]


def test_prediction_latency(spark):
    rows = [("a", 10, 12.5), ("a", 10, 20.0), ("b", None, 3.0), ("", 1, 2.0)]
    table = spark.createDataFrame(rows, "sensor_id string, t long, landed double").select(
        "sensor_id", F.timestamp_seconds("t").alias("window_time"), F.timestamp_seconds("landed").alias("broker_time"))
    assert [tuple(r) for r in pr.prediction_latency(table).collect()] == [("a", 2, 2.5, 6.25, 10.0)]


def test_road_history(spark):
    rows = [("r", t, o, label) for o, (t, label) in enumerate([(0, 0), (5, 0), (4000, 2), (4000, 2), (9000, 0), (9001, 7)])]
    table = spark.createDataFrame([*rows, ("no road", 1, 9, 1)], "sensor_id string, t long, msg_offset long, label int").select(
        "*", F.timestamp_seconds("t").alias("broker_time"), F.lit(0).alias("topic_partition"))
    roads = spark.createDataFrame([("r",), ("quiet",)], "id string")
    got = rs.road_status_history(table, roads).select(
        "interval_no", "label", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "messages").orderBy("interval_no")
    assert [tuple(r) for r in got.collect()] == [(1, 0, 0, 4000, 2), (2, 2, 4000, 9000, 2), (3, 0, 9000, 9001, 1), (4, 7, 9001, None, 1)]


def test_feature_drift(spark):
    rows = [(0, 10, 1.0), (1, 14, math.nan), (2, None, 3.0)]
    table = spark.createDataFrame(rows, "t long, traffic_volume int, avg_vehicle_speed double").select(
        F.timestamp_seconds("t").alias("reading_time"), "*", *[F.lit(None).cast("int").alias(c) for c in ("cars", "trucks", "bikes")])
    scaler = spark.createDataFrame([(i, f"f{i}", 2.0, float(2 * i)) for i in range(5)], "feature_pos int, feature string, mean double, scale double")
    got = [tuple(r)[2:] for r in sc.feature_drift(table, scaler).orderBy("feature_pos").collect()]
    assert got == [("f0", 2, 1, 10.0, 2.0), ("f1", 2, 1, 0.0, 0.5)] + [(f"f{i}", 0, 3, None, None) for i in (2, 3, 4)]


def test_models_backfill_and_late_records(spark, smoke_dir):
    stored = {(r.sensor_id, r.window_end): r.label for r in windows.gru_window_scores(spark, smoke_dir).collect()}
    compared = windows.model_comparison(spark, smoke_dir).collect()
    assert {(r.sensor_id, r.window_end): r.stored_label for r in compared} == stored
    missing = windows.prediction_backfill(spark, smoke_dir)
    published = pr.published_windows(pr.parse_predictions(tables.read_table(spark, smoke_dir, "prediction_messages")))
    sent = {tuple(r) for r in published.collect()}
    assert {(r.sensor_id, r.window_end) for r in missing.collect()} == set(stored) - sent
    changed = windows.late_record_effect(spark, smoke_dir).collect()
    assert all(r.late_records > 0 and r.on_time_label != r.full_label for r in changed)
    assert all(stored.get((r.sensor_id, r.window_end)) == r.full_label for r in changed)
    none = windows.late_record_effect(spark, smoke_dir, allowance_s=1e9)
    assert none.count() == 0
