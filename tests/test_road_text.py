"""Road lengths as text, and counts that jobs take from their only pass."""

from __future__ import annotations

import logging
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from roadpulse.operators.roads import km_text
from roadpulse.plans import roads


def test_lengths_round_their_exact_value(spark):
    rng = random.Random(3)
    metres = [m + d for m in range(0, 3000, 5) for d in (0.0, 1e-13, -1e-13)]
    metres += [rng.uniform(0, 10 ** rng.randint(-3, 14)) for _ in range(3000)] + [999995.0, 999994.9999999999, 5e-324, -1005.0, -125.0]
    got = spark.createDataFrame([(m,) for m in metres], "m double").select("m", km_text(F.col("m")).alias("km")).collect()
    exact = lambda m: str(Decimal(m / 1000.0).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert [(r.m, r.km) for r in got if r.km != exact(r.m)] == []
    odd = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "m double").select(km_text(F.col("m")).alias("km"))
    assert [r.km for r in odd.collect()] == [None] * 3


def test_map_logs_sensors_without_a_road(spark, smoke_dir, caplog):
    caplog.set_level(logging.INFO, logger="roadpulse")
    got = roads.road_status_map(spark, smoke_dir).collect()
    latest = roads.pr.latest_status(roads.parsed_predictions(spark, smoke_dir)).collect()
    ids = {r.id for r in roads.road_dissolve(spark, smoke_dir).collect()}
    assert {r.id for r in got} == ids and len(got) == len(ids)
    assert {(r.id, r.label) for r in got if r.label is not None} == {(r.sensor_id, r.label) for r in latest if r.sensor_id in ids}
    assert f"{sum(r.sensor_id not in ids for r in latest)} sensors have no road" in caplog.text
