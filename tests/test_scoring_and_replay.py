"""Jobs without a SQL statement, checked against a brute-force version.

The classifier is recomputed window by window with a plain step-by-step GRU
written here; the replay stream must deliver exactly the valid lines of every
send batch that the batch job numbers.
"""

from __future__ import annotations

import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from roadpulse.operators import predictions as pr
from roadpulse.operators import scoring
from roadpulse.plans import  windows
from roadpulse.plans.common import telemetry_lines
from roadpulse.session import scratch_path
from roadpulse.streaming import replay


def _params(base: str) -> dict[str, np.ndarray]:
    table = pd.read_parquet(os.path.join(base, "model_params.parquet"))
    return {r.param_name: np.asarray(r.param_values, dtype=float).reshape(tuple(r.shape))
            for r in table.itertuples()}


def _sig(x: float) -> float:
    return 1.0 / (1.0 + math.exp(-x))


def _one_window(p: dict[str, np.ndarray], matrix: np.ndarray) -> np.ndarray:
    seq = [row for row in matrix]
    for layer in range(2):
        w_ih, w_hh = p[f"gru.weight_ih_l{layer}"], p[f"gru.weight_hh_l{layer}"]
        b_ih, b_hh = p[f"gru.bias_ih_l{layer}"], p[f"gru.bias_hh_l{layer}"]
        size = w_hh.shape[1]
        h = np.zeros(size)
        out = []
        for x in seq:
            gi, gh = w_ih @ x + b_ih, w_hh @ h + b_hh
            r = np.array([_sig(v) for v in gi[:size] + gh[:size]])
            z = np.array([_sig(v) for v in gi[size:2 * size] + gh[size:2 * size]])
            n = np.tanh(gi[2 * size:] + r * gh[2 * size:])
            h = (1 - z) * n + z * h
            out.append(h)
        seq = out
    last = seq[-1]
    bn = (last - p["bn.running_mean"]) / np.sqrt(p["bn.running_var"] + 1e-5) * p["bn.weight"] \
        + p["bn.bias"]
    hidden = np.maximum(p["fc1.weight"] @ bn + p["fc1.bias"], 0)
    logits = p["fc2.weight"] @ hidden + p["fc2.bias"]
    e = np.exp(logits - logits.max())
    return e / e.sum()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_scores_equal_stepwise_gru(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    params = _params(base)
    slots = windows.window_scaling(spark, base).toPandas()
    want = {}
    for key, group in slots.groupby(["sensor_id", "window_end"]):
        matrix = group.sort_values("slot")[
            ["s_volume", "s_speed", "s_cars", "s_trucks", "s_bikes"]].to_numpy(dtype=float)
        if np.isfinite(matrix).all():
            want[key] = _one_window(params, matrix)
    got = windows.gru_window_scores(spark, base).toPandas()
    assert len(got) == len(want)
    for row in got.itertuples():
        probs = want[(row.sensor_id, row.window_end)]
        assert np.allclose([row.p0, row.p1, row.p2], probs, atol=1e-9)
        assert row.label == int(np.argmax(probs))


def test_replay_triggers_follow_the_number_of_lines(spark, data_root, monkeypatch):
    root = scratch_path(spark, "replay-triggers")
    replay.write_replay_units(telemetry_lines(spark, f"{data_root}/sf0.01"), f"{root}/units")
    units = spark.read.parquet(f"{root}/units")
    monkeypatch.setattr(replay, "LINES_PER_TRIGGER", units.count() // 2)
    replay.run_replay(spark, f"{root}/units", f"{root}/out")
    sent = [spark.read.parquet(f"{root}/out/{part}") for part in ("records", "rejects")]
    assert sent[0].select("trigger").distinct().count() in (2, 3)
    assert sum(part.count() for part in sent) == units.count()


def test_scoring_memory_does_not_grow_with_the_windows(data_root):
    params = _params(f"{data_root}/sf0.001")
    x = np.random.default_rng(1).normal(size=(8192, 5, 5))
    tracemalloc.start()
    probs = scoring.classify_in_parts(params, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert np.allclose(probs, scoring.classify(params, x), atol=1e-12)


def test_only_windows_with_late_records_are_scored_for_their_effect(spark, data_root, monkeypatch):
    scored, score = [], pr.scored_windows
    monkeypatch.setattr(pr, "scored_windows", lambda m, *a: scored.append(m.count()) or score(m, *a))
    windows.gru_window_scores(spark, f"{data_root}/sf0.001")
    windows.late_record_effect(spark, f"{data_root}/sf0.001")
    every, on_time, full = scored
    assert max(on_time, full) < every
