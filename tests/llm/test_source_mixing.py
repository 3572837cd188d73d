"""Mixing rates against a least-squares solution, held-out accuracy, and odd rows."""

import random

import numpy as np
import pytest

from roadpulse.llm import source_mixing as sm


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(3)
    posteriors = rng.dirichlet([0.3, 0.3, 0.3], 900)
    tokens = rng.integers(0, 500, 900)
    tokens[0] = 60_000                                   # one document with a third of all tokens
    judged = spark.createDataFrame([(i, int(t), p.tolist()) for i, (t, p) in enumerate(zip(tokens, posteriors))],
                                   "doc_id long, n_tokens long, posteriors array<double>").repartition(3).cache()
    steps = sm.fit_rates(judged, [0.5, 0.4, 0.1], tokens.sum())
    got = {r.doc_id: r.rate for r in sm.with_rates(judged, steps).collect()}
    rates = np.array([got[i] for i in range(900)])
    assert rates.min() >= 0
    expected = (tokens * rates) @ posteriors
    assert expected / tokens.sum() == pytest.approx([0.5, 0.4, 0.1], abs=2e-3)
    assert np.corrcoef(rates, posteriors[:, 2])[0, 1] < -0.5


def test_copies_keep_the_mean(spark):
    table = spark.range(20_000).selectExpr("id as doc_id", "1.3D as rate")
    counts = {r.n: r["count"] for r in table.select(sm.copies("rate", "doc_id").alias("n")).groupBy("n").count().collect()}
    assert set(counts) == {1, 2} and counts[2] == pytest.approx(6000, rel=0.05)


def test_held_out_domains_and_odd_rows(spark):
    rng = random.Random(1)
    kinds = {"good": [f"plain{i}" for i in range(60)], "poor": ["|", "*", "##"], "toxic": ["rude", "ruder"]}
    rows, labels = [], []
    for i in range(600):
        kind = ["good", "good", "poor", "toxic"][i % 4]
        words = rng.choices(kinds["good"], k=30) + rng.choices(kinds[kind], k=5)
        rows.append((i, " ".join(words)))
        if i % 3:
            labels.append((i, int(kind != "poor"), int(kind == "toxic")))
    rows += [(600, None), (601, ""), (602, "plain1 " * 100_000), (None, "plain1"), (5, rows[5][1])]
    labels += [(600, 1, 0), (None, 1, 0), (4, None, None), (9999, 1, 1)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, rate double")
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = sm.mixing_rates(docs, table, {"good": 0.8, "poor": 0.1, "toxic": 0.1}).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 3 == 0]
    right = sum(int(np.argmax(r.posteriors)) == [0, 0, 1, 2][r.doc_id % 4] for r in held)
    assert right / len(held) > 0.95
    assert {r.n_tokens for r in got if r.doc_id in (600, 601)} == {0}
    assert all(r.rate >= 0 and abs(sum(r.posteriors) - 1) < 1e-4 for r in got)
    assert sm.mixing_rates(docs.limit(0), table).count() == 0
    unlabelled = sm.mixing_rates(docs.limit(5), table.limit(0), {"a": 1, "b": 1}).collect()
    assert [r.rate for r in unlabelled] == pytest.approx([sm.ROOM] * 5, abs=0.01)
