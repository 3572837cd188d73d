"""Nearest neighbours against double-precision comparison of all pairs."""

import math

import numpy as np
import pytest

from roadpulse.llm import vector_search as vs


def brute(rows, queries, k):
    usable = [(i, v) for i, v in rows if v and any(v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in usable:
        if q in queries:
            x = np.array(v)
            scored = sorted((-(x @ np.array(w)) / np.linalg.norm(x) / np.linalg.norm(w), i)
                            for i, w in usable if i != q and len(w) == len(v))
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_equals_brute_force_on_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vs, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(vs, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(300)]
    rows += [(300 + i, [1.0] + [0.0] * 15) for i in range(60)]           # one very common vector
    rows += [(400, None), (401, [0.0] * 16), (402, [1.0] * 15 + [None]), (403, [math.nan] * 16),
             (404, [math.inf] + [1.0] * 15), (405, []), (406, [2.0, 1.0]), (407, [1.0, 1.0]),
             (408, (np.array(rows[0][1]) * 1e-30).tolist())]
    table = spark.createDataFrame([(i, v, 0.5) for i, v in rows], "vec_id long, embedding array<double>, score double")
    asked = {i for i, _ in rows if i % 5 == 0} | {406}
    got = vs.nearest_neighbours(table, table.filter(table.vec_id.isin(asked)), 5).collect()
    expected = brute(rows, asked, 5)
    assert [r[3] for r in sorted(got)] == pytest.approx([r[3] for r in expected], abs=1e-12)
    clear = [(q, n) for q, n, i, _ in expected]
    assert [(r.query_id, r["rank"]) for r in sorted(got)] == clear
    ties = [r.vec_id for r in sorted(got) if r.query_id == 330]
    assert ties == [300, 301, 302, 303, 304]
    same = sum(tuple(r)[:3] == e[:3] for r, e in zip(sorted(got), expected))
    assert same >= 0.98 * len(expected)     # the rest differ only in the last digit of equal scores
    assert vs.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
