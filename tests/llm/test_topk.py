"""Top-k search against all pairs."""

import math

import numpy as np

from roomlens.llm import topk


def brute(rows, k=5):
    good = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in good if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def found(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return sorted(map(tuple, topk.search(df, df.where("vec_id % 50 = 0")).collect()))


def test_matches_all_pairs_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_IN_BLOCK", 64)
    monkeypatch.setattr(topk, "QUERIES_IN_BLOCK", 3)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(rng.normal(0, .3, 16))]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(90)]  # one vector many times
    rows += [(2000, None), (2050, []), (2100, [None] * 16), (2150, [float("nan")] * 16), (2200, [float("inf")] * 16), (2250, [0.5, 1.0]), (2251, [1.0, -1.0])]
    assert found(spark, rows) == brute(rows)


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [-1.0, -2.0]), (50, [0.0, 0.0])]
    assert found(spark, rows) == brute(rows)
    assert found(spark, [(0, [1.0])]) == [] and found(spark, []) == []


def test_answers_do_not_depend_on_arrival(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_IN_BLOCK", 16)
    monkeypatch.setattr(topk, "HELD", 100)
    rows = [(k, [float(k % 7), float(k % 3)]) for k in range(300)]
    assert found(spark, rows) == found(spark, rows[::-1]) == found(spark, rows[150:] + rows[:150]) == brute(rows)
