"""Runs of periodic words against a search through all periods."""

import random

import numpy as np
import pytest
from plain import ODD_TEXTS, words

from roomlens.llm import periods


def plain_runs(w):
    """(start, length, period) of every run, by trying each period."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        k = 0
        while k + q < len(w):
            if w[k] != w[k + q]:
                k += 1
                continue
            start = k
            while k + q < len(w) and w[k] == w[k + q]:
                k += 1
            length = k + q - start
            if length >= max(12, 2 * q):
                found.setdefault((start, length), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(w, runs):
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(x for k, x in enumerate(w) if k not in gone)


def made_up_texts(seed, letters, count, most):
    """Invented texts of few words, with stretches that repeat."""
    rng = random.Random(seed)
    for _ in range(count):
        w = []
        while len(w) < rng.randrange(most):
            part = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40]))]
            w += (part * rng.randrange(1, 5))[:rng.randrange(1, 4 * len(part) + 1)]
        yield " ".join(w)


@pytest.mark.parametrize("tries", [1, 3, periods.TRIES])
def test_runs_equal_plain_search(monkeypatch, tries):
    monkeypatch.setattr(periods, "TRIES", tries)  # 1 and 3 send most texts down the way for texts of few words
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 12:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [*made_up_texts(1, "ab", 60, 200), *made_up_texts(2, [f"w{k}" for k in range(50)], 150, 300), "x " * 700, "a b " * 90 + "a " + "a b " * 90, fibonacci[-1]]
    found = periods._periods(periods.pa.array(texts)).to_pylist()
    for text, got in zip(texts, found):
        w = text.split()
        want = plain_runs(w)
        assert [tuple(r.values()) for r in got["runs"]] == want
        assert got["collapsed"] == collapsed(w, want)
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert (got["longest"] and tuple(got["longest"].values())) == best


def test_stretches_with_equal_hashes():
    """A Thue-Morse sequence of two words, whose halves have equal sums in any base."""
    bits = [bin(k).count("1") % 2 for k in range(1 << 13)]
    w = np.array([f"v{k}" for k in range(3000)] + ["ab"[b] for b in bits] + ["ab"[1 - b] for b in bits], object)
    got = periods._periods(periods.pa.array([" ".join(w)])).to_pylist()[0]["runs"]
    for r in got:
        s, n, p = r.values()
        assert (w[s:s + n - p] == w[s + p:s + n]).all()


def test_odd_rows(spark):
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD_TEXTS * 2)], "doc_id long, text string, found int")
    for r in periods.find_periods(df).collect():
        w = words(r.doc["text"])
        runs = [tuple(x) for x in r.found["runs"]]
        assert (r.found["n_words"], runs, r.found["collapsed"]) == (len(w), plain_runs(w), collapsed(w, runs))
    short = periods.digest(periods.find_periods(df.select("doc_id", "text"))).collect()
    assert len(short) == 2 * len(ODD_TEXTS) and all(r.runs_sha256 and r.collapsed_sha256 for r in short)
    assert periods.find_periods(df.limit(0)).count() == 0
