"""Repeated passages against a dictionary of all windows."""

import random

import pytest
from plain import ODD_TEXTS, first_passages, words

from roomlens.llm import fm_index, passages, suffixes


def made_up(seed, window):
    """Texts that share passages just below, at and above the window, some at their edges, some in many texts."""
    rng = random.Random(seed)
    text = lambda n: [f"w{min(rng.randrange(300), rng.randrange(300))}" for _ in range(n)]
    pool = [text(n) for n in (window - 1, window, window + 1, 3 * window, 10 * window)]
    out = [*ODD_TEXTS]
    for _ in range(80):
        parts = text(rng.randrange(60))
        for _ in range(rng.randrange(3)):
            p = rng.choice(pool)
            a = rng.randrange(len(p)) if rng.random() < .4 else 0
            parts += p[a:] + text(rng.randrange(20))
        out.append("\n ".join(parts) if rng.random() < .2 else " ".join(parts))
    return list(enumerate(out + out[-3:]))


@pytest.mark.parametrize("crowd", [10000, 5])
@pytest.mark.parametrize("drop,window", [(fm_index.drop_repeated_windows, 13), (suffixes.drop_repeated_passages, 50)])
def test_matches_a_dictionary_of_windows(spark, monkeypatch, drop, window, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    monkeypatch.setattr(passages, "SHARD", 50)
    docs = made_up(window, window)
    random.Random(1).shuffle(docs)
    got = drop(spark.createDataFrame([(t, i, 7, "z") for i, t in docs], "text string, doc_id long, n_words int, rest string")).collect()
    want = first_passages(docs, window)
    assert len(got) == len(docs)
    assert sum(r.n_removed for r in got) > 1000
    for r in got:
        kept = words(r.doc["text"])
        assert kept == want[r.doc["doc_id"]] and r.n_removed == r.n_words - len(kept)
        assert (r.doc["n_words"], r.doc["rest"]) == (7, "z")
        if not r.n_removed:
            assert r.doc["text"] == dict(docs)[r.doc["doc_id"]]


def test_missing_and_repeated_ids_and_empty_table(spark):
    t = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(1, t), (1, t), (2, t + " x"), (2, "y " + t), (None, t)], "doc_id long, text string")
    got = sorted((str(r.doc["doc_id"]), r.n_removed) for r in fm_index.drop_repeated_windows(df).collect())
    assert got == [("1", 0), ("1", 0), ("2", 20), ("2", 20), ("None", 0)]
    assert fm_index.drop_repeated_windows(df.limit(0)).count() == 0
