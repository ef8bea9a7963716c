"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest
from plain import ODD_TEXTS, near_components

from roomlens.llm import minhash


def copies(rng, text, n, share):
    """Made-up near copies of a text: a few words replaced in each."""
    w = text.split()
    for k in range(n):
        x = list(w)
        for _ in range(max(1, int(share * len(w)))):
            x[rng.randrange(len(x))] = f"new{rng.random()}"
        yield " ".join(x)


@pytest.mark.parametrize("crowded", [400, 0])
def test_groups_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(minhash, "CROWDED", crowded)
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    docs = list(ODD_TEXTS) + [text(80) for _ in range(60)]
    for size, n, share in ((300, 12, .01), (150, 30, .02), (60, 8, .04), (400, 25, .03), (9, 6, .1)):
        base = text(size)
        docs += [base, base.upper(), *copies(rng, base, n, share)]
    chain = [text(150)]  # each an altered copy of an earlier one, so that the ends are far apart
    for _ in range(70):
        chain += copies(rng, rng.choice(chain[-6:]), 1, .01)
    docs += chain
    common = text(30)  # a passage that many otherwise different texts share
    docs += [common + " " + text(20) for _ in range(40)]
    rows = list(enumerate(docs))
    rng.shuffle(rows)
    got = minhash.near_duplicates(spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, n long, band long"), n=4).collect()
    want = near_components(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "q"), (2, None)], "doc_id long, text string")
    got = sorted(map(tuple, minhash.near_duplicates(df).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 1, None, True), (2, 0, 2, True)], key=str)
    assert minhash.near_duplicates(df.limit(0)).count() == 0


def test_comparisons_grow_with_the_group(spark, monkeypatch):
    """Twice as many near copies of a text that is there too take about twice as many comparisons of sets, not four times."""
    confirm, compared = minhash._confirm, []

    def counted(pairs, *rest):
        compared[-1] += pairs.count()
        return confirm(pairs, *rest)

    monkeypatch.setattr(minhash, "_confirm", counted)
    rng = random.Random(8)
    base = " ".join(f"w{k}" for k in range(200))
    made = [base] + [t for k in range(799) for t in copies(rng, base, 1, rng.randrange(9) / 200)]
    for size in (400, 800):
        compared.append(0)
        minhash.near_duplicates(spark.createDataFrame(list(enumerate(made[:size])), "doc_id long, text string"), n=4)
    assert compared[1] < 3 * compared[0] and compared[1] < 3 * 800
