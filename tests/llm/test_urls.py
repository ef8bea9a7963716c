"""URL rules case by case, and held-out accuracy of the language models."""

import numpy as np
import pytest

from roomlens.llm import urls


def test_rules_and_parts(spark):
    # made-up URLs
    cases = {"http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
             "x://b.org/": ("b.org", "/", "org/", "allow"), "https://borg/": ("borg", "/", None, None), "https://b.org": ("b.org", "", None, None),
             "http://s.com/de/?/fr/": ("s.com", "/de/", "com/de/", "block"), "no scheme": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None), "://É.com/fr/a": ("É.com", "/fr/a", "com/fr/", "allow")}
    df = spark.createDataFrame([(i, u, 5) for i, u in enumerate(cases)] * 2, "page_id long, url string, host int")
    got = urls.judge(df).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        host, path, rule, verdict = cases[r.page["url"]]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ("allow", "block")
        assert verdict in (None, r.verdict)
    assert urls.judge(df.limit(0)).count() == 0


def test_models_tell_held_out_urls_apart(spark):
    # made-up URLs: two kinds of words
    rng = np.random.default_rng(1)
    word = lambda parts: "".join(rng.choice(parts, 5))
    good, bad = ["stone", "lake", "hill", "wood"], ["win", "bet", "pill", "cash"]
    rows = [(i, f"http://{word(good)}.org/a") for i in range(400)] + [(1000 + i, f"http://{word(bad)}.com/de/") for i in range(400)]
    rows += [(2000 + i, f"http://{word(good)}.net/") for i in range(50)] + [(3000 + i, f"http://{word(bad)}.net/") for i in range(50)]
    got = {r.page["page_id"]: r.verdict for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert np.mean([got[2000 + i] == "allow" for i in range(50)]) >= 0.9
    assert np.mean([got[3000 + i] == "block" for i in range(50)]) >= 0.9


def test_model_is_a_distribution():
    counts = np.random.default_rng(2).integers(0, 3, urls.ALPHABET ** 4).astype(float)
    prob = np.exp(urls.markov_model(counts)).reshape(-1, urls.ALPHABET)
    assert prob.sum(1) == pytest.approx(1)
