"""Quality measures and mixing against plain-Python versions."""

import pytest
from plain import ODD_TEXTS, base_measures, source_targets, words

from roomlens.llm import mixing, quality


def test_measures_match_plain_python(spark, small):
    docs = [(r.doc_id, r.text) for r in small("documents").collect()] + [(10000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame([(i, t, i, "x") for i, t in docs], "doc_id long, text string, measures long, words string")
    got = {r.doc["doc_id"]: r for r in quality.assess(df).collect()}
    assert len(got) == len(docs)
    for i, t in docs:
        want = base_measures(t)
        assert tuple(got[i].measures) == want, (i, t and t[:80])
        assert got[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (got[i].base_failed and got[i].kept)
    assert quality.keep_good(df).columns == df.columns


def test_order_of_rules_does_not_change_the_verdict(spark, small):
    rows, rules = small("documents"), quality.default_rules()
    kept = lambda order: {r.doc["doc_id"] for r in quality.assess(rows, order).where("kept").collect()}
    assert kept(rules) == kept(rules[::-1])


def test_labelled_good_documents_stay_and_bad_ones_go(spark, small):
    rows = quality.assess(small("documents")).selectExpr("doc.doc_id", "kept", "measures.n_words").join(small("labels"), "doc_id").where("n_words >= 10").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_clean_prose_of_any_script_stays(spark):
    # made-up texts, also the numbers in them
    clean = {
        "short line twice": "Chapter one.\nChapter one.\n" + " ".join(f"word{chr(97 + i)} and{chr(98 + i)}" for i in range(20)),
        "numbers": "Call +1 (555) 010-0199 or +1 (555) 010-0142 before 2024-01-31 with order 4400000000000017 at hand, please.",
        "Chinese": "\n".join(f"今天天气很好，我们第{i}次去公园散步，然后回家吃饭，晚上再看一本关于历史的新书，大约用了{i}%的时间。" for i in range(12)),
        "Thai": " ".join(f"วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะครั้งที่{i}" for i in range(12)),
        "Hindi": "हिन्दी में लिखी हुई किताबें पढ़ने की मेरी पुरानी इच्छा थी, इसलिए मैंने दिल्ली में पुस्तकें खरीदीं।",
    }
    junk = {
        "lines": "\n".join(f"buy it now\nitem{chr(97 + i)}" for i in range(10)),
        "table": " ".join(f"{i}.{i * 7} {i * 31}" for i in range(100, 130)),
        "long": " ".join("abcdefghijklmnop" + chr(97 + i) for i in range(20)),
    }
    df = spark.createDataFrame([*clean.items(), *junk.items()], "name string, text string")
    assert {r.doc["name"] for r in quality.assess(df).where("kept").collect()} == set(clean)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality.assess(none).count() == 0 and mixing.mix(none).count() == 0


def check_mix(rows):
    by = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        by.setdefault(r.source, []).append(r)
    goals = source_targets({s: sum(r["size"] for r in x) for s, x in by.items()})
    for s, x in by.items():
        assert {r.source_size for r in x} == {sum(r["size"] for r in x)}
        assert x[0].target == pytest.approx(goals[s], rel=1e-9)
        assert abs(sum(r.taken for r in x) - goals[s]) <= 1


def test_mix_takes_each_target(spark, small):
    docs = small("documents")
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and sorted(rows) == sorted(mixing.mix(docs).collect())
    assert {r.doc_id: r["size"] for r in rows} == {r.doc_id: len(words(r.text)) for r in docs.collect()}
    check_mix(rows)


def test_mix_of_odd_sources(spark):
    # made-up sources: one holds most words, some are tiny, empty or null
    rows = [(i, "w " * 300, "big") for i in range(200)] + [(900, "a b c", "tiny"), (901, None, "none"), (902, "q r", None), (903, "", None), (904, "x " * 700, "mid")]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    check_mix(got)
