"""Segmentation and keyword jobs against plain-Python versions on small invented corpora."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
import regex

from roomlens.operators import text

from collected import rows

D = dt.date(2024, 3, 1)


def _segment(s, lex):
    longest = max(len(w) for w in lex)
    out = []
    for run in regex.findall(r"\p{Han}+|[^\p{Han}\p{White_Space}]+", s):
        if not regex.match(r"\p{Han}", run):
            out.append(run)
            continue
        i = 0
        while i < len(run):
            n = next((n for n in range(min(longest, len(run) - i), 1, -1) if run[i:i + n] in lex), 1)
            out.append(run[i:i + n])
            i += n
    return [(w, lex.get(w, "unk")) for w in out]


@pytest.fixture(scope="module")
def corpus(spark):
    # Invented lexicon and messages built from its words, with spaces, Latin runs and repeats.
    rnd = random.Random(7)
    han = [chr(0x4E00 + i) for i in range(40)]
    lex = {}
    for i in range(120):
        w = "".join(rnd.choice(han) for _ in range(rnd.choice([1, 2, 2, 3, 4])))
        lex[w] = rnd.choice(["n", "v", "ns", "nv", "a", "x", "ul"])
    words = list(lex) + ["gg", "666", "ok"]
    msgs = []
    for seq in range(300):
        parts = [rnd.choice(words) + (rnd.choice(han) if rnd.random() < 0.2 else "") for _ in range(rnd.randint(0, 9))]
        sep = rnd.choice(["", " ", "　", "\t"])
        msgs.append((1 + seq % 2, D, seq, sep.join(parts)))
    msgs += msgs[:10]
    chat = spark.createDataFrame(msgs, "room_id bigint, day date, seq bigint, text string")
    lexicon = spark.createDataFrame(list(lex.items()), "word string, tag string")
    return chat, lexicon, msgs, lex


def test_fixture_sentence(spark):
    lexicon = spark.createDataFrame([("主", "n"), ("主播", "n"), ("加油", "v"), ("了", "ul")], "word string, tag string")
    chat = spark.createDataFrame([(1, D, 1, "主播加油了")], "room_id bigint, day date, seq bigint, text string")
    toks = text.tag_tokens(chat, lexicon)
    assert rows(toks, "pos", "word", "tag") == [(0, "主播", "n"), (1, "加油", "v"), (2, "了", "ul")]
    assert rows(text.content_tokens(toks), "word") == [("主播",)]


def test_segmentation_matches_greedy_longest_match(corpus):
    chat, lexicon, msgs, lex = corpus
    want = sorted((r, d, s, p, w, t) for r, d, s, txt in msgs for p, (w, t) in enumerate(_segment(txt, lex)))
    assert rows(text.tag_tokens(chat, lexicon)) == want


def test_cooccurrence_and_textrank(corpus):
    chat, lexicon, msgs, lex = corpus
    edges = Counter()
    for r, d, _s, txt in msgs:
        toks = _segment(txt, lex)
        for i in range(len(toks)):
            for j in range(i + 1, min(i + 5, len(toks))):
                a, b = toks[i], toks[j]
                if all(t in ("ns", "n", "v", "nv") and len(w) >= 2 for w, t in (a, b)) and a[0] != b[0]:
                    edges[(r, d) + tuple(sorted((a[0], b[0])))] += 1
    seg = text.segment_messages(chat, lexicon)
    got_edges = text.word_cooccurrence(seg)
    assert rows(got_edges) == sorted(k + (v,) for k, v in edges.items())

    graph = defaultdict(lambda: defaultdict(float))
    for (r, d, a, b), w in edges.items():
        graph[(r, d, a)][b] += w
        graph[(r, d, b)][a] += w
    out = {k: sum(v.values()) for k, v in graph.items()}
    score = {k: 1.0 for k in graph}
    for _ in range(10):
        score = {(r, d, v): 0.15 + 0.85 * sum(w / out[(r, d, u)] * score[(r, d, u)] for u, w in nb.items())
                 for (r, d, v), nb in graph.items()}
    got = {(r, d, w): s for r, d, _rank, w, s in rows(text.textrank_keywords(got_edges))}
    for k, s in got.items():
        assert math.isclose(s, score[k], rel_tol=1e-9)
    for r in (1, 2):
        best = sorted(((-round(s, 6), w) for (rr, _d, w), s in score.items() if rr == r))[:20]
        assert sorted(w for (rr, _d, w) in got if rr == r) == sorted(w for _s, w in best)


def test_hot_words_and_weights(corpus):
    chat, lexicon, msgs, lex = corpus
    c = Counter((r, w) for r, _d, _s, txt in msgs for w, t in _segment(txt, lex)
                if t not in text.STOP_TAGS and w not in text.STOP_WORDS)
    hot = text.hot_words(text.tag_tokens(chat, lexicon))
    for r in (1, 2):
        want = sorted(((w, n) for (rr, w), n in c.items() if rr == r), key=lambda x: (-x[1], x[0]))[:50]
        assert [(w, n) for rr, _d, _k, w, n in sorted(rows(hot, "room_id", "day", "rank", "word", "n")) if rr == r] == want
    weights = rows(text.word_weights(hot), "weight")
    assert max(w for (w,) in weights) == 1.0


def test_tfidf(corpus):
    chat, lexicon, msgs, lex = corpus
    tf = defaultdict(Counter)
    for r, _d, _s, txt in msgs:
        for w, t in _segment(txt, lex):
            if t not in text.STOP_TAGS and w not in text.STOP_WORDS and len(w) >= 2:
                tf[r][w] += 1
    df = Counter(w for r in tf for w in tf[r])
    got = rows(text.tfidf_keywords(text.tag_tokens(chat, lexicon)), "room_id", "word", "score")
    for r, w, s in got:
        want = tf[r][w] / sum(tf[r].values()) * math.log(len(tf) / df[w])
        assert math.isclose(s, want, rel_tol=1e-12, abs_tol=1e-15)


def test_search_tokens(spark):
    lexicon = spark.createDataFrame([("主播", "n"), ("播加", "v"), ("加油了", "v"), ("主播加油了", "n")],
                                    "word string, tag string")
    chat = spark.createDataFrame([(1, D, 1, "主播加油了")], "room_id bigint, day date, seq bigint, text string")
    got = rows(text.search_tokens(text.tag_tokens(chat, lexicon), lexicon), "offset", "word")
    assert got == [(0, "主播"), (0, "主播加油了"), (1, "播加"), (2, "加油了")]


def test_transcript_terms_and_phrases(spark):
    # Invented messages of one chatter.
    msgs = [(1, D, i, t) for i, t in enumerate(["Good game gg", "good game", "GOOD GAME again", "it's ok", ""])]
    chat = spark.createDataFrame(msgs, "room_id bigint, day date, seq bigint, text string")
    assert rows(text.chat_transcript(chat), "transcript") == [("Good game gg good game GOOD GAME again it's ok ",)]
    m = chat.withColumnRenamed("day", "month")
    terms = rows(text.top_chatter_terms(m), "term", "n", "weight")
    assert terms[:3] == [("again", 1, 1 / 3), ("game", 3, 1.0), ("gg", 1, 1 / 3)]
    assert ("it's", 1, 1 / 3) in terms
    phrases = rows(text.top_chatter_phrases(m, min_score=0.0), "phrase", "n")
    assert ("good game", 3) in phrases


def test_large_lexicon_and_odd_words(spark):
    """Tokens follow a lexicon whose words are spread over several files, with long, empty, null and repeated words."""
    import random

    rng = random.Random(6)
    han = [chr(0x4E00 + k) for k in range(40)]
    lex = {"".join(rng.choice(han) for _ in range(rng.randrange(1, 7))): rng.choice("nva") for _ in range(20000)}
    lex |= {"".join(han): "long", "gg": "eng", "g": "x", "\U00020000\U00020001": "rare"}
    listed = [*lex.items(), ("", "n"), (None, "n"), ("gg", "eng")]
    lexicon = spark.createDataFrame(listed, "word string, tag string").repartition(7)
    texts = ["".join(rng.choice(han) for _ in range(rng.randrange(60))) + rng.choice(["", " gg ", "ggg", "\U00020000\U00020001\U00020000", "é "]) for _ in range(300)]
    texts += ["", None, "".join(han) * 3, "gg", " 　 "]
    chat = spark.createDataFrame([(1, D, k, t) for k, t in enumerate(texts)], "room_id bigint, day date, seq bigint, text string")
    want = sorted((1, D, s, p, w, t) for s, txt in enumerate(texts) for p, (w, t) in enumerate(_segment(txt or "", lex)))
    assert rows(text.tag_tokens(chat, lexicon)) == want
    assert {t for *_, t in rows(text.tag_tokens(chat, lexicon.limit(0)))} == {text.UNKNOWN_TAG}


def test_tokens_have_no_exchange_below_them(spark):
    """Texts are cut where they are read: from enough parts, nothing is shuffled."""
    chat = spark.range(0, 1000, 1, 16).selectExpr("1L room_id", "DATE'2024-03-01' day", "id seq", "'主播 gg' text")
    lexicon = spark.createDataFrame([("主播", "n")], "word string, tag string")
    plan = text.tag_tokens(chat, lexicon)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
