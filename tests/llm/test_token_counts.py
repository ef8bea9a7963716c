"""Token counts of whole texts and of every prefix against the sentencepiece library."""

import os

import sentencepiece
from plain import ODD_TEXTS

from roomlens.llm import token_counts
from roomlens.llm.pieces import Model

MADE_UP = ["  two  spaces ", "tab\tand\r\nlines\n\n", "emoji \U0001F600\U0001F600 ok", "日本語 text", "▁mark", " ", "a", "ß" * 70 + "the" * 40, "x" * 300,
           "<s> no <unk> markers </s><0x0A>", " " * 37 + "end", "nul\0 �"]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def library():
    return sentencepiece.SentencePieceProcessor(model_file=path())


def test_totals_equal_the_library(spark, small):
    docs = small("documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, budget=300, model_file=path()).collect()
    whole = library().encode([r.doc["text"] or "" for r in counted])
    assert len(counted) == docs.count()
    for r, tokens in zip(counted, whole):
        assert (r.tokens["n_tokens"], r.tokens["n_bytes"]) == (len(tokens), len((r.doc["text"] or "").encode()))
        assert r.tokens["over_limit"] == (len(tokens) > 300)


def test_every_prefix_equals_the_library(small):
    counter, encode = token_counts.Counter(Model.load(path())), library().encode
    for text in [r.text[:300] for r in small("documents").limit(30).collect() if r.text] + MADE_UP:
        table = [0, *counter.table(text).tolist()]
        assert table == [len(encode(text[:k])) for k in range(len(text) + 1)], text[:80]
        for budget in (0, 1, 7, 50):
            longest = max(k for k, n in enumerate(table) if n <= budget)
            assert counter.measure([text], budget) == [(table[-1], longest)]


def test_odd_rows(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS * 2)], "doc_id long, text string, tokens string")
    got = token_counts.count_tokens(df, model_file=path()).collect()
    assert [r.doc["doc_id"] for r in got] == list(range(2 * len(ODD_TEXTS)))
    assert all(tuple(r.tokens) == (0, 0, False, 0) for r in got if not r.doc["text"])
    assert token_counts.count_tokens(df.limit(0), model_file=path()).count() == 0
    for r in token_counts.prefix_counts(df, path()).collect():
        assert len(r.tokens) == len(r.doc["text"] or "")
