"""Encoding against the sentencepiece library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from plain import ODD_TEXTS
from sentencepiece import sentencepiece_model_pb2 as format

from roomlens.llm import pieces

MADE_UP = ["  two  spaces ", "tab\tand\nlines\n\n", "emoji \U0001F600 ok", "日本語 text", "▁mark", " ", "a", "ß" * 70 + "the" * 40, "x" * 300, "thethethe " * 20, " " * 37 + "end"]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_bpe_equals_the_library(small):
    texts = [r.text for r in small("documents").collect()] + MADE_UP + [t for t in ODD_TEXTS if t is not None]
    model, library = pieces.Model.load(path()), sentencepiece.SentencePieceProcessor(model_file=path())
    for t, got in zip(texts, model.encode(texts)):
        assert got.tolist() == library.encode(t), t[:80]
        assert model.decode(got) == t.replace(pieces.MARK, " ")


@pytest.mark.parametrize("fallback", [True, False])
def test_unigram_equals_the_library(fallback):
    rng = random.Random(4)
    proto = format.ModelProto()
    add = lambda p, s, k: proto.pieces.add(piece=p, score=s, type=k)
    add("<unk>", 0, 2)
    if fallback:
        for b in range(256):
            add(f"<0x{b:02X}>", 0, 6)
    parts = {"".join(rng.choice("abc" + pieces.MARK * (k == 0)) for k in range(rng.randrange(1, 6))) for _ in range(80)} | set("abc" + pieces.MARK)
    for p in sorted(parts):
        add(p, -rng.uniform(1, 12), 1)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, fallback
    proto.normalizer_spec.add_dummy_prefix, proto.normalizer_spec.remove_extra_whitespaces, proto.normalizer_spec.escape_whitespaces = True, False, True
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [" ".join("".join(rng.choice("abcabcabcé") for _ in range(rng.randrange(1, 12))) for _ in range(8)) for _ in range(100)] + ["abc" * 50]
    if not fallback:  # the library joins neighbouring unknown characters
        texts = [t.replace("é", "a") for t in texts]
    model, worth = pieces.Model.of(proto), lambda ids: sum(proto.pieces[i].score for i in ids)
    for t, got in zip(texts, model.encode(texts)):  # equally good paths may differ
        assert model.decode(got) == t and worth(got.tolist()) == pytest.approx(worth(library.encode(t)), rel=1e-5)


def test_job_keeps_rows(spark):
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(ODD_TEXTS * 2)], "doc_id long, text string, tokens int")
    got = pieces.encode(df, path()).collect()
    assert [r.doc["doc_id"] for r in got] == list(range(2 * len(ODD_TEXTS)))
    for r in got:
        assert (r.pieces is None) == (r.doc["text"] is None)
        assert r.pieces is None or (r.pieces["round_trip"] and r.pieces["n_tokens"] == len(r.pieces["tokens"]))
    assert pieces.encode(df.limit(0), path()).count() == 0
    assert np.all(pieces.Model.load(path()).encode([""])[0] == [])
