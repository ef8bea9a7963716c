"""Hashes of what is left of documents, against a plain version on made-up texts."""

import random
import re
from hashlib import sha256

from roomlens.llm import queries


def left(docs, size):
    """Words outside of ``size``-word windows that also start in a document with a smaller id."""
    first, out = {}, []
    words = {i: re.findall(r"[^ \t-\r]+", t or "") for i, t in docs}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k: k + size]), i)
    for i, ws in words.items():
        gone = {k + j for k in range(len(ws) - size + 1) if first[tuple(ws[k: k + size])] < i for j in range(size)}
        kept = " ".join(w for k, w in enumerate(ws) if k not in gone)
        out.append((i, len(ws), len(gone), sha256(kept.encode()).hexdigest()))
    return sorted(out)


def test_hashes_of_kept_words(spark, tmp_path):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(4000)}é" for _ in range(n)]
    shared = [text(60), text(14), text(13), text(12)]
    docs = [(i, "  \n\t".join([*text(30), *shared[i % 4], *text(i), *shared[i % 3]])) for i in range(24)]
    docs += [(30, None), (31, ""), (32, " \t\n"), (33, docs[3][1]), (34, "same " * 200), (35, "same " * 90)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_windows(spark, str(tmp_path)).collect())
    assert got == left(docs, 13)
    assert sum(r[2] for r in got) > 500
