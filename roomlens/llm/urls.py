"""URL filters: explicit host and path rules first, a character language-model ratio for the rest.

URLs that a rule allows or blocks train two smoothed variable-order Markov models of characters. A URL
without a rule is blocked when the blocked model explains it better, for each character, than a threshold
calibrated on held-out URLs permits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: 32 classes of characters: a-z, digits, the common marks, and all others.
ALPHABET = 32
ORDER = 3  # characters of context at most; a model has 32**4 cells, 4 MB, whatever the input
HELD_OUT = 5  # each fifth labelled URL calibrates instead of training

_CLASS = np.full(256, 31, np.uint32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(26)
_CLASS[48:58] = 26
for _k, _c in enumerate(b"./-?"):
    _CLASS[_c] = 27 + _k


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
         UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower()), path


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """A struct of ``rule`` and ``verdict``: those of the longest rule that fits, else null."""
    found = []
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found.append(F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _codes(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every URL the number of its cell (three bytes of context and itself), and its row."""
    from roomlens.llm.words import text_buffer

    data, offsets = text_buffer(urls)
    size = np.diff(offsets)
    code = _CLASS[data[offsets[0]: offsets[-1]]]
    place = np.arange(len(code)) - np.repeat(offsets[:-1] - offsets[0], size)
    cell = code.copy()
    for k in range(1, ORDER + 1):
        before = np.full(len(code), 31, np.uint32)  # the start of a URL is a context too
        before[k:] = code[:-k] if len(code) > k else code[:0]
        before[place < k] = 31
        cell += before << np.uint32(5 * k)
    return cell, np.repeat(np.arange(len(size)), size)


def character_counts(labelled: DataFrame) -> DataFrame:
    """``blocked``, ``cell``, ``n``: how often each character follows each context, over all rows of (url, blocked)."""
    def count(batches):
        for b in batches:
            cell, row = _codes(b.column("url"))
            both = cell.astype(np.int64) * 2 + np.asarray(b.column("blocked").cast("int8"))[row]
            both, n = np.unique(both, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(both % 2 == 1), pa.array(both // 2), pa.array(n.astype(np.int64))], ["blocked", "cell", "n"])

    return labelled.mapInArrow(count, "blocked boolean, cell long, n long").groupBy("blocked", "cell").agg(F.sum("n").alias("n"))


def markov_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of each cell's last character after its context.

    Each order is smoothed with the next shorter one, the more so the more different characters followed it.
    """
    prob = np.full((1, ALPHABET), 1 / ALPHABET)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, ALPHABET ** order, ALPHABET).sum(0)  # over all that stands farther back
        total, kinds = seen.sum(1, keepdims=True), np.maximum((seen > 0).sum(1, keepdims=True), 1)
        shorter = np.tile(prob, (ALPHABET, 1)) if order else prob
        prob = (seen + kinds * shorter) / (total + kinds)
    return np.log(prob).ravel()


def _score(ratio: np.ndarray, urls: pa.Array) -> np.ndarray:
    """Mean over a URL's bytes of how much likelier the blocked model finds them; 0 for an empty URL."""
    cell, row = _codes(urls)
    size = np.bincount(row, minlength=len(urls))
    return np.bincount(row, ratio[cell], minlength=len(urls)) / np.maximum(size, 1)


def fit(labelled: DataFrame) -> tuple[np.ndarray, float] | None:
    """The log ratio of each cell and the threshold, from rows of (url, blocked); None unless both labels occur.

    All rows count. The driver gets at most 2 * 32**4 sums, and 2 * 401 for the threshold.
    """
    fold = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT))
    tables = {b: np.zeros(ALPHABET ** (ORDER + 1)) for b in (False, True)}
    sums = character_counts(labelled.where(fold > 0)).toPandas()
    for b, part in sums.groupby("blocked"):
        tables[bool(b)][part["cell"].to_numpy()] = part["n"].to_numpy()
    if not all(t.any() for t in tables.values()):
        return None
    ratio = (markov_model(tables[True]) - markov_model(tables[False])).astype(np.float32)

    def score(batches):
        for b in batches:
            at = np.clip(np.round(_score(ratio, b.column("url")) * 100), -200, 200).astype(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("blocked"), pa.array(at)], ["blocked", "at"])

    held = labelled.where(fold == 0).mapInArrow(score, "blocked boolean, at long").groupBy("blocked", "at").count().toPandas()
    shares = {}
    for b in (False, True):
        n = np.zeros(401)
        part = held[held["blocked"] == b]
        n[part["at"].to_numpy(dtype=np.int64) + 200] = part["count"].to_numpy()
        shares[b] = np.cumsum(n) / n.sum() if n.sum() else None
    if shares[True] is None or shares[False] is None:
        return ratio, 0.0
    right = shares[False] - shares[True]  # URLs at or below the threshold are allowed
    best = np.flatnonzero(right == right.max())
    return ratio, (best[len(best) // 2] - 200 + 0.5) / 100


def judge(pages: DataFrame, rules: list[UrlRule] | None = None, url: str = "url") -> DataFrame:
    """The rows of ``pages`` under ``page``, with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest rule that fits decides. Other URLs go by the language models, or are allowed where the
    rules label no URL of one kind. Null and empty URLs have no rule and are allowed. Repeated rows are
    judged alike.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"), F.col(f"`{url}`").alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("by", longest_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    model = fit(rows.where("by is not null").select("url", (F.col("by.verdict") == "block").alias("blocked")))
    verdict = F.col("by.verdict")
    if model:
        shared = pages.sparkSession.sparkContext.broadcast(model)

        @F.pandas_udf("boolean")
        def blocked(urls: pd.Series) -> pd.Series:
            ratio, threshold = shared.value
            return pd.Series(_score(ratio, pa.array(urls, pa.string())) > threshold)

        verdict = F.coalesce(verdict, F.when(F.col("url").isNotNull() & blocked("url"), "block"))
    return rows.select("page", "host", "path", F.col("by.rule").alias("rule"), F.coalesce(verdict, F.lit("allow")).alias("verdict"))
