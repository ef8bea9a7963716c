"""Quality rules as a short-circuit cascade of SQL expressions.

Base measures are computed for every text. Texts that pass the base limits then meet the
rules one by one, the rule that rejects most for its cost first, so that most bad texts never
reach the dear rules. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# All but the letters of scripts that put no spaces between words; a word has about two of them.
UNSPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]+"


@dataclass(frozen=True)
class Rule:
    """A text is rejected where ``rejects`` is true. It may use the base measures, ``text`` and ``words``."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Limits that running prose in any language keeps and tables, shouting and markup debris do not.

    What is dear to measure comes second in a condition, so that only texts that fail the first part pay for it.
    """
    m = F.col("measures")
    count = lambda others: F.length(F.regexp_replace("text", others, ""))
    unspaced = count(UNSPACED)
    once = F.array_join(F.array_distinct(F.split("text", "\n")), "\n")
    words_once = F.size(F.array_remove(F.split(once, SPACE), ""))
    with_letters = F.size(F.filter("words", lambda w: w.rlike(r"\p{L}")))
    return [
        Rule("word_length", ~(m["word_chars"] / m["n_words"]).between(2.5, 12) & (unspaced < 0.2 * m["word_chars"])),
        Rule("symbols", (m["n_symbols"] > 0.1 * m["n_words"]) & (m["n_symbols"] > 0.1 * (m["n_words"] + unspaced / 2))),
        Rule("repeated_lines", (m["n_dup_lines"] > 0) & (m["n_words"] - words_once > 0.3 * m["n_words"])),
        Rule("few_distinct_words", F.size(F.array_distinct("words")) < F.sqrt(m["n_words"])),
        Rule("capitals", count(r"\P{Lu}+") > 0.3 * count(r"\P{L}+")),
        Rule("no_letters", (count(r"[^\p{L}\p{M}]+") < 0.6 * m["word_chars"]) & (with_letters < 0.5 * m["n_words"])),
    ]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text."""
    codes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW)))),
                    1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def covered(codes: Column) -> Column:
        def repeated(order: Column) -> Column:
            same = lambda e, i, k: F.coalesce(F.get(order, i + k)["code"] == e["code"], F.lit(False))
            return F.filter(order, lambda e, i: same(e, i, -1) | same(e, i, 1))

        order = F.sort_array(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
        starts = F.sort_array(F.transform(_let(order, repeated), lambda e: e["at"]))
        none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        step = lambda acc, at: F.struct(at.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total"))
        return F.aggregate(starts, none, step, lambda acc: acc["total"])

    return _let(codes, lambda c: F.when(F.size(F.array_distinct(c)) < F.size(c), covered(c)).otherwise(F.lit(0)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``doc`` (the input row), ``text``, ``words``, ``measures`` (a struct of longs) and ``row``.

    A filter that names ``row`` stays above the measures, so that they are computed once and not again within it.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.select("doc", "text", F.array_remove(F.split("text", SPACE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _let(F.col("words"), _repeated_words),  # bound: a filter on it may be moved below the split
    }
    measures = F.struct(*(c.cast("long").alias(k) for k, c in found.items()))
    return rows.select("*", measures.alias("measures"), F.monotonically_increasing_id().alias("row"))


def base_failed() -> Column:
    m = F.col("measures")
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def order_rules(docs: DataFrame, rules: list[Rule], text: str, sample_rows: int, seed: int = 7) -> list[Rule]:
    """Sort ``rules`` by the share they reject for each second, measured on a random sample.

    The sample holds about ``sample_rows`` texts whatever the table's size, and only these are measured for it.
    """
    total = docs.count()
    if not total:
        return rules
    drawn = docs.select(F.col(f"`{text}`").alias("text")).sample(fraction=min(1.0, sample_rows / total), seed=seed)
    sample = measure(drawn).where(~base_failed()).persist()
    try:
        def timed(column: Column) -> tuple[float, float]:
            began = time.perf_counter()
            share = sample.agg(F.avg(column.cast("double"))).first()[0] or 0.0
            return share, time.perf_counter() - began

        timed(F.lit(True))  # fills the sample
        idle = timed(F.lit(True))[1]
        worth = {}
        for rule in rules:
            share, seconds = timed(rule.rejects)
            worth[rule.name] = share / max(seconds - idle, 0.005)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -worth[r.name])


def assess(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Judge every text: ``doc`` (the input row), ``measures``, ``base_failed`` and ``kept``.

    A text fails the base limits with under ten words or with over a fifth of its words in
    repeated five-word windows. A null or empty text has no words and so fails. Repeated rows are judged alike,
    an empty table gives an empty result, and columns of the input keep their names inside ``doc``.
    """
    return _judged(docs, rules, text, sample_rows).drop("row")


def _judged(docs: DataFrame, rules: list[Rule] | None, text: str, sample_rows: int) -> DataFrame:
    rows = measure(docs, text)
    verdict = F.when(base_failed(), False)
    for rule in order_rules(docs, default_rules() if rules is None else rules, text, sample_rows):
        verdict = verdict.when(rule.rejects, False)
    return rows.select("doc", "measures", base_failed().alias("base_failed"), verdict.otherwise(True).alias("kept"), "row")


def keep_good(docs: DataFrame, text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns."""
    return _judged(docs, None, text, sample_rows).where("kept and row >= 0").select("doc.*")
