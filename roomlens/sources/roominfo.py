"""Stored room-info JSON responses and room HTML pages.

Responses are parsed as variants, which keep apart whether a counter is a
JSON number or a string. Bodies that are not valid JSON are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.columns import strip_unicode
from roomlens.functions.sizing import broadcast_if_small


def _counter(body: Column, path: str) -> Column:
    """A JSON integer, or a string of decimal digits; anything else is null."""
    value = F.try_variant_get(body, path, "variant")
    text = F.try_variant_get(body, path, "string")
    kind = F.schema_of_variant(value)
    return F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(r"^[0-9]+\z")), text.try_cast("bigint"))


def parse_responses(room_info: DataFrame) -> DataFrame:
    """Add ``resp`` (heat, followers, gift): null unless the body is valid JSON with error 0 and an object as data."""
    # In an array with one more element, text after the JSON value makes the whole invalid.
    body = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",1]")))
    parsed = room_info.withColumn("_v", body)
    v = F.col("_v")
    valid = ((F.try_variant_get(v, "$[1]", "int") == 1) & (F.try_variant_get(v, "$[0].error", "bigint") == 0)
             & F.schema_of_variant(F.try_variant_get(v, "$[0].data", "variant")).startswith("OBJECT"))
    resp = F.struct(_counter(v, "$[0].data.hn").alias("heat"), _counter(v, "$[0].data.fans_num").alias("followers"),
                    F.try_variant_get(v, "$[0].data.gift", "array<struct<id:string,name:string>>").alias("gift"))
    return parsed.withColumn("resp", F.when(valid, resp)).drop("_v")


def valid_samples(room_info: DataFrame) -> DataFrame:
    """Room, time, heat and followers of each valid response, repeats included."""
    return (parse_responses(room_info.select("room_id", "fetched_at", "body")).select("room_id", "fetched_at", "resp.heat", "resp.followers")
            .filter(F.col("heat").isNotNull() & F.col("followers").isNotNull()))


def extract_room_samples(room_info: DataFrame) -> DataFrame:
    """Heat and followers from valid responses, one row per (room_id, fetched_at)."""
    return valid_samples(room_info).dropDuplicates(["room_id", "fetched_at"])


def extract_gift_catalog(room_info: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    """Each room's gift catalogue from its latest valid response, in catalogue order.

    A repeated id keeps its first position and its last name. ``price`` comes
    from ``prices`` (gift_name, price) by exact name, else null.
    """
    latest = (parse_responses(room_info.select("room_id", "fetched_at", "body"))
              .filter(F.size("resp.gift") > 0)
              .groupBy("room_id")
              .agg(F.max_by("resp.gift", "fetched_at").alias("gift")))
    entries = latest.select("room_id", F.posexplode("gift").alias("pos", "g")).select(
        "room_id", F.col("pos").cast("int").alias("pos"),
        F.col("g.id").alias("gift_id"), F.col("g.name").alias("gift_name"))
    catalog = entries.groupBy("room_id", "gift_id").agg(
        F.min("pos").alias("pos"), F.max_by("gift_name", "pos").alias("gift_name"))
    if prices is None:
        return catalog.select("room_id", "pos", "gift_id", "gift_name", F.lit(None).cast("bigint").alias("price"))
    price_dim = broadcast_if_small(prices.select("gift_name", "price"))
    return catalog.join(price_dim, "gift_name", "left").select("room_id", "pos", "gift_id", "gift_name", "price")


def tracked_catalog(catalog: DataFrame, first_n: int = 4) -> DataFrame:
    """The first ``first_n`` catalogue entries of each room, by position."""
    w = Window.partitionBy("room_id").orderBy("pos")
    return catalog.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= first_n).drop("_r")


# A tag with its quoted attributes, which may hold ">", and the text up to the next tag.
TAG = r"<[a-zA-Z/](?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+>"
TAG_AND_TEXT = TAG + r"(?:[^<]++|<(?![a-zA-Z/]))*+"
COMMENT = r"(?s)<!--.*?(?:-->|\z)"
ATTRIBUTE = r"[^\s\"'=<>/]+\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)"


def _decode_entities(c):
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def extract_host_names(pages: DataFrame, tag: str = "a", css_class: str = "zb-name") -> DataFrame:
    """Host name per stored page: text of the first ``tag`` element of class ``css_class``.

    Character references are decoded and outer white space removed; null when
    the page has no such element.
    """
    begins = lambda x: x.rlike(rf"(?i)^<\Q{tag}\E[\s/>]")

    def wanted(x: Column) -> Column:
        classes = F.filter(F.regexp_extract_all(F.regexp_extract(x, TAG, 0), F.lit(ATTRIBUTE), F.lit(0)), lambda a: a.rlike(r"(?i)^class\s*="))
        return begins(x) & F.coalesce(F.get(classes, F.lit(0)).rlike(rf"=\s*[\"'](?:[^\"']*\s)?\Q{css_class}\E(?:\s[^\"']*)?[\"']\z"), F.lit(False))

    first = lambda tokens, fits: F.array_min(F.transform(tokens, lambda x, k: F.when(fits(x), k)))
    keep = [c for c in ("page_id", "room_id", "fetched_at") if c in pages.columns]
    found = pages.select(*keep, F.regexp_extract_all(F.regexp_replace("html", COMMENT, ""), F.lit(TAG_AND_TEXT), F.lit(0)).alias("tokens"))
    found = found.withColumn("at", first(F.col("tokens"), wanted))
    found = found.withColumn("rest", F.expr("slice(tokens, at + 2, size(tokens))"))
    size = F.coalesce(first(F.col("rest"), lambda x: begins(x) | x.rlike(rf"(?i)^</\Q{tag}\E[\s>]")), F.size("rest"))
    inner = F.concat(F.array(F.element_at("tokens", F.col("at") + 1)), F.slice("rest", F.lit(1), size))
    text = F.array_join(F.transform(inner, lambda x: F.regexp_replace(x, "^" + TAG, "")), "")
    return found.select(*keep, F.when(F.col("at").isNotNull(), strip_unicode(_decode_entities(text))).alias("host_name"))
