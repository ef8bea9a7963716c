"""Raw chat-socket bytes to chat, gift and rejected records.

Per room, payloads in ``chunk_id`` order form one byte stream of
``[12-byte header]type@=...key@=value/...\\0`` messages; a record may span
chunks. Bytes are handled as ISO-8859-1 text (one character per byte), so
built-in string functions split and search them losslessly; field values are
turned back into bytes and decoded as UTF-8 at the end.

Joining records across chunks needs, for each chunk, the last earlier chunk
of the room that holds a NUL byte. That running maximum is computed in two
levels (inside fixed ``chunk_id`` buckets, then across buckets), so no room,
however busy, is ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.columns import strip_unicode, utc_date

NUL = "\u0000"
RECORD_START = "type@="
CHUNK_BUCKET = 1 << 16

# One well-formed UTF-8 sequence, over bytes shown as ISO-8859-1 characters.
VALID_UTF8 = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)

CHAT_KEYS = ("uid", "nn", "txt", "level", "bnn", "bl")
GIFT_KEYS = ("gfid", "nn")


def _bytes_text(c: Column) -> Column:
    return F.decode(c, "ISO-8859-1")


def utf8_dropping_invalid(latin: Column) -> Column:
    """Bytes (as ISO-8859-1 text) to a string, deleting bytes that are not valid UTF-8."""
    kept = F.regexp_replace(latin, f"(?s)({VALID_UTF8})|.", "$1")
    return F.decode(F.encode(kept, "ISO-8859-1"), "UTF-8")


def is_utf8(latin: Column) -> Column:
    return F.regexp_replace(latin, f"(?:{VALID_UTF8})", "") == ""


def field(record: Column, key: str) -> Column:
    """Raw (escaped) value of ``key@=value/``; empty when absent."""
    return F.regexp_extract(record, f"(?:^|/){key}@=([^/]*)(?:/|\\z)", 1)


def has_field(record: Column, key: str) -> Column:
    return record.rlike(f"(?:^|/){key}@=")


def _prev_nul_chunk(meta: DataFrame) -> DataFrame:
    """(room_id, chunk_id, prev_nul): the greatest smaller chunk_id of the room holding a NUL (-1 if none).

    ``meta`` holds only (room_id, chunk_id, m), m being the chunk's NUL count,
    so the windows sort narrow rows.
    """
    nul_id = F.when(F.col("m") > 0, F.col("chunk_id"))
    c = meta.withColumn("bucket", F.floor(F.col("chunk_id") / CHUNK_BUCKET))
    inside = Window.partitionBy("room_id", "bucket").orderBy("chunk_id").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("local_prev", F.max(nul_id).over(inside))
    last = c.groupBy("room_id", "bucket").agg(F.max(nul_id).alias("last_nul"))
    before = Window.partitionBy("room_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("carry", F.max("last_nul").over(before)).select("room_id", "bucket", "carry")
    return (c.join(carry, ["room_id", "bucket"])
            .select("room_id", "chunk_id",
                    F.coalesce("local_prev", "carry", F.lit(-1).cast("bigint")).alias("prev_nul")))


def feed_records(chunks: DataFrame) -> DataFrame:
    """Every record of the feed: room_id, chunk_id, rec_no, record (ISO-8859-1 text), complete,
    term_ts, term_chunk, type.

    ``chunk_id`` is the chunk holding the record's first byte, ``rec_no`` its
    order among records starting there; ``term_chunk`` and ``term_ts`` are the
    chunk holding its terminating NUL and that chunk's receive time (null
    when the stream ends first).

    A chunk with m NUL bytes splits into m + 1 parts. Parts 1..m-1 are whole
    segments inside the chunk and need nothing from other chunks. Part 0 ends
    the segment opened by the room's previous chunk with a NUL, part m opens a
    new one, and a chunk without NUL continues the open segment; those pieces
    are grouped under the chunk that opened their segment.
    """
    base = chunks.select("room_id", "chunk_id", "recv_ts",
                         F.split(_bytes_text(F.col("payload")), NUL, -1).alias("parts"))
    base = base.withColumn("m", F.size("parts") - 1)

    # Whole segments inside one chunk, with their byte offset in the chunk.
    inner = base.filter(F.col("m") >= 2).select(
        "room_id", "chunk_id", "recv_ts", "parts",
        F.posexplode(F.slice("parts", 2, F.col("m") - 1)).alias("k0", "piece"))
    inner = inner.select(
        "room_id", F.col("piece").alias("seg"),
        F.array(F.struct(F.col("chunk_id"), F.lit(0).alias("seg_off"),
                         F.aggregate(F.slice("parts", 1, F.col("k0") + 1), F.lit(0),
                                     lambda acc, x: acc + F.length(x) + 1).alias("chunk_off"))).alias("map"),
        F.lit(True).alias("complete"), F.col("recv_ts").alias("term_ts"), F.col("chunk_id").alias("term_chunk"))

    # Pieces of segments that cross chunk boundaries.
    prev = _prev_nul_chunk(base.select("room_id", "chunk_id", "m"))
    head = F.struct(F.col("prev_nul").alias("opened_by"), F.lit(0).alias("off"), F.col("p0").alias("piece"),
                    (F.col("m") > 0).alias("term"))
    tail = F.struct(F.col("chunk_id").alias("opened_by"), F.col("pm_off").alias("off"),
                    F.col("pm").alias("piece"), F.lit(False).alias("term"))
    ends = base.select("room_id", "chunk_id", "recv_ts", "m",
                       F.col("parts")[0].alias("p0"), F.element_at("parts", -1).alias("pm"),
                       F.aggregate(F.slice("parts", 1, F.col("m")), F.lit(0),
                                   lambda acc, x: acc + F.length(x) + 1).alias("pm_off"))
    bnd = ends.join(prev, ["room_id", "chunk_id"]).select(
        "room_id", "chunk_id", "recv_ts",
        F.explode(F.when(F.col("m") > 0, F.array(head, tail)).otherwise(F.array(head))).alias("b"))
    cross = (bnd.select("room_id", F.col("b.opened_by").alias("opened_by"),
                        F.struct("chunk_id", F.col("b.off").alias("off"), F.col("b.piece").alias("piece"),
                                 F.col("b.term").alias("term"), "recv_ts").alias("pc"))
             .groupBy("room_id", "opened_by")
             .agg(F.array_sort(F.collect_list("pc")).alias("pcs")))
    lens = F.transform("pcs", lambda p: F.length(p["piece"]))
    first_term = F.try_element_at(F.filter("pcs", lambda p: p["term"]), F.lit(1))
    cross = cross.select(
        "room_id",
        F.array_join(F.transform("pcs", lambda p: p["piece"]), "").alias("seg"),
        F.zip_with("pcs", F.transform(F.sequence(F.lit(0), F.size("pcs") - 1),
                                      lambda i: F.aggregate(F.slice(lens, 1, i), F.lit(0), lambda a, x: a + x)),
                   lambda p, so: F.struct(p["chunk_id"].alias("chunk_id"), so.alias("seg_off"),
                                          p["off"].alias("chunk_off"))).alias("map"),
        F.exists("pcs", lambda p: p["term"]).alias("complete"),
        first_term["recv_ts"].alias("term_ts"), first_term["chunk_id"].alias("term_chunk"))

    segs = inner.unionByName(cross)
    at = F.instr("seg", RECORD_START) - 1
    recs = segs.withColumn("at", at).filter(F.col("at") >= 0)
    start = F.try_element_at(F.filter("map", lambda m: m["seg_off"] <= F.col("at")), F.lit(-1))
    recs = recs.select(
        "room_id", start["chunk_id"].alias("chunk_id"),
        (start["chunk_off"] + F.col("at") - start["seg_off"]).alias("byte_off"),
        F.expr("substring(seg, at + 1)").alias("record"), "complete", "term_ts", "term_chunk")
    w = Window.partitionBy("room_id", "chunk_id").orderBy("byte_off")
    return recs.withColumn("rec_no", (F.row_number().over(w) - 1).cast("int")).select(
        "room_id", "chunk_id", "rec_no", "record", "complete", "term_ts", "term_chunk",
        F.regexp_extract("record", r"^type@=([^/]*)", 1).alias("type"))


def _chat_check(r: Column) -> tuple[Column, Column]:
    present = F.lit(True)
    for k in CHAT_KEYS:
        present = present & has_field(r, k)
    numbers = F.lit(True)
    for k in ("uid", "level", "bl"):
        numbers = numbers & field(r, k).rlike(r"^[+-]?[0-9]+\z")
    bad = (field(r, "uid").try_cast("bigint").isNull() | field(r, "level").try_cast("int").isNull()
           | field(r, "bl").try_cast("int").isNull() | ~is_utf8(field(r, "bnn")))
    return present, numbers & ~bad


def _chat_row(r: Column) -> list[Column]:
    bl = field(r, "bl").try_cast("int")
    bnn = F.decode(F.encode(field(r, "bnn"), "ISO-8859-1"), "UTF-8")
    return [
        field(r, "uid").try_cast("bigint").alias("uid"),
        utf8_dropping_invalid(field(r, "nn")).alias("nickname"),
        field(r, "level").try_cast("int").alias("level"),
        strip_unicode(utf8_dropping_invalid(field(r, "txt"))).alias("text"),
        F.when((bl != 0) & (bnn != ""), bnn).alias("badge"),
        bl.alias("badge_level"),
        F.when(has_field(r, "col"), field(r, "col").try_cast("int")).alias("color"),
    ]


def extract_chat(records: DataFrame, with_day: bool = False) -> DataFrame:
    """Chat rows from complete ``chatmsg`` records with all required, well-formed fields."""
    r = F.col("record")
    present, good = _chat_check(r)
    ok = records.filter(F.col("complete") & (F.col("type") == "chatmsg") & present & good)
    cols = ["room_id", "chunk_id", "rec_no"]
    if with_day:
        cols.append(utc_date("term_ts").alias("day"))
    return ok.select(*cols, *_chat_row(r))


def extract_gifts(records: DataFrame, with_day: bool = False) -> DataFrame:
    """(gift_id, nickname) from complete ``dgb`` records that carry gfid and nn."""
    r = F.col("record")
    ok = records.filter(F.col("complete") & (F.col("type") == "dgb") & has_field(r, "gfid") & has_field(r, "nn"))
    cols = ["room_id", "chunk_id", "rec_no"]
    if with_day:
        cols += [utc_date("term_ts").alias("day"), F.col("term_ts")]
    return ok.select(*cols, utf8_dropping_invalid(field(r, "gfid")).alias("gift_id"),
                     utf8_dropping_invalid(field(r, "nn")).alias("nickname"))


def rejected_feed_records(records: DataFrame) -> DataFrame:
    """chatmsg and dgb records that give no row, with one reason each."""
    r = F.col("record")
    chat_present, chat_good = _chat_check(r)
    gift_present = has_field(r, "gfid") & has_field(r, "nn")
    is_chat = F.col("type") == "chatmsg"
    is_gift = F.col("type") == "dgb"
    reason = (F.when(~F.col("complete"), "incomplete")
              .when(is_chat & ~chat_present, "missing_field")
              .when(is_gift & ~gift_present, "missing_field")
              .when(is_chat & ~chat_good, "bad_number"))
    return (records.filter(is_chat | is_gift).withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(F.lit("feed").alias("source"), F.col("chunk_id").cast("string").alias("ref"),
                    F.col("rec_no").cast("bigint").alias("pos"), "reason"))


def open_tail_chunks(chunks: DataFrame) -> DataFrame:
    """Per room, the chunks an unfinished record may still span: from the last chunk holding a
    NUL onwards. A room whose bytes end exactly at a NUL has nothing open and gives no rows."""
    text = _bytes_text(F.col("payload"))
    info = (chunks.select("room_id", "chunk_id", (F.instr(text, NUL) > 0).alias("has_nul"),
                          (F.substring(text, -1, 1) == NUL).alias("ends_nul"))
            .groupBy("room_id")
            .agg(F.max(F.when(F.col("has_nul"), F.col("chunk_id"))).alias("_last"),
                 F.max("chunk_id").alias("_end"),
                 F.max_by("ends_nul", "chunk_id").alias("_closed")))
    open_rooms = info.filter(~(F.col("_closed") & (F.col("_last") == F.col("_end"))))
    return (chunks.join(open_rooms.select("room_id", "_last"), "room_id")
            .filter(F.col("_last").isNull() | (F.col("chunk_id") >= F.col("_last"))).drop("_last"))
