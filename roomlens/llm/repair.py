"""Repair of conversations by generalised LR parsing of their roles.

A sound conversation has an optional system turn and then user and assistant turns in pairs. The parser reads the turns of a conversation with all edits
at once: each may stay, change its role or go, and missing turns may come in. Every way to read the turns so far ends in a stack of the LR
automaton. Ways with equal stack tops have equal futures, so only the cheapest of them goes on.

Spark orders the turns, finds repeated ones and applies the edits. What meets in one task of a conversation is one letter for each turn, as in its
list of edits; texts stay spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.steps import settled

# LR automaton of: talk -> system? pair | talk pair; pair -> user assistant. A state says what lies on its stack. Reading the assistant turn
# of a pair reduces the whole stack to one talk.
EMPTY, SYSTEM, SYSTEM_USER, USER, TALK, TALK_USER = range(6)
SHIFT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): SYSTEM_USER, (TALK, "u"): TALK_USER}
REDUCE = {(SYSTEM_USER, "a"): TALK, (USER, "a"): TALK, (TALK_USER, "a"): TALK}
GOTO = SHIFT | REDUCE
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 1, 2, 5, 5  # a turn that breaks off costs extra if it stays

FINE, BLANK, REPEATED, CUT = range(4)
INITIALS = "sua?"  # system, user, assistant, any other role
PAIRS = {"su", "ua", "au"}


def _readings() -> dict[tuple[int, str], list[tuple[int, int, str, str]]]:
    """By state and turn, the cheapest way to each next state: state, cost, actions and edits.

    Actions are the letters that users see. Edits say more: ``u`` and ``a`` are new turns, ``U`` and ``A`` changed roles.
    """
    table = {}
    for state in range(6):
        for kind in range(16):
            initial, fault = INITIALS[kind // 4], kind % 4
            best, top, new = {}, state, ""
            for _ in range(4):  # with up to three new turns before this one
                ways = [(top, DELETE_COST, DELETE, DELETE)]
                if fault in (FINE, CUT):
                    extra = CUT_COST * (fault == CUT)
                    ways += [(GOTO.get((top, initial)), extra, KEEP, KEEP)]
                    ways += [(GOTO.get((top, r)), extra + REROLE_COST, REROLE, r.upper()) for r in "ua"]
                for after, cost, action, edit in ways:
                    way = (cost + INSERT_COST * len(new), INSERT * len(new) + action, new + edit)
                    if after is not None and way < best.get(after, (99,)):
                        best[after] = way
                missing = next(r for r in "ua" if (top, r) in GOTO)
                top, new = GOTO[top, missing], new + missing
            table[state, chr(65 + kind)] = [(after, *way) for after, way in best.items()]
    return table


READINGS = _readings()
ENDINGS = {EMPTY: "", SYSTEM: "ua", SYSTEM_USER: "a", USER: "a", TALK: "", TALK_USER: "a"}


def parse(kinds: str) -> tuple[int, str]:
    """The least cost of sound roles for a conversation, and its edits; of equally dear ones those whose actions come first in ASCII order.

    ``kinds`` has a letter for each turn. A stack top holds its cost and the place of its actions among those of all tops. Actions for the same turns never
    begin one another, so that place and the next actions decide which come first.
    """
    tops, came = {EMPTY: (0, 0)}, bytearray()
    for kind in kinds:
        merged: dict[int, tuple] = {}
        for state, (cost, place) in tops.items():
            for after, more, actions, _ in READINGS[state, kind]:
                way = (cost + more, place, actions, state)
                if after not in merged or way < merged[after]:
                    merged[after] = way
        places = {key: k for k, key in enumerate(sorted({way[1:3] for way in merged.values()}))}
        tops = {after: (way[0], places[way[1:3]]) for after, way in merged.items()}
        came += bytes(merged[k][3] if k in merged else 9 for k in range(6))
    cost, _, _, state = min((cost + INSERT_COST * len(ENDINGS[top]), place, len(ENDINGS[top]), top) for top, (cost, place) in tops.items())
    edits = [ENDINGS[state]]
    for k in range(len(kinds) - 1, -1, -1):
        before = came[6 * k + state]
        edits.append(next(way[3] for way in READINGS[before, kinds[k]] if way[0] == state))
        state = before
    return cost, "".join(reversed(edits))


ACTIONS = str.maketrans("uaUA", INSERT * 2 + REROLE * 2)
REPORT = pa.struct([(k, pa.int64()) for k in ("blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("edits", pa.list_(pa.string()))])


def _report(parts: Iterable[str]) -> dict:
    """What is wrong with a conversation, and its edits by the same parts as its turns."""
    kinds = "".join(parts)
    faults = [sum(kinds.count(chr(65 + 4 * k + fault)) for k in range(4)) for fault in (BLANK, REPEATED, CUT)]
    roles = "".join(INITIALS[(ord(k) - 65) // 4] for k in kinds)
    cost, edits = parse(kinds)
    own = [k for k, c in enumerate(edits) if c in "KDUA"]
    ends, done, split = [k + 1 for k in own[:-1]] + [len(edits)], 0, []
    for part in parts:
        begin = ends[done - 1] if done else 0
        done += len(part)
        split.append(edits[begin:ends[done - 1]])
    illegal = sum(roles[k:k + 2] not in PAIRS for k in range(len(roles) - 1))
    return dict(zip(REPORT.names, [*faults, illegal, cost, edits.translate(ACTIONS), split]))


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``at``, ``turn``, ``role`` and ``text`` of all turns, where ``at`` grows with the order within a conversation.

    Turns without a number come first; turns with the same number follow by role and text. Null roles and texts become one space. Long conversations are
    split over several tasks, in each of which their turns have successive ``at``.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", "turn", blank("role"), blank("text")).repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(30)))
    return settled(rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", F.monotonically_increasing_id().alias("at"), "turn", "role", "text"))


def find_repairs(ordered: DataFrame) -> DataFrame:
    """One row for each conversation of ``in_order``: ``conv_id``, ``gaps``, the counts of faults, ``cost`` and ``audit`` of its cheapest repair, and ``edits``.

    A turn is blank, else a duplicate of an earlier one by role and text, else truncated if its text doesn't end in ``.``, ``!`` or ``?``. Blank turns and duplicates have to go.
    """
    code = F.xxhash64("role", "text")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(FINE)
    initial = F.left("role", F.lit(1))
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marks = ordered.select("conv_id", "at", "turn", code.alias("code"), fault.alias("fault"), number.alias("role"))
    again = marks.groupBy(F.col("conv_id").alias("c"), F.col("code").alias("same")).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    marks = marks.join(again, F.col("c").eqNullSafe(F.col("conv_id")) & (F.col("same") == F.col("code")), "left")
    fault = F.when((F.col("at") > F.col("first")) & (F.col("fault") != BLANK), REPEATED).otherwise(F.col("fault"))
    marks = marks.select("conv_id", "at", "turn", F.char(65 + 4 * F.col("role") + fault).alias("kind"))
    # first the parts that stood in one task, then the conversation
    parts = marks.groupBy("conv_id", F.shiftright("at", 33).alias("task")).agg(
        F.min("at").alias("first"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "kind"))), lambda x: x["kind"]), "").alias("kinds"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "kinds"))).alias("parts"))
    report = F.arrow_udf(lambda parts: pa.array([_report(p) for p in parts.to_pylist()], REPORT),
                         "struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,edits:array<string>>")
    # not deterministic in name only, so that it runs once for all of its fields
    found = whole.select("conv_id", "parts.first", report.asNondeterministic()(F.col("parts.kinds")).alias("found"))
    gaps = ordered.groupBy(F.col("conv_id").alias("c")).agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    found = found.join(gaps, F.col("c").eqNullSafe(F.col("conv_id")))
    return found.select("conv_id", "gaps", *(f"found.{k}" for k in REPORT.names[:-1]), F.arrays_zip("first", F.col("found.edits").alias("edits")).alias("edits"))


def apply_repairs(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``at``, ``part``, ``role`` and ``text``, in the order of ``at`` and ``part``.

    New turns have an empty text. A conversation of which nothing can stay has no rows.
    """
    part = repairs.select(F.explode("edits").alias("e")).select("e.first", F.regexp_extract_all("e.edits", F.lit("[ua]*[KDUA](?:[ua]+$)?"), F.lit(0)).alias("edits"))
    edits = part.select("first", F.posexplode("edits").alias("k", "edit")).where(F.col("edit") != KEEP).select((F.col("first") + F.col("k")).alias("place"), "edit")
    rows = ordered.join(edits, F.col("place") == F.col("at"), "left").withColumn("edit", F.coalesce("edit", F.lit(KEEP))).where(F.col("edit") != DELETE)
    rows = rows.select("conv_id", "at", "role", "text", F.posexplode(F.regexp_extract_all(F.regexp_replace("edit", DELETE, ""), F.lit("."), F.lit(0))).alias("part", "e"))
    role = F.when(F.col("e") == KEEP, F.col("role")).when(F.lower("e") == "u", "user").otherwise("assistant")
    return rows.select("conv_id", "at", "part", role.alias("role"), F.when(F.col("e").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def fingerprints(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines ``role:text`` of each conversation of ``apply_repairs``.

    A hash has to read its text in order, so one task reads all turns of a conversation, but holds only a few of them at a time.
    """
    def run(batches):
        import hashlib

        key, state = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or conv != key:
                    if state is not None:
                        done.append((key, state.hexdigest()))
                    key, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column("conv_id").type), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], batch.column("conv_id").type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    lines = repaired.select("conv_id", "at", "part", F.concat("role", F.lit(":"), "text").alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return lines.select("conv_id", "line").mapInArrow(run, f"conv_id {kind}, sha256 string")
