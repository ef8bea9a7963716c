"""Repairs of conversations against a search through all edits. All turns are made up for the test."""

import hashlib
import random
import re

import pytest

from roomlens.llm import repair

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


def plain_faults(turns):
    """The first fault of each (role, text)."""
    for k, (role, text) in enumerate(turns):
        end = text.rstrip(WHITE)
        yield "blank" if not end else "duplicate" if (role, text) in turns[:k] else "truncated" if end[-1] not in ".!?" else ""


def plain_repair(turns):
    """(cost, audit, repaired turns) by trying all edits that cost no more than deleting every turn."""
    faults, found = list(plain_faults(turns)), []

    def go(k, cost, audit, kept):
        if cost > 2 * len(turns) or not re.fullmatch("(s?(ua)*u?)?", "".join(r[:1] or "?" for r, _ in kept)):
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in kept)):
            found.append((cost, audit, kept))
        for role in ("user", "assistant"):
            go(k, cost + 5, audit + "I", [*kept, (role, "")])
        if k < len(turns):
            (role, text), fault = turns[k], faults[k]
            go(k + 1, cost + 2, audit + "D", kept)
            if fault in ("", "truncated"):
                go(k + 1, cost + 5 * bool(fault), audit + "K", [*kept, (role, text)])
                for other in ("user", "assistant"):
                    go(k + 1, cost + 5 * bool(fault) + 1, audit + "R", [*kept, (other, text)])

    go(0, 0, "", [])
    return min(found, key=lambda f: f[:2])


def talks(count, seed=3):
    rng = random.Random(seed)
    for k in range(count):
        yield [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["", "Hi.", "So?", "\t", "And then", "Go!", "Well. "]) + (str(rng.randrange(99)) + "." if rng.random() < .6 else ""))
               for _ in range(rng.randrange(1, 7))]


def results(spark, rows, schema="conv_id long, turn long, role string, text string"):
    ordered = repair.in_order(spark.createDataFrame(rows, schema))
    found = repair.find_repairs(ordered)
    fixed = repair.apply_repairs(ordered, found)
    sha = {r.conv_id: r.sha256 for r in repair.fingerprints(fixed).collect()}
    out = {}
    for r in fixed.orderBy("at", "part").collect():
        out.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in found.collect()}, out, sha


def test_repairs_equal_plain_search(spark):
    made = dict(enumerate(talks(150)))
    found, fixed, sha = results(spark, [(c, 2 * k, *turn) for c, turns in made.items() for k, turn in enumerate(turns)])
    for c, turns in made.items():
        cost, audit, kept = plain_repair(turns)
        r, faults = found[c], list(plain_faults(turns))
        pairs = [(a[0][:1] + b[0][:1]) for a, b in zip(turns, turns[1:])]
        assert (r.cost, r.audit, fixed.get(c, [])) == (cost, audit, kept)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert (r.gaps, r.illegal) == (len(turns) - 1, sum(p not in ("su", "ua", "au") for p in pairs))
        assert sha.get(c) == (hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest() if kept else None)


@pytest.mark.parametrize("turns", [2, 3001])
def test_long_conversation_in_many_tasks(spark, turns):
    rows = [(1, k, "ua"[k % 2] + "x", f"Turn {k}.") for k in range(turns)] + [(0, 0, "user", "Hi."), (2, 0, "user", "Hi.")]
    found, fixed, _ = results(spark, rows)
    assert found[1].audit == "K" * (turns - turns % 2) + "D" * (turns % 2) and len(fixed[1]) == turns - turns % 2
    assert found[0].audit == found[2].audit == "D" and 0 not in fixed


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (None, 4, "assistant", "Yes."), (7, None, "user", "Same."), (7, None, "user", "Same."), (7, 1, "assistant", "Fine.")]
    found, fixed, sha = results(spark, rows)
    assert (found[None].audit, found[None].blank, found[None].gaps) == ("DKK", 1, 0)
    assert (found[7].audit, found[7].duplicate, found[7].gaps) == ("KDK", 1, 0)
    assert fixed[None] == [("user", "Hi."), ("assistant", "Yes.")] and set(sha) == {None, 7}
    assert results(spark, []) == ({}, {}, {})
