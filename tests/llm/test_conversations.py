"""Repairs of conversations against trying every sequence of edits. All turns are made up for the test."""

import hashlib
import random
import re
from itertools import count

from triplake.llm.conversations import repair_report, repair_turns

TURNS = "conv_id long, turn long, role string, text string, choices string"
SPACE = " \t\n\x0b\x0c\r"


def brute_force(turns):
    """The least cost, and of its sequences of edits the first in ASCII order, with the repaired turns."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    seen, faults = set(), []
    for _, role, text in turns:
        shown = text.rstrip(SPACE)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    for limit in count():
        found = []

        def extend(i, left, edits, out):
            if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                found.append((edits, out))
            if left >= 2:
                for role in ("user", "assistant"):
                    extend(i, left - 2, edits + "I", [*out, (role, "")])
            if i == len(turns):
                return
            _, role, text = turns[i]
            if left >= 3:
                extend(i + 1, left - 3, edits + "D", out)
            cut = faults[i] == "truncated"
            if faults[i] not in ("blank", "duplicate"):
                if left >= cut:
                    extend(i + 1, left - cut, edits + "K", [*out, (role, text)])
                if left >= cut + 2:
                    for new in ("user", "assistant"):
                        extend(i + 1, left - cut - 2, edits + "R", [*out, (new, text)])

        extend(0, limit, "", [])
        if found:
            edits, out = min(found)
            numbers = [t for t, *_ in turns if t is not None]
            gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
            pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
            digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), limit, edits, digest)


def test_repairs_equal_trying_all_edits(spark):
    rng = random.Random(5)
    talks = {0: [(None, None, None)], 1: [(3, "system", "One."), (3, "system", "One.")], 2: [(1, "tool", "x")] * 2, 3: [(-2, "user", "Open"), (4, "user", " \n")]}
    for k in range(4, 90):
        talks[k] = [
            (rng.choice([None, *range(5)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(["One.", "Two!", "Three?  ", "cut off", "", " \t", None, f"n{rng.random()}."]))
            for _ in range(rng.randrange(1, 6))
        ]
    rows = [(k, *t, "extra") for k, turns in talks.items() for t in turns]
    rng.shuffle(rows)
    found = {r[0]: tuple(r[1:]) for r in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {k: brute_force(turns) for k, turns in talks.items()}


def test_long_conversation_spans_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "") for i in range(3001)] + [(8, 0, "user", "Hello.", "")]
        edits = repair_turns(spark.createDataFrame(rows, TURNS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    talk = [r for r in edits if r.conv_id == 7]
    assert "".join(r.edit for r in talk) == "K" * 3001 + "I"
    assert [r.turn for r in talk] == [*range(3001), None] and talk[-1].repaired_role == "assistant"
    assert [(r.edit, r.repaired_role) for r in edits if r.conv_id == 8] == [("K", "user"), ("I", "assistant")]


def test_no_turns_give_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert repair_report(empty).count() == repair_turns(empty).count() == 0
