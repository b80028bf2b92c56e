"""Repairs the order of speakers in conversations with the cheapest edits.

Turns are dealt by conversation and streamed in order, so that a conversation of any
length passes through one task in constant memory. Spark sorts them latest first for the
pass that finds the cheapest way to end from each state, which leaves two bytes of choices
on every turn, and earliest first for the pass that follows the choices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from triplake.functions.sql import literal

#: A repaired conversation is empty or an optional system turn before pairs of user and
#: assistant turns. States name the last turn: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)

#: The state after the next user or assistant turn, and the costs of reaching an end from each state.
FOLLOWING, ENDING = (USER, USER, ASSISTANT, USER), (0, 4, 2, 0)

#: Costs of the edits, and of keeping a turn that is cut off in any role.
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1

#: What is done with a turn, after up to three insertions before it.
ACTIONS = "DKR"

SPACES = " \t\n\x0b\x0c\r"

_TRIMMED = f"trim(trailing {literal(SPACES)} from text)"
_FAULT = f"""case when {_TRIMMED} = '' then 'blank' when copy > 1 then 'duplicate'
    when right({_TRIMMED}, 1) not in ('.', '!', '?') then 'truncated' end"""


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn whose role has this initial; None where it can't stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    expected = "a" if state == USER else "u"
    return FOLLOWING[state] if initial == expected else None


@cache
def _choices(later: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs to the end from each state before a turn, given those after it, and the packed choices.

    Costs are relative to the least of them, so that few different ones occur. Each state's
    choice takes four bits: the insertions before the turn, times three, plus its action.
    Among the cheapest edits, those whose initials come first in ASCII order are chosen.
    """
    cut, whole = CUT_OFF if fault == "truncated" else 0, fault not in ("blank", "duplicate")

    def actions(state: int) -> list[float]:
        kept = _kept(state, initial) if whole else None
        return [
            DELETE + later[state],
            float("inf") if kept is None else cut + later[kept],
            REROLE + cut + later[FOLLOWING[state]] if whole else float("inf"),
        ]

    costs, packed = [], 0
    for first in range(4):
        state, paths = first, []
        for inserted in range(4):
            delete, keep, rerole = actions(state)
            paths.append((INSERT * inserted, delete, keep, rerole))
            state = FOLLOWING[state]
        least = min(before + min(own) for before, *own in paths)
        for inserted, (before, *own) in enumerate(paths):
            further = any(later_before + min(later_own) == least for later_before, *later_own in paths[inserted + 1 :])
            ties = [action for action, cost in enumerate(own) if before + cost == least]
            # D comes before I, and I before K and R.
            if ties and (ties[0] == 0 or not further):
                packed |= (3 * inserted + ties[0]) << 4 * first
                break
        costs.append(least)
    low = min(costs)
    return tuple(int(c - low) for c in costs), packed


def _backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the packed choices to turns that come latest first."""
    last, later = object(), ENDING
    for batch in batches:
        out = []
        for conversation, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conversation != last:
                last, later = conversation, ENDING
            later, packed = _choices(later, role[:1], fault)
            out.append(packed)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.int32())], names=[*batch.schema.names, "choices"])


EDITS = "turn long, role string, text string, fault string, edit string, repaired_role string"


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follows the choices of turns that come earliest first; gives one row for each edit."""
    last, state, schema = None, START, None

    def inserted(conversation: object, times: int) -> Iterator[tuple]:
        nonlocal state
        for _ in range(times):
            state = FOLLOWING[state]
            yield conversation, None, None, "", None, "I", "user" if state == USER else "assistant"

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    for batch in batches:
        rows = []
        schema = pa.schema([batch.schema.field("conv_id"), ("turn", pa.int64()), *((n, pa.string()) for n in ("role", "text", "fault", "edit", "repaired_role"))])
        for conversation, turn, role, text, fault, packed in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "choices"))):
            if last is None or conversation != last[0]:
                if last is not None:
                    rows += inserted(last[0], ENDING[state] // INSERT)
                last, state = (conversation,), START
            before, action = divmod(packed >> 4 * state & 15, 3)
            rows += inserted(conversation, before)
            new = None
            if ACTIONS[action] == "K":
                state, new = _kept(state, role[:1]), role
            elif ACTIONS[action] == "R":
                state = FOLLOWING[state]
                new = "user" if state == USER else "assistant"
            rows.append((conversation, turn, role, text, fault, ACTIONS[action], new))
        if rows:
            yield table(rows)
    if last is not None and ENDING[state]:
        yield table(list(inserted(last[0], ENDING[state] // INSERT)))


REPORT = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string"""


class _Report:
    """What is told of one conversation, from its edits in order."""

    def __init__(self, conversation: object):
        self.conversation, self.audit, self.digest = conversation, [], hashlib.sha256()
        self.faults, self.illegal, self.cost, self.kept = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, False
        self.first = self.latest = self.initial = None
        self.turns = 0

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"I": INSERT, "R": REROLE, "D": DELETE, "K": 0}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = role[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.latest:
                self.first, self.latest, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.kept else ''}{new}:{text}".encode())
            self.kept = True

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reports(edits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, schema = None, None

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    for batch in edits:
        done = []
        schema = pa.schema([batch.schema.field("conv_id"), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if report is None or conversation != report.conversation:
                if report is not None:
                    done.append(report.row())
                report = _Report(conversation)
            report.add(*edit)
        if done:
            yield table(done)
    if report is not None:
        yield table([report.row()])


def _with_choices(turns: DataFrame) -> DataFrame:
    """Turns in order within their conversation, each with its fault and the cheapest ways on from it."""
    known = turns.selectExpr("conv_id", "cast(turn as long) turn", "coalesce(role, '') role", "coalesce(text, '') text").repartition("conv_id")
    copies = known.selectExpr("*", "row_number() over (partition by conv_id, role, text order by turn) copy")
    latest_first = copies.selectExpr("*", f"{_FAULT} fault").sortWithinPartitions("conv_id", "turn", "role", "text", "copy", ascending=[True, False, False, False, False])
    found = latest_first.mapInArrow(_backward, f"{', '.join(f'{n} {t}' for n, t in latest_first.dtypes)}, choices int")
    return found.sortWithinPartitions("conv_id", "turn", "role", "text", "copy")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give each conversation an order of speakers that a model can learn from.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Turns are taken
    by number, those without one first, ties by role and text. A null role or text is an
    empty one, and turns without conv_id are one conversation. Blank and repeated turns
    (same role and text as an earlier one) go; others stay, get another role, or go, and
    missing turns are inserted without text.

    Returns one row for each edit, in order within its partition: conv_id, turn, role, text,
    fault (blank, duplicate, truncated or null), edit (K keep, R new role, D delete,
    I insert) and repaired_role (null where deleted).
    """
    return _with_choices(turns).mapInArrow(_forward, f"conv_id {dict(turns.dtypes)['conv_id']}, {EDITS}")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cost of its repair, and the repair's digest.

    Takes the same rows as ``repair_turns``. ``gaps`` counts the numbers missing between the
    first and last turn, ``illegal`` the neighbours that may not follow each other, ``audit``
    has the initials of all edits, and ``repaired_sha256`` is over the lines ``role:text``.
    """
    return _with_choices(turns).mapInArrow(lambda batches: _reports(_forward(batches)), f"conv_id {dict(turns.dtypes)['conv_id']}, {REPORT}")
