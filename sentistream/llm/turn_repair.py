"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.  ``repair``
turns each conversation into a sound one by editing its turns in order:

==========  ====  =======================================================================================
edit        cost  meaning
==========  ====  =======================================================================================
D (delete)  3     drops the turn; the only edit for blank turns and for repeats of an earlier turn
I (insert)  2     adds an empty user or assistant turn
K (keep)    0     leaves the turn as it is
R (rerole)  2     gives the turn to the user or the assistant
==========  ====  =======================================================================================

A truncated turn that stays costs 1 more.  Of several cheapest repairs, the one whose letters come first in ASCII order
is taken.

**How it works.**  What the rest of a conversation costs depends only on the state of the grammar, so four numbers after
each turn describe it.  One pass runs over each conversation from its end and stores these four numbers at checkpoints
only, about the square root of its length apart.  A second pass walks forward, a block between two checkpoints at a time:
it computes the block's numbers again from the checkpoint behind it and picks the first edit that keeps to the cheapest
cost.  Both passes are streams over sorted rows, so a task holds one block of a conversation, never all of it.

**Odd rows.**  Turns are taken by their number, those without one first, equal numbers by role and text.  A null role or
text counts as an empty one; a role fits the grammar by its first letter.  A null conversation id is a conversation of its
own.  Other columns of the input are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1  # costs

# States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
EXPECTED = ("user", "user", "assistant", "user")  # the turn that can follow each state, but for a system turn
FOLLOWED = (USER, USER, ASSISTANT, USER)
AT_END = (0, 2 * INSERT, INSERT, 0)

_SPACE = r"[\x20\x09-\x0D]"
_ENDED = rf"[.!?]{_SPACE}*\z"
REPAIRED = "conv_id long, turn long, given_role string, fault string, edit string, cost long, role string, text string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _fault(repeats: Column) -> Column:
    return (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(repeats > 1, DUPLICATE)
            .when(~F.col("text").rlike(_ENDED), TRUNCATED))


def _inserted(cost: list[int]) -> tuple[int, ...]:
    """Costs per state when turns may also be inserted first; more than two in a row never pay."""
    for _ in range(2):
        cost = [min(c, INSERT + cost[FOLLOWED[s]]) for s, c in enumerate(cost)]
    return tuple(cost)


def _before(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost from each state, from this turn to the end, given the costs ``after`` it."""
    cost = [DELETE + c for c in after]
    if fault in (None, TRUNCATED):
        stays = CUT_SHORT if fault else 0
        for s in range(4):
            kept = NEXT.get(initial, (None,) * 4)[s]
            cost[s] = min(cost[s], stays + REROLE + after[FOLLOWED[s]], *([stays + after[kept]] if kept is not None else []))
    return _inserted(cost)


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations from their last turn to the first: adds ``ahead``, the costs behind a block, at the block's first turn."""
    conversation, costs, behind, width = object(), AT_END, AT_END, 1
    for batch in batches:
        ahead = []
        for conv, place, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "fault")), strict=True):
            if conv != conversation:
                conversation, costs, behind, width = conv, AT_END, AT_END, isqrt(place) + 1
            elif place % width == 0:  # the last turn of a block; blocks begin at places 1, width + 1, ...
                behind = costs
            costs = _before(role[:1], fault, costs)
            ahead.append(behind if place % width == 1 else None)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ahead, pa.list_(pa.int64()))], [*batch.schema.names, "ahead"])


def _walk(block: list[dict], state: int, at_end: bool) -> tuple[list[tuple], int]:
    """The edits of one block from ``state`` on, and the state behind it."""
    after = [tuple(block[0]["ahead"])]
    for row in reversed(block):
        after.append(_before(row["role"][:1], row["fault"], after[-1]))
    rows = []

    def insert(state: int) -> int:
        rows.append((row["conv_id"], None, None, None, "I", INSERT, EXPECTED[state], ""))
        return FOLLOWED[state]

    for i, row in enumerate(block):
        here, then = after[len(block) - i], after[len(block) - i - 1]
        given = (row["conv_id"], row["turn"], row["role"], row["fault"])
        stays = CUT_SHORT if row["fault"] == TRUNCATED else 0
        while here[state] != DELETE + then[state] and here[state] == INSERT + here[FOLLOWED[state]]:
            state = insert(state)
        kept = NEXT.get(row["role"][:1], (None,) * 4)[state]
        if here[state] == DELETE + then[state]:
            rows.append((*given, "D", DELETE, None, row["text"]))
        elif kept is not None and here[state] == stays + then[kept]:
            rows.append((*given, "K", stays, row["role"], row["text"]))
            state = kept
        else:
            rows.append((*given, "R", REROLE + stays, EXPECTED[state], row["text"]))
            state = FOLLOWED[state]
    while at_end and AT_END[state]:
        state = insert(state)
    return rows, state


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [*zip(*rows, strict=True)] or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_REPAIRED = pa.schema([(f.split()[0], pa.int64() if f.split()[1] == "long" else pa.string()) for f in REPAIRED.split(", ")])
_SUMMARY = pa.schema([(f.split()[0], pa.int64() if f.split()[1] == "long" else pa.string()) for f in SUMMARY.split(", ")])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations from their first turn to the last, with checkpoints, to edited turns."""
    block, state = [], START
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if block and row["ahead"] is not None:
                rows, state = _walk(block, state, row["place"] == 1)
                done += rows
                block = []
                if row["place"] == 1:
                    state = START
            block.append(row)
        yield _table(done, _REPAIRED)
    if block:
        yield _table(_walk(block, state, True)[0], _REPAIRED)


def repair(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) to their edited turns, one row per edit.

    ``given_role`` and ``fault`` (blank, duplicate, truncated or null) describe the turn as it was, ``edit`` and ``cost``
    what happens to it, ``role`` the role it has now (null if deleted) and ``text`` its text.  Inserted turns have no
    number.  Each conversation lies in one partition, its rows in order.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "repeat")
    placed = (rows.withColumn("repeat", F.row_number().over(same))
              .select(*rows.columns, _fault(F.col("repeat")).alias("fault"), F.row_number().over(order).cast("long").alias("place")))
    columns = "conv_id long, turn long, role string, text string, fault string, place long"
    marked = (placed.sortWithinPartitions("conv_id", F.desc("place"))
              .mapInArrow(_checkpoints, f"{columns}, ahead array<long>"))
    return marked.sortWithinPartitions("conv_id", "place").mapInArrow(_edits, REPAIRED)


class _Summary:
    """Counts and the running digest of one conversation."""

    def __init__(self, conv: int | None):
        self.conv, self.audit, self.digest, self.turns = conv, [], hashlib.sha256(), 0
        self.first = self.last = self.role = None
        self.distinct = self.illegal = self.cost = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)

    def add(self, turn, given, fault, edit, cost, role, text) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None:
                self.first = turn if self.first is None else self.first
                self.distinct += turn != self.last
                self.last = turn
            self.illegal += self.role is not None and self.role[:1] + given[:1] not in ("su", "ua", "au")
            self.role = given
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.turns else ''}{role}:{text}".encode())
            self.turns += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current.conv != conv:
                done += [current.row()] if current else []
                current = _Summary(conv)
            current.add(*edit)
        yield _table(done, _SUMMARY)
    if current:
        yield _table([current.row()], _SUMMARY)


def summarize(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result, which must come unchanged, as it relies on the order of its rows.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate`` and ``truncated`` the
    faults; ``illegal`` neighbouring turns whose roles don't fit together; ``audit`` holds the edits' letters and
    ``repaired_sha256`` is the digest of the repaired turns as lines of ``role:text``.
    """
    return repaired.mapInArrow(_summaries, SUMMARY)
