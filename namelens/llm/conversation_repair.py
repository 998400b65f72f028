"""Conversation repair: the cheapest edits that give every conversation a regular structure.

A regular conversation has no turns, or an optional system turn and then pairs of a user and
an assistant turn.  Edits and their costs:

* ``K`` keep a turn: 0
* ``R`` give it the role user or assistant: 3
* ``D`` delete it: 4; blank and repeated turns must go
* ``I`` insert an empty user or assistant turn: 3

A truncated turn that stays costs 3 more.  Of equally cheap edits, those whose letters come
first in ASCII order are taken.

The costs from a turn to the end depend on the structure so far, of which there are four
states.  They are computed backwards, but only the costs at checkpoints are stored, one for
about as many turns as there are checkpoints: the square root of the longest conversation.
Between checkpoints the costs are computed again while the edits are chosen forwards.  So
memory grows with the square root of a conversation, and its turns are marked, joined with
their edits and written in parallel, however many it has.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelens.llm.storage import plain_text, saved

INSERT, RELABEL, DELETE, TRUNCATED = 3, 3, 4, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
MADE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the turn that an insertion or new role adds
WHITE = r"' \t\n\u000b\f\r'"

Costs = tuple[int, ...]


def with_insertions(costs: list[int]) -> Costs:
    """Costs by state, where turns may be inserted first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state, MADE[state]]]) for state, cost in enumerate(costs)]
    return tuple(costs)


AT_END = with_insertions([0, 99, 99, 0])


def row_edits(state: int, mark: str) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost and next state, in ASCII order.

    A mark is the initial of the role, ``o`` for other roles, in upper case if the turn is
    truncated; ``x`` marks a turn that must go.
    """
    edits = [("D", DELETE, state)]
    if mark != "x":
        extra = TRUNCATED if mark.isupper() else 0
        if (state, mark.lower()) in NEXT:
            edits.append(("K", extra, NEXT[state, mark.lower()]))
        edits.append(("R", RELABEL + extra, NEXT[state, MADE[state]]))
    return edits


@lru_cache(maxsize=100_000)
def costs_before(mark: str, after: Costs) -> Costs:
    """Costs by state before a turn, from those after it, less the smallest of them.

    Edits depend on differences only, so few different costs occur and most are looked up.
    """
    costs = with_insertions([min(cost + after[new] for _, cost, new in row_edits(state, mark)) for state in range(4)])
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=100_000)
def choose(state: int, mark: str, after: Costs) -> tuple[str, int]:
    """The edits up to and including a turn, and the state after it.

    Letters of inserted turns and new roles are followed by the role's initial.
    """
    costs = with_insertions([min(cost + after[new] for _, cost, new in row_edits(s, mark)) for s in range(4)])
    edits = ""
    while True:
        best = {letter: new for letter, cost, new in row_edits(state, mark) if cost + after[new] == costs[state]}
        if "D" not in best and INSERT + costs[NEXT[state, MADE[state]]] == costs[state]:
            edits += "I" + MADE[state]
            state = NEXT[state, MADE[state]]
            continue
        letter = min(best)
        return edits + letter + (MADE[state] if letter == "R" else ""), best[letter]


def closing(state: int) -> str:
    """The turns to insert after the last one."""
    edits = ""
    while state in (SYSTEM, USER):
        edits += "I" + MADE[state]
        state = NEXT[state, MADE[state]]
    return edits


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns with their fault: blank, duplicate (role and text occurred earlier) or truncated.

    ``place`` numbers all turns in the order of conversation, turn, role and text.  Only the
    order of places means something.
    """
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = (turns.select("conv_id", "turn", plain_text("role").alias("role"), plain_text().alias("text"))
              .withColumn("copy", F.row_number().over(copies))
              .withColumn("seen", F.expr(f"rtrim({WHITE}, text)"))
              .withColumn("fault", F.expr("""case when seen = '' then 'blank' when copy > 1 then 'duplicate'
                          when right(seen, 1) not in ('.', '!', '?') then 'truncated' end""")).drop("seen"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    # The start of a text is enough to spread the rows; whole ones would burden the driver.
    return (marked.repartitionByRange(*order, F.substring("text", 1, 50))
            .sortWithinPartitions(*order, "text", "copy").drop("copy")
            .withColumn("place", F.monotonically_increasing_id()))


def _by_conversation(blocks: DataFrame, *order) -> DataFrame:
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def store_costs(blocks: DataFrame) -> DataFrame:
    """Add to each block the costs after it; blocks go backwards, one at a time."""
    kind = blocks.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, costs = object(), AT_END
        for batch in batches:
            stored = []
            for conversation, marks in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                if conversation != current:
                    current, costs = conversation, AT_END
                stored.append(costs)
                for mark in reversed(marks):
                    costs = costs_before(mark, costs)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(stored, pa.list_(pa.int32()))],
                                             names=["conv_id", "block", "place", "marks", "costs"])

    return _by_conversation(blocks, F.desc("block")).mapInArrow(
        run, f"conv_id {kind}, block long, place long, marks string, costs array<int>")


def choose_edits(blocks: DataFrame) -> DataFrame:
    """The edits of every turn, by its place; blocks go forwards, one at a time.

    Turns inserted at the end of a conversation belong to the place of its last turn, in
    ``closing``.
    """
    last = Window.partitionBy("conv_id").orderBy(F.desc("block"))
    blocks = blocks.withColumn("last", F.row_number().over(last) == 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), START
        for batch in batches:
            places, chosen = [], []
            columns = (batch.column(i).to_pylist() for i in (0, 2, 3, 4, 5))
            for conversation, place, marks, after, is_last in zip(*columns):
                if conversation != current:
                    current, state = conversation, START
                costs = [tuple(after)]
                for mark in reversed(marks[1:]):
                    costs.append(costs_before(mark, costs[-1]))
                for i, mark in enumerate(marks):
                    edits, state = choose(state, mark, costs[-1 - i])
                    places.append(place + i)
                    chosen.append(edits)
                if is_last:
                    chosen[-1] += closing(state)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(chosen, pa.string())],
                                             names=["place", "edits"])

    return _by_conversation(blocks, "block").mapInArrow(run, "place long, edits string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits of every conversation, one row each, in order of ``place`` and ``part``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Returns conv_id,
    place, part, edit (``K``, ``R``, ``D`` or ``I``), role and text after the edit (before it,
    where a turn is deleted), and of the turn edited: turn, old_role and fault.  Without the
    deleted rows this is the repaired conversation.

    Turns are taken by number, null first, then by role and text.  Null roles and texts are
    empty, rows without a conv_id form one conversation, and repeated rows are duplicates.
    """
    rows = saved(marked_turns(turns), "turns")
    longest = rows.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    mark = F.expr("""case when fault in ('blank', 'duplicate') then 'x' else
        translate(if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), 'o'),
                  if(fault = 'truncated', 'suao', ''), if(fault = 'truncated', 'SUAO', '')) end""")
    marks = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "mark"))), lambda m: m["mark"]), "")
    blocks = (rows.select("conv_id", "place", F.coalesce(mark, F.lower(mark)).alias("mark"),
                          F.expr(f"place div {math.isqrt(longest) + 1}").alias("block"))
              .groupBy("conv_id", "block").agg(F.min("place").alias("place"), marks.alias("marks")))
    edits = choose_edits(store_costs(blocks))
    steps = F.posexplode(F.expr("regexp_extract_all(edits, '[DIKR][ua]?', 0)")).alias("part", "step")
    made = F.expr("case right(step, 1) when 'u' then 'user' when 'a' then 'assistant' end")
    own = lambda column: F.when(F.col("edit") != "I", F.col(column))
    return (rows.join(edits, "place").select("*", steps)
            .withColumn("edit", F.left("step", F.lit(1))).withColumn("old_role", own("role"))
            .select("conv_id", "place", "part", "edit", F.coalesce(made, "role").alias("role"),
                    F.coalesce(own("text"), F.lit("")).alias("text"), own("turn").alias("turn"), "old_role",
                    own("fault").alias("fault")))


DIGEST = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
_COSTS = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}


class _Summary:
    """Running totals of one conversation."""

    def __init__(self):
        self.first = self.turn = self.role = None
        self.n_turns = self.illegal = self.cost = self.n_kept = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit: list[str] = []
        self.text = hashlib.sha256()

    def add(self, edit: str, role: str, text: str, turn: int | None, old_role: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += _COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if fault:
            self.faults[fault] += 1
        if edit != "D":
            self.text.update(f"{'\n' if self.n_kept else ''}{role}:{text}".encode())
            self.n_kept += 1
        if edit != "I":
            if self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role[:1]
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.n_turns = turn, self.n_turns + 1

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.n_turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: faults, edits and the repaired text.

    Returns gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose
    roles can't follow each other), cost, audit (the letters of the edits) and repaired_sha256
    (of ``role:text``, one turn a line).  The first five describe the turns before repair.  A
    conversation without turns has zeros, no edits and the digest of an empty text.

    A digest needs a conversation's turns in order, so they stream through one task, which
    holds only the letters of the edits.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *DIGEST]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary, id_type = None, None, pa.null()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            columns = list(zip(*rows)) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            done, id_type = [], batch.column(0).type
            for conversation, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conversation != current:
                    if summary:
                        done.append((current, *summary.row()))
                    current, summary = conversation, _Summary()
                summary.add(*edit)
            yield table(done)
        if summary:
            yield table([(current, *summary.row())])

    edits = _by_conversation(repair_conversations(turns), "place", "part").select(
        "conv_id", "edit", "role", "text", "turn", "old_role", "fault")
    found = edits.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{name} long' for name in DIGEST[:6])}, "
                                  "audit string, repaired_sha256 string")
    empty = dict.fromkeys(DIGEST[:6], 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = conversations.select("conv_id").distinct()
    same = ids["conv_id"].eqNullSafe(found["conv_id"])
    return ids.join(found, same, "left").select(ids["conv_id"], *[F.coalesce(name, F.lit(value)).alias(name)
                                                                   for name, value in empty.items()])
