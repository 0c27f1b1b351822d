"""Repair the order of roles in conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns are kept, deleted, given another role, or
inserted without text. Blank turns and turns seen earlier must go, and a turn
whose end is missing costs extra if it stays. Of the cheapest repairs, the one
whose letters (``EDITS``) come first in the alphabet is taken.

The cheapest way on from a turn depends only on the role before it, so a vector
of four costs says all about the turns behind. Vectors that differ by a constant
lead to the same edits; without it only a few vectors exist, and a table gives the
next one for each kind of turn. Conversations are cut into chunks that are swept
from their ends in parallel. A chunk first guesses that it ends the conversation.
Chunks whose later neighbour turns out to start from another vector are swept again
until both sweeps meet, and such passes end when no chunk changes. Then the edits
are traced from the first turn on, chunk after chunk.

One task passes the texts of a conversation in order, holding one byte a turn of
it and no text, as a digest of a whole conversation needs.

Defined results for odd input: null roles and texts are one space. Rows of one
turn stand in order of their roles and of their texts' digests; null turns come
first. Repeated rows are duplicates of the first one. Null ``conv_id`` are one
conversation. Roles count by their first letter, in lower case; others than
s, u and a are never kept. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.tables import store

CHUNK_BITS = 12  # a chunk has at most two to this many turns
EDITS = {"D": 4, "I": 3, "K": 0, "R": 3}  # delete, insert, keep, change the role
CUT = 3  # for a turn that stays without its end
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
INITIALS = "sua"
ROLES = {"u": "user", "a": "assistant"}
#: Roles so far: none, system, user, assistant. What may follow, and what an insertion adds.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
ADDS = ["u", "u", "a", "u"]
WHITE = r"\x20\x09-\x0D"


def kind(initial: int, fault: int) -> str:
    """A turn's letter: its role's place in ``INITIALS`` (3: another) and its fault."""
    return chr(65 + 4 * initial + fault)


KINDS = {kind(i, f): (i, f) for i in range(4) for f in range(4)}


class Step(NamedTuple):
    inserted: str  # roles inserted before the turn, by their first letters
    edit: str
    role: str | None  # the turn's new role, if it changes
    cost: int
    state: int


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in costs:
        costs = [min(c, EDITS["I"] + costs[NEXT[q][ADDS[q]]]) for q, c in enumerate(costs)]
    return costs


def _choices(state: int, initial: int, fault: int) -> list[Step]:
    """What can be done with a turn, by the letters' order."""
    out = [Step("", "D", None, EDITS["D"], state)]
    if fault in (FINE, TRUNCATED):
        more = CUT if fault == TRUNCATED else 0
        if (same := INITIALS[initial : initial + 1]) in NEXT[state]:
            out.append(Step("", "K", None, EDITS["K"] + more, NEXT[state][same]))
        out.append(Step("", "R", ROLES[ADDS[state]], EDITS["R"] + more, NEXT[state][ADDS[state]]))
    return out


class Sweep:
    """Tables over all cost vectors. Vector 0 stands at the end of a conversation."""

    def __init__(self):
        vectors = [tuple(_with_inserts([0, float("inf"), float("inf"), 0]))]
        number = {vectors[0]: 0}
        self.before: list[dict[str, int]] = []  # the vector before a turn of each kind
        self.steps: list[dict[str, list[Step]]] = []  # the edit from each state
        for after in vectors:  # grows while it runs
            self.before.append({})
            self.steps.append({})
            for letter, (initial, fault) in KINDS.items():
                choices = [_choices(q, initial, fault) for q in range(4)]
                costs = _with_inserts([min(c.cost + after[c.state] for c in own) for own in choices])
                vector = tuple(c - min(costs) for c in costs)
                if vector not in number:
                    number[vector] = len(vectors)
                    vectors.append(vector)
                self.before[-1][letter] = number[vector]
                self.steps[-1][letter] = [self._step(q, choices, costs, after) for q in range(4)]
        self.last = [self._last(q) for q in range(4)]

    def _step(self, state: int, choices: list[list[Step]], costs: list[float], after: tuple) -> Step:
        inserted = ""
        while True:
            good = [c for c in choices[state] if c.cost + after[c.state] == costs[state]]
            more = NEXT[state][ADDS[state]]
            if good and (good[0].edit < "I" or costs[state] != EDITS["I"] + costs[more]):
                return good[0]._replace(inserted=inserted, cost=good[0].cost + EDITS["I"] * len(inserted))
            inserted, state = inserted + ADDS[state], more

    def _last(self, state: int) -> str:
        """Roles inserted after the last turn."""
        out = ""
        while state not in (0, 3):
            out, state = out + ADDS[state], NEXT[state][ADDS[state]]
        return out

    def head(self, turns: str, tail: int, old: tuple[int, int] | None = None) -> int:
        """The vector before ``turns``, given that behind them. ``old`` is an
        earlier sweep's tail and head; the head holds if both sweeps meet."""
        other = old[0] if old else None
        for letter in reversed(turns):
            if tail == other:
                return old[1]
            tail = self.before[tail][letter]
            if old:
                other = self.before[other][letter]
        return tail

    def trace(self, chunks: list[tuple[str, int]]) -> Iterator[tuple[int, int, Step]]:
        """Role and fault of each turn, and what to do with it."""
        state = 0
        for turns, tail in chunks:
            after = []
            for letter in reversed(turns):
                after.append(tail)
                tail = self.before[tail][letter]
            for letter, vector in zip(turns, reversed(after)):
                step = self.steps[vector][letter][state]
                state = step.state
                yield *KINDS[letter], step
        yield 3, FINE, Step(self.last[state], "", None, EDITS["I"] * len(self.last[state]), state)


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))


def mark(turns: DataFrame) -> DataFrame:
    """``(conv_id, at, turns)``: chunks of conversations, a letter for each turn."""
    full, end = F.col("text").rlike(f"[^{WHITE}]"), F.col("text").rlike(rf"[.!?][{WHITE}]*\z")
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(~full, BLANK).when(~end, TRUNCATED).otherwise(FINE)
    order = ["conv_id", "turn", "role", "digest", "copy"]
    # The last key only spreads equal rows, which may change places.
    thin = turns.select("conv_id", "turn", "role", "digest", place.alias("place"), fault.alias("fault"), F.monotonically_increasing_id().alias("copy"))
    thin = store(thin.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "role", "digest", "place", "fault", F.monotonically_increasing_id().alias("number")), "turns")
    again = store(thin.groupBy(*[F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "digest")]).agg(
        F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"), "repeated_turns")
    both = thin.join(again, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest")), "left")
    seen = (F.col("fault") != BLANK) & (F.col("number") > F.col("first"))
    letter = F.char(65 + 4 * F.col("place") + F.when(seen, DUPLICATE).otherwise(F.col("fault")))
    return both.groupBy("conv_id", F.shiftright("number", CHUNK_BITS).alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("number", letter.alias("letter")))).alias("all")).select("conv_id", "at", F.array_join("all.letter", "").alias("turns"))


def stitch(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``tail``, the cost vector behind each."""
    own = Window.partitionBy("conv_id")
    chunks = store(chunks.withColumn("alone", F.count(F.lit(1)).over(own) == 1).withColumn("tail", F.lit(0)), "chunks")
    parts = chunks.filter("not alone").select("conv_id", "at", "turns", F.lit(None).cast("int").alias("old"), F.lit(None).cast("int").alias("head"), "tail")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema)

    def run(batches):
        sweep = Sweep()
        for batch in batches:
            turns, old, head, tail = (c.to_pylist() for c in batch.columns[2:])
            heads = [h if o == t else sweep.head(x, t, None if o is None else (o, h)) for x, o, h, t in zip(turns, old, head, tail)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column(5), pa.array(heads, pa.int32()), batch.column(5)], names=batch.schema.names)

    later = F.coalesce(F.lead("head").over(own.orderBy("at")), F.lit(0))
    while True:
        parts = store(parts.mapInArrow(run, kinds).withColumn("tail", later), "sweeps")
        if parts.filter("tail <> old").isEmpty():
            return chunks.filter("alone").select("conv_id", "at", "turns", "tail").unionByName(parts.select("conv_id", "at", "turns", "tail"))


class Turn(NamedTuple):
    conv_id: object
    turn: int | None
    old_role: int  # place in INITIALS, or 3
    fault: int
    step: Step
    role: str | None
    text: str | None


def _walk(batches) -> Iterator[Turn]:
    """Every turn with its edit; a last one for each conversation has no role."""
    sweep, current, chunks, plan = Sweep(), None, [], None
    for whole in batches:
        for at in range(0, len(whole), 1000):
            for conv_id, place, turns, tail, turn, role, text in zip(*(c.to_pylist() for c in whole.slice(at, 1000).columns)):
                if place is not None:  # a chunk; all come before the first turn
                    if plan:
                        yield Turn(current, None, *next(plan), None, None)
                        chunks, plan = [], None
                    current = conv_id
                    chunks.append((turns, tail))
                else:
                    plan = plan or sweep.trace(chunks)
                    yield Turn(conv_id, turn, *next(plan), role, text)
    if plan:
        yield Turn(current, None, *next(plan), None, None)


def _ordered(conversations: DataFrame) -> DataFrame:
    """Each conversation's chunks, then its turns, in one task."""
    turns = _turns(conversations)
    both = stitch(mark(turns)).unionByName(turns, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("at").asc_nulls_last(), "turn", "role", "digest").select(
        "conv_id", "at", "turns", "tail", "turn", "role", "text")


def _result(turn: Turn) -> list[tuple]:
    """``(edit, turn, role, text)`` of what is left at a turn's place."""
    out = [("I", None, ROLES[r], "") for r in turn.step.inserted]
    return out + [(turn.step.edit, turn.turn, turn.step.role or turn.role, turn.text)] if turn.step.edit in ("K", "R") else out


def _table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired turns of ``conversations(conv_id, turn, role, text)`` with
    their ``position`` and ``edit``: kept (K), given another role (R) or inserted (I)."""
    ordered = _ordered(conversations)
    names = ["conv_id", "position", "edit", "turn", "role", "text"]

    def run(batches):
        if (first := next(batches, None)) is None:
            return
        kinds = [first.schema.field("conv_id").type, pa.int64(), pa.string(), first.schema.field("turn").type, pa.string(), pa.string()]
        rows, size, at = [], 0, 0
        for turn in _walk(chain([first], batches)):
            for edit, *rest in _result(turn):
                rows.append((turn.conv_id, at, edit, *rest))
                at, size = at + 1, size + len(rest[-1])
            if turn.role is None:
                at = 0
            if len(rows) > 1000 or size > 1 << 22:
                yield _table(rows, names, kinds)
                rows, size = [], 0
        if rows:
            yield _table(rows, names, kinds)

    kind = {f.name: f.dataType.simpleString() for f in ordered.schema}
    return ordered.mapInArrow(run, f"conv_id {kind['conv_id']}, position bigint, edit string, turn {kind['turn']}, role string, text string")


class _Summary:
    """Counts, edits and digest of one conversation."""

    def __init__(self):
        self.turns, self.least, self.last, self.role = 0, None, None, None
        self.faults, self.illegal, self.cost, self.audit = [0] * 4, 0, 0, []
        self.digest, self.started = hashlib.sha256(), False

    def add(self, turn: Turn) -> None:
        if turn.turn is not None and turn.turn != self.last:  # turns come in order
            self.least = turn.turn if self.least is None else self.least
            self.last, self.turns = turn.turn, self.turns + 1
        if turn.role is not None:
            self.faults[turn.fault] += 1
            self.illegal += self.role is not None and (self.role, turn.old_role) not in ((0, 1), (1, 2), (2, 1))
            self.role = turn.old_role
        self.cost += turn.step.cost
        self.audit.append("I" * len(turn.step.inserted) + turn.step.edit)
        for _, _, role, text in _result(turn):
            self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True

    def row(self, conv_id) -> tuple:
        gaps = self.last - self.least + 1 - self.turns if self.turns else 0
        return conv_id, gaps, *(self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def summaries(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: missing turn numbers (``gaps``), turns by
    their first fault, neighbours whose roles do not follow each other
    (``illegal``), the repair's ``cost`` and its edits' letters (``audit``), and a
    digest of the repaired conversation."""
    ordered = _ordered(conversations)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv_id", *counts, "audit", "repaired_sha256"]

    def run(batches):
        if (first := next(batches, None)) is None:
            return
        kinds = [first.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
        rows, own = [], _Summary()
        for turn in _walk(chain([first], batches)):
            own.add(turn)
            if turn.role is None:
                rows.append(own.row(turn.conv_id))
                own = _Summary()
                if len(rows) > 1000:
                    yield _table(rows, names, kinds)
                    rows = []
        if rows:
            yield _table(rows, names, kinds)

    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string")
