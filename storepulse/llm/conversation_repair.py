"""Repair the turn structure of conversations with the fewest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import column_function
from storepulse.scratch import Scratch

#: White space as ASCII knows it.
SPACE = " \t\n\x0b\x0c\r"

DELETE_COST, INSERT_COST, CHANGE_COST, TRUNCATED_COST = 2, 5, 1, 5
NEVER = 1 << 60

#: What a conversation ends with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The turn that a changed role or an inserted turn makes after each of these.
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = (None, None, "user", "assistant")
#: The state that a kept turn leads to, by what came before it and its role's initial.
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
        (USER, "a"): ASSISTANT}
#: Cost of completing a conversation after its last turn.
ENDING = (0, 2 * INSERT_COST, INSERT_COST, 0)


def _edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn with their cost and the state they lead to, in the order of their letters.

    A turn's code is its role's initial, in upper case if its text is cut off,
    or a dash if it must go.
    """
    edits = [("D", DELETE_COST, state)]
    if code != "-":
        more = TRUNCATED_COST if code.isupper() else 0
        if (state, code.lower()) in KEPT:
            edits.append(("K", more, KEPT[state, code.lower()]))
        edits.append(("R", CHANGE_COST + more, FOLLOWING[state]))
    return edits


def costs_before(code: str, after: list[int]) -> list[int]:
    """Least cost from each state before a turn to the end, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _edits(code, state)) for state in STATES]
    for _ in range(2):  # turns may be inserted first; a third would lead back to where it began
        costs = [min(cost, INSERT_COST + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return costs


def crossing_costs(codes: str) -> list[list[int]]:
    """Least cost of passing a block of turns, from each state to each state."""
    columns = []
    for end in STATES:
        costs = [0 if state == end else NEVER for state in STATES]
        for code in reversed(codes):
            costs = costs_before(code, costs)
        columns.append(costs)
    return [[min(column[state], NEVER) for column in columns] for state in STATES]


def checkpoints(blocks: list[list[list[int]]]) -> list[list[int]]:
    """Least costs from the end of each block to the end of the conversation."""
    after = [list(ENDING)]
    for crossing in reversed(blocks[1:]):
        after.append([min(cost + rest for cost, rest in zip(row, after[-1])) for row in crossing])
    return after[::-1]


def walk(codes: str, after: list[int], state: int) -> tuple[list[str], int]:
    """The cheapest edits of each turn of a block, and the state at its end.

    Only the block's own costs are computed again.  Of equally cheap edits the
    one with the smallest letter is taken: D(elete), I(nsert), K(eep) or R(ename the role).
    """
    costs = [after]
    for code in reversed(codes):
        costs.append(costs_before(code, costs[-1]))
    edits = []
    for code in codes:
        here = costs.pop()
        done = ""
        while not done or done[-1] == "I":
            choices = [(letter, to) for letter, cost, to in _edits(code, state) if cost + costs[-1][to] == here[state]]
            if INSERT_COST + here[FOLLOWING[state]] == here[state]:
                choices.append(("I", FOLLOWING[state]))
            letter, state = min(choices)
            done += letter
        edits.append(done)
    return edits, state


def _ordered(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """The turns with a number that rises in their order, and whether they are blank or cut off."""
    text = F.coalesce("text", F.lit(" "))
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                          F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                          F.md5(text).alias("digest")).filter("conv_id is not null")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    said = F.rtrim("text", F.lit(SPACE))
    return scratch.write(
        filled.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumns({"at": F.monotonically_increasing_id(), "blank": said == "",
                      "truncated": ~F.right(said, F.lit(1)).isin(*".!?")}), "turns")


def _planned(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """The edits of every turn and the state before it.

    A conversation is cut into blocks of about the square root of the longest
    one's turns.  Costs are kept at the ends of blocks only; a task sees one
    block, or one conversation's blocks.
    """
    longest = rows.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    length = max(64, isqrt(longest))
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("role").rlike("^[sua]"), F.left("role", F.lit(1))).otherwise("x"))
    code = F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    blocks = scratch.write(
        rows.groupBy("conv_id", F.floor(F.col("at") / length).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("at", code.alias("code")))).alias("turns"))
        .select("conv_id", "block", "turns.at", F.array_join("turns.code", "").alias("codes")), "blocks")

    costs = pa.list_(pa.int64())
    crossing = column_function(lambda codes: list(map(crossing_costs, codes)), pa.list_(costs), "array<array<long>>")
    after = column_function(lambda blocks: list(map(checkpoints, blocks)), pa.list_(costs), "array<array<long>>")
    in_order = F.array_sort(F.collect_list(F.struct("block", crossing("codes").alias("costs"))))
    ends = (blocks.groupBy("conv_id").agg(in_order.alias("all"))
            .select("conv_id", F.explode(F.arrays_zip(F.col("all.block").alias("block"),
                                                      after("all.costs").alias("after"))).alias("end"))
            .select("conv_id", "end.block", "end.after"))
    ready = scratch.write(blocks.join(ends, ["conv_id", "block"]), "ready")

    exits = column_function(lambda rows: [[walk(row["codes"], row["after"], state)[1] for state in STATES]
                                          for row in rows], costs, "array<long>")

    def enter(blocks: list[list[list[int]]]) -> list[list[int]]:
        found = []
        for exits in blocks:
            states = [NOTHING]
            for to in exits[:-1]:
                states.append(to[states[-1]])
            found.append(states)
        return found

    enter = column_function(enter, costs, "array<long>")
    in_order = F.array_sort(F.collect_list(F.struct("block", exits(F.struct("codes", "after")).alias("exits"))))
    starts = (ready.groupBy("conv_id").agg(in_order.alias("all"))
              .select("conv_id", F.explode(F.arrays_zip(F.col("all.block").alias("block"),
                                                        enter("all.exits").alias("state"))).alias("start"))
              .select("conv_id", "start.block", "start.state"))

    def edit(rows: list[dict]) -> list[list[dict]]:
        found = []
        for row in rows:
            state, turns = row["state"], []
            edits, _ = walk(row["codes"], row["after"], state)
            for code, letters in zip(row["codes"], edits):
                turns.append({"edits": letters, "state": state})
                for letter in letters:
                    state = {"D": state, "K": KEPT.get((state, code.lower()))}.get(letter, FOLLOWING[state])
            found.append(turns)
        return found

    edit = column_function(edit, pa.list_(pa.struct([("edits", pa.string()), ("state", pa.int64())])),
                           "array<struct<edits:string,state:long>>")
    return (ready.join(starts, ["conv_id", "block"])
            .select(F.explode(F.arrays_zip("at", edit(F.struct("codes", "after", "state")).alias("plan"))).alias("one"))
            .select("one.at", "one.plan.*"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Every turn with its fault and the edits that repair its conversation at the least cost.

    A repaired conversation is empty, or an optional system turn followed by
    user and assistant turns in turn.  ``turns`` has conv_id, turn, role and
    text.  Returned are these, ``at`` (rises in the order of turns), fault
    (blank; duplicate: an earlier turn has the same role and text; truncated: no
    full stop, exclamation or question mark at the end; or null), edits (letters:
    any I(nsertions) before the turn, then D(elete), K(eep) or R(ename the role))
    and state (what came before).

    Deleting costs 2, renaming 1, inserting an empty turn 5, and leaving a
    truncated turn in another 5.  Blank and duplicate turns must go.  Of equally
    cheap ways the one with the smallest letters is taken.

    Turns come in the order of their numbers, those without one first; ties are
    ordered by role and then by a digest of the text.  A missing role or text
    counts as a space, and rows without a conv_id are left out.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    ordered = _ordered(turns, scratch)
    same = ["conv_id", "role", "digest"]
    narrow = ordered.drop("text")
    first = narrow.groupBy(*same).agg(F.min("at").alias("first"))
    rows = scratch.write(narrow.join(first, same).select(
        "conv_id", "at", "role", F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate")
        .when(F.col("truncated"), "truncated").alias("fault")), "faults")
    plan = _planned(rows, scratch)
    return (ordered.select("conv_id", "at", "turn", "role", "text")
            .join(rows.select("at", "fault").join(plan, "at"), "at")
            .select("conv_id", "at", "turn", "role", "text", "fault", "edits", "state"))


def _repaired(row: dict) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of the turns that a planned turn leaves, deleted ones included."""
    state = row["state"]
    for letter in row["edits"]:
        if letter == "I":
            state = FOLLOWING[state]
            yield letter, NAMES[state], ""
        else:
            yield letter, NAMES[FOLLOWING[state]] if letter == "R" else row["role"], row["text"]


class _Report:
    """What the report says of one conversation, gathered turn by turn."""

    def __init__(self, conversation):
        self.conversation, self.faults = conversation, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.first, self.last = 0, None, None
        self.initial, self.illegal, self.cost = None, 0, 0
        self.audit, self.state = [], NOTHING
        self.digest, self.written = hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
        self.written = True

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.last:
            self.turns, self.last = self.turns + 1, row["turn"]
            self.first = row["turn"] if self.first is None else self.first
        if row["fault"]:
            self.faults[row["fault"]] += 1
        initial = row["role"][:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        for letter, role, text in _repaired(row):
            self.audit.append(letter)
            self.cost += {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": CHANGE_COST}[letter]
            if letter != "D":
                self._write(role, text)
                self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                self.cost += TRUNCATED_COST * (letter != "I" and row["fault"] == "truncated")

    def result(self) -> dict:
        while ENDING[self.state]:
            self.state = FOLLOWING[self.state]
            self.audit.append("I")
            self.cost += INSERT_COST
            self._write(NAMES[self.state], "")
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conversation, "gaps": gaps, **self.faults, "illegal": self.illegal,
                "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_report(plan: DataFrame) -> DataFrame:
    """One row per conversation of :func:`plan_repairs`: its faults, edits and a digest of the result.

    gaps counts the turn numbers missing between the first and the last;
    illegal the neighbours whose roles can't follow each other; audit lists the
    letters of all edits.  repaired_sha256 is the digest of the repaired turns
    as role:text lines.  A digest has to read its text in order, so a
    conversation passes one task turn by turn, which keeps none of its texts.
    """
    kind = plan.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conversation, rows in groupby(batch.to_pylist(), lambda row: row["conv_id"]):
                if current is None or current.conversation != conversation:
                    done += [current.result()] if current else []
                    current = _Report(conversation)
                for row in rows:
                    current.add(row)
            yield pa.RecordBatch.from_pylist(done, schema(batch))
        if current:
            yield pa.RecordBatch.from_pylist([current.result()], schema(batch))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([("conv_id", batch.schema.field("conv_id").type), *[(name, pa.int64()) for name in counts],
                          ("audit", pa.string()), ("repaired_sha256", pa.string())])

    return (plan.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(
        report, f"conv_id {kind}, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string"))


def repaired_turns(plan: DataFrame) -> DataFrame:
    """The turns of the repaired conversations of :func:`plan_repairs`: conv_id, at, no, role and text.

    They are in the order of at and, for those inserted before or after a turn, no.
    """
    kept = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(rows: list[dict]) -> list[list[dict]]:
        found = []
        for row in rows:
            turns = [{"role": role, "text": text} for letter, role, text in _repaired(row) if letter != "D"]
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[turns[-1]["role"][0]] if turns else row["state"]
            while row["last"] and ENDING[state]:
                state = FOLLOWING[state]
                turns.append({"role": NAMES[state], "text": ""})
            found.append(turns)
        return found

    repair = column_function(repair, kept, "array<struct<role:string,text:string>>")
    last = plan.groupBy("conv_id").agg(F.max("at").alias("end"))
    rows = plan.join(last, "conv_id").select("conv_id", "at", repair(F.struct(
        "role", "text", "edits", "state", (F.col("at") == F.col("end")).alias("last"))).alias("turns"))
    return rows.select("conv_id", "at", F.posexplode("turns").alias("no", "one")).select(
        "conv_id", "at", "no", "one.role", "one.text")
