"""Repair of broken conversations with the fewest changes.

A sound conversation is an optional system turn, then pairs of a user's and an assistant's turn. The
turns of each conversation are brought to one task, sorted, and streamed through it: a small dynamic
programme keeps the cheapest edits that lead to each place in that pattern, and goes on from one
Arrow batch to the next. Turns and two bytes of backpointers each wait until the conversation ends.
They are held in memory at first and on the task's own disk from `SPILL_BYTES` on, so a conversation
of any length takes bounded memory; a lost task starts its conversations again.

Equal turns are told apart by an earlier sort on the same partitioning, so all this takes one shuffle.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from tempfile import SpooledTemporaryFile
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A conversation's turns and backpointers go to disk when either takes more memory than this.
SPILL_BYTES = 32 << 20
# Backpointers that are followed at once, and the rows and characters of one batch of results.
TRACE_ROWS = 1 << 16
BATCH_ROWS, BATCH_CHARACTERS = 10_000, 1 << 23

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
SPACES = " \t\n\v\f\r"

# Which initial of a role leads from where in the pattern to where. It can end at START and ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
LEADS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# What an edit that writes a role leads to. Three of them in a row would repeat a place at a cost.
WRITES = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
MOST_INSERTS = 2
# From any place, at most this much more leads to anything that another place allows.
CATCH_UP = 8

EDITS = "conv_id string, step long, edit string, fault string, turn long, old_role string, role string, text string"
REPORT = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edit(NamedTuple):
    """One edit: a turn as it was (`old_role`) and as it is now; a deleted one has no `role`, an inserted one no `old_role`."""

    conv_id: str | None
    step: int
    edit: str
    fault: str | None
    turn: int | None
    old_role: str | None
    role: str | None
    text: str


class EditPlan:
    """The dynamic programme's steps, each worked out once.

    `ways` are the places in the pattern that the turns so far can lead to, each with the cost of its
    cheapest edits above the cheapest of all, in the order of their edits' initials. No way's initials
    begin another's, as both end with an edit of the same turn, so this order decides all later ties.
    """

    BEGIN = ((START, 0),)

    def __init__(self) -> None:
        self.known: dict[tuple, tuple[tuple, int]] = {}
        self.moves: list[tuple[tuple[int, str], ...]] = []
        self.numbers: dict[tuple, int] = {}

    def _inserted(self, ways: tuple) -> Iterator[tuple[int, int, int, str]]:
        for way, (place, cost) in enumerate(ways):
            for n in range(MOST_INSERTS + 1):
                yield way, place, cost + n * COSTS[INSERT], INSERT * n
                place = WRITES[place]

    def advance(self, ways: tuple, initial: str, fault: str | None) -> tuple[tuple, int]:
        """The ways after one more turn, and the number of the moves that led to each of them."""
        key = ways, initial if initial in "sua" else "", fault
        if key not in self.known:
            self.known[key] = self._advance(*key)
        return self.known[key]

    def _advance(self, ways: tuple, initial: str, fault: str | None) -> tuple[tuple, int]:
        best: dict[int, tuple[int, int, str]] = {}
        for way, place, cost, inserts in self._inserted(ways):
            found = [(place, cost + COSTS[DELETE], DELETE)]
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED_COST if fault else 0
                found.append((WRITES[place], cost + COSTS[REROLE], REROLE))
                if (place, initial) in LEADS:
                    found.append((LEADS[place, initial], cost, KEEP))
            for to, total, edit in found:
                best[to] = min(best.get(to, (total, way, inserts + edit)), (total, way, inserts + edit))
        least = min(total for total, _, _ in best.values())
        ordered = sorted((way, edits, total - least, to) for to, (total, way, edits) in best.items() if total <= least + CATCH_UP)
        moves = tuple((way, edits) for way, edits, _, _ in ordered)
        if moves not in self.numbers:
            self.numbers[moves] = len(self.moves)
            self.moves.append(moves)
        return tuple((to, above) for _, _, above, to in ordered), self.numbers[moves]

    def end(self, ways: tuple) -> tuple[int, str]:
        """The best way at the end of a conversation, and what must still be inserted."""
        ends = [(cost, way, inserts) for way, place, cost, inserts in self._inserted(ways) if place in (START, ASSISTANT)]
        return min(ends)[1:]

    def trace(self, numbers: BinaryIO, n: int, way: int) -> None:
        """Follow the moves back from the last turn's `way`: each turn's number of moves becomes its place in them."""
        for stop in range(n, 0, -TRACE_ROWS):
            start = max(0, stop - TRACE_ROWS)
            numbers.seek(2 * start)
            part = array("H", numbers.read(2 * (stop - start)))
            chosen = bytearray()
            for number in reversed(part):
                chosen.append(way)
                way = self.moves[number][way][0]
            packed = array("H", (number << 2 | at for number, at in zip(part, reversed(chosen), strict=True)))
            numbers.seek(2 * start)
            numbers.write(packed.tobytes())


def fault_of(text: str, repeated: bool) -> str | None:
    """The first of a turn's faults: blank, an exact repeat of an earlier turn, or without an end."""
    seen = text.rstrip(SPACES)
    return "blank" if not seen else "duplicate" if repeated else None if seen[-1] in ".!?" else "truncated"


def repaired(plan: EditPlan, conv_id: str | None, turns: Iterable[tuple]) -> Iterator[Edit]:
    """The cheapest edits of one conversation's sorted turns (turn, role, text, repeated)."""
    ways, n = plan.BEGIN, 0
    with SpooledTemporaryFile(SPILL_BYTES) as held, SpooledTemporaryFile(SPILL_BYTES) as numbers:
        for turn, role, text, repeated in turns:
            fault = fault_of(text, repeated)
            ways, number = plan.advance(ways, role[:1], fault)
            numbers.write(number.to_bytes(2, "little"))
            pickle.dump((turn, role, text, fault), held)
            n += 1
        way, last_inserts = plan.end(ways)
        plan.trace(numbers, n, way)
        held.seek(0)
        numbers.seek(0)
        step, before = 0, ""

        def written() -> str:
            return "assistant" if before == "u" else "user"

        for i in range(n + 1):
            if i < n:
                packed = int.from_bytes(numbers.read(2), "little")
                edits = plan.moves[packed >> 2][packed & 3][1]
                turn, old_role, text, fault = pickle.load(held)
            else:
                edits = last_inserts
            for edit in edits:
                if edit == INSERT:
                    role = written()
                    yield Edit(conv_id, step, edit, None, None, None, role, "")
                else:
                    role = None if edit == DELETE else old_role if edit == KEEP else written()
                    yield Edit(conv_id, step, edit, fault, turn, old_role, role, text)
                before = role[:1] if role else before
                step += 1


def all_edits(batches: Iterable[pd.DataFrame]) -> Iterator[Edit]:
    """The edits of all conversations of one partition, whose rows are sorted by conversation and turn."""
    plan = EditPlan()
    rows = (row for b in batches for row in zip(b["conv_id"], b["turn"], b["role"], b["text"], b["nth"] > 1, strict=True))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        yield from repaired(plan, conv_id, ((None if turn is None else int(turn), *rest) for _, turn, *rest in turns))


def report(conv_id: str | None, edits: Iterable[Edit]) -> tuple:
    """One conversation's faults, the cost and initials of its edits, and a digest of what it became."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal = cost = distinct = 0
    first = last = before = None
    audit, digest, lines = bytearray(), hashlib.sha256(), 0
    for edit in edits:
        audit += edit.edit.encode()
        cost += COSTS[edit.edit] + (TRUNCATED_COST if edit.fault == "truncated" and edit.edit != DELETE else 0)
        if edit.edit != INSERT:
            if edit.fault:
                faults[edit.fault] += 1
            initial = edit.old_role[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if edit.turn is not None and edit.turn != last:
                first, last, distinct = edit.turn if first is None else first, edit.turn, distinct + 1
        if edit.role is not None:
            digest.update(f"{chr(10) if lines else ''}{edit.role}:{edit.text}".encode())
            lines += 1
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()


def _frames(rows: Iterable[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows in batches bounded by their number and by the length of their last column."""
    names = [column.split()[0] for column in schema.split(", ")]
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1])
        if len(batch) >= BATCH_ROWS or size >= BATCH_CHARACTERS:
            yield pd.DataFrame(batch, columns=names, dtype=object)
            batch, size = [], 0
    if batch:
        yield pd.DataFrame(batch, columns=names, dtype=object)


def _sorted_turns(turns: DataFrame) -> DataFrame:
    by_turn = F.col("turn").asc_nulls_first()
    rows = turns.select(
        F.col("conv_id").cast("string"),
        F.col("turn").cast("long"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    # The window keeps the partitioning by conversation; the hash spares most comparisons of long texts.
    equal = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy(by_turn)
    marked = rows.repartition("conv_id").withColumn("nth", F.row_number().over(equal))
    ordered = marked.sortWithinPartitions("conv_id", by_turn, "role", "text", "nth")
    return ordered.withColumn("turn", F.col("turn").cast("string"))  # pandas has no whole numbers with nulls


def _as_given(result: DataFrame, turns: DataFrame) -> DataFrame:
    return result.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, one row each.

    `turns` has conv_id, turn, role and text; other columns are ignored. The result has conv_id, step
    (from 0), edit (K keeps a turn, R gives it the role user or assistant, D deletes it, I inserts one
    without text), fault (blank, duplicate, truncated or null), turn, old_role, role and text. Rows
    with a role, by step, are the repaired conversation.

    Turns are taken by number, nulls first, then by role and text. Blank turns and repeats of an
    earlier role and text must go. Costs are R 2, D 3, I 2, and 1 for each truncated turn that stays;
    among equally cheap edits the alphabetically first initials win. Null roles and texts count as one
    space, and a role that begins with none of s, u and a can't be kept. Rows without conv_id are one
    conversation. An empty table gives no rows.
    """
    edits = _sorted_turns(turns).mapInPandas(lambda batches: _frames(all_edits(batches), EDITS), EDITS)
    return _as_given(edits, turns)


def repair_report(turns: DataFrame) -> DataFrame:
    """What `repair_conversations` finds and does, one row for each conversation.

    gaps counts the missing numbers between the first and last turn; blank, duplicate and truncated
    count turns by their first fault; illegal counts neighbouring turns whose roles can't follow each
    other; cost and audit are the cost and the initials of the edits. repaired_sha256 is the digest of
    the repaired turns, as role:text joined by line ends.
    """

    def reports(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_conversation = groupby(all_edits(batches), key=lambda edit: edit.conv_id)
        yield from _frames((report(conv_id, edits) for conv_id, edits in by_conversation), REPORT)

    return _as_given(_sorted_turns(turns).mapInPandas(reports, REPORT), turns)
