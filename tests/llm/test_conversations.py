"""Conversation repair against trying every edit, on short made-up conversations."""

import hashlib
import itertools
import random
import re

import pytest

from tallyframe.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, step string"


def cheapest(turns):
    """Cost, initials and repaired turns of the best edits, out of all edits of (role, text, fault)."""
    best = None

    def go(i, initials, cost, audit, kept):
        nonlocal best
        if best and cost > best[0] or not re.fullmatch("s?(ua)*u?", initials):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best or (cost, audit, kept), (cost, audit, kept))
        if audit[-3:] != "III":
            for role in ("user", "assistant"):
                go(i, initials + role[0], cost + 2, audit + "I", [*kept, (role, "")])
        if i < len(turns):
            role, text, fault = turns[i]
            go(i + 1, initials, cost + 3, audit + "D", kept)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                go(i + 1, initials + (role[:1] or " "), cost + more, audit + "K", [*kept, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, initials + new[0], cost + 2 + more, audit + "R", [*kept, (new, text)])

    go(0, "", 0, "", [])
    return best


def test_edits_equal_trying_all(spark):
    draw, rows, turns_of = random.Random(4), [], {}
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "And so", " \t", "No!", "Why? \n"]
    for conv in range(300):
        made = [(draw.choice(roles[: draw.choice([3, 5])]), draw.choice(texts)) for _ in range(draw.randint(1, 5))]
        faults = []
        for i, (role, text) in enumerate(made):
            end = text.strip(" \t\n")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in made[:i] else None if end in ".!?" else "truncated")
        turns_of[conv] = [(*turn, fault) for turn, fault in zip(made, faults, strict=True)]
        rows += [(conv, 2 * i, role, text, "x") for i, (role, text) in enumerate(made)]
    draw.shuffle(rows)
    found = {r["conv_id"]: r for r in conversations.repair_report(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert set(found) == set(turns_of)
    for conv, turns in turns_of.items():
        cost, audit, kept = cheapest(turns)
        row = found[conv]
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [[t[2] for t in turns].count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = itertools.pairwise(t[0][:1] for t in turns)
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in pairs)
        assert row["gaps"] == len(turns) - 1


def test_steps_are_few():
    """Every reachable state of the programme has few ways, and its moves fit in two bytes with a way."""
    plan, seen, left = conversations.EditPlan(), set(), [conversations.EditPlan.BEGIN]
    while left:
        ways = left.pop()
        if ways not in seen:
            seen.add(ways)
            left += [plan.advance(ways, role, fault)[0] for role in "suax" for fault in (None, "blank", "truncated")]
    assert max(map(len, seen)) <= 4 and len(plan.moves) < 1 << 14


def test_long_conversations_go_to_disk(spark, monkeypatch):
    """The same edits, whether a conversation is held in memory or on disk and traced in parts."""
    draw = random.Random(5)
    turns = [(i, draw.choice(["user", "assistant"]), f"Turn {i}{draw.choice('.!x')}", False) for i in range(5000)]

    def edits():
        return list(conversations.repaired(conversations.EditPlan(), "1", iter(turns)))

    whole = edits()
    monkeypatch.setattr(conversations, "SPILL_BYTES", 1000)
    monkeypatch.setattr(conversations, "TRACE_ROWS", 7)
    assert edits() == whole and len(whole) > 5000
    roles = "".join(e.role[0] for e in whole if e.role)
    assert re.fullmatch("(ua)+", roles)


def test_nulls_repeated_turns_and_no_rows(spark):
    rows = [
        (1, None, "user", "Hello.", "x"),
        (1, 3, None, "Who?", "x"),
        (1, 3, "assistant", None, "x"),
        (1, 5, "assistant", "Me.", "x"),
        (1, 5, "assistant", "Me.", "x"),
        (None, None, "user", "Lost.", "x"),
        (2**60 + 1, 2**60 + 1, "user", "Far.", "x"),
    ]
    turns = spark.createDataFrame(rows, COLUMNS)
    found = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    assert set(found) == {1, None, 2**60 + 1}
    row = found[1]
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"]) == (1, 1, 1, 0)
    assert (row["audit"], row["cost"]) == ("KDDKD", 9)
    assert (found[None]["gaps"], found[None]["audit"]) == (0, "KI")
    edits = conversations.repair_conversations(turns).where("conv_id = 1").orderBy("step").collect()
    assert [e["edit"] for e in edits] == list("KDDKD") and [e["turn"] for e in edits] == [None, 3, 3, 5, 5]
    assert [(e["role"], e["text"]) for e in edits if e["role"]] == [("user", "Hello."), ("assistant", "Me.")]
    assert conversations.repair_report(turns.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "Long. " * 300_000])
def test_one_turn(spark, text):
    turns = spark.createDataFrame([(1, 0, "user", text, "x")], COLUMNS)
    assert conversations.repair_report(turns).first()["audit"] == ("KI" if text else "D")
