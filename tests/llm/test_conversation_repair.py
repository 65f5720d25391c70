"""Conversation repair against a plain search over all edits (all turns are made up for the tests)."""

import hashlib
import random
from functools import lru_cache

import pytest

from shopstream.llm import conversation_repair

FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, edits, repaired turns): the least of all repairs."""
    kinds = faults(rows)

    @lru_cache(None)
    def rest(at, last, inserted):
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def offer(cost, edit, role, text, *then):
            further = rest(*then)
            if further:
                options.append((cost + further[0], edit + further[1], (() if role is None else ((role, text),)) + further[2]))

        speakers = [role for role in ("user", "assistant") if role[0] in FOLLOWING[last]]
        for role in speakers if inserted < 3 else ():
            offer(2, "I", role, "", at, role[0], inserted + 1)
        if at < len(rows):
            _, role, text = rows[at]
            offer(3, "D", None, None, at + 1, last, 0)
            if kinds[at] not in ("blank", "duplicate"):
                further = kinds[at] == "truncated"
                if role[:1] and role[0] in FOLLOWING[last]:
                    offer(further, "K", role, text, at + 1, role[0], 0)
                for other in speakers:
                    offer(2 + further, "R", other, text, at + 1, other[0], 0)
        return min(options, default=None)

    return rest(0, "", 0)


def random_turns(draw, length):
    return [(i, draw.choice(["user", "assistant", "user", "assistant", "system", " ", ""]), draw.choice(["a.", "b!", "c?", "d", "e", "", " ", "f.\n"]))
            for i in range(length)]


def reported(rows):
    cost, audit, turns = cheapest(rows)
    kinds = faults(rows)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(3)
    talks = {i: random_turns(draw, draw.randint(1, 9)) for i in range(400)}
    rows = spark.createDataFrame([(key, *turn) for key, turns in talks.items() for turn in turns], SCHEMA).repartition(5)
    found = {r[0]: tuple(r[1:]) for r in conversation_repair.report(rows).collect()}
    assert found == {key: reported(turns) for key, turns in talks.items()}


def test_long_conversations_spill_and_stay_the_same(monkeypatch):
    draw = random.Random(4)
    turns = [(i, draw.choice(["user", "assistant"]), draw.choice(["yes.", f"turn {i}.", f"cut {i}", ""])) for i in range(3000)]

    def repaired():
        talk = conversation_repair.Conversation("long")
        for turn, role, text in turns:
            talk.add(str(turn), role, text)
        return talk, list(talk.repaired()), talk.cost, talk.faults

    _, *in_memory = repaired()
    monkeypatch.setattr(conversation_repair, "BLOCK_BYTES", 900)
    monkeypatch.setattr(conversation_repair, "SEEN_IN_MEMORY", 16)
    talk, *spilled = repaired()
    assert len(talk.rows.places) > 20 and len(talk.seen.runs) > 1
    assert spilled == in_memory


def test_repaired_turns(spark):
    rows = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "user", "Good day."),
                                  (1, 5, "user", "How are you?"), (None, None, None, None), (2, None, "user", "First."), (2, 3, "assistant", "Then.")], SCHEMA)
    found = [tuple(r) for r in conversation_repair.repair(rows).orderBy("conv_id", "place").collect()]
    assert found == [(None, 0, "D", None, " ", " "), (1, 0, "K", 0, "system", "Be kind."), (1, 1, "K", 1, "user", "Hello."), (1, 2, "D", 1, "user", "Hello."),
                     (1, 3, "I", None, "assistant", ""), (1, 4, "K", 4, "user", "Good day."), (1, 5, "R", 5, "assistant", "How are you?"),
                     (2, 0, "K", None, "user", "First."), (2, 1, "K", 3, "assistant", "Then.")]


@pytest.mark.parametrize("operator", [conversation_repair.repair, conversation_repair.report])
def test_no_conversations(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
