"""Least repair of conversations whose turns are missing, repeated, cut or misattributed.

A conversation is an optional system turn and then pairs of a user and an assistant
turn, or nothing.  Rows may be kept (K), given to the other speaker (R) or deleted
(D), and empty turns inserted (I).  The cheapest edits are found by dynamic
programming over what role came last, in one pass over the sorted turns.

Spark brings each conversation to one task, in order.  The task takes it batch by
batch and carries over a few costs; what it needs again at the conversation's end (two
bytes a turn to trace the edits, then the turns themselves) goes to a temporary file
once it grows, so memory doesn't depend on a conversation's length.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1

#: Role initials that may follow each other, and the role to put in after each ("" is the start).
FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
#: Turns to insert so that a conversation may end.
ENDING = {"": "", "a": "", "u": "I", "s": "II"}
#: No path this much dearer than another can win: two insertions and a deletion replace any start.
SLACK = 2 * INSERT + DELETE

SPACE = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 22
SEEN_IN_MEMORY = 1 << 18

#: For each step that a conversation can take: for every path, the one it continues and its edits.
_STEPS: list[tuple[tuple[int, str], ...]] = []


@lru_cache(maxsize=None)
def advance(paths: tuple[tuple[str, int], ...], initial: str, delete: bool, truncated: bool) -> tuple[tuple[tuple[str, int], ...], int, int]:
    """The cheapest paths after one more row, the cost they share, and the number of the step.

    A path is its last role's initial and its further cost.  Paths are ordered by their
    edits so far, so of equal cost the first one is the least as text.
    """
    best: dict[str, tuple[int, int, str, str]] = {}

    def offer(cost: int, rank: int, edits: str, last: str) -> None:
        best[last] = min(best.get(last, (cost, rank, edits, last)), (cost, rank, edits, last))

    for rank, (last, cost) in enumerate(paths):
        offer(cost + DELETE, rank, "D", last)
        for inserted in ("", "I", "II") if not delete else ():
            if initial in FOLLOWS[last]:
                offer(cost + TRUNCATED * truncated, rank, inserted + "K", initial)
            offer(cost + REROLE + TRUNCATED * truncated, rank, inserted + "R", NEXT[last][0])
            last, cost = NEXT[last][0], cost + INSERT
    shared = min(path[0] for path in best.values())
    kept = sorted((path for path in best.values() if path[0] <= shared + SLACK), key=lambda path: path[1:3])
    _STEPS.append(tuple((rank, edits) for _, rank, edits, _ in kept))
    return tuple((last, cost - shared) for cost, _, _, last in kept), shared, len(_STEPS) - 1


class Spilled:
    """A list that keeps its last block in memory and the others in a temporary file."""

    def __init__(self) -> None:
        self.block, self.bytes, self.places, self.file = [], 0, [], None

    def append(self, item: object, size: int = 8) -> None:
        self.block.append(item)
        self.bytes += size
        if self.bytes > BLOCK_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.places.append(self.file.seek(0, 2))
            pickle.dump(self.block, self.file)
            self.block, self.bytes = [], 0

    def _stored(self, place: int) -> list:
        self.file.seek(place)
        return pickle.load(self.file)

    def __iter__(self) -> Iterator:
        for place in self.places:
            yield from self._stored(place)
        yield from self.block

    def __reversed__(self) -> Iterator:
        yield from reversed(self.block)
        for place in reversed(self.places):
            yield from reversed(self._stored(place))


class Seen:
    """Which 64-bit hashes came before; many of them are kept as sorted files."""

    def __init__(self) -> None:
        self.recent, self.runs = set(), []

    def add(self, value: int) -> bool:
        """Whether ``value`` is new."""
        if value in self.recent or any((at := np.searchsorted(run, value)) < len(run) and run[at] == value for run in self.runs):
            return False
        self.recent.add(value)
        if len(self.recent) > SEEN_IN_MEMORY:
            run = np.sort(np.fromiter(self.recent, np.int64, len(self.recent)))
            while self.runs and len(self.runs[-1]) < 2 * len(run):
                run = np.sort(np.concatenate([self.runs.pop(), run]), kind="stable")
            file = tempfile.TemporaryFile()
            run.tofile(file)
            self.runs.append(np.memmap(file, np.int64, "r"))
            self.recent = set()
        return True


class Conversation:
    """What is known of a conversation while its rows come in."""

    def __init__(self, key: str | None) -> None:
        self.key = key
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first_turn = self.last_turn = None
        self.last_initial = ""
        self.paths = (("", 0),)
        self.rows, self.steps, self.seen = Spilled(), Spilled(), Seen()

    def add(self, turn: str | None, role: str, text: str) -> None:
        """Take the next row: count its faults and carry the cheapest edits on."""
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn, self.turns = self.first_turn or turn, turn, self.turns + 1
        initial, end = role[:1], text.rstrip(SPACE)[-1:]
        if self.steps.block or self.steps.places:
            self.illegal += initial not in FOLLOWS.get(self.last_initial, ()) or not self.last_initial
        self.last_initial = initial
        new = self.seen.add(hash((role, text)))
        fault = "blank" if not end else "duplicate" if not new else "truncated" if end not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        self.paths, shared, step = advance(self.paths, initial if initial in FOLLOWS else "", fault in ("blank", "duplicate"), fault == "truncated")
        self.cost += shared
        self.steps.append(step)
        self.rows.append((turn, role, text), 100 + len(role) + 4 * len(text))

    def repaired(self) -> Iterator[tuple[str, str | None, str, str]]:
        """(edit, turn, role, text) for every row and insertion, in order; adds the last insertions to the cost."""
        further, rank, ending = min((cost + INSERT * len(ENDING[last]), rank, ENDING[last]) for rank, (last, cost) in enumerate(self.paths))
        self.cost += further
        edits = Spilled()
        for step in reversed(self.steps):
            rank, edit = _STEPS[step][rank]
            edits.append(edit)
        last = ""
        for (turn, role, text), row_edits in zip(self.rows, reversed(edits)):
            for edit in row_edits:
                if edit == "I":
                    yield edit, None, NEXT[last], ""
                else:
                    role = NEXT[last] if edit == "R" else role
                    yield edit, turn, role, text
                if edit != "D":
                    last = (NEXT[last] if edit == "I" else role)[0]
        for edit in ending:
            yield edit, None, NEXT[last], ""
            last = NEXT[last][0]

    def gaps(self) -> int:
        """Turn numbers missing between the first and the last."""
        return int(self.last_turn) - int(self.first_turn) + 1 - self.turns if self.turns else 0


def conversations(batches: Iterable[pd.DataFrame]) -> Iterator[Conversation]:
    """Each conversation of the sorted rows, once its last row is in."""
    current = None
    for batch in batches:
        for key, turn, role, text in zip(batch["key"], batch["turn"], batch["role"], batch["text"]):
            if current is None or key != current.key:
                if current is not None:
                    yield current
                current = Conversation(key)
            current.add(turn, role, text)
    if current is not None:
        yield current


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, tuple]]:
    for talk in conversations(batches):
        for place, (edit, turn, role, text) in enumerate(talk.repaired()):
            yield 100 + 4 * len(text), (talk.key, place, edit, turn, role, text)


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, tuple]]:
    for talk in conversations(batches):
        digest, audit, between = hashlib.sha256(), [], ""
        for edit, _, role, text in talk.repaired():
            audit.append(edit)
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield 200 + len(audit), (talk.key, talk.gaps(), *talk.faults.values(), talk.illegal, talk.cost, "".join(audit), digest.hexdigest())


def _in_frames(rows: Callable[[Iterator[pd.DataFrame]], Iterator[tuple[int, tuple]]], columns: list[str],
               batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    block, size = [], 0
    for row_size, row in rows(batches):
        block.append(row)
        size += row_size
        if size > BLOCK_BYTES:
            yield pd.DataFrame(block, columns=columns, dtype=object)
            block, size = [], 0
    if block:
        yield pd.DataFrame(block, columns=columns, dtype=object)


def _sorted_turns(rows: DataFrame, key: str) -> DataFrame:
    """The rows of each conversation in one partition, by turn (nulls first), then role and text."""
    return rows.select(F.col(key).cast("string").alias("key"), F.col("turn").cast("long").alias("at"), F.col("turn").cast("long").cast("string").alias("turn"),
                       F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")) \
        .repartition("key").sortWithinPartitions("key", F.asc_nulls_first("at"), "role", "text").drop("at")


def repair(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repaired conversations of ``rows`` (``key``, turn, role, text), turn by turn.

    Returns ``key``, ``place`` (from 0), ``edit``, ``turn`` (null if inserted), ``role`` and
    ``text``; deleted rows (edit D) are listed with what they held.  Blank turns and
    repetitions of role and text are always deleted; a kept turn without a final
    ``.``, ``!`` or ``?`` costs 1.  Of equally cheap repairs the one whose edits come first
    in the alphabet is made.  A null role or text counts as a space, null turns come
    first, a null key is a conversation of its own, and other columns are left out.
    """
    schema = "key string, place long, edit string, turn string, role string, text string"
    found = _sorted_turns(rows, key).mapInPandas(partial(_in_frames, _turns, [c.split()[0] for c in schema.split(", ")]), schema)
    return found.select(F.col("key").cast(rows.schema[key].dataType).alias(key), "place", "edit", F.col("turn").cast("long").alias("turn"), "role", "text")


def report(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """What ``repair`` finds and does, one row for each conversation.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
    rows by their first fault; ``illegal`` counts neighbours whose roles can't follow each
    other; then the ``cost`` of the repair, its edits (``audit``) and the SHA-256 of the
    repaired ``role:text`` lines.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"key string, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    found = _sorted_turns(rows, key).mapInPandas(partial(_in_frames, _reports, ["key", *counts, "audit", "repaired_sha256"]), schema)
    return found.select(F.col("key").cast(rows.schema[key].dataType).alias(key), *counts, "audit", "repaired_sha256")
