"""Repair of conversations whose turns are missing, empty, repeated or in the wrong role.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn. The cheapest edits that make it so depend only on the role and the
fault of each turn: its signature, one character a turn. What is left to do after a turn
depends only on the turns behind it. So signatures are read from their ends, where those
of many conversations are alike, as paths of an automaton with one node for each ending.
Each node is worked out once for each state of the grammar, for all conversations that
pass it.

| edit | letter | cost |
|---|---|---|
| keep a turn | K | 0 |
| give it the role of user or assistant | R | 3 |
| delete it, which blank and repeated turns need | D | 4 |
| insert an empty turn of the user or assistant | I | 3 |

A turn that ends without ``.``, ``!`` or ``?`` and stays costs 3 more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from flightops.session import Scratch

SPACE = " \t\n\v\f\r"
#: What each edit costs, and keeping a truncated turn in any role.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: The initial of the last role, empty at the start, and which roles may follow it.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The state that an inserted turn or a new role leads to; neither makes a system turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: The states in which a conversation may end.
COMPLETE = ("", "a")


class Node(NamedTuple):
    """What is left to do before an ending, for each state: (cost, first edit).

    Costs are those above ``least``, which this turn costs in any state. So endings that
    ask for the same edits are one node, however long they are.
    """

    least: int
    ways: tuple[tuple[int, str], ...]


@cache
def node(turn: str, after: Node | None) -> Node:
    """The node of an ending that begins with ``turn`` and goes on with ``after``, or of the bare end.

    ``turn`` is the initial of a role, in upper case if truncated, or ``x`` for a turn that must go.
    """
    then = dict(zip(FOLLOWS, after.ways)) if after else {}
    best = {}
    for state in FOLLOWS:
        ways = [(0, "")] if not after and state in COMPLETE else []
        if after:
            ways.append((DELETE + then[state][0], "D"))
        if after and turn != "x":
            more = TRUNCATED if turn.isupper() else 0
            ways.append((REROLE + more + then[NEXT[state]][0], "R"))
            if turn.lower() in FOLLOWS[state]:
                ways.append((more + then[turn.lower()][0], "K"))
        best[state] = min(ways, default=(1 << 60, ""))
    # More than two turns inserted in a row come back to a state that has been left.
    for _ in range(2):
        for state in FOLLOWS:
            best[state] = min(best[state], (INSERT + best[NEXT[state]][0], "I"))
    least = min(cost for cost, _ in best.values())
    return Node(least, tuple((cost - least, edit) for cost, edit in best.values()))


class Endings:
    """The automaton's path for one signature after another.

    Signatures that come in the order of their reversed texts share the path of equal endings.
    """

    def __init__(self):
        self.path, self.held = [node("", None)], ""

    def edits(self, signature: str) -> tuple[int, str]:
        """The least cost, and of the cheapest edits the letters that come first in ASCII."""
        back = signature[::-1]
        same = len(commonprefix([back, self.held]))
        del self.path[same + 1 :]
        for turn in back[same:]:
            self.path.append(node(turn, self.path[-1]))
        self.held = back
        states = {state: i for i, state in enumerate(FOLLOWS)}
        cost = sum(n.least for n in self.path) + self.path[-1].ways[states[""]][0]
        letters, at, state = [], len(back), ""
        while letter := self.path[at].ways[states[state]][1]:
            letters.append(letter)
            if letter in "IR":
                state = NEXT[state]
            elif letter == "K":
                state = back[at - 1].lower()
            at -= letter != "I"
        return cost, "".join(letters)


class Turns:
    """Reads the sorted turns of one conversation and counts what is wrong with them."""

    def __init__(self, rows: Iterator[tuple]):
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        first = last = before = None
        signature = bytearray()
        for row in rows:
            _, turn, role, code, ending, again = row
            initial = role[:1]
            if before and before[2][:1] + initial not in ("su", "ua", "au"):
                self.illegal += 1
            # Equal turns of one number lie side by side, and only the first of them is new.
            fault = "blank" if not ending else "duplicate" if again or row == before else "truncated" if ending not in ".!?" else ""
            if fault:
                setattr(self, fault, getattr(self, fault) + 1)
            letter = initial if initial and initial in "sua" else "o"
            signature += (b"x" if fault in ("blank", "duplicate") else letter.upper().encode() if fault else letter.encode())
            if turn is not None and turn != last:
                first, last, self.numbers = turn if first is None else first, turn, self.numbers + 1
            before = row
        self.gaps = last - first + 1 - self.numbers if self.numbers else 0
        self.signature = signature.decode()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns))


def _batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    kinds = {T.LongType(): pa.int64(), T.StringType(): pa.string()}
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[f.dataType]) for c, f in zip(zip(*held), schema)], schema.names)

    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == 4096 or size > 1 << 24:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


LONG, TEXT = T.LongType(), T.StringType()
FOUND = _schema(conv_id=LONG, signature=TEXT, **dict.fromkeys(COUNTS, LONG))
EDITS = _schema(signature=TEXT, cost=LONG, audit=TEXT)
REPAIRED = _schema(conv_id=LONG, place=LONG, turn=LONG, edit=TEXT, role=TEXT, text=TEXT)
DIGESTS = _schema(conv_id=LONG, repaired_sha256=TEXT)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with nulls as empty texts, and ``code``, which orders those of one number."""
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).withColumn("code", F.sha2("text", 256))


def _ending(text: str) -> Column:
    """The last character that isn't white space."""
    return F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))


def diagnosed(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, gaps (numbers missing between the
    first and last turn), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles may not follow each other), cost and audit (letters of the edits in order).

    Turns are taken by number, those without one first, and of equal numbers by role and a hash of the
    text. A null role or text counts as empty, and a null conv_id as one more conversation. Rows that
    repeat are duplicates. Roles count by their first letter. Other columns aren't read. A task reads the
    turns of a conversation one after another and remembers a character for each.
    """
    scratch = Scratch(turns.sparkSession, "turn_repair")
    place = F.struct(F.col("turn").isNotNull(), "turn")
    rows = (_ordered(turns).select("conv_id", "turn", "role", "code", _ending("text").alias("ending")).repartition("conv_id")
            .withColumn("again", place > F.min(place).over(Window.partitionBy("conv_id", "role", "code")))
            .sortWithinPartitions("conv_id", "turn", "role", "code"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conv_id, group in groupby(_tuples(batches), key=lambda row: row[0]):
                t = Turns(group)
                yield conv_id, t.signature, *(getattr(t, name) for name in COUNTS)
        return _batches(found(), FOUND)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        return _batches(((s, *endings.edits(s)) for s, in _tuples(batches)), EDITS)

    found = scratch.keep(rows.mapInArrow(read, FOUND), "found")
    # Sorted by their ends, signatures of one ending meet in one task.
    back = F.reverse("signature")
    edits = found.select("signature").distinct().repartitionByRange(back).sortWithinPartitions(back).mapInArrow(solve, EDITS)
    return found.join(edits, "signature").select("conv_id", *COUNTS, "cost", "audit")


def repaired(turns: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of its audit, as ``diagnosed`` gives it.

    Returns conv_id, place (from 1), turn (null if inserted), edit, role and text. The rows of a
    conversation lie in one partition in order. One of which all turns are deleted has no rows.
    """
    edits = diagnoses.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("code"))
    rows = edits.union(_ordered(turns).select("conv_id", F.lit(1), "turn", "role", "text", "code"))

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in groupby(_tuples(batches), key=lambda row: row[0]):
            audit, place, state = next(group)[4], 0, ""
            for letter in audit:
                _, _, turn, role, text, _ = next(group) if letter != "I" else (None, None, None, "", "", "")
                if letter != "D":
                    state = role[0] if letter == "K" else NEXT[state]
                    place += 1
                    yield conv_id, place, turn, letter, role if letter == "K" else ROLES[state], text

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "code")
            .mapInArrow(lambda batches: _batches(edited(batches), REPAIRED), REPAIRED))


def digests(repaired_turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of conversations from ``repaired``: the hash of their lines ``role:text``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in groupby(_tuples(batches), key=lambda row: row[0]):
            code = hashlib.sha256()
            for _, place, _, _, role, text in group:
                code.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            yield conv_id, code.hexdigest()

    return repaired_turns.mapInArrow(lambda batches: _batches(read(batches), DIGESTS), DIGESTS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``diagnosed`` with the digest of the repaired text, for every conv_id of ``conversations``.

    Those without turns have zeros, no edits and the digest of an empty text.
    """
    diagnoses = Scratch(turns.sparkSession, "turn_repair").keep(diagnosed(turns), "diagnoses")
    texts = digests(repaired(turns, diagnoses)).withColumnRenamed("conv_id", "text_id")
    known = conversations.select(F.col("conv_id").cast("long").alias("known_id")).distinct()
    both = (known.join(diagnoses, F.col("known_id").eqNullSafe(F.col("conv_id")), "left")
            .join(texts, F.col("known_id").eqNullSafe(F.col("text_id")), "left"))
    return both.select(F.col("known_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in (*COUNTS, "cost")],
                       F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
