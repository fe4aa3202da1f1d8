"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
from heapq import heappop, heappush
from random import Random

import regex

from flightops.llm.turn_repair import Endings, diagnosed, repair_report, repaired

GRAMMAR = regex.compile("(s?(ua)+)?")


def cheapest(signature: str) -> tuple[int, str]:
    """Tries edits in the order of their cost and letters until all turns are used and the roles are right."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heappop(waiting)
        if at == len(signature) and GRAMMAR.fullmatch(roles):
            return cost, audit
        ways = [(3, "I", 0, r) for r in "ua"]
        if at < len(signature):
            turn = signature[at]
            more = 3 if turn.isupper() else 0
            ways.append((4, "D", 1, ""))
            if turn != "x":
                ways += [(more, "K", 1, turn.lower())] + [(3 + more, "R", 1, r) for r in "ua"]
        for more, letter, step, role in ways:
            if GRAMMAR.fullmatch(roles + role, partial=True):
                heappush(waiting, (cost + more, audit + letter, at + step, roles + role))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = Random(5)
    signatures = ["", "s", "x", "ua", "sua", "au", "UUU"] + ["".join(rng.choices("suaoxSUAO", [1, 4, 4, 1, 1, 1, 1, 1, 1], k=rng.randint(1, 6))) for _ in range(300)]
    endings = Endings()
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        assert endings.edits(signature) == cheapest(signature), signature


def rows(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")


def test_faults_and_repaired_text(spark):
    turns = rows(spark, [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 4, "user", "Hello."), (1, 4, "user", "More"), (1, 5, "assistant", " \n"),
        (2, None, "system", "Be brief."), (2, None, None, None), (2, 7, "user", "Why?"), (2, 7, "user", "Why?"), (2, 7, "tool", "42. \t"),
        (None, 3, "assistant", "Yes."), (4, 0, "user", "")])
    found = {r["conv_id"]: r.asDict() for r in repair_report(turns, turns.union(rows(spark, [(3, 0, "user", "x")])).withColumn("place", turns["turn"])).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    faults = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    assert {k: tuple(r[c] for c in faults) for k, r in found.items()} == {
        1: (1, 1, 1, 1, 1, 12, "KKDDD", digest("user:Hello.\nassistant:Hi!")),
        2: (0, 1, 1, 0, 4, 14, "DKRRD", digest("system:Be brief.\nuser:42. \t\nassistant:Why?")),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:Yes.")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        4: (0, 1, 0, 0, 0, 4, "D", digest(""))}
    lines = {}
    for r in repaired(turns, diagnosed(turns)).orderBy("conv_id", "place").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert {k: digest("\n".join(v)) for k, v in lines.items()} == {k: found[k]["repaired_sha256"] for k in lines}
    assert all(GRAMMAR.fullmatch("".join(line[0] for line in v)) for v in lines.values())


def test_a_table_without_turns(spark):
    assert repair_report(rows(spark, []), rows(spark, [])).collect() == []
    assert [r["audit"] for r in repair_report(rows(spark, []), rows(spark, [(1, 1, "user", "x")])).collect()] == [""]


def test_a_long_conversation(spark):
    turns = 3000
    talk = rows(spark, [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(turns)])
    assert [(r["cost"], r["audit"]) for r in diagnosed(talk.repartition(7)).collect()] == [(0, "K" * turns)]
