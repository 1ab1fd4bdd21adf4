"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from staylens.llm.turn_repair import DELETE, INSERT, INITIALS, KINDS, RETYPE, UNFINISHED, repair, repaired, turn_digests

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
LETTERS = "".join(KINDS.values())


def plain_repair(turns: str) -> tuple[int, str]:
    """Cheapest edits, the first in the alphabet of equal ones, from all role sequences turn by turn."""
    best = {"": (0, "")}

    def offer(to, last, cost, audit):
        if last not in to or (cost, audit) < to[last]:
            to[last] = cost, audit

    def with_inserts(found):
        for _ in range(4):
            for last, (cost, audit) in list(found.items()):
                for role in "ua":
                    if (last, role) in NEXT:
                        offer(found, role, cost + INSERT, audit + "I")
        return found

    for letter in turns:
        after = {}
        for last, (cost, audit) in with_inserts(best).items():
            offer(after, last, cost + DELETE, audit + "D")
            if letter.islower():
                late = UNFINISHED if letter in KINDS["truncated"] else 0
                if (last, INITIALS[letter]) in NEXT:
                    offer(after, INITIALS[letter], cost + late, audit + "K")
                for role in "ua":
                    if (last, role) in NEXT:
                        offer(after, role, cost + late + RETYPE, audit + "R")
        best = after
    found = with_inserts(best)
    return min(found[last] for last in ("", "a") if last in found)


def test_repair_is_the_cheapest_and_first():
    draw = random.Random(5)
    for size in [0, 1, 2, 3, 4, 5, 8, 13] * 150:
        turns = "".join(draw.choices(LETTERS if size % 2 else "suatvb", k=size))
        cost, audit, results = repair(turns)
        assert (cost, audit) == plain_repair(turns), turns
        assert len(results) == size
        roles = "".join(INITIALS[letter] if sign == "=" else sign.lower() for letter, result in zip(turns, results, strict=True) for sign in result)
        assert roles in ("", "s" * roles.startswith("s") + "ua" * (len(roles) // 2))


# Made up: faults of every kind, NULLs, ties, repeated rows, a clashing column, and a conversation of several segments.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 5, "user", " \t"),
    (2, None, "user", "No number."), (2, 1, "assistant", None), (2, 1, None, "Who says so?"), (2, 3, "assistant", "cut off he"),
    (3, None, None, None), (None, 1, "user", "Whose is it?"), (None, 2, "assistant", "Nobody's!"),
] + [(4, i, "user" if i % 2 else "assistant", f"Line {i // 3}.") for i in range(9000)]


def test_reports_and_texts(spark):
    turns = spark.createDataFrame([(*row, -1) for row in ROWS], "conv_id long, turn long, role string, text string, place long").repartition(3)
    report, fixed = repaired(turns)
    found = {row["conv_id"]: row.asDict() for row in report.collect()}
    digests = {row["conv_id"]: row["sha256"] for row in turn_digests(fixed).collect()}
    said = defaultdict(list)
    for row in fixed.orderBy("place", "part").collect():
        said[row["conv_id"]].append(f"{row['role'] or ''}:{row['text'] or ''}")
    assert said[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi."] and said[None] == ["user:Whose is it?", "assistant:Nobody's!"]
    assert {name: found[1][name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")} == {
        "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 1, "cost": 4, "audit": "KKKDD",
    }
    assert (found[2]["gaps"], found[2]["blank"], found[2]["truncated"], found[3]["gaps"], found[3]["audit"]) == (1, 1, 1, 0, "D")
    seen, letters = set(), []
    for _, _, role, text in ROWS[12:]:
        letters.append(KINDS["duplicate" if (role, text) in seen else "fine"]["su a".index(role[0]) - (role[0] == "a")])
        seen.add((role, text))
    assert (found[4]["cost"], found[4]["audit"], found[4]["gaps"]) == (*plain_repair("".join(letters)), 0)
    assert digests == {conv_id: hashlib.sha256("\n".join(lines).encode()).hexdigest() for conv_id, lines in said.items()}


def test_no_rows(spark):
    report, fixed = repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == fixed.count() == turn_digests(fixed).count() == 0


@pytest.mark.parametrize("turns", ["", "S", "su", "oo"])
def test_short_ones(turns):
    assert repair(turns)[:2] == plain_repair(turns)
