"""Cheapest repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation is empty, or one optional system turn and then user
and assistant turns in alternation that end with the assistant. Turns can be
kept, given another role, deleted, or put in with an empty text, each at a
price, and an automaton of four states tells which turn may come next.

The costs of finishing from every state form a vector. Vectors that differ by
a constant behave alike, and only a few different ones exist. So the effect
of every block of ``BLOCK`` turns on every vector is worked out once, and a
conversation is read from its end by looking up whole blocks. Its edits are
then traced from the start: each block is expanded again, and as the costs of
everything that follows are known, the first of equally cheap edits can be
taken at every step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby, pairwise, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.workspace import materialize

RETYPE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
BLOCK = 3
SEGMENT_BITS = 12

# States: nothing yet, after a system, a user and an assistant turn. FOLLOWS is where a turn with the role that is due leads.
FOLLOWS = (2, 2, 3, 2)
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
FINISH = (0, 2 * INSERT, INSERT, 0)

# One letter for every kind of turn: role initial (or another one), times fault. Capital letters have to be deleted.
ROLES = "sua?"
FAULTS = ("fine", "truncated", "blank", "duplicate")
KINDS = {"fine": "suao", "truncated": "tvbp", "blank": "SUAO", "duplicate": "TVBP"}
INITIALS = {letter: ROLES[i] for letters in KINDS.values() for i, letter in enumerate(letters)}
NO_TURN = "-"


def price(letter: str, state: int, after: tuple[int, ...]) -> dict[str, int]:
    """Cost of finishing for every edit that takes a turn away from the head of a conversation."""
    costs = {"D": DELETE + after[state]}
    if letter.islower():
        late = UNFINISHED if letter in KINDS["truncated"] else 0
        if (kept := KEPT.get((INITIALS[letter], state))) is not None:
            costs["K"] = late + after[kept]
        costs["R"] = late + RETYPE + after[FOLLOWS[state]]
    return costs


def before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from every state with one more turn ahead of those that ``after`` is for."""
    if letter == NO_TURN:
        return after
    costs = [min(price(letter, state, after).values()) for state in range(4)]
    for _ in range(3):
        costs = [min(own, INSERT + costs[FOLLOWS[state]]) for state, own in enumerate(costs)]
    return tuple(costs)


def normal(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def block_table() -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], int]]:
    """For every cost vector that can occur and every block of turns: the vector before the block, and what to add to it."""
    letters = [*dict.fromkeys(letter if letter.islower() else "S" for letter in INITIALS), NO_TURN]
    single, new = {}, {normal(FINISH)[0]}
    while new:
        found = {(vector, letter): normal(before(letter, vector)) for vector in new for letter in letters}
        single |= found
        new = {vector for vector, _ in found.values()} - {vector for vector, _ in single}
    table = {}
    for start in {vector for vector, _ in single}:
        for block in map("".join, product(letters, repeat=BLOCK)):
            vector, total = start, 0
            for letter in reversed(block):
                vector, more = single[vector, letter]
                total += more
            table[start, block] = vector, total
    return table


@lru_cache(maxsize=1 << 16)
def traced(block: str, after: tuple[int, ...], state: int) -> tuple[str, tuple[str, ...], int]:
    """Edits, resulting turns for every turn of the block, and the state after it, if it is entered in ``state``."""
    costs = [after]
    for letter in reversed(block):
        costs.append(before(letter, costs[-1]))
    audit, results = "", []
    for letter, now, later in zip(block, costs[:0:-1], costs[-2::-1], strict=True):
        result = ""
        while letter != NO_TURN:
            options = price(letter, state, later) | {"I": INSERT + now[FOLLOWS[state]]}
            edit = min(e for e, cost in options.items() if cost == now[state])
            audit += edit
            kept = KEPT.get((INITIALS[letter], state))
            if edit != "D":
                result += {"I": "-ua", "R": "-UA", "K": "==="}[edit][FOLLOWS[state] - 1]
                state = kept if edit == "K" else FOLLOWS[state]
            if edit != "I":
                break
        results.append(result)
    return audit, tuple(results), state


def repair(turns: str) -> tuple[int, str, list[str]]:
    """Cost, edits and results of the cheapest repair of a conversation, one letter of ``KINDS`` per turn.

    Of equally cheap repairs the one whose edits (D, I, K, R for delete,
    insert, keep and another role) come first in the alphabet. The result of
    a turn has one character per turn that it becomes: ``=`` for itself, ``U``
    and ``A`` for itself as user and assistant, ``u`` and ``a`` for a new,
    empty one.
    """
    same = "".join(letter if letter.islower() else "S" for letter in turns)
    blocks = [same[i : i + BLOCK].ljust(BLOCK, NO_TURN) for i in range(0, len(same), BLOCK)]
    table, (vector, cost), vectors = block_table(), normal(FINISH), []
    for block in reversed(blocks):
        vectors.append(vector)
        vector, more = table[vector, block]
        cost += more
    audit, results, state = [], [], 0
    for block, after in zip(blocks, reversed(vectors), strict=True):
        edits, became, state = traced(block, after, state)
        audit.append(edits)
        results += became
    missing = {0: "", 1: "ua", 2: "a", 3: ""}[state]
    if missing:
        results[len(turns) - 1] += missing
    return cost + vector[0], "".join(audit) + "I" * len(missing), results[: len(turns)]


def placed(turns: DataFrame) -> DataFrame:
    """``turns`` with a number ``place`` that rises within each conversation by turn, NULL first; ties go by role and text."""
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ordered.withColumn("place", F.monotonically_increasing_id()))


def judged(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, place, kind): the letter that stands for each placed row's role and first fault."""
    text, said = F.coalesce("text", F.lit("")), F.md5(F.coalesce("text", F.lit("")))
    short = rows.select(
        "conv_id", "turn", "place", "role", said.alias("said"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    first = short.groupBy("conv_id", "role", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0)), F.lit(4))
    role = F.when(F.coalesce("role", F.lit("")) == "", 4).otherwise(role)
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated").otherwise("fine")
    kind = F.substring(F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))[fault], role, F.lit(1))
    return short.join(first, "place", "left").select("conv_id", "turn", "place", kind.alias("kind"))


def segments(kinds: DataFrame) -> DataFrame:
    """Neighbouring rows of a conversation, some thousand at most, as one row each: a letter per turn and the bounds of their turn numbers."""
    rows = F.array_sort(F.collect_list(F.struct("place", "kind", "turn")))
    packed = kinds.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(rows.alias("rows"))
    numbers = F.array_distinct(F.array_compact("rows.turn"))
    return packed.select(
        "conv_id", "segment", F.col("rows.place").alias("places"), F.array_join("rows.kind", "").alias("kinds"),
        F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"), F.size(numbers).alias("numbers"),
    )


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for conv_id, parts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            kinds = "".join(part["kinds"] for part in parts)
            numbered = [part for part in parts if part["numbers"]]
            split = sum(a["high"] == b["low"] for a, b in pairwise(numbered))
            gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - sum(part["numbers"] for part in numbered) + split if numbered else 0
            faults = {fault: sum(map(kinds.count, KINDS[fault])) for fault in ("blank", "duplicate", "truncated")}
            illegal = sum(INITIALS[a] + INITIALS[b] not in ("su", "ua", "au") for a, b in pairwise(kinds))
            cost, audit, results = repair(kinds)
            rest = iter(results)
            edits = [{"segment": part["segment"], "results": ",".join(next(rest) for _ in part["kinds"])} for part in parts]
            found.append({"conv_id": conv_id, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": audit, "edits": edits})
        yield pa.RecordBatch.from_pylist(found, RESULT)


RESULT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("edits", pa.list_(pa.struct([("segment", pa.int64()), ("results", pa.string())])))]
)


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns a report per conversation (conv_id and the columns of ``REPORT``)
    and the repaired turns (conv_id, place, part, role, text), in the order of
    place and part. A text without a visible character is blank, a turn whose role
    and text came earlier is a duplicate, one that doesn't end in ``.``, ``!``
    or ``?`` is truncated; the first that holds counts. NULL texts are blank,
    and NULL roles fit nowhere. Rows without conv_id form one conversation.

    Long conversations are cut into segments. Only one letter per turn of a
    conversation ever meets in one task, as much as its list of edits takes.
    """
    rows = placed(turns)
    parts = materialize(segments(judged(rows)))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "kinds", "low", "high", "numbers"))).alias("parts"))
    found = materialize(whole.mapInArrow(repair_batches, f"conv_id long, {REPORT}, edits array<struct<segment: long, results: string>>"))
    edits = found.select(F.explode("edits").alias("edit"), "conv_id").select("edit.*", F.col("conv_id").alias("of"))
    same = (parts["segment"] == edits["segment"]) & parts["conv_id"].eqNullSafe(edits["of"])
    each = parts.join(edits, same).select(F.explode(F.arrays_zip("places", F.split("results", ",").alias("became"))).alias("row")).select(F.col("row.places").alias("place"), F.col("row.became").alias("became"))
    texts = rows.join(each.where("became != ''"), "place").select("conv_id", "place", "role", "text", F.posexplode(F.regexp_extract_all("became", F.lit("."), F.lit(0))).alias("part", "as"))
    role = F.when(F.col("as") == "=", F.col("role")).when(F.lower("as") == "u", "user").otherwise("assistant")
    text = F.when(F.col("as").isin("u", "a"), "").otherwise(F.col("text"))
    return found.drop("edits"), texts.select("conv_id", "place", "part", role.alias("role"), text.alias("text"))


def turn_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text`` in the order of place and part.

    A digest has to read its text in order, so one task reads a whole
    conversation, but it holds no more than a batch of it.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, lines in groupby(zip(*(column.to_pylist() for column in batch.columns), strict=True), key=lambda row: row[0]):
                if digest is None or conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(next(lines)[1].encode())
                for _, line in lines:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([d[0] for d in done], pa.int64()), "sha256": pa.array([d[1] for d in done], pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([current], pa.int64()), "sha256": [digest.hexdigest()]})

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return ordered.select("conv_id", line.alias("line")).mapInArrow(digests, "conv_id long, sha256 string")
