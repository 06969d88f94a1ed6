"""Repairs conversations so that user and assistant take turns after at most one system turn.

The roles of a sound conversation spell a string such as ``suaua``.  The turns
are aligned to every length of that string that could be cheapest
(Wagner-Fischer); the cheapest alignment so far, the incumbent, bounds how far
others may stray from the diagonal (Ukkonen) and which lengths are tried at all.
Of equally cheap ones the first audit in alphabetical order counts.  Long
conversations are aligned in blocks of turns, once from each role that the
block before may have ended with, so time grows with their length only.
"""

from __future__ import annotations

import functools
import os.path
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.common import BLANKS

BLOCK_TURNS = 16
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SOUND_PAIRS = frozenset(["su", "ua", "au"])
#: Sound conversations have no turns or end with the assistant.
ENDS = ("", "a")
ROLE_OF = {"u": "user", "a": "assistant"}
NEVER = 10 ** 9
ROWS_OUT = 1000

#: A turn as the alignment sees it: the first letter of its role and its fault.
Turn = tuple[str, str]


def align(turns: tuple[Turn, ...], target: str, limit: int) -> tuple[int, str] | None:
    """(cost, audit) of the cheapest edits that turn the roles into ``target``, if at most ``limit``."""
    most_deletes, most_inserts = limit // DELETE, limit // INSERT
    cost = [[NEVER] * (len(target) + 2) for _ in range(len(turns) + 2)]

    def steps(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        """(cost, letter, next i, next j) of the edits possible here, in alphabetical order."""
        if i < len(turns):
            yield DELETE + cost[i + 1][j], "D", i + 1, j
        if j < len(target):
            if target[j] != "s":
                yield INSERT + cost[i][j + 1], "I", i, j + 1
            if i < len(turns) and turns[i][1] not in ("blank", "duplicate"):
                rest = cost[i + 1][j + 1] + (CUT_OFF if turns[i][1] else 0)
                if turns[i][0] == target[j]:
                    yield rest, "K", i + 1, j + 1
                elif target[j] != "s":
                    yield REROLE + rest, "R", i + 1, j + 1

    for i in range(len(turns), -1, -1):
        for j in range(min(len(target), i + most_inserts), max(0, i - most_deletes) - 1, -1):
            cost[i][j] = min((step[0] for step in steps(i, j)), default=0 if j == len(target) else NEVER)
    if cost[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while i < len(turns) or j < len(target):
        _, letter, i, j = next(step for step in steps(i, j) if step[0] == cost[i][j])
        audit.append(letter)
    return cost[0][0], "".join(audit)


@functools.lru_cache(100_000)
def align_block(turns: tuple[Turn, ...], before: str, ends: tuple[str, ...]) -> dict[str, tuple[int, str]]:
    """Cheapest (cost, audit) per last role, for turns that follow one of role ``before`` (empty: none)."""
    sound = sum(not fault for _, fault in turns)
    least = DELETE * (len(turns) - sound)
    best: dict[str, tuple[int, str]] = {}
    for length in sorted(range(4 * len(turns) + 4), key=lambda length: abs(length - sound)):
        # Each sound turn left out costs a deletion; each turn too many keeps one that is cut off or inserts one.
        lowest = least + (DELETE * (sound - length) if length < sound else (CUT_OFF - DELETE) * (length - sound))
        for start in ("", "s") if not before and length else ("",):
            pair = "au" if before == "u" else "ua"
            target = start + (pair * length)[:length - len(start)]
            end = target[-1:] or before
            limit = best[end][0] if end in best else DELETE * len(turns) + INSERT * (length + 1)
            if end in ends and lowest <= limit and (found := align(turns, target, limit)):
                best[end] = min(best.get(end, found), found)
    return best


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """(cost, audit) of the cheapest edits that make a conversation sound."""
    settled: list[str] = []
    reached = {"": (0, "")}
    for low in range(0, len(turns), BLOCK_TURNS):
        ends = ENDS if low + BLOCK_TURNS >= len(turns) else ("", "s", "u", "a")
        following: dict[str, tuple[int, str]] = {}
        for before, (cost, audit) in reached.items():
            for end, (more, edits) in align_block(tuple(turns[low:low + BLOCK_TURNS]), before, ends).items():
                found = cost + more, audit + edits
                following[end] = min(following.get(end, found), found)
        shared = os.path.commonprefix([audit for _, audit in following.values()])
        settled.append(shared)
        reached = {end: (cost, audit[len(shared):]) for end, (cost, audit) in following.items()}
    cost, audit = min(reached[end] for end in ENDS if end in reached)
    return cost, "".join(settled) + audit


def find_faults(turns: list[tuple[str | None, str | None]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen: set = set()
    faults = []
    for turn in turns:
        text = (turn[1] or "").rstrip(BLANKS)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def edited(turns: list[tuple[str | None, str | None]], audit: str) -> list[dict[str, str | None]]:
    """The turns left after the edits of an audit."""
    out: list[dict[str, str | None]] = []
    rest, last = iter(turns), ""
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(rest)
        if letter != "D":
            role = role if letter == "K" else ROLE_OF["a" if last == "u" else "u"]
            last = role[0]
            out.append({"role": role, "text": text})
    return out


def _gaps(numbers: set[int]) -> int:
    return max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0


def repair(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last one.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault:
    no text, role and text seen earlier, no mark at the end.  ``illegal`` counts
    neighbours whose roles don't follow each other.  ``audit`` has one letter per
    edit: K keeps a turn, R gives it the other role (cost 1), D deletes it (2) and I
    inserts an empty one (5).  Blank and duplicate turns are deleted; truncated ones
    that stay add 5.

    Turns are taken by number, nulls first, then by role and text.  A null text
    is blank and a null role follows nothing.  Rows with a null id are one
    conversation.  ``conversations``, if given, has the ids to report on also
    where no turn is left: zeros and an empty audit.  The repaired turns are one
    value, so one task holds a conversation whole.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"), F.lit(True).alias("is_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("id"), F.lit(False).alias("is_turn")).distinct(),
                                allowMissingColumns=True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def as_batch(done: list[tuple]) -> pa.RecordBatch:
            columns = [list(column) for column in zip(*done)]
            kinds = [id_type, *[pa.int64()] * len(counts), pa.string(), turn_type]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                              [id_col, *counts, "audit", "turns"])

        def read() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.column(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        id_type, done = pa.null(), []
        for name, group in groupby(read(), itemgetter(0)):
            found = [row[1:4] for row in group if row[4]]
            said = [(role, text) for _, role, text in found]
            faults = find_faults(said)
            letters = [(role or "")[:1] for role, _ in said]
            cost, audit = cheapest_edits(list(zip(letters, faults)))
            illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(letters, letters[1:]))
            done.append((name, _gaps({number for number, *_ in found if number is not None}),
                         *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, edited(said, audit)))
            if len(done) == ROWS_OUT:
                yield as_batch(done)
                done = []
        if done:
            yield as_batch(done)

    schema = (f"`{id_col}` {turns.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in counts)
              + ", audit string, turns array<struct<role: string, text: string>>")
    placed = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return placed.mapInArrow(repaired, schema)


def text_digest(turns: Column) -> Column:
    """SHA-256 of the turns written as ``role:text`` lines."""
    return F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"), 256)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What :func:`repair` counts and does per conversation, with a checksum in place of the repaired turns."""
    return repair(turns, conversations).withColumn("repaired_sha256", text_digest(F.col("turns"))).drop("turns")
