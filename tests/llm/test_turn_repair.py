"""Conversation repair against a search through all edits.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from scorekit.llm.turn_repair import cheapest_edits, repair, repair_report


def plain_search(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, audit) by trying edits in order of cost, then audit (Dijkstra)."""
    heap = [(0, "", 0, "")]
    done = set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        after = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", i, after))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                if role == after or role == "s" and not last:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role))
                if role != after:
                    heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, after))
    raise AssertionError("some edits always work")


def test_cheapest_edits_equal_those_of_a_plain_search():
    draw = random.Random(1)
    for size in [*range(9)] * 60 + [15, 16, 17, 30, 33, 50, 70] * 6:
        turns = [(draw.choice("uuuaaas x"), draw.choice(["", "", "", "", "truncated", "blank", "duplicate"])) for _ in range(size)]
        assert cheapest_edits(turns) == plain_search(turns), turns


def test_very_long_conversation():
    turns = [("u", ""), ("a", "")] * 50_000
    turns[777] = ("a", "blank")
    cost, audit = cheapest_edits(turns)
    assert (cost, len(audit), audit.count("D")) == (4, 100_000, 2)


def test_repair(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "Hello!"), (1, 5, "user", " "),
            (2, None, "user", "So?"), (2, None, "assistant", "Yes"), (3, 7, None, "A."), (3, 8, "assistant", None)]
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, cost int")
    asked = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id long")
    found = {row["conv_id"]: row for row in repair(turns, asked).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    one = found[1]
    assert [one[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] == [2, 1, 1, 0, 3, 5]
    assert one["audit"] == "KKDRD"
    assert [tuple(t) for t in one["turns"]] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")]
    assert (found[2]["audit"], found[2]["cost"], found[2]["gaps"], found[2]["truncated"]) == ("DD", 4, 0, 1)
    assert (found[3]["audit"], found[3]["illegal"], found[3]["blank"]) == ("DD", 1, 1)
    assert (found[4]["audit"], found[4]["cost"], found[4]["turns"]) == ("", 0, [])
    report = {row["conv_id"]: row["repaired_sha256"] for row in repair_report(turns, asked).collect()}
    assert report[1] == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Hello!").hexdigest()
    assert report[4] == report[None] == hashlib.sha256(b"").hexdigest()


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair(turns).count() == 0
    assert repair_report(turns, turns).count() == 0
