"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import pytest

from scorekit.llm.periodic_runs import find_runs, run_report


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, found by trying each period."""
    longest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(6, 4 * period):
                    longest.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((start, length, period) for (start, length), period in longest.items())


def made_up_text(seed: int) -> str:
    """Random words with nested repetitions, invented for this test."""
    draw = random.Random(seed)
    words: list[str] = []
    while len(words) < 400:
        part = [draw.choice("abc") for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 40]))]
        if draw.random() < 0.3:
            part = part[:3] * draw.randint(1, 9) + part
        words += part * draw.choice([1, 1, 2, 3, 4, 5, 9]) + part[:draw.randint(0, len(part))]
    return " ".join(words)


def test_runs_equal_those_of_a_plain_search(spark):
    texts = {i: made_up_text(i) for i in range(150)}
    found = find_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row["doc_id"]].split()
        runs = plain_runs(words)
        assert [tuple(run) for run in row["runs"]] == runs, row["doc_id"]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_with_long_periods(spark):
    draw = random.Random(5)
    part = [str(draw.randrange(1000)) for _ in range(3000)]
    words = ["x"] * 50 + part * 4 + part[:10] + ["end"]
    row = find_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(run) for run in row["runs"]] == [(0, 50, 1), (50, 12010, 3000)]


def test_report_names_the_run_that_repeats_most(spark):
    text = "a b a b a b a b end c c c c c c end d d d d d d"
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 9, 6, 1, 6000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,8,2\n9,6,1\n16,6,1\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b end c end d").hexdigest()


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "a b"), (4, "x " * 9), (4, "x " * 9)]
    docs = spark.createDataFrame([(*row, 7, 8) for row in rows], "doc_id long, text string, runs int, n_words int")
    found = {(r["doc_id"], r["n_words"], len(r["runs"]), r["collapsed"]) for r in find_runs(docs).collect()}
    assert found == {(1, 0, 0, ""), (2, 0, 0, ""), (3, 0, 0, ""), (None, 1, 0, "a b"), (4, 9, 1, "x")}
    empty = run_report(docs.limit(0))
    assert empty.count() == 0
    lone = run_report(docs.where("doc_id = 1")).first()
    assert lone["n_runs"] == 0 and lone["start"] is None and lone["exponent_milli"] is None
    with pytest.raises(ValueError):
        find_runs(docs, min_repeats=3)
