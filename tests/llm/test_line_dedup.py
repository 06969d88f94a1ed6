"""Shared lines against a plain count in Python."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from llm.texts import ODD, documents, prose

from scorekit.llm.line_dedup import drop_shared_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(texts: list[str | None]) -> dict[int, tuple[int, int, str]]:
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i)]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_a_plain_count(spark):
    shared = ["A line that MANY documents hold", "éèà a line with accents É", "short line", "held by only two documents"]
    texts = []
    for i in range(30):
        lines = prose(40, i).split("\n")
        lines[1:1] = [f" \t{shared[0]}\r", shared[0].lower()] if i % 2 else [shared[2], ""]
        lines += [shared[1]] * (i % 3 == 0) + [shared[3]] * (i in (4, 9))
        texts.append("\n".join(lines))
    texts += [None, "", "\n\n", shared[0], "x " * 20]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in drop_shared_lines(documents(spark, texts)).collect()}
    assert got == plain(texts)


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, ODD).withColumns({c: F.lit(1) for c in ("n_lines", "at_lines", "keeper", "line")})
    kept = drop_shared_lines(docs)
    assert kept.columns == [c for c in docs.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert kept.count() == len(ODD)
    assert {r.n_dropped for r in kept.collect()} == {0}
    assert drop_shared_lines(docs.limit(0)).count() == 0
