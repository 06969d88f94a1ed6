"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from llm.texts import ODD, documents, prose

from scorekit.llm import simhash
from scorekit.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lowered) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[tuple[int, int]], bits: int = 3) -> dict[int, int]:
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_all_pairs(spark):
    texts = []
    for seed in range(40):
        words = prose(400, seed).split(" ")
        texts += [" ".join(words), " ".join(words[:200] + ["new"] + words[201:]), " ".join(words[1:])]
    texts += [texts[0], "", None, "One", "one two", "ONE TWO"]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    assert {i: p for i, (p, _) in got.items()} == dict(prints)
    assert {i: c for i, (_, c) in got.items()} == plain_groups(prints)


def test_links_join_exactly_the_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_VALUES", 50)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(3000)}
    for value in list(values)[:300]:
        for _ in range(3):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice((2, 3, 4))))
            values.add(value)
    signed = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    bits = np.array(signed, np.int64).view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3
    label = np.arange(len(bits))
    while True:
        lower = np.where(near, label[None, :], len(bits)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    assert {signed[i]: signed[label[i]] for i in range(len(bits)) if near[i].sum() > 1} == got


@pytest.mark.parametrize("length", [1, 2, 37])
def test_components_of_chains_and_stars(spark, length):
    chain = [(i, i + 1) for i in range(length)] + [(100, 100 + i) for i in range(length)] + [(None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(length + 1)} | ({100 + i: 100 for i in range(length)} if length > 1 else {})


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark, ODD).withColumn("fingerprint", F.lit("theirs")).withColumn("component_id", F.lit(0))
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ODD)
    blank = [r.component_id for r in rows if r.fingerprint == "0" * 16]
    assert blank == [1] * 4
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
