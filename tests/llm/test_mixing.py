"""Source targets against plain resharing, and the mix against its targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from llm.texts import ODD, documents, prose

from scorekit.llm.mixing import mix_sources, source_targets


def plain_targets(sizes: dict) -> dict:
    """Share by weight; cut targets above three times their size and share again."""
    named = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: 1 + i % 3 for i, s in enumerate(named)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        weights = sum(weight[s] for s in named if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / weights for s in named}
        above = {s for s in named if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("seed", range(6))
def test_targets_match_plain_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: int(10 ** rng.uniform(0, 5)) for s in [f"s{i}" for i in range(1 + 3 * seed)] + [None, "é"]}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(plain_targets(sizes))


def test_taken_words_meet_targets_and_reruns_agree(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng.choice((5, 40, 300)), i), f"s{min(i % 7, 3)}" if i % 11 else None) for i in range(1500)]
    docs = documents(spark, rows)
    mixed = mix_sources(docs).cache()
    assert {(r.doc_id, r.size) for r in mixed.collect()} == {(i, len(t.split())) for i, t, _ in rows}
    longest = max(len(t.split()) for _, t, _ in rows)
    for r in mixed.groupBy("source").agg(F.sum(F.expr("size * copies")).alias("taken"), F.first("target").alias("target"),
                                         F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= longest
        assert r.most <= 3
    again = mix_sources(docs.repartition(7))
    assert sorted(map(tuple, again.select("doc_id", "copies").collect())) == sorted(map(tuple, mixed.select("doc_id", "copies").collect()))


def test_every_document_has_its_expected_copies(spark):
    docs = documents(spark, [(i, "w " * (1 + i % 4), "ab"[i % 3 == 0]) for i in range(40)])
    total = None
    for seed in range(12):
        one = mix_sources(docs, seed=seed).select("source", F.expr("copies - target / source_size").alias("off"))
        total = one if total is None else total.unionByName(one)
    assert all(abs(r.off) < 0.12 for r in total.groupBy("source").agg(F.avg("off").alias("off")).collect())


def test_odd_rows(spark):
    docs = documents(spark, ODD).withColumns({"size": F.lit("theirs"), "rows": F.lit(0)})
    mixed = mix_sources(docs).collect()
    assert sum(r.rows for r in mixed) == len(ODD)
    assert all(0 <= r.copies <= 3 for r in mixed)
    assert mix_sources(docs.limit(0)).count() == 0
