"""Top-k search and licence notices against plain scans."""

from __future__ import annotations

import re

import numpy as np
import pytest
from llm.texts import ODD, documents, prose
from pyspark.sql import functions as F

from scorekit.llm import vector_search
from scorekit.llm.licenses import find_notices
from scorekit.llm.queries import license_report


def plain_top(rows: dict[int, list[float]], k: int) -> set[tuple]:
    whole = {i: np.floor(np.array(v, np.float64) * 256).astype(np.int64) for i, v in rows.items()}
    out = set()
    for query in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:k]
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("shard_rows", [400, 16_384])
def test_top_products_match_a_plain_scan(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 90)
    rng = np.random.default_rng(1)
    rows = {i: rng.normal(size=6).round(2).tolist() for i in range(900)} | {i: [0.5] * 6 for i in range(900, 1300)}
    odd = [(2000, None), (2005, [1.0, None] * 3), (2010, [float("nan")] * 6), (2015, [float("inf")] * 6)]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>").withColumn("bar", F.lit("x"))
    got = vector_search.top_products(table, F.expr("vec_id % 5 = 0"))
    assert {tuple(r) for r in got.collect()} == plain_top(rows, 5)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (3, [1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_products(table, F.expr("vec_id = 0")).collect()] == [(0, 1, 3, 65536)]
    assert vector_search.top_products(table.limit(0), F.expr("vec_id = 0")).count() == 0


def test_notices_exact_and_misspelt(spark):
    texts = ["Released under the MIT License. Under THE mit license, again", "under the mit lisence", "Apache License, Version 2.0",
             "Apache License, Version 1.1", "CC BY-NC 4.0 cc by-nd", "thunder the mit license", prose(5000, 1) + " cc by nc", "under the mit"]
    got = {r.doc_id: r for r in find_notices(documents(spark, texts)).collect()}
    found = {i: [(h.label, h.word, h.edits) for h in r.hits] for i, r in got.items()}
    assert found[0] == [("mit", 1, 0), ("mit", 5, 0)]
    assert found[1] == [("mit", 0, 2)]
    assert found[2] == [("apache-2", 0, 0)]
    assert found[3] == found[7] == []
    assert found[4] == [("cc-by-nc", 0, 0)]
    assert all(edits for _, _, edits in found[5])
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[6].lower())
    assert got[6].n_words == len(words) and found[6] == [("cc-by-nc", len(words) - 3, 0)]
    assert find_notices(documents(spark, ODD)).count() == len(ODD)


def test_common_short_notices_are_known(spark):
    notices = {"mit": "Permission is hereby granted, free of charge, to any person", "lgpl": "the GNU Lesser General Public License",
               "agpl": "the GNU Affero General Public License", "cc-by-sa": "CC BY-SA 4.0", "cc0": "CC0 1.0 Universal",
               "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose", "gpl": "GNU General Public License"}
    got = {r.doc_id: [h.label for h in r.hits] for r in find_notices(documents(spark, list(notices.values()))).collect()}
    assert got == {i: [label] for i, label in enumerate(notices)}


def test_licences_that_begin_alike_are_told_apart(spark):
    texts = ["Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0", "licensed under cc by-sa", "licensed under CC-BY-ND",
             "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee",
             "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"]
    got = {r.doc_id: [h.label for h in r.hits] for r in find_notices(documents(spark, texts)).collect()}
    assert got == {0: ["cc-by"], 1: ["cc-by-nc"], 2: ["cc-by-sa"], 3: [], 4: [], 5: ["isc"]}


def test_a_long_list_of_notices(spark):
    docs = documents(spark, ["under the MIT license\n" * 90_000])
    (row,) = find_notices(docs.withColumn("hits", F.lit(1))).collect()
    assert [h.word for h in row.hits] == list(range(0, 360_000, 4))
    assert find_notices(docs.limit(0)).count() == 0


def test_exact_phrases_against_a_plain_scan(spark):
    rng = np.random.default_rng(3)
    parts = "Under the MIT license apache License, version 2 2.0 cc by-nc by nc 1 é".split()
    texts = [" ".join(rng.choice(parts, 40)) for _ in range(200)]
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = {r.doc_id: r for r in license_report(find_notices(documents(spark, texts))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        row, places = got[i], [at for at, _ in found]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(found), ",".join(sorted({label for _, label in found})))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert {label for _, label in found} <= set(row.labels.split(",")) and 0 <= row.score <= 1
