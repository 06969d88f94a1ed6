"""Every stage of the corpus pipeline on odd rows, clashing column names and empty tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from llm.texts import ODD, documents, prose
from pyspark.sql import functions as F

from scorekit.llm import simhash

STAGES = dict(corpus_pipeline.STAGES)
CLASHING = ("col", "copies", "key", "copy", "text_key", "component_id", "n_dropped", "line", "saving", "taken_id")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A folder whose labels mark the documents 100 to 139 that hold an insult invented for this test."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i < 140)) for i in range(100, 220)] + [(None, 1), (100, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def odd_documents(spark, more=()):
    docs = documents(spark, [*ODD, *more])
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING))


def rows_of(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.select("doc_id", "text").collect())


def test_toxic_documents_go(spark, folder):
    labelled = [(i, prose(40, i) + (" grumblewort!" if i < 140 else ""), "a") for i in range(100, 220)]
    docs = odd_documents(spark, labelled)
    kept = STAGES["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert rows_of(kept) == rows_of(docs.where("doc_id is null or doc_id not between 100 and 139"))


def test_lines_of_many_documents_stay_once(spark, folder):
    shared = "A line that three documents share"
    docs = odd_documents(spark, [(i, f"{shared}\nown {i}", "a") for i in (20, 21, 22)] + [(19, shared, "a")])
    kept = STAGES["line dedup"](spark, docs, folder)
    assert kept.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in kept.where("doc_id >= 19").collect()}
    assert texts == {20: ("own 20", 6), 21: ("own 21", 6), 22: (f"{shared}\nown 22", len(shared) + 7)}
    assert rows_of(kept.where("doc_id < 19 or doc_id is null")) == rows_of(docs.where("doc_id < 19 or doc_id is null"))


def test_one_document_of_each_group_of_copies_stays(spark, folder):
    copy, other = prose(80, 7), prose(80, 8)
    docs = odd_documents(spark, [(30, copy, "a"), (31, copy.upper(), "a"), (None, copy, "b"), (31, other, "a"), (None, prose(80, 9), "a")])
    kept = STAGES["near dedup"](spark, docs, folder)
    assert kept.columns == docs.columns
    left = {}  # groups of linked fingerprints, joined one text at a time
    for doc_id, text in rows_of(docs):
        bits = simhash.fingerprint(None if text is None else text.encode(), 3)
        near = [g for g in left if any(((bits ^ other) & (2 ** 64 - 1)).bit_count() <= 3 for other in g)]
        members = [(doc_id is None, doc_id or 0, text)] + [m for g in near for m in left[g]]
        merged = frozenset({bits}.union(*near))
        for g in near:
            del left[g]
        left[merged] = members
    got = rows_of(kept)
    assert set(got.values()) == {1} and len(got) == len(left)
    assert sorted((i is None, i or 0) for i, _ in got) == sorted(min(m[:2] for m in members) for members in left.values())
    assert got[(30, copy)] and got[(31, other)]


def test_mix_repeats_whole_rows(spark, folder):
    docs = odd_documents(spark, [(i, prose(50, i), "abc"[i % 3]) for i in range(40, 80)])
    mixed = STAGES["source mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns
    before, after = rows_of(docs), rows_of(mixed)
    assert after and all(times <= 3 * before[row] for row, times in after.items())
    assert rows_of(STAGES["source mixing"](spark, docs.repartition(5), folder)) == after


def test_pieces_of_every_row(spark, folder):
    docs = odd_documents(spark)
    assert Counter(r.doc_id for r in STAGES["subword pieces"](spark, docs, folder).collect()) == Counter(i for i, *_ in ODD)


@pytest.mark.parametrize("name", STAGES)
def test_empty_tables_stay_empty(spark, folder, name):
    assert STAGES[name](spark, odd_documents(spark).limit(0), folder).count() == 0
