"""Exact copies across files, reruns and clashing digests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from llm.texts import ODD, documents, prose

from scorekit.llm.exact_dedup import exact_duplicates, track_copies


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain(texts: list[str | None]) -> set[tuple]:
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lower(text)].append(i)
    return {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


TEXTS = [prose(30, i % 7) if i % 3 else prose(30, i % 5).upper() for i in range(60)] + [None, "", "É", "é"]


def test_matches_plain_groups(spark, scratch_dir):
    documents(spark, TEXTS).repartition(5).write.parquet(f"{scratch_dir}/docs.parquet")
    got = exact_duplicates(spark, f"{scratch_dir}/docs*.parquet", f"{scratch_dir}/state")
    assert {tuple(r) for r in got.collect()} == plain(TEXTS)


def test_different_texts_with_one_digest_stay_apart(spark, scratch_dir):
    documents(spark, TEXTS).write.parquet(f"{scratch_dir}/docs.parquet")
    got = exact_duplicates(spark, f"{scratch_dir}/docs.parquet", f"{scratch_dir}/state",
                           digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))
    assert {tuple(r) for r in got.collect()} == plain(TEXTS)


def test_a_later_run_reads_new_files_only(spark, scratch_dir):
    path, state = f"{scratch_dir}/docs.parquet", f"{scratch_dir}/state"
    documents(spark, ["same", "other"]).coalesce(1).write.parquet(path)
    assert {(r.keep_id, r.group_size) for r in track_copies(spark, path, state).collect()} == {(0, 1), (1, 1)}
    documents(spark, ["SAME"], first_id=5).coalesce(1).write.mode("append").parquet(path)
    assert {(r.keep_id, r.group_size) for r in track_copies(spark, path, state).collect()} == {(5, 2), (1, 1)}


def test_odd_rows(spark, scratch_dir):
    path = f"{scratch_dir}/docs.parquet"
    documents(spark, ODD).withColumn("digest", F.lit(1)).write.parquet(path)
    rows = exact_duplicates(spark, path, f"{scratch_dir}/state").collect()
    assert len(rows) == len(ODD)
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})
    documents(spark, ODD).limit(0).write.parquet(f"{scratch_dir}/none.parquet")
    assert exact_duplicates(spark, f"{scratch_dir}/none.parquet", f"{scratch_dir}/state2").count() == 0
