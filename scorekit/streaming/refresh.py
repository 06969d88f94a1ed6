"""Refresh runs: each merges the lines staged since the last one into the served summary.

All runs that are due are worked out together, so making up for many costs about
as much as doing one.  Below the root lie, numbered by the last run that they hold,

* ``merges``: what each run did to each key that it had lines of,
* ``summary``: the whole summary after the runs, if they changed it,
* ``runs``: one row per run, and what has been consumed.

``runs`` is written last, so its newest rows say where the next run starts.  Runs
stopped before that are done again from the summary before them, with the same
result.  The summary as any single run left it is read with :func:`summary_after`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import serving as serving_ops
from scorekit.schemas import SCORECARD_COLUMNS, SCORECARD_KEYS
from scorekit.sources.tables import committed_versions, latest_version, publish_version, read_latest

RUN_SCHEMA = ("refreshed_at timestamp, files bigint, lines bigint, inserted bigint, updated bigint, unchanged bigint, "
              "newest_staged bigint, next_batch bigint")


def open_summary(spark: SparkSession, root: str, initial: DataFrame) -> None:
    """Publish the summary as it stood before the first run, unless that was done."""
    if latest_version(spark, os.path.join(root, "summary")) is None:
        publish_version(initial.select(*SCORECARD_COLUMNS), os.path.join(root, "summary"), 0)


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary left by the last run that changed it."""
    return read_latest(spark, os.path.join(root, "summary"))


def last_run(spark: SparkSession, root: str) -> int:
    """Number of the last finished run; 0 before the first one."""
    return latest_version(spark, os.path.join(root, "runs")) or 0


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run that had lines."""
    if not last_run(spark, root):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(os.path.join(root, "runs", "v=*"))


def next_batch(spark: SparkSession, root: str) -> int:
    """The first batch of loaded lines that no finished run has consumed."""
    newest = read_latest(spark, os.path.join(root, "runs"))
    return 0 if newest is None else newest.agg(F.max("next_batch")).first()[0]


def summary_after(spark: SparkSession, root: str, run: int) -> DataFrame:
    """The whole summary as the finished run ``run``, or the last one before it, left it."""
    summaries, runs = os.path.join(root, "summary"), os.path.join(root, "runs")
    before = latest_version(spark, runs, before=run) or 0
    summary = read_latest(spark, summaries, before=before + 1)
    together = next((v for v in committed_versions(spark, runs) if v >= run), None)
    if together is None:
        return summary
    steps = spark.read.parquet(os.path.join(root, "merges", f"v={together}"))
    return serving_ops.after_runs(summary, steps.where(F.col("run") <= run))


def merge_runs(spark: SparkSession, root: str, new: DataFrame, earlier: DataFrame, refreshed_at: Column, batch: int) -> None:
    """Merge newly loaded lines into the summary, each in its ``run``, and log what every run changed.

    Per key the newest line counts.  Only ``new`` is read, unless some of its lines
    were staged before lines merged earlier; then their keys' newest lines are looked
    up in ``earlier`` ones.  Without lines nothing is logged, and without changes
    no summary is published.  ``batch`` is the first one left to the next run.
    """
    summaries, merges, runs = (os.path.join(root, part) for part in ("summary", "merges", "runs"))
    staged, done = F.unix_micros("file_modified_at"), last_run(spark, root)
    first, newest, number = new.agg(F.min(staged), F.max(staged), F.max("run")).first()
    if number is None:
        return
    before = read_latest(spark, runs)
    merged = None if before is None else before.agg(F.max("newest_staged")).first()[0]
    is_late = merged is not None and first <= merged
    summary = read_latest(spark, summaries, before=done + 1)
    publish_version(serving_ops.merge_by_run(summary, new, earlier if is_late else None), merges, number)
    steps = spark.read.parquet(os.path.join(merges, f"v={number}"))
    # Runs that were stopped may have left a summary that these must replace.
    if latest_version(spark, summaries) > done or not steps.where("change IS NOT NULL").isEmpty():
        publish_version(serving_ops.after_runs(summary, steps), summaries, number)
    changed = steps.groupBy("run").agg(F.count_if(F.col("change") == "insert").alias("inserted"),
                                       F.count_if(F.col("change") == "update").alias("updated"),
                                       F.count_if(F.col("change").isNull()).alias("unchanged"))
    taken = new.groupBy("run").agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"))
    publish_version(taken.join(changed, "run").select(
        refreshed_at.alias("refreshed_at"), "files", "lines", "inserted", "updated", "unchanged",
        F.lit(max(newest, merged or newest)).cast("bigint").alias("newest_staged"), F.lit(batch).cast("bigint").alias("next_batch")),
        runs, number)
