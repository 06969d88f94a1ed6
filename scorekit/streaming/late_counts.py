"""Running late deliveries per seller and delivery day, with revisions.

Each order counts by its current (newest) version.  The stream keeps the
newest version of every order in the state of
:mod:`scorekit.streaming.versions`.  For each micro-batch:

1. the touched orders' current versions are picked from the state as it was
   before the batch, and merged with the batch's versions;
2. every touched order withdraws its old contribution (-1) and adds its new
   one (+1) - unchanged orders net to zero - and the deltas are folded into
   the counts table, published as the version numbered by the batch id;
3. the state is updated with the batch's versions.

Counts are written before the state, so a replayed batch either recomputes
both (nothing was committed) or finds its counts version committed, skips
them and only repeats the idempotent state update: restarts never double
count.  A batch reads the state once to find its orders, and writes only them
and the counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.periods import utc_date
from scorekit.operators import bronze as bronze_ops
from scorekit.operators import silver as silver_ops
from scorekit.sources.tables import path_exists, read_latest
from scorekit.streaming.landing import file_stream, run_until_caught_up
from scorekit.streaming.versions import add_versions, newest_versions

COUNTS_SCHEMA = "seller_id string, delivery_date date, late_orders bigint"


def _late_contributions(bronze_orders: DataFrame, sign: int) -> DataFrame:
    """``seller_id, delivery_date, delta`` for each late order among bronze versions."""
    typed = silver_ops.type_orders(bronze_orders)
    return (typed.where(F.col("late"))
            .select("seller_id", utc_date("delivered_at").alias("delivery_date"),
                    F.lit(sign).alias("delta")))


def batch_deltas(spark: SparkSession, state_root: str, versions: DataFrame, batch_id: int) -> DataFrame:
    """+1/-1 late-count deltas of a batch of bronze order versions."""
    before = newest_versions(spark, state_root, before=batch_id, orders=versions.select("order_id").distinct())
    if before is not None:
        after = silver_ops.latest_bronze_orders(before.unionByName(versions))
        return _late_contributions(before, -1).unionByName(_late_contributions(after, 1))
    return _late_contributions(silver_ops.latest_bronze_orders(versions), 1)


def fold_deltas(counts: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Counts with a batch of +1/-1 deltas applied; groups reaching zero vanish."""
    step = deltas.groupBy("seller_id", "delivery_date").agg(F.sum("delta").alias("_d"))
    if counts is None:
        merged = step.select("seller_id", "delivery_date", F.col("_d").alias("late_orders"))
    else:
        on = (counts["seller_id"].eqNullSafe(step["seller_id"])
              & counts["delivery_date"].eqNullSafe(step["delivery_date"]))
        merged = counts.join(step, on, "full_outer").select(
            F.coalesce(counts["seller_id"], step["seller_id"]).alias("seller_id"),
            F.coalesce(counts["delivery_date"], step["delivery_date"]).alias("delivery_date"),
            (F.coalesce(counts["late_orders"], F.lit(0)) + F.coalesce(step["_d"], F.lit(0)))
            .alias("late_orders"))
    return merged.where(F.col("late_orders") > 0).select(
        "seller_id", "delivery_date", F.col("late_orders").cast("bigint").alias("late_orders"))


def maintain_late_counts(spark: SparkSession, source_dir: str, counts_root: str, schema,
                         glob: str = "*", fmt: str = "parquet", max_files: int | None = None,
                         state_root: str | None = None, checkpoint: str | None = None) -> None:
    """Stream order versions into running late counts per seller and day.

    ``state_root`` (default: beside the counts) holds the newest version of
    every order.
    """
    state_root = state_root or counts_root.rstrip("/") + ".orders"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions = bronze_ops.to_bronze(batch)
        if versions.isEmpty():
            return
        target = os.path.join(counts_root, f"v={batch_id}")
        if not path_exists(spark, os.path.join(target, "_SUCCESS")):
            current = read_latest(spark, counts_root)
            fold_deltas(current, batch_deltas(spark, state_root, versions, batch_id)) \
                .write.mode("overwrite").parquet(target)
        add_versions(spark, state_root, versions, batch_id)

    stream = file_stream(spark, source_dir, schema, glob, fmt, max_files)
    run_until_caught_up(stream, write_batch,
                        checkpoint or counts_root.rstrip("/") + ".progress")


def late_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The current running counts (empty before the first late delivery)."""
    current = read_latest(spark, counts_root)
    return current if current is not None else spark.createDataFrame([], COUNTS_SCHEMA)
