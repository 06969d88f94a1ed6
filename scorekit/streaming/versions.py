"""Keeping the newest version of every order as order versions stream in.

Each micro-batch writes the newest version of every order it carries, as bronze
text, to a folder of its own (``<state>/batches/batch=<id>``).  Nothing already
written is touched, so a stop at any moment leaves earlier batches whole, and a
replayed batch replaces only its own folder.  Readers take the newest version
of each order over all batches - by landing time, so an older version arriving
late never replaces a newer one.

Every ``MERGE_EVERY`` batches the state so far is written as a numbered
snapshot (``<state>/merged/v=<id>``); readers start from the newest one and add
the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import bronze as bronze_ops
from scorekit.operators import silver as silver_ops
from scorekit.sources.tables import latest_version, path_exists
from scorekit.streaming.landing import file_stream, run_until_caught_up

MERGE_EVERY = 50


def newest_versions(spark: SparkSession, state_root: str, before: int | None = None,
                    orders: DataFrame | None = None) -> DataFrame | None:
    """Newest bronze version of each order, or None before the first batch.

    ``before`` gives the state as it was before that batch; ``orders`` (a table
    of ``order_id``) limits it to those orders.
    """
    batches, merged = f"{state_root}/batches", f"{state_root}/merged"
    if not path_exists(spark, batches):
        return None
    rows = spark.read.parquet(batches)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    snapshot = latest_version(spark, merged, before)
    if snapshot is not None:
        rows = rows.where(F.col("batch") > snapshot)
    rows = rows.drop("batch")
    if snapshot is not None:
        rows = rows.unionByName(spark.read.parquet(f"{merged}/v={snapshot}"))
    if orders is not None:
        rows = rows.join(orders, "order_id", "left_semi")
    return silver_ops.latest_bronze_orders(rows)


def add_versions(spark: SparkSession, state_root: str, versions: DataFrame, batch_id: int,
                 merge_every: int = MERGE_EVERY) -> None:
    """Add one batch of bronze order ``versions``; repeating a batch replaces it."""
    (silver_ops.latest_bronze_orders(versions)
     .write.mode("overwrite").parquet(f"{state_root}/batches/batch={batch_id}"))
    if (batch_id + 1) % merge_every == 0:
        # Reads earlier snapshots only, so a repeat never reads what it replaces.
        earlier = newest_versions(spark, state_root, before=batch_id)
        own = spark.read.parquet(f"{state_root}/batches/batch={batch_id}")
        both = own if earlier is None else earlier.unionByName(own)
        (silver_ops.latest_bronze_orders(both)
         .write.mode("overwrite").parquet(f"{state_root}/merged/v={batch_id}"))


def maintain_newest_orders(spark: SparkSession, source_dir: str, state_root: str,
                           schema, glob: str = "*", fmt: str = "parquet",
                           max_files: int | None = None, merge_every: int = MERGE_EVERY) -> None:
    """Stream order versions into the newest-version state."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_versions(spark, state_root, bronze_ops.to_bronze(batch), batch_id, merge_every)

    stream = file_stream(spark, source_dir, schema, glob, fmt, max_files)
    run_until_caught_up(stream, write_batch, state_root.rstrip("/") + ".progress")


def newest_orders(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The maintained orders, typed as silver orders."""
    newest = newest_versions(spark, state_root)
    return None if newest is None else silver_ops.type_orders(newest)
