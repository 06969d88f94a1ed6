"""Serving jobs: export, conform, strict loads, upserts and refreshes.

The summary jobs read ``scorecard_summary`` (the served summary before the
pending files) and ``scorecard_exports`` (one row per data line of a staged
export file) from the folder of raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import serving as serving_ops
from scorekit.plans.layers import gold_seller_month
from scorekit.schemas import SCORECARD_COLUMNS
from scorekit.session import job_dir
from scorekit.sources import csv as csv_io
from scorekit.sources.tables import latest_version, publish_version, read_latest, read_raw
from scorekit.streaming import landing, late_counts, refresh, versions

EXPORTS_FILE = "scorecard_exports*.parquet"
EXPORTS_SCHEMA = ("file_name string, file_modified_at timestamp, row_no int, seller_id string, "
                  "seller_state string, month string, orders string, revenue string, "
                  "late_orders string, late_rate string, avg_review_score string")


def staged_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "scorecard_exports")


def typed_staged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines typed to the serving schema, failing on a bad field."""
    return serving_ops.load_lines_strict(staged_lines(spark, root))


def newest_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per (seller_id, month), the newest staged line, typed."""
    return serving_ops.newest_per_key(typed_staged_lines(spark, root)).select(*SCORECARD_COLUMNS)


# ---------------------------------------------------------------- gold -> serving

def serving_conform(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows in the fixed serving schema and column order."""
    return serving_ops.conform(gold_seller_month(spark, root))


def export_gold_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export gold as one header CSV file; return the file read back, typed."""
    out_dir = out_dir or os.path.join(job_dir(spark, "export_gold_csv", root), "gold_export")
    csv_io.export_csv(serving_ops.conform(gold_seller_month(spark, root)), out_dir)
    back = csv_io.read_csv_text(spark, out_dir)
    return serving_ops.load_lines_strict(back).select(*SCORECARD_COLUMNS)


# ---------------------------------------------------------------- staged -> summary

def load_serving_csv_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every staged line typed to the serving schema; any bad field fails the load."""
    return serving_ops.load_lines_strict(staged_lines(spark, root)).select(
        *SCORECARD_COLUMNS, "file_name", "file_modified_at", "row_no")


def summary_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The summary with the newest staged row per key merged in."""
    summary = read_raw(spark, root, "scorecard_summary")
    return serving_ops.upsert(summary, newest_staged_rows(spark, root))


def summary_pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """Seller-months whose newest staged values differ from the summary."""
    summary = read_raw(spark, root, "scorecard_summary")
    return serving_ops.pending_changes(summary, newest_staged_rows(spark, root))


def summary_refresh_by_file(spark: SparkSession, root: str) -> DataFrame:
    """The summary after applying staged files one at a time in staging order."""
    summary = read_raw(spark, root, "scorecard_summary")
    return serving_ops.replay_files(summary, typed_staged_lines(spark, root))


def serving_load_once(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append every staged file to the serving table once; return the table.

    Progress is kept beside the table, so a rerun loads zero files and a new
    file is loaded on the next run.
    """
    out_dir = out_dir or job_dir(spark, "serving_load_once", root)
    target = os.path.join(out_dir, "serving")
    landing.load_serving_once(spark, root, target, EXPORTS_SCHEMA, glob=EXPORTS_FILE)
    return landing.landed(spark, target)


def refresh_summary(spark: SparkSession, staged_root: str, initial_summary: DataFrame,
                    out_dir: str, glob: str = EXPORTS_FILE) -> DataFrame:
    """Load new staged files once, then apply pending changes as a new version.

    Returns the current summary.  Only batches loaded since the last run are read.
    When nothing is pending no summary is written and the current version stays;
    readers always see one whole version.
    """
    serving = os.path.join(out_dir, "serving")
    landing.load_serving_once(spark, staged_root, serving, EXPORTS_SCHEMA, glob=glob)
    refresh.open_summary(spark, out_dir, initial_summary)
    # A run has the number of the first batch that it leaves to the next run.
    start, newest = refresh.next_batch(spark, out_dir), latest_version(spark, serving)
    if newest is not None and newest >= start:
        refresh.merge_runs(spark, out_dir, landing.landed(spark, serving, since=start).withColumn("run", F.lit(newest + 1).cast("bigint")),
                           landing.landed(spark, serving, before=start), F.current_timestamp(), newest + 1)
    return refresh.current_summary(spark, out_dir)


def refresh_hourly(spark: SparkSession, staged_root: str, initial_summary: DataFrame, out_dir: str, glob: str = EXPORTS_FILE) -> DataFrame:
    """Make up for all hourly refreshes that are due, in one go; return the log of all runs.

    A staged line belongs to the first full hour after it was staged or, when that
    hour's run is over, to the next run.  Only batches loaded since the last run are
    read.  Runs are numbered by hour; hours without lines are skipped.
    """
    serving = os.path.join(out_dir, "serving")
    landing.load_serving_once(spark, staged_root, serving, EXPORTS_SCHEMA, glob=glob)
    refresh.open_summary(spark, out_dir, initial_summary)
    start, newest, last = refresh.next_batch(spark, out_dir), latest_version(spark, serving), refresh.last_run(spark, out_dir)
    if newest is not None and newest >= start:
        hour = F.ceil(F.unix_micros("file_modified_at") / F.lit(3_600_000_000))
        new = landing.landed(spark, serving, since=start).withColumn("run", F.greatest(hour, F.lit(last + 1)))
        refresh.merge_runs(spark, out_dir, new, landing.landed(spark, serving, before=start), F.timestamp_seconds(F.col("run") * 3600),
                           newest + 1)
    return refresh.run_log(spark, out_dir)


def scheduled_summary_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """What each hourly refresh of the served summary took in and changed."""
    out_dir = out_dir or job_dir(spark, "scheduled_summary_refresh", root)
    return refresh_hourly(spark, root, read_raw(spark, root, "scorecard_summary"), out_dir).drop("newest_staged", "next_batch")


def summary_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the served summary from newly staged files (load once, upsert, publish)."""
    out_dir = out_dir or job_dir(spark, "summary_refresh", root)
    initial = read_raw(spark, root, "scorecard_summary")
    return refresh_summary(spark, root, initial, out_dir)


def merge_exports(spark: SparkSession, export_dir: str, initial_summary: DataFrame, out_dir: str) -> DataFrame:
    """Load new export files once and merge them into the served summary; return the summary.

    A summary is numbered after the newest load it holds.  So a run that loads
    nothing merges nothing, and one that stopped before its merge is made up for.
    """
    serving, summary = os.path.join(out_dir, "serving"), os.path.join(out_dir, "summary")
    landing.load_exports_once(spark, export_dir, serving)
    if latest_version(spark, summary) is None:
        publish_version(serving_ops.conform(initial_summary), summary, 0)
    batch, start = latest_version(spark, serving), latest_version(spark, summary)
    if batch is not None and start <= batch:
        loaded = serving_ops.newest_per_key(landing.landed(spark, serving, since=start))
        publish_version(serving_ops.merge_rows(read_latest(spark, summary), loaded), summary, batch + 1)
    return read_latest(spark, summary)


def gold_to_serving_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Carry the scorecard from the raw drops into the served summary, by way of exported CSV files."""
    out_dir = out_dir or job_dir(spark, "gold_to_serving_run", root)
    exports = csv_io.write_csv(serving_ops.conform(gold_seller_month(spark, root)), os.path.join(out_dir, "exports"))
    return merge_exports(spark, exports, read_raw(spark, root, "scorecard_summary"), out_dir)


def serving_change_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Change feed of staged lines, each tagged insert or update."""
    out_dir = out_dir or job_dir(spark, "serving_change_stream", root)
    target = os.path.join(out_dir, "changes")
    summary = read_raw(spark, root, "scorecard_summary")
    landing.emit_change_feed(spark, root, target, summary, EXPORTS_SCHEMA, glob=EXPORTS_FILE)
    return landing.landed(spark, target).select("file_name", "row_no", "seller_id", "month", "change")


# ---------------------------------------------------------------- order streams

ORDER_HEADERS_SCHEMA = ("order_id string, customer_id string, seller_id string, "
                        "order_status string, order_purchase_ts string, "
                        "estimated_delivery_at string, delivered_at string, "
                        "source_file string, landed_at timestamp")
ORDER_ITEMS_SCHEMA = ("order_id string, item_no string, seller_id string, product_id string, "
                      "quantity string, unit_price string, freight_value string, "
                      "source_file string, landed_at timestamp")


def bronze_stream_landing(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land order-line drops continuously, each file once; return the bronze table."""
    out_dir = out_dir or job_dir(spark, "bronze_stream_landing", root)
    target = os.path.join(out_dir, "bronze_order_items")
    landing.land_files_once(spark, root, target, ORDER_ITEMS_SCHEMA, glob="order_items*.parquet")
    return landing.landed(spark, target)


def silver_orders_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the newest version of every order from the order stream."""
    out_dir = out_dir or job_dir(spark, "silver_orders_stream", root)
    state = os.path.join(out_dir, "newest_orders")
    versions.maintain_newest_orders(spark, root, state, ORDER_HEADERS_SCHEMA,
                                    glob="order_headers*.parquet")
    return versions.newest_orders(spark, state)


def late_deliveries_daily_stream(spark: SparkSession, root: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Running late deliveries per seller and delivery day, revisions withdrawn."""
    out_dir = out_dir or job_dir(spark, "late_deliveries_daily_stream", root)
    counts = os.path.join(out_dir, "late_by_day")
    late_counts.maintain_late_counts(spark, root, counts, ORDER_HEADERS_SCHEMA,
                                     glob="order_headers*.parquet")
    return late_counts.late_counts(spark, counts).select("seller_id", "delivery_date",
                                                         "late_orders")
