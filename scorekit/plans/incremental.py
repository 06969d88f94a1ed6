"""Keeping the scorecard current as drops land.

``apply_arrival`` is the scheduled job: it lands the rows that arrived since the
last run, works out what their orders add to the seller-months' totals now and
added before, and publishes new totals and a new scorecard.

Landed rows lie in folders by a hash of their order (``bucket``), so a run reads
the history of the buckets that its orders fall into and of no others.

``gold_incremental_refresh`` replays the raw tables in landing order, one
landing period per run, and returns gold after the last run; it equals gold
built from all rows at once.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import bronze as bronze_ops
from scorekit.operators import incremental
from scorekit.operators import silver as silver_ops
from scorekit.plans.layers import raw_tables
from scorekit.schemas import BRONZE_TABLES, RAW_LAYOUT
from scorekit.session import side_by_side, workspace_dir
from scorekit.sources.tables import latest_version, publish_version, read_latest, written_once

#: Folders that the history of orders, lines and reviews is spread over.  More of them
#: mean less to read for a small arrival, and more files.
BUCKETS = 32
ORDER_TABLES = {BRONZE_TABLES[name]: name for name in ("order_headers", "order_items", "order_reviews")}
LANDED_COLUMNS = "_source_file string, _landed_at timestamp, _ingested_at timestamp, _row_hash string, bucket int, arrival int"


def bucket(buckets: int) -> Column:
    """The folder number of a row's order."""
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _content(arrived: dict[str, DataFrame]) -> str:
    """Number and hash sum of the rows that arrived per dataset."""
    sums = [df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")).alias("hashes"))
            .withColumn("name", F.lit(name)) for name, df in sorted(arrived.items())]
    return str(sorted(tuple(row) for row in functools.reduce(DataFrame.unionByName, sums).select("name", "rows", "hashes").collect()))


def history(spark: SparkSession, state_dir: str, name: str, buckets: list[int], upto: int) -> DataFrame:
    """Rows of a table in some buckets, as landed by arrivals up to ``upto``."""
    columns = [f"{c} string" for c in RAW_LAYOUT[ORDER_TABLES[name]]]
    rows = spark.read.schema(", ".join([*columns, LANDED_COLUMNS])).parquet(os.path.join(state_dir, name))
    return rows.where(F.col("bucket").isin(buckets) & (F.col("arrival") <= upto)).drop("bucket", "arrival")


def _together(tables: dict[str, DataFrame], *columns: Column | str) -> DataFrame:
    """The same columns of several tables, one table below the other."""
    return functools.reduce(DataFrame.unionByName, (table.select(*columns) for table in tables.values()))


def apply_arrival(spark: SparkSession, state_dir: str, arrived: dict[str, DataFrame], buckets: int = BUCKETS) -> None:
    """Fold one batch of landed raw rows into the maintained gold table.

    ``arrived`` maps raw dataset names to their newly landed rows.  An arrival
    that repeats the one before it changes nothing.  One that was stopped is
    applied again under the same number and replaces what it left behind.  Gold is
    published as a whole new version, so readers switch to it at once.
    ``buckets`` must stay the same for a folder.
    """
    totals_root, gold_root, log_root = (os.path.join(state_dir, part) for part in ("totals", "gold", "arrivals"))
    content, last = _content(arrived), read_latest(spark, log_root)
    if last is not None and last.first()["content"] == content:
        return
    number = 0 if last is None else latest_version(spark, log_root) + 1
    bronze = {BRONZE_TABLES[n]: bronze_ops.to_bronze(df) for n, df in arrived.items()}

    def land(name: str) -> DataFrame:
        path = os.path.join(state_dir, name, f"arrival={number}")
        if name not in ORDER_TABLES:
            bronze[name].write.mode("overwrite").parquet(path)
            return bronze[name]
        rows = bronze[name].withColumn("bucket", bucket(buckets))
        # Gathers each bucket in one file, or in several where it is large.
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    names = [*ORDER_TABLES, "bronze_sellers"]
    landed = dict(zip(names, side_by_side(functools.partial(land, name) for name in names)))
    new = {name: landed[name] for name in ORDER_TABLES}
    touched = sorted(row["bucket"] for row in _together(new, "bucket").distinct().collect())
    new = {name: rows.where("order_id IS NOT NULL").drop("bucket") for name, rows in new.items()}
    changed = {name: incremental.as_new(rows) for name, rows in new.items()}
    if number and touched:
        held_rows = {name: history(spark, state_dir, name, touched, number - 1) for name in ORDER_TABLES}
        # Most orders are new.  Only the others need their earlier rows, so those are found by id alone first.
        ids = _together(held_rows, "order_id", F.lit(False).alias("is_new")).unionByName(_together(new, "order_id", F.lit(True).alias("is_new")))
        known = ids.groupBy("order_id").agg(F.bool_or("is_new").alias("_some"), F.bool_and("is_new").alias("_all"))
        known = known.where("_some AND NOT _all").select("order_id")
        known = written_once(known, "reopened-orders")
        for name, rows in held_rows.items():
            changed[name] = changed[name].unionByName(incremental.as_held(rows.join(known, "order_id", "left_semi")))

    totals = read_latest(spark, totals_root, before=number)
    if touched:
        orders, items, reviews = (changed[name] for name in ORDER_TABLES)
        totals = incremental.fold_totals(totals, incremental.change_in_totals(
            silver_ops.silver_orders(orders), silver_ops.type_items(items), silver_ops.silver_reviews(reviews)))
    if totals is not None:
        publish_version(totals, totals_root, number)
        sellers = spark.read.parquet(os.path.join(state_dir, "bronze_sellers")).where(F.col("arrival") <= number)
        publish_version(incremental.scorecard(spark.read.parquet(os.path.join(totals_root, f"v={number}")), sellers), gold_root, number)
    publish_version(spark.createDataFrame([(content, touched)], "content string, buckets array<int>"), log_root, number)


def split_by_landing(spark: SparkSession, raws: dict[str, DataFrame], months: int) -> list[dict[str, DataFrame]]:
    """The raw datasets per landing period (``months`` wide), in order.

    They are read once and written to a folder per period, so a period's rows are
    read without the others.
    """
    period = F.floor((F.year("landed_at") * 12 + F.month("landed_at") - 1) / months).cast("int")
    root = workspace_dir(spark, "landing-periods", fresh=True)

    def write(name: str) -> DataFrame:
        rows = raws[name].withColumn("_period", period)
        rows.write.partitionBy("_period").parquet(os.path.join(root, name))
        return spark.read.schema(rows.schema).parquet(os.path.join(root, name))

    split = dict(zip(raws, side_by_side(functools.partial(write, name) for name in raws)))
    periods = sorted(row["_period"] for row in _together(split, "_period").distinct().collect())
    return [{name: rows.where(F.col("_period") == p).drop("_period") for name, rows in split.items()} for p in periods]


def gold_incremental_refresh(spark: SparkSession, root: str, out_dir: str | None = None,
                             period_months: int = 6) -> DataFrame:
    """Replay the raw tables in landing order, refreshing gold per landing period."""
    out_dir = out_dir or workspace_dir(spark, "gold_incremental_refresh", fresh=True)
    for arrived in split_by_landing(spark, raw_tables(spark, root), period_months):
        apply_arrival(spark, out_dir, arrived)
    return read_latest(spark, os.path.join(out_dir, "gold"))
