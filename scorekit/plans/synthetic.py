"""Test-data jobs: planted defects, seeded columns, stand-in tables, CSV drops.

They derive everything from the given tables, so their work grows with the
data, and they are used to check the pipeline against known defects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.hashing import null_safe_hash, row_hash
from scorekit.functions.keys import derive_key, key_mod
from scorekit.operators import bronze as bronze_ops
from scorekit.operators import silver as silver_ops
from scorekit.operators import synth
from scorekit.plans.layers import raw_tables
from scorekit.schemas import RAW_LAYOUT
from scorekit.session import workspace_dir
from scorekit.sources import csv as csv_io
from scorekit.sources.tables import read_raw

# Planted-defect parameters: which order numbers get a duplicate, an unknown
# seller or an unparseable price (on their first line).
DUPLICATE_MODULUS = 53
UNKNOWN_SELLER_MODULUS = 67
UNKNOWN_SELLER = "S9999"
BAD_PRICE_MODULUS = 29
BAD_PRICE = "NA"
SEED = 42


def derive_seller_from_order_id(spark: SparkSession, root: str) -> DataFrame:
    """Seller key from the number inside each distinct order id (mod 40, 'S%03d')."""
    ids = read_raw(spark, root, "order_headers").select("order_id").distinct()
    return ids.select("order_id", derive_key("order_id", 40, "S", 3).alias("derived_seller_id"))


def null_safe_row_hash(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with its landing hash and its NULL-aware hash."""
    cols = list(RAW_LAYOUT["order_items"])
    items = read_raw(spark, root, "order_items")
    return items.select(*cols, row_hash(cols).alias("row_hash"),
                        null_safe_hash(cols).alias("null_safe_hash"))


def fan_out_order_slots(spark: SparkSession, root: str) -> DataFrame:
    """Each served seller-month expanded into numbered stand-in order rows."""
    summary = read_raw(spark, root, "scorecard_summary").select("seller_id", "month", "orders")
    return synth.fan_out(summary, "orders", "slot_no").select("seller_id", "month", "slot_no")


def inject_duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order versions plus an exact copy of those whose number is 0 mod 53."""
    headers = read_raw(spark, root, "order_headers")
    return synth.inject_duplicates(headers, key_mod("order_id", DUPLICATE_MODULUS) == 0)


def inject_bad_values(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with unknown sellers and 'NA' prices planted on first lines."""
    items = read_raw(spark, root, "order_items")
    first = F.col("item_no") == "1"
    planted = synth.inject_value(items, "seller_id",
                                 (key_mod("order_id", UNKNOWN_SELLER_MODULUS) == 0) & first,
                                 UNKNOWN_SELLER)
    return synth.inject_value(planted, "unit_price",
                              (key_mod("order_id", BAD_PRICE_MODULUS) == 0) & first, BAD_PRICE)


def seeded_columns(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable pseudo-random columns per distinct order id (seed 42)."""
    ids = read_raw(spark, root, "order_headers").select("order_id").distinct()
    return synth.add_seeded_columns(ids, "order_id", SEED).select(
        "order_id", "h", "bucket", "flag", "unit")


def synthetic_seller_table(spark: SparkSession, root: str) -> DataFrame:
    """A stand-in seller master as large as the real one, states cycling."""
    sellers = read_raw(spark, root, "sellers")
    n = sellers.select("seller_id").distinct().count()
    states = synth.normalised_categories(sellers, "seller_state")
    return synth.synthetic_table(spark, n, states)


def synthetic_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in order lines for as many orders and sellers as the feeds hold."""
    orders = read_raw(spark, root, "order_headers").select("order_id").distinct().count()
    sellers = read_raw(spark, root, "sellers").select("seller_id").distinct().count()
    return synth.synthetic_order_lines(spark, orders, sellers, SEED)


def planted_defect_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Plant duplicate orders, deduplicate, and confirm every copy is removed."""
    headers = read_raw(spark, root, "order_headers")
    planted_where = key_mod("order_id", DUPLICATE_MODULUS) == 0
    planted = synth.inject_duplicates(headers, planted_where)

    def silver(df: DataFrame) -> DataFrame:
        return silver_ops.silver_orders(bronze_ops.to_bronze(df)).drop("_ingested_at")

    before, after = silver(headers), silver(planted)
    counts = headers.agg(F.count(F.lit(1)).alias("source_rows"),
                         F.count_if(F.coalesce(planted_where, F.lit(False))).alias("planted"))
    b = before.agg(F.count(F.lit(1)).alias("orders_before"))
    a = after.agg(F.count(F.lit(1)).alias("orders_after"))
    same = (before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty())
    row = {**counts.first().asDict(), **b.first().asDict(), **a.first().asDict()}
    recovered = same and row["orders_before"] == row["orders_after"]
    return spark.createDataFrame(
        [(row["source_rows"], row["planted"], row["orders_before"], row["orders_after"], recovered)],
        "source_rows bigint, planted bigint, orders_before bigint, orders_after bigint, "
        "recovered boolean")


def write_raw_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each raw dataset as a folder of header CSV files; verify by reading back."""
    out_dir = out_dir or workspace_dir(spark, "write_raw_csv", fresh=True)
    rows = []
    for name, df in raw_tables(spark, root).items():
        obs = Observation(f"csv_{name}")
        path = os.path.join(out_dir, name)
        csv_io.write_csv(df.observe(obs, F.count(F.lit(1)).alias("n")), path)
        written = int(obs.get["n"])
        read_back = csv_io.read_csv_text(spark, path).count()
        rows.append((name, written, read_back))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read_back bigint")
