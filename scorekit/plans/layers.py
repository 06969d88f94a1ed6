"""Bronze, silver and gold as runnable jobs.

Raw datasets are Parquet tables or folders of header CSV files (see
:func:`scorekit.sources.csv.read_drop`); every job takes either.

``bronze_frames``, ``silver_frames`` and ``gold_seller_month`` take a
SparkSession and the folder holding the raw datasets and return lazy plans from
raw text to the requested table, so Catalyst prunes and pushes down across
layers.

The writer jobs write one table (``bronze_orders``, ``silver_orders``, ...) or
whole layers (``land_bronze``, ``build_silver``, ``build_gold_scorecard``,
``raw_to_gold_run``) under an output folder, replacing earlier contents, and
return the table or a small report.  Row counts come from
``DataFrame.observe`` during the writes, so reporting costs no extra scan.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorekit.functions.hashing import row_hash
from scorekit.operators import bronze as bronze_ops
from scorekit.operators import metrics, quality
from scorekit.operators import serving as serving_ops
from scorekit.operators import silver as silver_ops
from scorekit.schemas import BRONZE_TABLES, GOLD_TABLE, RAW_LAYOUT, SERVING_SCHEMA
from scorekit.session import job_dir, side_by_side
from scorekit.sources import csv as csv_io
from scorekit.sources.tables import ensure_named, read_table, write_named, write_table

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- raw + bronze

def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw datasets under ``root``."""
    return {name: csv_io.read_drop(spark, root, name) for name in RAW_LAYOUT}


def bronze_frames(spark: SparkSession, root: str,
                  ingested_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Bronze plans keyed by bronze table name."""
    raws = raw_tables(spark, root)
    return {BRONZE_TABLES[name]: bronze_ops.to_bronze(df, ingested_at) for name, df in raws.items()}


# ---------------------------------------------------------------- silver

@dataclass
class Silver:
    """The five silver tables of one run, as lazy plans."""

    orders: DataFrame
    items: DataFrame
    rejects: DataFrame
    sellers: DataFrame
    reviews: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"silver_orders": self.orders, "silver_items": self.items,
                "silver_rejects": self.rejects, "silver_sellers": self.sellers,
                "silver_reviews": self.reviews}


def silver_from_bronze(bronze: dict[str, DataFrame]) -> Silver:
    """Silver plans from bronze plans (or bronze tables read back)."""
    items, sellers = bronze["bronze_order_items"], bronze["bronze_sellers"]
    return Silver(
        orders=silver_ops.silver_orders(bronze["bronze_orders"]),
        items=silver_ops.silver_items(items, sellers),
        rejects=silver_ops.silver_rejects(items, sellers),
        sellers=silver_ops.silver_sellers(sellers),
        reviews=silver_ops.silver_reviews(bronze["bronze_order_reviews"]),
    )


def silver_frames(spark: SparkSession, root: str,
                  ingested_at: dt.datetime | None = None) -> Silver:
    return silver_from_bronze(bronze_frames(spark, root, ingested_at))


def latest_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed version of each order, all nine raw columns as text."""
    raw = csv_io.read_drop(spark, root, "order_headers")
    hashed = raw.withColumn("_row_hash", row_hash(RAW_LAYOUT["order_headers"]))
    rest = [c for c in RAW_LAYOUT["order_headers"] if c != "order_id"]
    order = silver_ops.newest_version_order("landed_at", "_row_hash", "source_file", rest)
    return silver_ops.keep_newest(hashed, ["order_id"], order).select(*raw.columns)


# ---------------------------------------------------------------- gold

def gold_from_silver(silver: Silver) -> DataFrame:
    return metrics.seller_scorecard(silver.orders, silver.items, silver.reviews, silver.sellers)


def gold_seller_month(spark: SparkSession, root: str) -> DataFrame:
    """The seller-month scorecard computed from the raw datasets."""
    return gold_from_silver(silver_frames(spark, root))


def revenue_by_seller_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per line seller and order purchase month."""
    s = silver_frames(spark, root)
    return metrics.revenue_by_period(s.items, s.orders)


def late_rate_by_seller_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, late orders and late rate per order seller and month."""
    s = silver_frames(spark, root)
    return metrics.late_rate_by_period(s.orders)


def review_score_by_seller_month(spark: SparkSession, root: str) -> DataFrame:
    """Average review score per order seller and month."""
    s = silver_frames(spark, root)
    return metrics.review_score_by_period(s.reviews, s.orders)


# ---------------------------------------------------------------- writer jobs

@dataclass
class RunReport:
    """What a writer job did: rows per table and the checks it ran."""

    rows: dict[str, int] = field(default_factory=dict)
    checks: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)


def _write_counted(df: DataFrame, root: str, name: str, report: RunReport,
                   extra_counts: dict[str, Column] | None = None) -> dict:
    """Write ``df`` as ``root/name`` and record its row count from the write."""
    obs = Observation(name)
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [e.alias(k) for k, e in (extra_counts or {}).items()]
    path = write_table(df.observe(obs, *exprs), root, name)
    values = obs.get
    report.rows[name] = int(values["rows"])
    report.paths[name] = path
    log.info("wrote %s: %s rows", name, values["rows"])
    return values


def _write_bronze(spark: SparkSession, root: str, dataset: str, out_root: str | None) -> DataFrame:
    name = BRONZE_TABLES[dataset]
    out_root = out_root or job_dir(spark, name, root)
    _write_counted(bronze_ops.to_bronze(csv_io.read_drop(spark, root, dataset)), out_root, name, RunReport())
    return read_table(spark, out_root, name)


def bronze_orders(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land raw order versions as bronze text; log the rows landed, return the table."""
    return _write_bronze(spark, root, "order_headers", out_root)


def bronze_order_items(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land raw order lines as bronze text; log the rows landed, return the table."""
    return _write_bronze(spark, root, "order_items", out_root)


def bronze_order_reviews(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land raw reviews as bronze text; log the rows landed, return the table."""
    return _write_bronze(spark, root, "order_reviews", out_root)


def bronze_sellers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land the raw seller master as bronze text; log the rows landed, return the table."""
    return _write_bronze(spark, root, "sellers", out_root)


def _write_silver(spark: SparkSession, root: str, name: str, out_root: str | None, source: str | None = None,
                  extra_counts: dict[str, Column] | None = None) -> DataFrame:
    """Write one silver table; log its rows, and those read from the bronze table ``source``."""
    bronze, read = bronze_frames(spark, root), Observation(f"{name}_read")
    if source:
        bronze[source] = bronze[source].observe(read, F.count(F.lit(1)).alias("rows"))
    out_root = out_root or job_dir(spark, name, root)
    counts = _write_counted(silver_from_bronze(bronze).tables()[name], out_root, name, RunReport(), extra_counts)
    log.info("%s: %s, from %s rows", name, counts, read.get["rows"] if source else counts["rows"])
    return read_table(spark, out_root, name)


def silver_orders(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write typed orders, newest version per order; log rows before and after deduplication."""
    return _write_silver(spark, root, "silver_orders", out_root, "bronze_orders")


def silver_items(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write typed order lines of sellers in the master; log lines read, kept and without a price."""
    return _write_silver(spark, root, "silver_items", out_root, "bronze_order_items",
                         {"null_unit_price": F.count_if(F.col("unit_price").isNull())})


def silver_rejects(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write typed order lines of unknown sellers, with a reason; log lines read and rejected."""
    return _write_silver(spark, root, "silver_rejects", out_root, "bronze_order_items")


def silver_reviews(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write typed reviews."""
    return _write_silver(spark, root, "silver_reviews", out_root)


def silver_sellers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the seller master with provenance."""
    return _write_silver(spark, root, "silver_sellers", out_root)


def check_raw_layout(spark: SparkSession, raw_root: str) -> DataFrame:
    """Validate the raw datasets' columns; raise before landing when invalid."""
    result = quality.raw_schema_validation(raw_tables(spark, raw_root))
    bad = [r["dataset"] for r in result.where(~F.col("valid")).collect()]
    if bad:
        raise ValueError(f"raw datasets with an unexpected layout: {', '.join(bad)}")
    return result


def land_bronze(spark: SparkSession, raw_root: str, out_root: str | None = None,
                ingested_at: dt.datetime | None = None) -> DataFrame:
    """Land the four raw datasets as bronze tables; one row per dataset landed.

    Returns ``dataset, rows``; each bronze table is replaced, never appended.
    """
    out_root = out_root or job_dir(spark, "land_bronze", raw_root)
    report = land_bronze_tables(spark, raw_root, out_root, ingested_at)
    rows = [(name, report.rows[BRONZE_TABLES[name]]) for name in RAW_LAYOUT]
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def land_bronze_tables(spark: SparkSession, raw_root: str, out_root: str,
                       ingested_at: dt.datetime | None = None) -> RunReport:
    check_raw_layout(spark, raw_root)
    ingested_at = ingested_at or bronze_ops.run_timestamp()
    report = RunReport()
    side_by_side(functools.partial(_write_counted, df, out_root, name, report)
                 for name, df in bronze_frames(spark, raw_root, ingested_at).items())
    return report


def build_silver_tables(spark: SparkSession, bronze_root: str, out_root: str) -> RunReport:
    """Build and write the five silver tables from written bronze tables."""
    bronze = {name: read_table(spark, bronze_root, name) for name in BRONZE_TABLES.values()}
    silver = silver_from_bronze(bronze)
    report = RunReport()
    nulls = {"silver_items": "unit_price", "silver_orders": "delivered_at"}

    def write(name: str, df: DataFrame) -> None:
        extra = {f"null_{nulls[name]}": F.count_if(F.col(nulls[name]).isNull())} if name in nulls else {}
        values = _write_counted(df, out_root, name, report, extra)
        for key in extra:
            report.rows[f"{name}.{key}"] = int(values[key])

    side_by_side(functools.partial(write, name, df) for name, df in silver.tables().items())
    report.rows["bronze_orders"] = read_table(spark, bronze_root, "bronze_orders").count()
    report.rows["bronze_order_items"] = read_table(spark, bronze_root, "bronze_order_items").count()
    log.info("orders before dedupe %s after %s", report.rows["bronze_orders"],
             report.rows["silver_orders"])
    log.info("items read %s kept %s rejected %s", report.rows["bronze_order_items"],
             report.rows["silver_items"], report.rows["silver_rejects"])
    return report


def build_silver(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Land bronze, then build and write silver; one row per silver table."""
    out_root = out_root or job_dir(spark, "build_silver", raw_root)
    land_bronze_tables(spark, raw_root, out_root)
    report = build_silver_tables(spark, out_root, out_root)
    rows = [(name, report.rows[name]) for name in
            ("silver_orders", "silver_items", "silver_rejects", "silver_sellers", "silver_reviews")]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def read_silver(spark: SparkSession, root: str) -> Silver:
    return Silver(*(read_table(spark, root, n) for n in
                    ("silver_orders", "silver_items", "silver_rejects", "silver_sellers",
                     "silver_reviews")))


def build_gold_tables(spark: SparkSession, silver_root: str, out_root: str) -> RunReport:
    """Write gold from written silver tables and run its checks.

    Checks report; they never change or stop the result.
    """
    silver = read_silver(spark, silver_root)
    report = RunReport()
    _write_counted(gold_from_silver(silver), out_root, GOLD_TABLE, report,
                   {"null_revenue": F.count_if(F.col("revenue").isNull())})
    gold = read_table(spark, out_root, GOLD_TABLE)
    report.checks["monthly_order_range"] = quality.group_range(gold)
    report.checks["revenue_reconciliation"] = quality.revenue_reconciliation(gold, silver.items)
    report.checks["null_counts"] = quality.null_counts({GOLD_TABLE: gold})
    for name, check in report.checks.items():
        # Check results are one row per month at most: small by construction.
        log.info("check %s: %s", name, [r.asDict() for r in check.collect()])
    return report


def build_gold_scorecard(spark: SparkSession, raw_root: str,
                         out_root: str | None = None) -> DataFrame:
    """Build, write and check gold from the raw datasets; returns the gold table."""
    out_root = out_root or job_dir(spark, "build_gold_scorecard", raw_root)
    land_bronze_tables(spark, raw_root, out_root)
    build_silver_tables(spark, out_root, out_root)
    build_gold_tables(spark, out_root, out_root)
    return read_table(spark, out_root, GOLD_TABLE)


def run_all_layers(spark: SparkSession, raw_root: str, out_root: str) -> RunReport:
    """Raw drops -> bronze -> silver -> gold (+ checks) -> one-file CSV export."""
    report = RunReport()
    for part in (land_bronze_tables(spark, raw_root, out_root),
                 build_silver_tables(spark, out_root, out_root),
                 build_gold_tables(spark, out_root, out_root)):
        report.rows.update(part.rows)
        report.paths.update(part.paths)
        report.checks.update(part.checks)
    report.checks["dedupe_audit"] = quality.dedupe_audit_counts(
        report.rows["bronze_orders"], report.rows["silver_orders"], spark)
    report.checks["quarantine_audit"] = quality.quarantine_audit_counts(
        report.rows["bronze_order_items"], report.rows["silver_items"],
        report.rows["silver_rejects"], spark)
    silver = read_silver(spark, out_root)
    gold = read_table(spark, out_root, GOLD_TABLE)
    report.checks["null_counts"] = quality.null_counts(
        {"silver_orders": silver.orders, "silver_items": silver.items,
         "silver_reviews": silver.reviews, GOLD_TABLE: gold})
    for name in ("dedupe_audit", "quarantine_audit", "null_counts"):
        log.info("check %s: %s", name, [r.asDict() for r in report.checks[name].collect()])
    log.info("rows per table: %s", report.rows)
    report.paths["export"] = csv_io.export_csv(serving_ops.conform(gold),
                                               f"{out_root.rstrip('/')}/gold_export")
    return report


def raw_to_gold_run(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """The whole job: every layer written, checks reported, gold exported.

    Returns the gold table as written.  A rerun replaces every output.
    """
    out_root = out_root or job_dir(spark, "raw_to_gold_run", raw_root)
    run_all_layers(spark, raw_root, out_root)
    return read_table(spark, out_root, GOLD_TABLE)


def layer_row_counts(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Rows of every bronze, silver and gold table after a full run, plus raw_total."""
    out_root = out_root or job_dir(spark, "layer_row_counts", raw_root)
    report = run_all_layers(spark, raw_root, out_root)
    names = [*BRONZE_TABLES.values(), "silver_orders", "silver_items", "silver_rejects",
             "silver_sellers", "silver_reviews", GOLD_TABLE]
    rows = [(n, report.rows[n]) for n in names]
    rows.append(("raw_total", sum(report.rows[BRONZE_TABLES[n]] for n in RAW_LAYOUT)))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def build_named_layers(spark: SparkSession, raw_root: str, schema: str | None = None) -> DataFrame:
    """Write every layer as named tables of one schema; return a row per column of its tables.

    The schema (by default a new one) is created when absent.  Layer tables are
    replaced; the two serving tables are created empty when absent and otherwise
    keep their rows.
    """
    schema = schema or f"scorekit_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    ingested_at = bronze_ops.run_timestamp()
    bronze = {name: write_named(df, schema, name) for name, df in bronze_frames(spark, raw_root, ingested_at).items()}
    silver = {name: write_named(df, schema, name) for name, df in silver_from_bronze(bronze).tables().items()}
    gold = gold_from_silver(Silver(*(silver[f"silver_{part}"] for part in ("orders", "items", "rejects", "sellers", "reviews"))))
    tables = bronze | silver | {GOLD_TABLE: write_named(gold, schema, GOLD_TABLE)}
    serving = ensure_named(spark, schema, "serving_seller_month", SERVING_SCHEMA)
    tables["serving_seller_month"] = serving
    tables["serving_seller_month_summary"] = ensure_named(spark, schema, "serving_seller_month_summary", serving.schema)
    rows = [(name, position, column.name, column.dataType.simpleString(), count)
            for name, table in tables.items() for count in [table.count()]
            for position, column in enumerate(table.schema, 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, column_type string, rows bigint")
