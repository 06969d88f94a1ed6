"""Reports and analyses as runnable jobs over a folder of raw datasets.

Each function takes a SparkSession and the folder holding the raw datasets
and returns a DataFrame.  Reports on the scorecard build gold in the same plan,
but for rankings, which read it twice and so write it first; reports on the
served summary read ``scorecard_summary``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.operators import analytics, ledger, quality, reports
from scorekit.operators.bronze import to_bronze
from scorekit.operators.silver import type_items
from scorekit.plans.layers import (bronze_frames, gold_from_silver, gold_seller_month, raw_tables,
                                    silver_frames)
from scorekit.sources.tables import read_raw, written_once


def _summary(spark: SparkSession, root: str) -> DataFrame:
    """The served summary with revenue shown as a double."""
    return (read_raw(spark, root, "scorecard_summary")
            .withColumn("revenue", F.col("revenue").cast("double")))


# ---------------------------------------------------------------- rankings

def top_sellers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Top ten sellers by revenue each month, with rank movement."""
    return reports.top_sellers(written_once(gold_seller_month(spark, root), "ranked-gold"), 10)


def top_sellers_from_summary(spark: SparkSession, root: str) -> DataFrame:
    """Top ten sellers by revenue each month from the served summary."""
    return reports.top_sellers(_summary(spark, root), 10)


def revenue_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Every seller's revenue rank within each month."""
    return reports.revenue_rank_by_month(written_once(gold_seller_month(spark, root), "ranked-gold"))


def revenue_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Every seller's monthly revenue rank, previous rank and places gained."""
    return reports.revenue_rank_movement(written_once(gold_seller_month(spark, root), "ranked-gold"))


# ---------------------------------------------------------------- lateness

def late_share_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Late share per seller within state, over all months."""
    out = reports.late_share(gold_seller_month(spark, root), ["seller_state", "seller_id"])
    return out.select("seller_state", "seller_id", "orders", "late_orders", "late_share")


def late_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Late share per seller state, grouped directly (not rolled up)."""
    out = reports.late_share(gold_seller_month(spark, root), ["seller_state"])
    return out.select("seller_state", "orders", "late_orders", "late_share")


def late_share_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Late share per seller state per month."""
    out = reports.late_share(gold_seller_month(spark, root), ["seller_state", "month"])
    return out.select("seller_state", "month", "orders", "late_orders", "late_share")


def review_drop_with_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Seller-months where late rate rose and review score fell."""
    return reports.diverging_trends(gold_seller_month(spark, root))


def review_drop_from_summary(spark: SparkSession, root: str) -> DataFrame:
    """The same question asked of the served summary."""
    return reports.diverging_trends(_summary(spark, root))


def previous_month_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each seller-month with its previous late rate and review score."""
    return reports.previous_month_metrics(gold_seller_month(spark, root))


def late_rate_rising_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive months of rising late rate per seller."""
    return reports.rising_streaks(gold_seller_month(spark, root))


def seller_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard months that follow a gap in the seller's series."""
    return reports.seller_month_gaps(gold_seller_month(spark, root))


def monthly_order_range(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the fewest and most orders any seller had."""
    return quality.group_range(gold_seller_month(spark, root))


def late_order_list(spark: SparkSession, root: str) -> DataFrame:
    """Every late order with seller, month and days late."""
    return analytics.late_order_list(silver_frames(spark, root).orders)


# ---------------------------------------------------------------- totals

def marketplace_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace-wide totals per purchase month."""
    s = silver_frames(spark, root)
    return analytics.marketplace_monthly_totals(s.orders, s.items, s.reviews)


def seller_lifetime_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per seller over all months."""
    s = silver_frames(spark, root)
    return analytics.seller_lifetime_scorecard(s.orders, s.items, s.reviews)


def unattributed_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue that never reaches the scorecard."""
    s = silver_frames(spark, root)
    return analytics.unattributed_revenue(s.orders, s.items)


def review_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per order seller and score."""
    s = silver_frames(spark, root)
    return analytics.review_score_histogram(s.orders, s.reviews)


def multi_seller_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose lines name sellers other than the order's own."""
    s = silver_frames(spark, root)
    return analytics.multi_seller_orders(s.orders, s.items)


# ---------------------------------------------------------------- feed checks

def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose order never arrived in the order feed."""
    return analytics.orphan_reviews(read_raw(spark, root, "order_reviews"),
                                    read_raw(spark, root, "order_headers"))


def orphan_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose order never arrived, summarised per order id."""
    items = read_raw(spark, root, "order_items")
    return analytics.orphan_order_items(items, type_items(to_bronze(items)),
                                        read_raw(spark, root, "order_headers"))


def conflicting_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose feed holds differing versions."""
    return analytics.conflicting_order_versions(read_raw(spark, root, "order_headers"))


def duplicate_seller_check(spark: SparkSession, root: str) -> DataFrame:
    """Seller ids listed more than once in the master."""
    return quality.duplicate_seller_check(read_raw(spark, root, "sellers"))


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per typed raw column, values present and values failing to parse."""
    return quality.cast_failure_report(read_raw(spark, root, "order_headers"),
                                       read_raw(spark, root, "order_items"),
                                       read_raw(spark, root, "order_reviews"))


def drop_file_defects(spark: SparkSession, root: str) -> DataFrame:
    """Per drop file, what would have to be sent again: unparseable values, orphans and repeats."""
    return quality.drop_file_defects(raw_tables(spark, root))


def raw_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each raw dataset's columns against the expected layout."""
    return quality.raw_schema_validation(raw_tables(spark, root))


def dedupe_audit(spark: SparkSession, root: str) -> DataFrame:
    """Order rows before and after deduplication."""
    return quality.dedupe_audit(read_raw(spark, root, "order_headers"))


def quarantine_audit(spark: SparkSession, root: str) -> DataFrame:
    """Order lines read, kept and quarantined."""
    return quality.quarantine_audit(read_raw(spark, root, "order_items"),
                                    read_raw(spark, root, "sellers"))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Gold revenue against silver line revenue."""
    s = silver_frames(spark, root)
    return quality.revenue_reconciliation(gold_from_silver(s), s.items)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per column of silver orders, items, reviews and gold."""
    s = silver_frames(spark, root)
    return quality.null_counts({"silver_orders": s.orders, "silver_items": s.items,
                                "silver_reviews": s.reviews,
                                "gold_seller_month": gold_from_silver(s)})


# ---------------------------------------------------------------- approximate

def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per seller and month."""
    return analytics.approx_distinct_customers(silver_frames(spark, root).orders)


def approx_delivery_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-time percentiles per seller."""
    return analytics.approx_delivery_delay_quantiles(silver_frames(spark, root).orders)


def approx_heavy_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers holding a large share of all order lines."""
    return analytics.heavy_sellers(read_raw(spark, root, "order_items"))


# ---------------------------------------------------------------- payments

def monthly_payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """What each seller is paid per payment date and month, corrections of earlier months included."""
    bronze = bronze_frames(spark, root)
    return ledger.payment_ledger(type_items(bronze["bronze_order_items"]), bronze["bronze_sellers"], bronze["bronze_orders"])
