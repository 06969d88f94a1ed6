"""Analyses over silver and raw tables beyond the scorecard itself.

Facts are pre-aggregated to the order before they meet orders (one row per
order on each side of the join), so no join multiplies lines by reviews and
hot sellers are reduced map-side by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.parsing import parse_utc_timestamp, parse_whole_number
from scorekit.functions.periods import seconds_between, utc_month
from scorekit.operators.metrics import (line_revenue, line_revenue_rest, money_total, review_totals_by_order,
                                        scorecard_contributions)
from scorekit.schemas import RAW_LAYOUT


def _priced_totals_by_order(items: DataFrame) -> DataFrame:
    """Per order: exact revenue of lines with quantity and price, and their count."""
    rev = line_revenue()
    return (items.groupBy("order_id")
            .agg(F.sum(rev).alias("_rev"), F.sum(line_revenue_rest()).alias("_rest"), F.count(rev).alias("_priced_lines")))


def marketplace_monthly_totals(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Marketplace totals per purchase month, seller listings never counted twice."""
    keyed = orders.select("order_id", "seller_id", "late",
                          utc_month("order_purchase_ts").alias("month"))
    joined = (keyed.join(_priced_totals_by_order(items), "order_id", "left")
                   .join(review_totals_by_order(reviews), "order_id", "left"))
    return (joined.groupBy("month")
            .agg(F.count_distinct("seller_id").alias("sellers"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("late").cast("int")).alias("late_orders"),
                 money_total("_rev", "_rest").alias("revenue"),
                 F.try_divide(F.sum("_score_sum"), F.sum("_score_n")).alias("avg_review_score"))
            .withColumn("late_share", F.try_divide(F.col("late_orders"), F.col("orders")))
            .select("month", "sellers", "orders", "late_orders", "late_share", "revenue",
                    "avg_review_score")
            .orderBy(F.col("month").asc_nulls_last()))


def seller_lifetime_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order seller over all months.

    Built from the scorecard's one-pass contributions: activity, lateness and
    reviews follow the order's seller (reviews averaged over reviews, not
    over months); revenue follows the *line's* seller, over lines of known
    orders in any month.
    """
    return (scorecard_contributions(orders, items, reviews)
            .where(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.count_distinct(F.when(F.col("_o") > 0, F.col("month"))).alias("months_active"),
                 F.sum("_o").alias("orders"), F.sum("_l").alias("late_orders"),
                 F.try_divide(F.sum("_ss"), F.sum("_sn")).alias("avg_review_score"),
                 money_total("_r", "_x").alias("revenue"))
            .where(F.col("orders") > 0)
            .withColumn("late_share", F.try_divide(F.col("late_orders"), F.col("orders")))
            .select("seller_id", "months_active", "orders", "late_orders", "late_share",
                    "revenue", "avg_review_score"))


def unattributed_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Line revenue whose (line seller, month) has no order group of its own.

    One aggregation of the scorecard contributions: a group loses its
    revenue when it has lines but no orders.  Line contributions with a NULL
    seller or month get a group of their own, since NULL never matches an
    order group; such groups always appear.
    """
    reviews = orders.sparkSession.createDataFrame([], "order_id string, review_score int")
    c = scorecard_contributions(orders, items, reviews)
    apart = ((F.col("_line") == 1) & (F.col("seller_id").isNull() | F.col("month").isNull()))
    return (c.groupBy("seller_id", "month", apart.alias("_apart"))
            .agg(F.sum("_o").alias("_orders"), F.sum("_n").alias("lines"),
                 money_total("_r", "_x").alias("lost_revenue"))
            .where((F.col("_orders") == 0) & (F.col("lines") > 0))
            .select("seller_id", "month", "lost_revenue", "lines"))


def orphan_reviews(order_reviews: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Raw reviews whose order never arrived in the order feed, typed."""
    return (order_reviews.join(order_headers.select("order_id"), "order_id", "left_anti")
            .select("review_id", "order_id",
                    parse_whole_number("review_score").alias("review_score"),
                    parse_utc_timestamp("review_ts").alias("review_ts"),
                    "landed_at"))


def orphan_order_items(order_items: DataFrame, typed_items: DataFrame,
                       order_headers: DataFrame) -> DataFrame:
    """Per order id missing from the order feed: lines, priced value, first landing."""
    orphans = typed_items.join(order_headers.select("order_id"), "order_id", "left_anti")
    return (orphans.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 money_total(line_revenue(), line_revenue_rest()).alias("priced_value"),
                 F.min("_landed_at").alias("first_landed")))


def conflicting_order_versions(order_headers: DataFrame) -> DataFrame:
    """Orders whose feed holds two or more distinct versions.

    A version is a distinct row of the business columns (NULL equals NULL).
    ``same_instant`` flags two versions sharing the latest landing time.
    """
    business = list(RAW_LAYOUT["order_headers"])
    versions = (order_headers.groupBy(*business)
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")))
    latest = Window.partitionBy("order_id")
    tagged = versions.withColumn("_at_latest", F.col("_last") == F.max("_last").over(latest))
    return (tagged.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("rows"),
                 F.min("_first").alias("first_landed"), F.max("_last").alias("last_landed"),
                 (F.count_if("_at_latest") >= 2).alias("same_instant"))
            .where(F.col("versions") >= 2))


def review_score_histogram(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per order seller and score (out-of-range scores included)."""
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    return (scored.join(orders.select("order_id", "seller_id"), "order_id")
            .groupBy("seller_id", "review_score")
            .agg(F.count(F.lit(1)).alias("reviews")))


def late_order_list(orders: DataFrame) -> DataFrame:
    """Every late order with its seller, month and days late (fractional)."""
    return (orders.where(F.col("late"))
            .select("order_id", "seller_id", utc_month("order_purchase_ts").alias("month"),
                    "estimated_delivery_at", "delivered_at",
                    (seconds_between("delivered_at", "estimated_delivery_at") / F.lit(86400.0))
                    .alias("days_late")))


def multi_seller_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with lines of sellers other than the order's own seller."""
    lines = items.select("order_id", "seller_id").join(
        orders.select("order_id", F.col("seller_id").alias("order_seller")), "order_id")
    foreign = ~F.col("seller_id").eqNullSafe(F.col("order_seller"))
    return (lines.groupBy("order_id", "order_seller")
            .agg(F.count_distinct("seller_id").alias("line_sellers"),
                 F.count_if(foreign).alias("foreign_lines"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.col("foreign_lines") > 0)
            .select("order_id", "order_seller", "line_sellers", "foreign_lines", "lines"))


# ---------------------------------------------------------------- approximate

def approx_distinct_customers(orders: DataFrame, log2_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers per seller and month.

    A sketch grows with its group's customers, up to ``2 ** log2_size`` counters
    (standard error below 1 %), so the many small groups take little memory.  Customers are
    hashed first, as sketches ignore empty texts.
    """
    customer = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    return (orders.groupBy("seller_id", utc_month("order_purchase_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(customer, F.lit(log2_size))).cast("double").alias("customers_estimate")))


def approx_delivery_delay_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 hours from purchase to delivery per seller.

    ``percentile_approx`` keeps a mergeable sketch per seller (rank error
    about n/accuracy), so a hot seller is summarised map-side.
    """
    hours = seconds_between("delivered_at", "order_purchase_ts") / F.lit(3600.0)
    measured = (orders.where(F.col("seller_id").isNotNull() & F.col("delivered_at").isNotNull()
                             & F.col("order_purchase_ts").isNotNull())
                .select("seller_id", hours.alias("_h")))
    q = F.percentile_approx("_h", [0.5, 0.9, 0.99], accuracy)
    return (measured.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("orders_measured"), q.alias("_q"))
            .select("seller_id", "orders_measured", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours")))


def heavy_sellers(order_items: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sellers holding at least ``min_share`` of all order lines.

    Counts are exact: a partial aggregation per seller reduces every map task
    to one row per seller, and the total is a scalar subquery, so nothing is
    joined or collected.
    """
    total = order_items.agg(F.count(F.lit(1))).scalar()
    counts = (order_items.where(F.col("seller_id").isNotNull())
              .groupBy("seller_id").agg(F.count(F.lit(1)).alias("_n")))
    return (counts.select("seller_id", (F.col("_n") / total).alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share))

