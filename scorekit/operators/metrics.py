"""Gold: the seller-month scorecard and its parts.

Each fact is aggregated to its grain before it meets orders, so order lines
and reviews can never multiply each other:

* orders and late orders by the **order's** seller and purchase month;
* average review by the same order group, via reviews pre-aggregated per
  order;
* revenue by the **line's** seller and its order's purchase month;
* revenue and average review attach to the order groups where
  ``(seller_id, month)`` are equal (NULL never matches);
* ``seller_state`` from the master, one output row per listing.

Money is summed exactly as decimals and rounded half-up once, to two places.
Prices that a decimal of six places can't hold exactly are summed apart, as
doubles, and join the total at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.periods import utc_date, utc_month

# Prices below this bound with at most six places are summed as exact decimals.
LINE_PRICE_TYPE = "decimal(24,6)"
EXACT_PRICE_BELOW = 1e12
# Per-order revenue facts keep full precision until the final rounding.
FACT_MONEY_TYPE = "decimal(38,6)"


def add_period(df: DataFrame, ts: str, unit: str = "month", out: str | None = None) -> DataFrame:
    """Add the UTC calendar period of ``ts`` as a date: ``day``, ``month`` or ``year``.

    Month and year are their first day.  Computed from the instant, so the
    session time zone never shifts a row into another period.
    """
    if unit == "day":
        period = utc_date(ts)
    elif unit in ("month", "year"):
        period = F.trunc(utc_date(ts), unit)
    else:
        raise ValueError(f"unsupported period unit: {unit}")
    return df.withColumn(out or unit, period)


def with_month(df: DataFrame, ts: str = "order_purchase_ts", out: str = "month") -> DataFrame:
    """Add the first day of the UTC month of ``ts``."""
    return add_period(df, ts, "month", out)


def _exact_price(price: Column) -> Column:
    """The price as a decimal, or NULL when that would change it."""
    exact = F.when(F.abs(price) < EXACT_PRICE_BELOW, price.try_cast(LINE_PRICE_TYPE))
    return F.when(exact.cast("double") == price, exact)


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity x unit_price as an exact decimal; NULL when either is NULL.

    Zero for a price without an exact decimal: :func:`line_revenue_rest` has it.
    """
    price = F.col(unit_price)
    exact = F.coalesce(_exact_price(price), F.when(price.isNotNull(), F.lit(0).cast(LINE_PRICE_TYPE)))
    return F.col(quantity).cast("decimal(10,0)") * exact


def line_revenue_rest(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity x unit_price as a double where the price has no exact decimal, else NULL."""
    price = F.col(unit_price)
    return F.when(_exact_price(price).isNull(), F.col(quantity) * price)


def money_total(exact: Column | str, rest: Column | str) -> Column:
    """Sum of line revenue, rounded half-up to cents, as a double."""
    total = F.sum(exact)
    return F.coalesce(F.round(total.cast("double") + F.sum(rest), 2), F.round(total, 2).cast("double"))


def _for_named_groups(value: Column) -> Column:
    """``value``, or NULL for groups without a seller or month, which match no other figures."""
    return F.when(F.col("seller_id").isNotNull() & F.col("month").isNotNull(), value)


def order_months(orders: DataFrame) -> DataFrame:
    """``order_id, seller_id, month`` of each silver order."""
    return orders.select("order_id", "seller_id", utc_month("order_purchase_ts").alias("month"))


def late_rate_by_period(orders: DataFrame) -> DataFrame:
    """Orders, late orders and late rate per order seller and purchase month.

    ``late_orders`` is NULL when every ``late`` of the group is NULL; the rate
    is a ratio of counts, undelivered orders in the denominator.
    """
    return (with_month(orders)
            .groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("late").cast("int")).alias("late_orders"))
            .withColumn("late_rate", F.try_divide(F.col("late_orders"), F.col("orders"))))


def revenue_by_period(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per line seller and order purchase month, from priced lines.

    Only lines whose order is in ``orders`` count.  A group exists when it has
    a priced line; its revenue is NULL when no priced line has a quantity.
    """
    priced = items.where(F.col("unit_price").isNotNull()).select(
        "order_id", "seller_id", line_revenue().alias("_line"), line_revenue_rest().alias("_rest"))
    months = order_months(orders).select("order_id", "month")
    return (priced.join(months, "order_id", "inner")
                  .groupBy("seller_id", "month")
                  .agg(money_total("_line", "_rest").alias("revenue")))


def review_totals_by_order(reviews: DataFrame) -> DataFrame:
    """Per order: sum and count of non-NULL scores (repeats count)."""
    return (reviews.groupBy("order_id")
                   .agg(F.sum("review_score").alias("_score_sum"),
                        F.count("review_score").alias("_score_n")))


def review_score_by_period(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Average review score per order seller and purchase month.

    Reviews of orders missing from ``orders`` drop out; ``review_ts`` is not
    used.  Groups whose reviews all lack a score get NULL.
    """
    totals = review_totals_by_order(reviews)
    return (order_months(orders).join(totals, "order_id", "inner")
            .groupBy("seller_id", "month")
            .agg(F.try_divide(F.sum("_score_sum"), F.sum("_score_n")).alias("avg_review_score")))


def order_facts(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per-order facts as one tagged stream keyed by ``order_id``.

    Kind 0: the order's review totals.  Kind 1: the order's priced-line
    revenue per line seller, with ``_lines``, the number of those lines that
    also have a quantity.  Exactly one fact per order is its ``_anchor``,
    which later carries the order's own count, so an order with several line
    sellers is still counted once - without collecting anything per order.
    Lines are hashed on (order, line seller) before they are summed, so a
    seller holding a large share of lines is spread over many tasks.
    """
    reviews_ = (review_totals_by_order(reviews)
                .select("order_id", F.lit(0).alias("_kind"),
                        F.lit(None).cast("string").alias("_line_seller"),
                        F.lit(None).cast(FACT_MONEY_TYPE).alias("_rev"),
                        F.lit(None).cast("double").alias("_rest"),
                        F.lit(0).cast("bigint").alias("_lines"), "_score_sum", "_score_n"))
    lines = (items.where(F.col("unit_price").isNotNull())
             .repartition("order_id", "seller_id")
             .groupBy("order_id", "seller_id")
             .agg(F.sum(line_revenue()).cast(FACT_MONEY_TYPE).alias("_rev"),
                  F.sum(line_revenue_rest()).alias("_rest"),
                  F.count(line_revenue()).alias("_lines"))
             .select("order_id", F.lit(1).alias("_kind"),
                     F.col("seller_id").alias("_line_seller"), "_rev", "_rest", "_lines",
                     F.lit(None).cast("bigint").alias("_score_sum"),
                     F.lit(None).cast("bigint").alias("_score_n")))
    first = Window.partitionBy("order_id").orderBy("_kind", "_line_seller")
    return (reviews_.unionByName(lines)
            .withColumn("_anchor", F.row_number().over(first) == 1))


def scorecard_contributions(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """What each order adds to seller totals, in one pass over orders.

    Orders (one row each) are joined once with :func:`order_facts` on
    ``order_id``.  Every joined row yields an *order* contribution to its
    order's seller and month - the count and lateness on the anchor row (or
    the lone row of an order without facts), review totals on the review
    fact - and every line fact also yields a *line* contribution: revenue to
    the line's own seller in the order's month.  Columns: ``order_id, seller_id, month,
    _o`` (orders), ``_l`` (late orders), ``_ss``/``_sn`` (review sum/count),
    ``_r``/``_x`` (revenue as exact decimals, and the rest), ``_n`` (lines with quantity and price) and
    ``_line`` (1 for line contributions).
    """
    keyed = orders.select("order_id", F.col("seller_id").alias("_order_seller"), "late",
                          utc_month("order_purchase_ts").alias("month"))
    joined = keyed.join(order_facts(items, reviews), "order_id", "left")
    counts_order = F.coalesce(F.col("_anchor"), F.lit(True))
    as_order = F.struct(
        F.col("_order_seller").alias("seller_id"), F.col("month"),
        F.when(counts_order, 1).otherwise(0).alias("_o"),
        F.when(counts_order, F.col("late").cast("int")).alias("_l"),
        F.col("_score_sum").alias("_ss"), F.col("_score_n").alias("_sn"),
        F.lit(None).cast(FACT_MONEY_TYPE).alias("_r"), F.lit(None).cast("double").alias("_x"), F.lit(0).cast("bigint").alias("_n"),
        F.lit(0).alias("_line"))
    as_line = F.struct(
        F.col("_line_seller").alias("seller_id"), F.col("month"), F.lit(0).alias("_o"),
        F.lit(None).cast("int").alias("_l"), F.lit(None).cast("bigint").alias("_ss"),
        F.lit(None).cast("bigint").alias("_sn"), F.col("_rev").alias("_r"), F.col("_rest").alias("_x"),
        F.col("_lines").alias("_n"), F.lit(1).alias("_line"))
    both = F.when(F.col("_kind") == 1, F.array(as_order, as_line)).otherwise(F.array(as_order))
    return joined.select("order_id", F.explode(both).alias("_c")).select("order_id", "_c.*")


def seller_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """The gold seller-month scorecard.

    One row per order group ``(seller_id, month)``, repeated once per master
    listing of the seller (none gives one row with NULL ``seller_state``).
    One aggregation of :func:`scorecard_contributions` builds every group;
    groups without orders are dropped, and neither line revenue nor reviews
    land on a NULL seller or month (NULL keys never match).
    """
    attachable = (F.col("_line") == 0) | (F.col("seller_id").isNotNull() & F.col("month").isNotNull())
    groups = (scorecard_contributions(orders, items, reviews)
              .where(attachable)
              .groupBy("seller_id", "month")
              .agg(F.sum("_o").alias("orders"), F.sum("_l").alias("late_orders"),
                   F.try_divide(F.sum("_ss"), F.sum("_sn")).alias("avg_review_score"),
                   money_total("_r", "_x").alias("revenue"))
              .where(F.col("orders") > 0)
              .withColumn("avg_review_score", _for_named_groups(F.col("avg_review_score")))
              .withColumn("late_rate", F.try_divide(F.col("late_orders"), F.col("orders"))))
    states = sellers.select("seller_id", "seller_state")
    return (groups.join(states, "seller_id", "left")
            .select("seller_id", "seller_state", "month", "orders", "revenue",
                    "late_orders", "late_rate", "avg_review_score"))


def order_group_metrics(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, late counts and review average for each order group.

    One aggregation over orders with their review totals attached; groups
    with a NULL seller or month have no review average.
    """
    totals = review_totals_by_order(reviews)
    keyed = orders.select("order_id", "seller_id", "late",
                          utc_month("order_purchase_ts").alias("month"))
    return (keyed.join(totals, "order_id", "left")
            .groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("late").cast("int")).alias("late_orders"),
                 F.try_divide(F.sum("_score_sum"), F.sum("_score_n")).alias("avg_review_score"))
            .withColumn("avg_review_score", _for_named_groups(F.col("avg_review_score")))
            .withColumn("late_rate", F.try_divide(F.col("late_orders"), F.col("orders"))))
