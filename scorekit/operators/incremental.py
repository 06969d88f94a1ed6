"""Keeping scorecard totals current without recomputing them.

Every figure of a seller-month is a sum over orders (see
:func:`scorekit.operators.metrics.scorecard_contributions`).  So when rows
arrive, what their orders contributed before is taken off the totals and what
they contribute now is added; no other order is looked at.  Beside each sum that
can be NULL stands the number of its values, which tells zero from nothing.

The seller master is applied last, when totals become a scorecard.  A new
listing therefore changes a seller's rows without a look at its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.operators.metrics import FACT_MONEY_TYPE, scorecard_contributions

KEYS = ("seller_id", "month")
#: Total -> the contribution that it sums.
SUMS = {"orders": "_o", "late": "_l", "score": "_ss", "scores": "_sn", "revenue": "_r", "rest": "_x"}
#: Number of values -> the contribution that it counts.
COUNTS = {"late_values": "_l", "revenue_values": "_r", "rest_values": "_x"}
#: First letter of an order's id where it stands for the order before and after an arrival.
WAS, NOW = "-", "+"


def as_new(rows: DataFrame) -> DataFrame:
    """Rows that arrived, marked as part of what their orders are now."""
    return rows.withColumn("order_id", F.concat(F.lit(NOW), "order_id"))


def as_held(rows: DataFrame) -> DataFrame:
    """Earlier rows of orders that got new ones, each twice: as part of what its order was and of what it is now."""
    return rows.withColumn("order_id", F.explode(F.array(*(F.concat(F.lit(mark), "order_id") for mark in (WAS, NOW)))))


def change_in_totals(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """What to add to the totals per order or line seller and month.

    Orders, typed lines (those of unknown sellers included) and reviews come from
    rows marked by :func:`as_new` and :func:`as_held`, so an order's earlier and
    present state are worked out side by side, in one pass.
    """
    was = F.col("order_id").startswith(WAS)
    sums = [F.coalesce(F.sum(F.when(was, -F.col(c)).otherwise(F.col(c))), F.lit(0)).alias(name) for name, c in SUMS.items()]
    counts = [(F.count_if(~was & F.col(c).isNotNull()) - F.count_if(was & F.col(c).isNotNull())).alias(name) for name, c in COUNTS.items()]
    return scorecard_contributions(orders, items, reviews).groupBy(*KEYS).agg(*sums, *counts)


def fold_totals(held: DataFrame | None, change: DataFrame) -> DataFrame:
    """Totals ``held`` so far with a change added."""
    both = change if held is None else held.unionByName(change)
    summed = both.groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in [*SUMS, *COUNTS]))
    return summed.withColumn("revenue", F.col("revenue").cast(FACT_MONEY_TYPE))


def scorecard(totals: DataFrame, sellers: DataFrame) -> DataFrame:
    """The seller-month scorecard from totals and the seller master."""
    is_named = F.col("seller_id").isNotNull() & F.col("month").isNotNull()
    exact = F.round("revenue", 2).cast("double")
    revenue = F.when(F.col("rest_values") > 0, F.round(F.col("revenue").cast("double") + F.col("rest"), 2)).otherwise(exact)
    listed = sellers.select("seller_id", "seller_state", F.lit(True).alias("is_listed"))
    return totals.where("orders > 0").join(listed, "seller_id", "left").select(
        "seller_id", "seller_state", "month", "orders",
        F.when(is_named & F.col("is_listed") & (F.col("revenue_values") > 0), revenue).alias("revenue"),
        F.when(F.col("late_values") > 0, F.col("late")).alias("late_orders"),
        F.when(F.col("late_values") > 0, F.col("late") / F.col("orders")).alias("late_rate"),
        F.when(is_named, F.try_divide("score", "scores")).alias("avg_review_score"))
