"""Monthly payments to sellers, with corrections of months already paid.

What is known of a month's revenue changes as rows land: lines arrive late,
orders are revised into another month, sellers are listed after their lines.
Rather than recompute the revenue for every payment date, each line is booked
when it starts to count and taken back when its order moves to another month;
running totals of these bookings are what was known at each date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.parsing import parse_utc_timestamp
from scorekit.functions.periods import utc_month
from scorekit.operators.metrics import FACT_MONEY_TYPE, line_revenue, line_revenue_rest
from scorekit.operators.silver import bronze_version_order, keep_newest


def next_payment(landed_at: str) -> Column:
    """The first payment date (first of a month) after a row landed."""
    return F.add_months(utc_month(landed_at), 1)


def order_periods(bronze_orders: DataFrame) -> DataFrame:
    """(order_id, month, since, until): which purchase month an order had at the payment dates from ``since`` up to ``until``."""
    dated = bronze_orders.withColumn("since", next_payment("_landed_at"))
    newest = keep_newest(dated, ["order_id", "since"], bronze_version_order())
    until = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    return newest.select("order_id", utc_month(parse_utc_timestamp("order_purchase_ts")).alias("month"), "since", until.alias("until"))


def payment_ledger(items: DataFrame, sellers: DataFrame, bronze_orders: DataFrame) -> DataFrame:
    """Per payment date, seller and month: the known revenue where it changed since the payment before.

    ``items`` are typed order lines with provenance, ``sellers`` the bronze master
    and ``bronze_orders`` all order versions.  Months count from the payment after they end.  ``correction``
    tells later changes from a month's first payment.
    """
    listed = sellers.groupBy("seller_id").agg(F.min(next_payment("_landed_at")).alias("listed"))
    lines = items.select("order_id", "seller_id", next_payment("_landed_at").alias("landed"),
                         line_revenue().cast(FACT_MONEY_TYPE).alias("exact"), line_revenue_rest().alias("rest")).where("exact IS NOT NULL")
    counted = (lines.join(listed, "seller_id").join(order_periods(bronze_orders).where("month IS NOT NULL"), "order_id")
               .withColumn("start", F.greatest("landed", "listed", "since", F.add_months("month", 1)))
               .where("until IS NULL OR start < until"))
    booked = F.array(F.struct(F.col("start").alias("payment_date"), F.col("exact"), F.col("rest")),
                     F.struct(F.col("until").alias("payment_date"), (-F.col("exact")).cast(FACT_MONEY_TYPE).alias("exact"),
                              (-F.col("rest")).alias("rest")))
    entries = (counted.select("seller_id", "month", F.inline(booked)).where("payment_date IS NOT NULL")
               .groupBy("payment_date", "seller_id", "month")
               .agg(F.sum("exact").alias("exact"), F.coalesce(F.sum("rest"), F.lit(0.0)).alias("rest")))
    so_far = Window.partitionBy("seller_id", "month").orderBy("payment_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact, rest = F.sum("exact").over(so_far), F.sum("rest").over(so_far)
    known = F.when(rest == 0, F.round(exact, 2).cast("double")).otherwise(F.round(exact.cast("double") + rest, 2))
    before = F.coalesce(F.lag("revenue_now").over(Window.partitionBy("seller_id", "month").orderBy("payment_date")), F.lit(0.0))
    totals = entries.withColumn("revenue_now", known).withColumn("revenue_before", before)
    return totals.where("revenue_now <> revenue_before").select(
        "payment_date", "seller_id", "month", "revenue_before", "revenue_now",
        F.round(F.col("revenue_now") - F.col("revenue_before"), 2).alias("amount"),
        (F.add_months("month", 1) < F.col("payment_date")).alias("correction"))
