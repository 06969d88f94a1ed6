"""Questions about disputed figures, as runnable jobs over a folder of raw datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorekit.operators import inquiries
from scorekit.plans.layers import silver_frames
from scorekit.plans.serving import typed_staged_lines
from scorekit.sources.tables import read_raw


def revenue_by_order_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Each seller-month's revenue by how its orders ended."""
    return inquiries.revenue_by_outcome(read_raw(spark, root, "order_items"), read_raw(spark, root, "sellers"),
                                        silver_frames(spark, root).orders)


def late_delivery_escalations(spark: SparkSession, root: str) -> DataFrame:
    """The month from which each seller's deliveries turned late, with its reviews before and after."""
    silver = silver_frames(spark, root)
    return inquiries.late_escalations(silver.orders, silver.reviews)


def scorecard_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Published seller-months that were later revised, from what to what."""
    return inquiries.restatements(typed_staged_lines(spark, root))


def quarantine_triage(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined order lines by cause, with the seller probably meant."""
    return inquiries.triage_rejects(silver_frames(spark, root).rejects, read_raw(spark, root, "sellers"))


def seller_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's listed state over time."""
    return inquiries.state_history(read_raw(spark, root, "sellers"))


def order_status_normalisation_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings of the order status and what each stands for."""
    return inquiries.status_spellings(read_raw(spark, root, "order_headers"), silver_frames(spark, root).orders)


def repeat_purchases_after_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Whether customers buy again after a late delivery as often as after one on time."""
    return inquiries.repeat_purchases(silver_frames(spark, root).orders)


def seller_lateness_against_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's late orders beside those of orders with the same month and promise."""
    return inquiries.lateness_against_peers(silver_frames(spark, root).orders)
