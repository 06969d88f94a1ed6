"""Silver: typed, deduplicated facts and the quarantine of orphan lines.

* Orders keep their newest landed version per ``order_id`` and gain a
  ``late`` flag.
* Order lines are split against the seller master: lines of known sellers go
  to ``silver_items``, the rest (NULL seller included) to ``silver_rejects``
  with a reason.  Lines are not deduplicated.
* Reviews are typed; nothing is dropped.
* Sellers pass through unchanged.

Bad values become NULL and keep their row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.parsing import (parse_decimal_text, parse_iso_date,
                                        parse_whole_number, with_utc_timestamps)

REJECT_REASON = "seller_id not in master (orphan)"
PROVENANCE = ("_source_file", "_landed_at", "_ingested_at", "_row_hash")
ORDER_TIMESTAMPS = ("order_purchase_ts", "estimated_delivery_at", "delivered_at")


def keep_newest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``.

    ``order`` must be a total order for deterministic results.  Filtering on
    ``row_number() == 1`` lets Spark cut each key to one row per map task
    before the shuffle, so a hot key does not land whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def newest_version_order(landed: str, row_hash: str, source: str,
                         rest: Sequence[str] = ()) -> list[Column]:
    """Latest landing first; ties to the smallest hash, then the smallest file.

    ``rest`` (the remaining business columns) settles rows that still tie,
    since the landing hash skips NULLs and can collide.
    """
    return ([F.col(landed).desc_nulls_last(), F.col(row_hash).asc_nulls_last(),
             F.col(source).asc_nulls_last()]
            + [F.col(c).asc_nulls_first() for c in rest])


def flag_late(actual: Column | str = "delivered_at",
              promised: Column | str = "estimated_delivery_at") -> Column:
    """Late when delivered strictly after the estimate.

    Undelivered (NULL ``actual``) is on time; delivered with no estimate is
    NULL; delivery exactly at the estimate is on time.
    """
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(promised) if isinstance(promised, str) else promised
    return (F.when(a.isNull(), F.lit(False))
             .when(p.isNull(), F.lit(None).cast("boolean"))
             .otherwise(a > p))


def bronze_version_order() -> list[Column]:
    """The order of an order's bronze versions, newest first."""
    return newest_version_order("_landed_at", "_row_hash", "_source_file", ["customer_id", "seller_id", "order_status", *ORDER_TIMESTAMPS])


def latest_bronze_orders(bronze_orders: DataFrame) -> DataFrame:
    """Newest landed version of each order, still as bronze text."""
    return keep_newest(bronze_orders, ["order_id"], bronze_version_order())


def type_orders(bronze_orders: DataFrame) -> DataFrame:
    """Bronze order text -> typed orders with ``late`` (no deduplication)."""
    typed = with_utc_timestamps(
        bronze_orders.select("order_id", "customer_id", "seller_id", "order_status",
                             *ORDER_TIMESTAMPS, *PROVENANCE),
        ORDER_TIMESTAMPS)
    return typed.select(
        "order_id", "customer_id", "seller_id", "order_status", *ORDER_TIMESTAMPS,
        flag_late().alias("late"), *PROVENANCE,
    )


def silver_orders(bronze_orders: DataFrame) -> DataFrame:
    """One typed row per ``order_id``: its newest version, with ``late``."""
    return type_orders(latest_bronze_orders(bronze_orders))


def safe_cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Type text columns in place; text that does not parse becomes NULL.

    ``types`` maps a column to ``"int"``, ``"bigint"``, ``"double"``,
    ``"timestamp"`` (ISO, UTC unless zoned) or ``"date"`` (``YYYY-MM-DD``);
    other columns pass through.  Rows are never dropped.
    """
    stamps = [c for c, t in types.items() if t == "timestamp"]
    out = []
    for c in df.columns:
        kind = types.get(c)
        if kind in ("int", "bigint"):
            out.append(parse_whole_number(c, kind).alias(c))
        elif kind == "double":
            out.append(parse_decimal_text(c).alias(c))
        elif kind == "date":
            out.append(parse_iso_date(c).alias(c))
        else:
            out.append(F.col(c))
    return with_utc_timestamps(df.select(*out), stamps)


def attach_parent(child: DataFrame, parent: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Give each child row columns of its parent; children without a parent drop out."""
    return child.join(parent.select(on, *cols), on, "inner")


def type_items(bronze_items: DataFrame) -> DataFrame:
    """Bronze order-line text -> typed lines, in silver column order."""
    return bronze_items.select(
        "seller_id", "order_id",
        parse_whole_number("item_no").alias("item_no"),
        "product_id",
        parse_whole_number("quantity").alias("quantity"),
        parse_decimal_text("unit_price").alias("unit_price"),
        parse_decimal_text("freight_value").alias("freight_value"),
        *PROVENANCE,
    )


def keep_known(df: DataFrame, master: DataFrame, key: str = "seller_id") -> DataFrame:
    """Rows whose ``key`` equals a master key exactly; never multiplies rows."""
    return df.join(master.select(key), on=key, how="left_semi")


def quarantine_unknown(df: DataFrame, master: DataFrame, key: str = "seller_id",
                       reason: str = REJECT_REASON) -> DataFrame:
    """Rows whose ``key`` is NULL or absent from the master, with a reason."""
    return (df.join(master.select(key), on=key, how="left_anti")
              .withColumn("reason", F.lit(reason)))


def silver_items(bronze_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Typed lines of sellers in the master; repeats kept."""
    return keep_known(type_items(bronze_items), sellers).select(*type_items_columns())


def silver_rejects(bronze_items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Typed lines of unknown or NULL sellers, with ``reason``."""
    return quarantine_unknown(type_items(bronze_items), sellers).select(
        *type_items_columns(), "reason")


def type_items_columns() -> list[str]:
    return ["seller_id", "order_id", "item_no", "product_id", "quantity", "unit_price",
            "freight_value", *PROVENANCE]


def silver_reviews(bronze_reviews: DataFrame) -> DataFrame:
    """Typed reviews: integer score (no range check) and UTC review time."""
    return with_utc_timestamps(bronze_reviews.select(
        "review_id", "order_id",
        parse_whole_number("review_score").alias("review_score"),
        "review_ts",
    ), ["review_ts"])


def silver_sellers(bronze_sellers: DataFrame) -> DataFrame:
    """The seller master unchanged, repeats and all."""
    return bronze_sellers.select("seller_id", "seller_state", "seller_city", *PROVENANCE)
