"""Names and layouts of the raw datasets and every table the jobs write."""

from __future__ import annotations

# Provenance columns every raw drop carries.
SOURCE_FILE = "source_file"
LANDED_AT = "landed_at"
RAW_PROVENANCE = (SOURCE_FILE, LANDED_AT)

# Business columns of each raw dataset, in file order.
RAW_LAYOUT: dict[str, tuple[str, ...]] = {
    "sellers": ("seller_id", "seller_state", "seller_city"),
    "order_headers": ("order_id", "customer_id", "seller_id", "order_status",
                      "order_purchase_ts", "estimated_delivery_at", "delivered_at"),
    "order_items": ("order_id", "item_no", "seller_id", "product_id", "quantity",
                    "unit_price", "freight_value"),
    "order_reviews": ("review_id", "order_id", "review_score", "review_comment",
                      "review_ts"),
}

# Raw dataset -> bronze table name.
BRONZE_TABLES: dict[str, str] = {
    "sellers": "bronze_sellers",
    "order_headers": "bronze_orders",
    "order_items": "bronze_order_items",
    "order_reviews": "bronze_order_reviews",
}

SILVER_TABLES = ("silver_orders", "silver_items", "silver_rejects", "silver_sellers",
                 "silver_reviews")
GOLD_TABLE = "gold_seller_month"

# Columns bronze adds to the raw business columns.
BRONZE_PROVENANCE = ("_source_file", "_landed_at", "_ingested_at", "_row_hash")

# The seller-month scorecard, in serving column order.
SCORECARD_COLUMNS = ("seller_id", "seller_state", "month", "orders", "revenue",
                     "late_orders", "late_rate", "avg_review_score")
SCORECARD_KEYS = ("seller_id", "month")
# Measures a summary upsert overwrites; seller_state is kept from the target.
SCORECARD_MEASURES = ("orders", "revenue", "late_orders", "late_rate", "avg_review_score")

GOLD_SCHEMA = ("seller_id string, seller_state string, month date, orders bigint, "
               "revenue double, late_orders bigint, late_rate double, "
               "avg_review_score double")
SERVING_SCHEMA = ("seller_id string, seller_state string, month date, orders bigint, "
                  "revenue decimal(12,2), late_orders bigint, late_rate double, "
                  "avg_review_score double")
SERVING_TYPES: dict[str, str] = {
    "seller_id": "string", "seller_state": "string", "month": "date",
    "orders": "bigint", "revenue": "decimal(12,2)", "late_orders": "bigint",
    "late_rate": "double", "avg_review_score": "double",
}
# Identity of a staged export line.
EXPORT_LINE_KEYS = ("file_name", "row_no")
