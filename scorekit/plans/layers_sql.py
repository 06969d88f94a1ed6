"""Cross-check SQL (DuckDB dialect) for the layer tables.

Each constant is a complete query over the raw datasets registered as views
under their own names (``sellers``, ``order_headers``, ``order_items``,
``order_reviews``).  They restate the layer rules in plain SQL so the Spark
plans can be checked against an independent engine.  Timestamps come out as
naive UTC; money is summed as exact decimals like the Spark plans.
"""

from __future__ import annotations

_TS = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\s*$"
_WHOLE = r"^\s*[+-]?\d+\s*$"
_DECIMAL = r"^\s*-?\d+(\.\d+)?\s*$"


def ts_sql(col: str) -> str:
    """ISO text -> naive UTC TIMESTAMP, or NULL."""
    def g(group: int) -> str:
        return f"regexp_extract({col}, '{_TS}', {group})"

    offset_minutes = (f"(CASE WHEN substr({g(5)}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
                      f"(CAST(substr({g(5)}, 2, 2) AS INTEGER) * 60 + CAST(substr({g(5)}, 5, 2) AS INTEGER))")
    return (f"(CASE WHEN regexp_matches({col}, '{_TS}') THEN "
            f"try_cast({g(1)} || ' ' || {g(2)} || coalesce(nullif({g(3)}, ''), ':00') AS TIMESTAMP)"
            f" - (CASE WHEN {g(5)} IN ('', 'Z') THEN 0 ELSE {offset_minutes} END) * INTERVAL 1 MINUTE"
            f" END)")


def whole_sql(col: str, dtype: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_matches({col}, '{_WHOLE}') THEN try_cast(trim({col}) AS {dtype}) END)"


def decimal_sql(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '{_DECIMAL}') THEN try_cast(trim({col}) AS DOUBLE) END)"


ORDERS_HASH_SQL = ("sha256(concat_ws('|', order_id, customer_id, seller_id, order_status, "
                   "order_purchase_ts, estimated_delivery_at, delivered_at))")
ITEMS_HASH_SQL = ("sha256(concat_ws('|', order_id, item_no, seller_id, product_id, quantity, "
                  "unit_price, freight_value))")

LATEST_ORDER_VERSIONS_SQL = f"""
SELECT order_id, customer_id, seller_id, order_status, order_purchase_ts,
       estimated_delivery_at, delivered_at, source_file, landed_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY landed_at DESC, {ORDERS_HASH_SQL}, source_file, customer_id NULLS FIRST,
               seller_id NULLS FIRST, order_status NULLS FIRST, order_purchase_ts NULLS FIRST,
               estimated_delivery_at NULLS FIRST, delivered_at NULLS FIRST) AS rn
  FROM order_headers) v
WHERE rn = 1
"""

# CTE bodies shared by the queries below.
_SILVER_ORDERS_CTE = f"""
  silver_orders AS (
    SELECT order_id, customer_id, seller_id, order_status,
           {ts_sql('order_purchase_ts')} AS order_purchase_ts,
           {ts_sql('estimated_delivery_at')} AS estimated_delivery_at,
           {ts_sql('delivered_at')} AS delivered_at
    FROM ({LATEST_ORDER_VERSIONS_SQL}) latest),
  silver_orders_flagged AS (
    SELECT *, CASE WHEN delivered_at IS NULL THEN FALSE
                   WHEN estimated_delivery_at IS NULL THEN NULL
                   ELSE delivered_at > estimated_delivery_at END AS late,
           CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month
    FROM silver_orders)"""

_SILVER_ITEMS_CTE = f"""
  typed_items AS (
    SELECT seller_id, order_id, {whole_sql('item_no')} AS item_no, product_id,
           {whole_sql('quantity')} AS quantity, {decimal_sql('unit_price')} AS unit_price,
           {decimal_sql('freight_value')} AS freight_value,
           source_file AS _source_file, landed_at AS _landed_at, {ITEMS_HASH_SQL} AS _row_hash
    FROM order_items),
  silver_items AS (
    SELECT * FROM typed_items t
    WHERE EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = t.seller_id))"""

_SILVER_REVIEWS_CTE = f"""
  silver_reviews AS (
    SELECT review_id, order_id, {whole_sql('review_score')} AS review_score,
           {ts_sql('review_ts')} AS review_ts
    FROM order_reviews)"""

SILVER_ORDERS_SQL = f"""
WITH {_SILVER_ORDERS_CTE}
SELECT o.order_id, o.customer_id, o.seller_id, o.order_status, o.order_purchase_ts,
       o.estimated_delivery_at, o.delivered_at, o.late
FROM silver_orders_flagged o
"""

SILVER_ITEMS_SQL = f"""
WITH {_SILVER_ITEMS_CTE}
SELECT seller_id, order_id, item_no, product_id, quantity, unit_price, freight_value,
       _source_file, _landed_at, _row_hash
FROM silver_items
"""

SILVER_REJECTS_SQL = f"""
WITH {_SILVER_ITEMS_CTE}
SELECT seller_id, order_id, item_no, product_id, quantity, unit_price, freight_value,
       _source_file, _landed_at, _row_hash, 'seller_id not in master (orphan)' AS reason
FROM typed_items t
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = t.seller_id)
"""

SILVER_REVIEWS_SQL = f"""
WITH {_SILVER_REVIEWS_CTE}
SELECT * FROM silver_reviews
"""

_GOLD_CTE = f"""{_SILVER_ORDERS_CTE},{_SILVER_ITEMS_CTE},{_SILVER_REVIEWS_CTE},
  review_totals AS (
    SELECT order_id, sum(review_score) AS score_sum, count(review_score) AS score_n
    FROM silver_reviews GROUP BY order_id),
  order_groups AS (
    SELECT o.seller_id, o.month, count(*) AS orders,
           CAST(sum(CAST(o.late AS INTEGER)) AS BIGINT) AS late_orders,
           sum(r.score_sum) / nullif(sum(r.score_n), 0) AS avg_review_score
    FROM silver_orders_flagged o LEFT JOIN review_totals r ON r.order_id = o.order_id
    GROUP BY o.seller_id, o.month),
  revenue AS (
    SELECT i.seller_id, o.month,
           CAST(round(sum(i.quantity * CAST(i.unit_price AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
    FROM silver_items i JOIN silver_orders_flagged o ON o.order_id = i.order_id
    WHERE i.unit_price IS NOT NULL
    GROUP BY i.seller_id, o.month),
  gold AS (
    SELECT g.seller_id, s.seller_state, g.month, g.orders, v.revenue, g.late_orders,
           g.late_orders / g.orders AS late_rate,
           CASE WHEN g.seller_id IS NOT NULL AND g.month IS NOT NULL THEN g.avg_review_score END AS avg_review_score
    FROM order_groups g
    LEFT JOIN revenue v ON v.seller_id = g.seller_id AND v.month = g.month
    LEFT JOIN sellers s ON s.seller_id = g.seller_id)"""

GOLD_SELLER_MONTH_SQL = f"""
WITH {_GOLD_CTE}
SELECT * FROM gold
"""

REVENUE_BY_SELLER_MONTH_SQL = f"""
WITH {_GOLD_CTE}
SELECT seller_id, month, revenue FROM revenue
"""

LATE_RATE_BY_SELLER_MONTH_SQL = f"""
WITH {_GOLD_CTE}
SELECT seller_id, month, orders, late_orders, late_orders / orders AS late_rate FROM order_groups
"""

REVIEW_SCORE_BY_SELLER_MONTH_SQL = f"""
WITH {_GOLD_CTE}
SELECT o.seller_id, o.month, sum(r.score_sum) / nullif(sum(r.score_n), 0) AS avg_review_score
FROM silver_orders_flagged o JOIN review_totals r ON r.order_id = o.order_id
GROUP BY o.seller_id, o.month
"""


def gold_query(select_from_gold: str) -> str:
    """A complete query: the gold CTEs followed by ``select_from_gold``."""
    return f"WITH {_GOLD_CTE}\n{select_from_gold}"


# ---------------------------------------------------------------- layer counts

LAND_BRONZE_SQL = """
SELECT 'sellers' AS dataset, count(*) AS rows FROM sellers
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
"""

_SILVER_COUNTS = """
SELECT 'silver_orders' AS table_name, count(*) AS rows FROM silver_orders_flagged
UNION ALL SELECT 'silver_items', count(*) FROM silver_items
UNION ALL SELECT 'silver_rejects', (SELECT count(*) FROM typed_items) - (SELECT count(*) FROM silver_items)
UNION ALL SELECT 'silver_sellers', count(*) FROM sellers
UNION ALL SELECT 'silver_reviews', count(*) FROM silver_reviews"""

BUILD_SILVER_SQL = gold_query(_SILVER_COUNTS)

LAYER_ROW_COUNTS_SQL = gold_query(f"""
SELECT 'bronze_sellers' AS table_name, count(*) AS rows FROM sellers
UNION ALL SELECT 'bronze_orders', count(*) FROM order_headers
UNION ALL SELECT 'bronze_order_items', count(*) FROM order_items
UNION ALL SELECT 'bronze_order_reviews', count(*) FROM order_reviews
UNION ALL {_SILVER_COUNTS.strip()}
UNION ALL SELECT 'gold_seller_month', count(*) FROM gold
UNION ALL SELECT 'raw_total', (SELECT count(*) FROM sellers) + (SELECT count(*) FROM order_headers)
                              + (SELECT count(*) FROM order_items) + (SELECT count(*) FROM order_reviews)
""")


def _null_count_rows(table: str, columns: list[str]) -> str:
    rows = "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM {table}"
        for c in columns)
    return rows


_SILVER_ORDER_COLUMNS = ["order_id", "customer_id", "seller_id", "order_status",
                         "order_purchase_ts", "estimated_delivery_at", "delivered_at", "late"]
_SILVER_ITEM_COLUMNS = ["seller_id", "order_id", "item_no", "product_id", "quantity",
                        "unit_price", "freight_value", "_source_file", "_landed_at", "_row_hash"]
_GOLD_COLUMNS = ["seller_id", "seller_state", "month", "orders", "revenue", "late_orders",
                 "late_rate", "avg_review_score"]

NULL_COUNTS_SQL = gold_query(
    "SELECT * FROM (\n"
    + _null_count_rows("silver_orders_flagged", _SILVER_ORDER_COLUMNS).replace(
        "'silver_orders_flagged' AS", "'silver_orders' AS")
    + "\nUNION ALL SELECT 'silver_orders', c, 0, (SELECT count(*) FROM silver_orders_flagged) "
      "FROM (VALUES ('_source_file'), ('_landed_at'), ('_ingested_at'), ('_row_hash')) v(c)"
    + "\nUNION ALL " + _null_count_rows("silver_items", _SILVER_ITEM_COLUMNS)
    + "\nUNION ALL SELECT 'silver_items', '_ingested_at', 0, (SELECT count(*) FROM silver_items)"
    + "\nUNION ALL " + _null_count_rows("silver_reviews", ["review_id", "order_id", "review_score",
                                                         "review_ts"])
    + "\nUNION ALL " + _null_count_rows("gold", _GOLD_COLUMNS).replace(
        "'gold' AS table_name", "'gold_seller_month' AS table_name")
    + "\n) n")

CAST_FAILURE_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({col}) AS present, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {parsed} IS NULL) AS failed, "
    f"count(*) AS rows FROM {table}"
    for table, col, parsed in [
        ("order_headers", "order_purchase_ts", ts_sql("order_purchase_ts")),
        ("order_headers", "estimated_delivery_at", ts_sql("estimated_delivery_at")),
        ("order_headers", "delivered_at", ts_sql("delivered_at")),
        ("order_items", "item_no", whole_sql("item_no")),
        ("order_items", "quantity", whole_sql("quantity")),
        ("order_items", "unit_price", decimal_sql("unit_price")),
        ("order_items", "freight_value", decimal_sql("freight_value")),
        ("order_reviews", "review_score", whole_sql("review_score")),
        ("order_reviews", "review_ts", ts_sql("review_ts")),
    ])
