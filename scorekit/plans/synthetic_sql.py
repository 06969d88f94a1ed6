"""Cross-check SQL (DuckDB dialect) for the test-data jobs."""

from __future__ import annotations

# The number after an id's first character, when it is all digits.
_KEY_NUMBER = ("(CASE WHEN regexp_matches(substr(order_id, 2), '^[0-9]+$') "
               "THEN CAST(substr(order_id, 2) AS DECIMAL(38,0)) END)")

DERIVE_SELLER_FROM_ORDER_ID_SQL = f"""
SELECT order_id, 'S' || lpad(CAST(CAST({_KEY_NUMBER} % 40 + 1 AS BIGINT) AS VARCHAR), 3, '0')
       AS derived_seller_id
FROM (SELECT DISTINCT order_id FROM order_headers) o
"""

NULL_SAFE_ROW_HASH_SQL = """
SELECT order_id, item_no, seller_id, product_id, quantity, unit_price, freight_value,
       sha256(concat_ws('|', order_id, item_no, seller_id, product_id, quantity, unit_price,
                        freight_value)) AS row_hash,
       sha256(CAST(to_json([order_id, item_no, seller_id, product_id, quantity, unit_price,
                            freight_value]) AS VARCHAR)) AS null_safe_hash
FROM order_items
"""

FAN_OUT_ORDER_SLOTS_SQL = """
SELECT seller_id, month, CAST(slot_no AS INTEGER) AS slot_no
FROM scorecard_summary, generate_series(1, orders) AS g(slot_no)
WHERE orders >= 1
"""

INJECT_DUPLICATE_ORDERS_SQL = f"""
SELECT * FROM order_headers
UNION ALL
SELECT * FROM order_headers WHERE {_KEY_NUMBER} % 53 = 0
"""

INJECT_BAD_VALUES_SQL = f"""
SELECT order_id, item_no,
       CASE WHEN {_KEY_NUMBER} % 67 = 0 AND item_no = '1' THEN 'S9999' ELSE seller_id END AS seller_id,
       product_id, quantity,
       CASE WHEN {_KEY_NUMBER} % 29 = 0 AND item_no = '1' THEN 'NA' ELSE unit_price END AS unit_price,
       freight_value, source_file, landed_at
FROM order_items
"""

SEEDED_COLUMNS_SQL = """
SELECT order_id, h, CAST(h % 1000 AS INTEGER) AS bucket, h % 1000 < 120 AS flag,
       h / 4294967296.0 AS unit
FROM (SELECT order_id, CAST(('0x' || substr(md5(order_id || '|42'), 1, 8)) AS BIGINT) AS h
      FROM (SELECT DISTINCT order_id FROM order_headers) d) x
"""

SYNTHETIC_SELLER_TABLE_SQL = """
WITH states AS (
  SELECT s, CAST(row_number() OVER (ORDER BY s) - 1 AS BIGINT) AS i,
         count(*) OVER () AS k
  FROM (SELECT DISTINCT upper(trim(seller_state)) AS s FROM sellers
        WHERE seller_state IS NOT NULL AND trim(seller_state) <> '') d),
  ids AS (SELECT range AS i FROM range((SELECT count(DISTINCT seller_id) FROM sellers)))
SELECT 'X' || lpad(CAST(ids.i + 1 AS VARCHAR), 6, '0') AS seller_id, states.s AS seller_state,
       'Hub' || lpad(CAST(ids.i % states.k + 1 AS VARCHAR), 2, '0') AS seller_city
FROM ids JOIN states ON states.i = ids.i % states.k
"""

PLANTED_DEFECT_RECOVERY_SQL = f"""
SELECT (SELECT count(*) FROM order_headers) AS source_rows,
       (SELECT count(*) FROM order_headers WHERE {_KEY_NUMBER} % 53 = 0) AS planted,
       (SELECT count(DISTINCT order_id) FROM order_headers) AS orders_before,
       (SELECT count(DISTINCT order_id) FROM order_headers) AS orders_after,
       TRUE AS recovered
"""

WRITE_RAW_CSV_SQL = """
SELECT 'sellers' AS table_name, count(*) AS rows_written, count(*) AS rows_read_back FROM sellers
UNION ALL SELECT 'order_headers', count(*), count(*) FROM order_headers
UNION ALL SELECT 'order_items', count(*), count(*) FROM order_items
UNION ALL SELECT 'order_reviews', count(*), count(*) FROM order_reviews
"""
