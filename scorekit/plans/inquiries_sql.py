"""Cross-check SQL (DuckDB dialect) for the jobs in ``inquiries``."""

from __future__ import annotations

from scorekit.plans.layers_sql import decimal_sql, gold_query, whole_sql


def _money(where: str) -> str:
    return f"coalesce(CAST(round(sum(value) FILTER ({where}), 2) AS DOUBLE), 0)"


REVENUE_BY_ORDER_OUTCOME_SQL = gold_query(f""", numbered AS (
  SELECT order_id, seller_id, {whole_sql('quantity')} * CAST({decimal_sql('unit_price')} AS DECIMAL(24,6)) AS value,
         row_number() OVER (PARTITION BY order_id, item_no, seller_id, product_id, quantity, unit_price,
                                         freight_value ORDER BY landed_at) AS copy
  FROM order_items),
lines AS (
  SELECT n.seller_id, o.month, n.copy, n.value,
         CASE WHEN lower(trim(o.order_status)) = 'canceled' THEN 'canceled'
              WHEN o.delivered_at IS NULL THEN 'undelivered' WHEN o.late THEN 'late' ELSE 'on_time' END AS outcome
  FROM numbered n JOIN silver_orders_flagged o ON o.order_id = n.order_id
  WHERE n.value IS NOT NULL AND n.seller_id IN (SELECT seller_id FROM sellers))
SELECT seller_id, month, {_money('true')} AS revenue, {_money("outcome = 'on_time'")} AS on_time_revenue,
       {_money("outcome = 'late'")} AS late_revenue, {_money("outcome = 'undelivered'")} AS undelivered_revenue,
       {_money("outcome = 'canceled'")} AS canceled_revenue, {_money('copy > 1')} AS repeated_revenue
FROM lines GROUP BY seller_id, month
""")

LATE_DELIVERY_ESCALATIONS_SQL = gold_query("""
SELECT seller_id, escalation_month, excess / n AS excess_late_orders,
       (late_n - late_after) / (n - n_after) AS late_share_before, late_after / n_after AS late_share_after,
       (SELECT avg(r.review_score) FROM silver_reviews r JOIN silver_orders_flagged o USING (order_id)
        WHERE o.seller_id = t.seller_id AND o.month < t.escalation_month) AS review_before,
       (SELECT avg(r.review_score) FROM silver_reviews r JOIN silver_orders_flagged o USING (order_id)
        WHERE o.seller_id = t.seller_id AND o.month >= t.escalation_month) AS review_after
FROM (
  SELECT m.seller_id, m.month AS escalation_month, count(*) AS n, count_if(o.late) AS late_n,
         count_if(o.month >= m.month) AS n_after, count_if(o.late AND o.month >= m.month) AS late_after,
         late_after * n - late_n * n_after AS excess,
         row_number() OVER (PARTITION BY m.seller_id ORDER BY excess DESC, m.month) AS place
  FROM (SELECT DISTINCT seller_id, month FROM silver_orders_flagged) m
  JOIN silver_orders_flagged o ON o.seller_id = m.seller_id AND o.month IS NOT NULL
  WHERE m.month IS NOT NULL
  GROUP BY m.seller_id, m.month
  HAVING count_if(o.month < m.month) > 0) t
WHERE place = 1 AND excess > 0
""")

SCORECARD_RESTATEMENTS_SQL = """
WITH typed AS (
  SELECT DISTINCT file_name, row_no, file_modified_at, seller_id, CAST(month AS DATE) AS month,
         CAST(nullif(nullif(orders, ''), 'NULL') AS BIGINT) AS orders,
         CAST(nullif(nullif(revenue, ''), 'NULL') AS DECIMAL(12,2)) AS revenue,
         CAST(nullif(nullif(late_orders, ''), 'NULL') AS BIGINT) AS late_orders,
         CAST(nullif(nullif(late_rate, ''), 'NULL') AS DOUBLE) AS late_rate,
         CAST(nullif(nullif(avg_review_score, ''), 'NULL') AS DOUBLE) AS review
  FROM scorecard_exports),
published AS (
  SELECT *, row_number() OVER (PARTITION BY seller_id, month ORDER BY file_modified_at, file_name) AS place
  FROM typed t
  WHERE NOT EXISTS (SELECT 1 FROM typed u WHERE u.file_name = t.file_name AND u.seller_id = t.seller_id
                                            AND u.month = t.month AND u.row_no > t.row_no)),
ends AS (SELECT seller_id, month, max(place) AS n FROM published GROUP BY seller_id, month),
revised AS (
  SELECT b.seller_id, b.month, count(*) AS restatements
  FROM published a JOIN published b ON a.seller_id = b.seller_id AND a.month = b.month AND b.place = a.place + 1
  WHERE (a.orders, a.revenue, a.late_orders, a.late_rate, a.review)
        IS DISTINCT FROM (b.orders, b.revenue, b.late_orders, b.late_rate, b.review)
  GROUP BY b.seller_id, b.month)
SELECT e.seller_id, e.month, e.n AS publications, r.restatements, f.orders AS first_orders, l.orders AS last_orders,
       f.revenue AS first_revenue, l.revenue AS last_revenue, f.late_rate AS first_late_rate,
       l.late_rate AS last_late_rate, f.review AS first_avg_review_score, l.review AS last_avg_review_score
FROM ends e JOIN revised r ON r.seller_id = e.seller_id AND r.month = e.month
JOIN published f ON f.seller_id = e.seller_id AND f.month = e.month AND f.place = 1
JOIN published l ON l.seller_id = e.seller_id AND l.month = e.month AND l.place = e.n
"""

QUARANTINE_TRIAGE_SQL = gold_query("""
SELECT t.seller_id,
       CASE WHEN coalesce(trim(t.seller_id), '') = '' THEN 'missing'
            WHEN any_value(s.seller_id) IS NOT NULL THEN 'misspelled' ELSE 'unknown' END AS cause,
       any_value(s.seller_id) AS suggested_seller_id, count(*) AS lines, count(DISTINCT t.order_id) AS orders,
       CAST(round(sum(t.quantity * CAST(t.unit_price AS DECIMAL(24,6))), 2) AS DOUBLE) AS priced_value
FROM typed_items t
LEFT JOIN (SELECT upper(trim(seller_id)) AS spelling, min(seller_id) AS seller_id FROM sellers
           WHERE trim(seller_id) <> '' GROUP BY 1) s ON s.spelling = upper(trim(t.seller_id))
WHERE t.seller_id IS NULL OR t.seller_id NOT IN (SELECT seller_id FROM sellers)
GROUP BY t.seller_id
""")

SELLER_STATE_HISTORY_SQL = """
WITH instants AS (
  SELECT seller_id, landed_at, min(nullif(upper(trim(seller_state)), '')) AS state, count(*) AS listings
  FROM sellers GROUP BY seller_id, landed_at),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY landed_at)
            - row_number() OVER (PARTITION BY seller_id, state ORDER BY landed_at) AS island
  FROM instants),
periods AS (
  SELECT seller_id, state, min(landed_at) AS valid_from, sum(listings) AS listings
  FROM numbered GROUP BY seller_id, state, island)
SELECT seller_id, state AS seller_state, valid_from,
       lead(valid_from) OVER (PARTITION BY seller_id ORDER BY valid_from) AS valid_to,
       CAST(listings AS BIGINT) AS listings
FROM periods
"""

ORDER_STATUS_NORMALISATION_REPORT_SQL = gold_query("""
SELECT h.order_status, nullif(lower(trim(h.order_status)), '') AS canonical_status, h.n AS rows,
       (SELECT count(*) FROM silver_orders_flagged o WHERE o.order_status IS NOT DISTINCT FROM h.order_status) AS orders,
       (SELECT count(*) FROM silver_orders_flagged o
        WHERE o.late AND o.order_status IS NOT DISTINCT FROM h.order_status) AS late_orders
FROM (SELECT order_status, count(*) AS n FROM order_headers GROUP BY order_status) h
""")

REPEAT_PURCHASES_AFTER_DELIVERY_SQL = gold_query("""
SELECT seller_id, late, count(*) AS orders, count(*) FILTER (again) AS returned, count(*) FILTER (again_here) AS returned_to_seller
FROM (
  SELECT o.seller_id, o.late,
         EXISTS (SELECT 1 FROM silver_orders n WHERE n.customer_id = o.customer_id AND n.order_id <> o.order_id
                 AND n.order_purchase_ts > o.delivered_at AND n.order_purchase_ts <= o.delivered_at + INTERVAL 90 DAY) AS again,
         EXISTS (SELECT 1 FROM silver_orders n WHERE n.customer_id = o.customer_id AND n.order_id <> o.order_id AND n.seller_id = o.seller_id
                 AND n.order_purchase_ts > o.delivered_at AND n.order_purchase_ts <= o.delivered_at + INTERVAL 90 DAY) AS again_here
  FROM silver_orders_flagged o
  WHERE o.customer_id IS NOT NULL AND o.delivered_at IS NOT NULL AND o.late IS NOT NULL
    AND o.delivered_at <= (SELECT max(order_purchase_ts) FROM silver_orders) - INTERVAL 90 DAY) taken
GROUP BY seller_id, late
""")

SELLER_LATENESS_AGAINST_PEERS_SQL = gold_query("""
SELECT seller_id, count(*) AS orders, count(*) FILTER (late) AS late_orders, sum(expected) AS expected_late_orders,
       CASE WHEN sum(expected) > 0 THEN count(*) FILTER (late) / sum(expected) END AS lateness_ratio
FROM (
  SELECT seller_id, late, avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY month, promised) AS expected
  FROM (SELECT *, date_diff('day', CAST(order_purchase_ts AS DATE), CAST(estimated_delivery_at AS DATE)) AS promised
        FROM silver_orders_flagged) dated) shared
GROUP BY seller_id
""")
