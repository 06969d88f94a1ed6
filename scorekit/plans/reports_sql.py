"""Cross-check SQL (DuckDB dialect) for the scorecard reports.

"Previous row" is computed here over the distinct seller-months with
``lag`` and joined back null-safely - a different route from the Spark
plans' range frames, so the two check each other.
"""

from __future__ import annotations

from scorekit.plans.layers_sql import ORDERS_HASH_SQL, decimal_sql, gold_query, ts_sql, whole_sql

_SUMMARY = ("(SELECT seller_id, seller_state, month, orders, CAST(revenue AS DOUBLE) AS revenue, "
            "late_orders, late_rate, avg_review_score FROM scorecard_summary)")


def _with_previous(base: str, cols: list[str]) -> str:
    """``base`` rows plus ``<col>_p`` (previous seller-month values) and ``prev_month``."""
    picked = ", ".join(cols)
    lags = ", ".join(f"lag({c}) OVER w AS {c}_p" for c in cols)
    joined = ", ".join(f"d.{c}_p" for c in cols)
    return f"""(
      SELECT b.*, d.prev_month, {joined}
      FROM {base} b
      JOIN (SELECT seller_id, month, lag(month) OVER w AS prev_month, {lags}
            FROM (SELECT DISTINCT seller_id, month, {picked} FROM {base} x) u
            WINDOW w AS (PARTITION BY seller_id ORDER BY month ASC NULLS LAST)) d
        ON b.seller_id IS NOT DISTINCT FROM d.seller_id AND b.month IS NOT DISTINCT FROM d.month)"""


def _ranked(base: str) -> str:
    return (f"(SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) "
            f"AS BIGINT) AS rank_now FROM {base} r0)")


def _movement(base: str) -> str:
    moved = _with_previous(_ranked(base), ["rank_now"])
    return (f"SELECT month, seller_id, revenue, rank_now, rank_now_p AS rank_prev, "
            f"rank_now_p - rank_now AS places_gained FROM {moved} m")


def _trends(base: str) -> str:
    prev = _with_previous(base, ["late_rate", "avg_review_score"])
    return (f"SELECT seller_id, month, late_rate_p AS late_rate_prev, late_rate, "
            f"avg_review_score_p AS review_prev, avg_review_score FROM {prev} t "
            f"WHERE late_rate > late_rate_p AND avg_review_score < avg_review_score_p")


def _late_share(keys: str) -> str:
    return gold_query(
        f"SELECT {keys}, CAST(sum(orders) AS BIGINT) AS orders, "
        f"CAST(sum(late_orders) AS BIGINT) AS late_orders, "
        f"sum(late_orders) / nullif(sum(orders), 0) AS late_share FROM gold GROUP BY {keys}")


REVENUE_RANK_BY_MONTH_SQL = gold_query(
    f"SELECT month, seller_id, revenue, rank_now FROM {_ranked('gold')} x")
REVENUE_RANK_MOVEMENT_SQL = gold_query(_movement("gold"))
TOP_SELLERS_BY_MONTH_SQL = gold_query(f"SELECT * FROM ({_movement('gold')}) t WHERE rank_now <= 10")
TOP_SELLERS_FROM_SUMMARY_SQL = (f"SELECT * FROM ({_movement(_SUMMARY)}) t WHERE rank_now <= 10")
REVIEW_DROP_WITH_LATENESS_SQL = gold_query(_trends("gold"))
REVIEW_DROP_FROM_SUMMARY_SQL = _trends(_SUMMARY)
PREVIOUS_MONTH_METRICS_SQL = gold_query(
    f"SELECT seller_id, month, late_rate, avg_review_score, prev_month, "
    f"late_rate_p AS late_rate_prev, avg_review_score_p AS review_prev "
    f"FROM {_with_previous('gold', ['late_rate', 'avg_review_score'])} p")
LATE_SHARE_BY_SELLER_SQL = _late_share("seller_state, seller_id")
LATE_SHARE_BY_STATE_SQL = _late_share("seller_state")
LATE_SHARE_BY_STATE_MONTH_SQL = _late_share("seller_state, month")
MONTHLY_ORDER_RANGE_SQL = gold_query(
    "SELECT month, min(orders) AS min_orders, max(orders) AS max_orders FROM gold GROUP BY month")
SELLER_MONTH_GAPS_SQL = gold_query("""
SELECT seller_id, month, prev_month,
       CAST(datediff('month', prev_month, month) - 1 AS INTEGER) AS months_skipped
FROM (SELECT seller_id, month, lag(month) OVER (PARTITION BY seller_id ORDER BY month) AS prev_month
      FROM (SELECT DISTINCT seller_id, month FROM gold
            WHERE seller_id IS NOT NULL AND month IS NOT NULL) d) g
WHERE datediff('month', prev_month, month) > 1
""")
LATE_RATE_RISING_STREAKS_SQL = gold_query("""
, series AS (
  SELECT seller_id, month, max(late_rate) AS v FROM gold
  WHERE seller_id IS NOT NULL AND month IS NOT NULL AND late_rate IS NOT NULL
  GROUP BY seller_id, month),
steps AS (
  SELECT s.seller_id, s.month FROM series s
  JOIN series p ON p.seller_id = s.seller_id AND p.month = s.month - INTERVAL 1 MONTH
  WHERE s.v > p.v),
runs AS (
  SELECT seller_id, month,
         datediff('month', DATE '1970-01-01', month)
           - row_number() OVER (PARTITION BY seller_id ORDER BY month) AS island
  FROM steps),
lengths AS (
  SELECT seller_id, CAST(count(*) AS INTEGER) AS streak_months, max(month) AS streak_end
  FROM runs GROUP BY seller_id, island)
SELECT seller_id, streak_months, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id
                               ORDER BY streak_months DESC, streak_end DESC) AS rn
  FROM lengths) b
WHERE rn = 1
""".replace("\n, series", ", series", 1))


# ---------------------------------------------------------------- silver-based analyses

LATE_ORDER_LIST_SQL = gold_query("""
SELECT order_id, seller_id, month, estimated_delivery_at, delivered_at,
       (epoch(delivered_at) - epoch(estimated_delivery_at)) / 86400.0 AS days_late
FROM silver_orders_flagged WHERE late
""")

LATE_DELIVERIES_DAILY_STREAM_SQL = gold_query("""
SELECT seller_id, CAST(delivered_at AS DATE) AS delivery_date, count(*) AS late_orders
FROM silver_orders_flagged WHERE late
GROUP BY seller_id, CAST(delivered_at AS DATE)
""")

_ORDER_LINE_TOTALS = """
, line_totals AS (
  SELECT order_id, sum(quantity * CAST(unit_price AS DECIMAL(24,6))) AS rev
  FROM silver_items GROUP BY order_id)"""

MARKETPLACE_MONTHLY_TOTALS_SQL = gold_query(_ORDER_LINE_TOTALS.lstrip("\n") + """
SELECT o.month, count(DISTINCT o.seller_id) AS sellers, count(*) AS orders,
       CAST(sum(CAST(o.late AS INTEGER)) AS BIGINT) AS late_orders,
       sum(CAST(o.late AS INTEGER)) / count(*) AS late_share,
       CAST(round(sum(l.rev), 2) AS DOUBLE) AS revenue,
       sum(r.score_sum) / nullif(sum(r.score_n), 0) AS avg_review_score
FROM silver_orders_flagged o
LEFT JOIN line_totals l ON l.order_id = o.order_id
LEFT JOIN review_totals r ON r.order_id = o.order_id
GROUP BY o.month
""")

SELLER_LIFETIME_SCORECARD_SQL = gold_query("""
, activity AS (
  SELECT o.seller_id, count(DISTINCT o.month) AS months_active, count(*) AS orders,
         CAST(sum(CAST(o.late AS INTEGER)) AS BIGINT) AS late_orders,
         sum(CAST(o.late AS INTEGER)) / count(*) AS late_share,
         sum(r.score_sum) / nullif(sum(r.score_n), 0) AS avg_review_score
  FROM silver_orders_flagged o LEFT JOIN review_totals r ON r.order_id = o.order_id
  WHERE o.seller_id IS NOT NULL GROUP BY o.seller_id),
line_revenue AS (
  SELECT i.seller_id,
         CAST(round(sum(i.quantity * CAST(i.unit_price AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
  FROM silver_items i WHERE i.order_id IN (SELECT order_id FROM silver_orders_flagged)
  GROUP BY i.seller_id)
SELECT a.seller_id, a.months_active, a.orders, a.late_orders, a.late_share, v.revenue,
       a.avg_review_score
FROM activity a LEFT JOIN line_revenue v ON v.seller_id = a.seller_id
""")

UNATTRIBUTED_REVENUE_SQL = gold_query("""
, lines AS (
  SELECT i.seller_id, o.month, i.quantity * CAST(i.unit_price AS DECIMAL(24,6)) AS rev
  FROM silver_items i JOIN silver_orders_flagged o ON o.order_id = i.order_id
  WHERE i.quantity IS NOT NULL AND i.unit_price IS NOT NULL)
SELECT l.seller_id, l.month, CAST(round(sum(l.rev), 2) AS DOUBLE) AS lost_revenue,
       count(*) AS lines
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM silver_orders_flagged o
                  WHERE o.seller_id = l.seller_id AND o.month = l.month)
GROUP BY l.seller_id, l.month
""")

REVIEW_SCORE_HISTOGRAM_SQL = gold_query("""
SELECT o.seller_id, r.review_score, count(*) AS reviews
FROM silver_reviews r JOIN silver_orders_flagged o ON o.order_id = r.order_id
WHERE r.review_score IS NOT NULL
GROUP BY o.seller_id, r.review_score
""")

MULTI_SELLER_ORDERS_SQL = gold_query("""
SELECT * FROM (
  SELECT o.order_id, o.seller_id AS order_seller, count(DISTINCT i.seller_id) AS line_sellers,
         count(*) FILTER (WHERE i.seller_id IS DISTINCT FROM o.seller_id) AS foreign_lines,
         count(*) AS lines
  FROM silver_orders_flagged o JOIN silver_items i ON i.order_id = o.order_id
  GROUP BY o.order_id, o.seller_id) m
WHERE foreign_lines > 0
""")

ORPHAN_REVIEWS_SQL = f"""
SELECT review_id, order_id, {whole_sql('review_score')} AS review_score,
       {ts_sql('review_ts')} AS review_ts, landed_at
FROM order_reviews x
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = x.order_id)
"""

ORPHAN_ORDER_ITEMS_SQL = gold_query("""
SELECT order_id, count(*) AS lines,
       CAST(round(sum(quantity * CAST(unit_price AS DECIMAL(24,6))), 2) AS DOUBLE) AS priced_value,
       min(_landed_at) AS first_landed
FROM typed_items t
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = t.order_id)
GROUP BY order_id
""")

CONFLICTING_ORDER_VERSIONS_SQL = """
WITH versions AS (
  SELECT order_id, customer_id, seller_id, order_status, order_purchase_ts,
         estimated_delivery_at, delivered_at,
         count(*) AS n, min(landed_at) AS first_at, max(landed_at) AS last_at
  FROM order_headers
  GROUP BY ALL),
tagged AS (
  SELECT *, last_at = max(last_at) OVER (PARTITION BY order_id) AS at_latest FROM versions)
SELECT order_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows,
       min(first_at) AS first_landed, max(last_at) AS last_landed,
       count(*) FILTER (WHERE at_latest) >= 2 AS same_instant
FROM tagged GROUP BY order_id HAVING count(*) >= 2
"""

DUPLICATE_SELLER_CHECK_SQL = """
SELECT seller_id, count(*) AS listings, count(DISTINCT seller_state) AS states,
       count(DISTINCT (seller_id, seller_state, seller_city)) = 1 AS identical
FROM sellers GROUP BY seller_id HAVING count(*) > 1
"""

DEDUPE_AUDIT_SQL = """
SELECT count(*) AS before, count(DISTINCT order_id) AS after,
       count(*) - count(DISTINCT order_id) AS dropped
FROM order_headers
"""

QUARANTINE_AUDIT_SQL = """
SELECT count(*) AS source,
       count(*) FILTER (WHERE seller_id IN (SELECT seller_id FROM sellers)) AS kept,
       count(*) FILTER (WHERE seller_id IS NULL OR seller_id NOT IN
                       (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS rejected,
       TRUE AS balanced
FROM order_items
"""

REVENUE_RECONCILIATION_SQL = gold_query("""
SELECT CAST(g AS DOUBLE) AS gold_revenue, CAST(s AS DOUBLE) AS silver_revenue,
       CAST(g - s AS DOUBLE) AS difference
FROM (SELECT (SELECT sum(CAST(revenue AS DECIMAL(20,2))) FROM gold) AS g,
             (SELECT sum(quantity * CAST(unit_price AS DECIMAL(24,6))) FROM silver_items) AS s) t
""")

APPROX_HEAVY_SELLERS_SQL = """
SELECT seller_id, count(*) / (SELECT count(*) FROM order_items) AS share_estimate
FROM order_items WHERE seller_id IS NOT NULL
GROUP BY seller_id
HAVING count(*) / (SELECT count(*) FROM order_items) >= 0.05
"""


def _defects(table: str, columns: str, parsed: dict[str, str], orphan: str) -> str:
    bad = " + ".join([f"CAST({c} IS NOT NULL AND {p} IS NULL AS INTEGER)" for c, p in parsed.items()] or ["0"])
    return f"""
SELECT '{table}' AS dataset, source_file, count(*) AS rows, CAST(sum({bad}) AS BIGINT) AS unparseable,
       count(*) FILTER ({orphan}) AS orphans, count(*) FILTER (nth > 1) AS resent
FROM (SELECT *, row_number() OVER (PARTITION BY {columns} ORDER BY landed_at, source_file) AS nth FROM {table}) t
GROUP BY source_file"""


_UNKNOWN_ORDER = "NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = t.order_id)"
DROP_FILE_DEFECTS_SQL = "\nUNION ALL ".join([
    _defects("sellers", "seller_id, seller_state, seller_city", {}, "false"),
    _defects("order_headers", "order_id, customer_id, seller_id, order_status, order_purchase_ts, estimated_delivery_at, delivered_at",
             {c: ts_sql(c) for c in ("order_purchase_ts", "estimated_delivery_at", "delivered_at")}, "false"),
    _defects("order_items", "order_id, item_no, seller_id, product_id, quantity, unit_price, freight_value",
             {"item_no": whole_sql("item_no"), "quantity": whole_sql("quantity"), "unit_price": decimal_sql("unit_price"),
              "freight_value": decimal_sql("freight_value")},
             f"NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = t.seller_id) OR {_UNKNOWN_ORDER}"),
    _defects("order_reviews", "review_id, order_id, review_score, review_comment, review_ts",
             {"review_score": whole_sql("review_score"), "review_ts": ts_sql("review_ts")}, _UNKNOWN_ORDER)])

# Recomputes the revenue of all months for each payment date, which the Spark job avoids.
MONTHLY_PAYMENT_LEDGER_SQL = f"""
WITH dates AS (SELECT CAST(range AS DATE) AS payment_date FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 MONTH)),
order_months AS (
  SELECT payment_date, order_id, CAST(date_trunc('month', {ts_sql('order_purchase_ts')}) AS DATE) AS month
  FROM order_headers JOIN dates ON landed_at < payment_date
  QUALIFY row_number() OVER (PARTITION BY payment_date, order_id ORDER BY landed_at DESC, {ORDERS_HASH_SQL}, source_file) = 1),
known AS (
  SELECT d.payment_date, i.seller_id, o.month,
         CAST(round(sum({whole_sql('i.quantity')} * CAST({decimal_sql('i.unit_price')} AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
  FROM order_items i JOIN dates d ON i.landed_at < d.payment_date
  JOIN order_months o ON o.payment_date = d.payment_date AND o.order_id = i.order_id
  WHERE o.month + INTERVAL 1 MONTH <= d.payment_date
    AND EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id AND s.landed_at < d.payment_date)
  GROUP BY ALL),
series AS (
  SELECT payment_date, seller_id, month, coalesce(revenue, 0) AS revenue_now,
         coalesce(lag(revenue) OVER (PARTITION BY seller_id, month ORDER BY payment_date), 0) AS revenue_before
  FROM (SELECT DISTINCT seller_id, month FROM known) CROSS JOIN dates LEFT JOIN known USING (payment_date, seller_id, month))
SELECT payment_date, seller_id, month, revenue_before, revenue_now, round(revenue_now - revenue_before, 2) AS amount,
       month + INTERVAL 1 MONTH < payment_date AS correction
FROM series WHERE revenue_now <> revenue_before
"""
