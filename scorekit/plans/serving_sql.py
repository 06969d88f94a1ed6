"""Cross-check SQL (DuckDB dialect) for the serving queries.

Views: ``scorecard_summary`` and ``scorecard_exports`` under their own names.
"""

from __future__ import annotations

from scorekit.plans.layers_sql import gold_query

_MEASURES = ("orders", "revenue", "late_orders", "late_rate", "avg_review_score")


def _nullable(col: str) -> str:
    return f"(CASE WHEN {col} IN ('', 'NULL') THEN NULL ELSE {col} END)"


_LINES = f"""
  lines AS (
    SELECT {_nullable('seller_id')} AS seller_id, {_nullable('seller_state')} AS seller_state,
           CAST({_nullable('month')} AS DATE) AS month,
           CAST({_nullable('orders')} AS BIGINT) AS orders,
           CAST({_nullable('revenue')} AS DECIMAL(12,2)) AS revenue,
           CAST({_nullable('late_orders')} AS BIGINT) AS late_orders,
           CAST({_nullable('late_rate')} AS DOUBLE) AS late_rate,
           CAST({_nullable('avg_review_score')} AS DOUBLE) AS avg_review_score,
           file_name, file_modified_at, row_no
    FROM scorecard_exports),
  distinct_lines AS (SELECT DISTINCT * FROM lines),
  newest AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY seller_id, month
                                   ORDER BY file_modified_at DESC, file_name DESC, row_no DESC) AS rn
      FROM lines) x
    WHERE rn = 1),
  first_seen AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY seller_id, month
                                   ORDER BY file_modified_at, file_name, row_no DESC) AS rn
      FROM distinct_lines) x
    WHERE rn = 1)"""


def _merge(source: str, state_source: str) -> str:
    measures = ",\n       ".join(
        f"CASE WHEN s.seller_id IS NOT NULL THEN s.{m} ELSE t.{m} END AS {m}" for m in _MEASURES)
    return f"""
SELECT coalesce(t.seller_id, s.seller_id) AS seller_id,
       CASE WHEN t.seller_id IS NOT NULL THEN t.seller_state ELSE {state_source} END AS seller_state,
       coalesce(t.month, s.month) AS month,
       {measures}
FROM scorecard_summary t
FULL OUTER JOIN {source} s ON t.seller_id = s.seller_id AND t.month = s.month"""


LOAD_SERVING_CSV_STRICT_SQL = f"""
WITH {_LINES}
SELECT seller_id, seller_state, month, orders, revenue, late_orders, late_rate, avg_review_score,
       file_name, file_modified_at, row_no
FROM lines
"""

SERVING_LOAD_ONCE_SQL = f"""
WITH {_LINES}
SELECT seller_id, seller_state, month, orders, revenue, late_orders, late_rate, avg_review_score,
       file_name, file_modified_at, row_no
FROM distinct_lines
"""

SUMMARY_UPSERT_SQL = f"WITH {_LINES}" + _merge("newest", "s.seller_state")

SUMMARY_REFRESH_SQL = SUMMARY_UPSERT_SQL

SUMMARY_REFRESH_BY_FILE_SQL = (
    f"WITH {_LINES}" + _merge(
        "newest", "(SELECT f.seller_state FROM first_seen f "
                  "WHERE f.seller_id = s.seller_id AND f.month = s.month)"))

_DIFFERS = " OR ".join(f"s.{m} IS DISTINCT FROM t.{m}" for m in _MEASURES)

SUMMARY_PENDING_CHANGES_SQL = f"""
WITH {_LINES}
SELECT * FROM (
  SELECT s.seller_id, s.seller_state, s.month, s.orders, s.revenue, s.late_orders, s.late_rate,
         s.avg_review_score,
         CASE WHEN t.seller_id IS NULL THEN 'insert' WHEN {_DIFFERS} THEN 'update' END AS change
  FROM newest s LEFT JOIN scorecard_summary t ON t.seller_id = s.seller_id AND t.month = s.month) c
WHERE change IS NOT NULL
"""

SERVING_CHANGE_STREAM_SQL = f"""
WITH {_LINES},
  firsts AS (
    SELECT * FROM (
      SELECT file_name, row_no, seller_id, month,
             row_number() OVER (PARTITION BY seller_id, month
                                ORDER BY file_modified_at, file_name, row_no) AS rn
      FROM distinct_lines) x
    WHERE rn = 1
      AND NOT EXISTS (SELECT 1 FROM scorecard_summary t
                      WHERE t.seller_id = x.seller_id AND t.month = x.month))
SELECT d.file_name, d.row_no, d.seller_id, d.month,
       CASE WHEN f.file_name IS NOT NULL THEN 'insert' ELSE 'update' END AS change
FROM distinct_lines d
LEFT JOIN firsts f ON f.file_name = d.file_name AND f.row_no = d.row_no
"""

SERVING_CONFORM_SQL = gold_query("""
SELECT seller_id, seller_state, month, orders, CAST(revenue AS DECIMAL(12,2)) AS revenue,
       late_orders, late_rate, avg_review_score
FROM gold
""")

EXPORT_GOLD_CSV_SQL = SERVING_CONFORM_SQL

_BEFORE = ", ".join(f"lag({m}) OVER runs AS {m}_run, t.{m} AS {m}_served" for m in _MEASURES)
_CHANGED = " OR ".join(f"{m} IS DISTINCT FROM CASE WHEN nth = 1 THEN {m}_served ELSE {m}_run END" for m in _MEASURES)

SCHEDULED_SUMMARY_REFRESH_SQL = f"""
WITH {_LINES},
  due AS (SELECT *, to_timestamp(ceil(epoch_us(file_modified_at) / 3600000000) * 3600) AS refreshed_at FROM distinct_lines),
  taken AS (SELECT refreshed_at, count(DISTINCT file_name) AS files, count(*) AS lines FROM due GROUP BY refreshed_at),
  merged AS (
    SELECT * FROM due
    QUALIFY row_number() OVER (PARTITION BY refreshed_at, seller_id, month ORDER BY file_modified_at DESC, file_name DESC, row_no DESC) = 1),
  compared AS (
    SELECT m.*, t.seller_id IS NOT NULL AS is_served, row_number() OVER runs AS nth, {_BEFORE.replace("lag(", "lag(m.")}
    FROM merged m LEFT JOIN scorecard_summary t ON t.seller_id = m.seller_id AND t.month = m.month
    WINDOW runs AS (PARTITION BY m.seller_id, m.month ORDER BY m.refreshed_at)),
  tagged AS (SELECT refreshed_at, nth = 1 AND NOT is_served AS is_new, {_CHANGED} AS differs FROM compared)
SELECT refreshed_at, any_value(files) AS files, any_value(lines) AS lines, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND differs) AS updated, count(*) FILTER (NOT is_new AND NOT differs) AS unchanged
FROM tagged JOIN taken USING (refreshed_at) GROUP BY refreshed_at
"""
