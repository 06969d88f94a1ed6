"""Report rules on hand-built seller-month rows, and agreement with the
cross-check SQL on the shared tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import assert_matches_sql
from scorekit.operators import reports
from scorekit.plans import reports as report_jobs
from scorekit.plans import reports_sql

SCHEMA = ("seller_id string, seller_state string, month date, orders bigint, revenue double, "
          "late_orders bigint, late_rate double, avg_review_score double")


def card(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def m(month):
    return dt.date(2025, month, 1)


def test_late_share_is_a_ratio_of_sums(spark):
    df = card(spark, [("S1", "VR", m(1), 1, 1.0, 1, 1.0, 4.0), ("S1", "VR", m(2), 9, 1.0, 0, 0.0, 4.0)])
    (row,) = reports.late_share(df, ["seller_state"]).collect()
    assert row["late_share"] == pytest.approx(0.1)


def test_late_share_is_null_for_zero_orders_or_unknown_lateness(spark):
    df = card(spark, [("S1", "VR", m(1), 0, 1.0, 0, None, 4.0), ("S2", "MEN", m(1), 3, 1.0, None, None, 4.0)])
    got = {r["seller_state"]: (r["late_orders"], r["late_share"])
           for r in reports.late_share(df, ["seller_state"]).collect()}
    assert got == {"VR": (0, None), "MEN": (None, None)}


def test_ranks_share_ties_and_skip(spark):
    df = card(spark, [(s, "VR", m(1), 1, v, 0, 0.0, 4.0)
                      for s, v in [("A", 9.0), ("B", 8.0), ("C", 8.0), ("D", 7.0), ("E", None)]])
    got = {r["seller_id"]: r["rank_now"] for r in reports.revenue_rank_by_month(df).collect()}
    assert got == {"A": 1, "B": 2, "C": 2, "D": 4, "E": 5}
    top = reports.top_sellers(df, 2).collect()
    assert sorted(r["seller_id"] for r in top) == ["A", "B", "C"]


def test_cut_to_top_n_happens_after_the_previous_rank(spark):
    rows = [(f"X{i:02d}", "VR", m(1), 1, 100.0 - i, 0, 0.0, 4.0) for i in range(12)]
    rows += [("X11", "VR", m(2), 1, 500.0, 0, 0.0, 4.0)]
    rows += [(f"Y{i}", "VR", m(2), 1, 400.0 - i, 0, 0.0, 4.0) for i in range(2)]
    top = {(r["seller_id"], r["month"]): r for r in reports.top_sellers(card(spark, rows), 10).collect()}
    mover = top[("X11", m(2))]
    assert (mover["rank_now"], mover["rank_prev"], mover["places_gained"]) == (1, 12, 11)


def test_previous_row_skips_missing_months_and_first_row_never_qualifies(spark):
    rows = [("S1", "VR", m(1), 10, 1.0, 1, 0.1, 4.0), ("S1", "VR", m(3), 10, 1.0, 2, 0.2, 3.0)]
    got = reports.diverging_trends(card(spark, rows)).collect()
    assert [(r["month"], r["late_rate_prev"], r["review_prev"]) for r in got] == [(m(3), 0.1, 4.0)]


def test_repeated_listing_rows_share_their_previous_row(spark):
    rows = [("S1", "VR", m(1), 10, 1.0, 1, 0.1, 4.0), ("S1", "MEN", m(1), 10, 1.0, 1, 0.1, 4.0),
            ("S1", "VR", m(2), 10, 1.0, 2, 0.2, 3.0), ("S1", "MEN", m(2), 10, 1.0, 2, 0.2, 3.0)]
    prev = reports.previous_month_metrics(card(spark, rows)).collect()
    assert sorted((r["month"], r["prev_month"]) for r in prev) == [
        (m(1), None), (m(1), None), (m(2), m(1)), (m(2), m(1))]


def test_null_month_sorts_after_every_month(spark):
    rows = [("S1", "VR", m(1), 10, 1.0, 1, 0.1, 4.0), ("S1", "VR", None, 10, 1.0, 2, 0.2, 3.0)]
    prev = {r["month"]: r["prev_month"] for r in reports.previous_month_metrics(card(spark, rows)).collect()}
    assert prev == {m(1): None, None: m(1)}


def test_gaps_and_streaks(spark):
    rates = {1: 0.1, 2: 0.2, 3: 0.3, 5: 0.4, 6: 0.5, 7: 0.1, 8: 0.2, 9: 0.3}
    rows = [("S1", "VR", m(k), 10, 1.0, 1, v, 4.0) for k, v in rates.items()]
    gaps = reports.seller_month_gaps(card(spark, rows)).collect()
    assert [(r["month"], r["months_skipped"]) for r in gaps] == [(m(5), 1)]
    (streak,) = reports.rising_streaks(card(spark, rows)).collect()
    assert (streak["streak_months"], streak["streak_end"]) == (2, m(9))


QUERIES = ["top_sellers_by_month", "top_sellers_from_summary", "revenue_rank_movement",
           "late_share_by_seller", "late_share_by_state", "late_share_by_state_month",
           "review_drop_with_lateness", "review_drop_from_summary", "previous_month_metrics",
           "monthly_order_range", "seller_month_gaps", "late_rate_rising_streaks"]


@pytest.mark.parametrize("name", QUERIES)
def test_reports_match_cross_check_sql(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sql = getattr(reports_sql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(report_jobs, name)(spark, root), sql, root)


def test_ranks_equal_those_of_one_window_per_month(spark):
    values = [None, 0.0, -5.0, -0.01, 0.01, 1.0, 1.001, 7.0, 7.0, 1e9, 1e9 + 0.01, 3e15]
    rows = [(f"S{i}", "VR", None if i % 5 == 0 else m(1 + i % 2), 1, values[i * 7 % 12], 0, 0.0, 4.0) for i in range(120)]
    df = card(spark, rows)
    one = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last())
    expected = df.select("*", F.rank().over(one).cast("bigint").alias("rank_now"))
    got = reports.rank_in_period(df)
    assert got.columns == expected.columns and got.count() == 120
    assert got.exceptAll(expected).isEmpty()
