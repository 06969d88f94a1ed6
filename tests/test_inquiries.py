"""Disputed-figure jobs, stand-in order lines, named layers and the run into serving."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import assert_matches_sql
from scorekit.operators import inquiries, serving, synth
from scorekit.plans import inquiries as jobs
from scorekit.plans import inquiries_sql, layers
from scorekit.plans import serving as serving_jobs
from scorekit.schemas import SCORECARD_KEYS, SERVING_SCHEMA

QUERIES = ["revenue_by_order_outcome", "late_delivery_escalations", "scorecard_restatements", "quarantine_triage",
           "seller_state_history", "order_status_normalisation_report", "repeat_purchases_after_delivery",
           "seller_lateness_against_peers"]


@pytest.mark.parametrize("name", QUERIES)
def test_inquiries_match_cross_check_sql(spark, sf0001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf0001), getattr(inquiries_sql, f"{name.upper()}_SQL"), sf0001)


def day(n):
    return dt.datetime(2025, 1, n)


def test_a_seller_that_returns_to_a_state_starts_a_new_period(spark):
    rows = [("S1", "VR", day(1)), ("S1", " vr ", day(2)), ("S1", "MEN", day(3)), ("S1", "", day(4)), ("S1", None, day(5)),
            ("S1", "VR", day(6)), ("S1", "AB", day(6)), ("S1", None, day(6))]
    got = inquiries.state_history(spark.createDataFrame(rows, "seller_id string, seller_state string, landed_at timestamp"))
    assert [tuple(r) for r in got.orderBy("valid_from").collect()] == [
        ("S1", "VR", day(1), day(3), 2), ("S1", "MEN", day(3), day(4), 1),
        ("S1", None, day(4), day(6), 2), ("S1", "AB", day(6), None, 3)]


def test_the_earliest_of_tied_months_is_the_escalation(spark):
    lates = {1: [False, False], 2: [True, False], 3: [True, True]}
    # Late share is 1/2, so months 2 and 3 on exceed it by the same single order.
    rows = [(f"O{month}{i}", "S1", late, dt.datetime(2025, month, 5)) for month, all_ in lates.items() for i, late in enumerate(all_)]
    orders = spark.createDataFrame(rows, "order_id string, seller_id string, late boolean, order_purchase_ts timestamp")
    reviews = spark.createDataFrame([("O10", 5), ("O10", 4), ("O30", None)], "order_id string, review_score int")
    (row,) = inquiries.late_escalations(orders, reviews).collect()
    assert row["escalation_month"] == dt.date(2025, 2, 1)
    assert tuple(row)[2:] == (1.0, 0.0, 0.75, 4.5, None)


def test_an_order_is_no_repeat_of_itself(spark):
    # The first order's purchase is recorded after its delivery; only other purchases count, up to 90 days later.
    rows = [("O1", "C1", "S1", False, day(5), day(2)), ("O2", "C2", "S1", False, day(1), day(2)), ("O3", "C2", "S2", None, day(2), None),
            ("O4", "C2", "S1", None, day(2) + dt.timedelta(90), None), ("O5", "C3", None, True, day(1), day(2)),
            ("O6", "C3", None, None, day(2) + dt.timedelta(90, 0, 1), None)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, seller_id string, late boolean, "
                                         "order_purchase_ts timestamp, delivered_at timestamp")
    got = {tuple(r) for r in inquiries.repeat_purchases(orders).collect()}
    assert got == {("S1", False, 2, 1, 1), (None, True, 1, 0, 0)}


def test_stand_in_lines_keep_their_proportions_under_any_partitioning(spark):
    n, sellers = 20_000, 25
    lines = synth.synthetic_order_lines(spark, n, sellers, 42)
    orders = lines.where("item_no = 1")
    share = orders.agg(F.avg((F.col("delivered_at") > F.col("estimated_delivery_at")).cast("int"))).first()[0]
    assert orders.count() == n and lines.count() == n * 5 // 2
    assert orders.where("delivered_at IS NULL").count() == n // 20
    assert abs(share - 0.185) < 2 / n ** 0.5
    mean, deviation = lines.agg(F.avg(F.log("unit_price")), F.stddev(F.log("unit_price"))).first()
    bound = 3 / lines.count() ** 0.5
    assert abs(mean - 4.79) < bound and abs(deviation - 0.5) < bound
    shares = [r["count"] / lines.count() for r in lines.groupBy("quantity").count().collect()]
    assert len(shares) == 3 and all(abs(s - 1 / 3) < bound for s in shares)
    again = synth.synthetic_order_lines(spark, n, sellers, 42).repartition(3)
    assert lines.exceptAll(again).isEmpty()


def test_merged_rows_match_null_keys_and_take_null_measures(spark):
    month = dt.date(2025, 1, 1)
    held = spark.createDataFrame([(None, "VR", month, 1, None, 0, 0.5, 4.0), ("S1", "VR", month, 1, None, 0, 0.0, 4.0)], SERVING_SCHEMA)
    new = spark.createDataFrame([(None, "MEN", month, 2, None, 1, None, None), ("S2", "MEN", None, 3, None, 0, 0.0, None)], SERVING_SCHEMA)
    got = {(r["seller_id"], r["seller_state"], r["month"], r["orders"], r["late_rate"]) for r in serving.merge_rows(held, new).collect()}
    assert got == {(None, "VR", month, 2, None), ("S1", "VR", month, 1, 0.0), ("S2", "MEN", None, 3, 0.0)}


def test_a_second_run_into_serving_changes_nothing(spark, sf0001, scratch_dir):
    first = serving_jobs.gold_to_serving_run(spark, sf0001, scratch_dir).collect()
    summary = spark.read.parquet(os.path.join(sf0001, "scorecard_summary.parquet")).select(*SCORECARD_KEYS)
    gold = layers.gold_seller_month(spark, sf0001).select(*SCORECARD_KEYS)
    assert len(first) == summary.unionByName(gold).distinct().count()

    versions = sorted(os.listdir(os.path.join(scratch_dir, "summary")))
    again = serving_jobs.merge_exports(spark, os.path.join(scratch_dir, "exports"), None, scratch_dir).collect()
    assert sorted(os.listdir(os.path.join(scratch_dir, "summary"))) == versions
    second = serving_jobs.gold_to_serving_run(spark, sf0001, scratch_dir).collect()
    assert sorted(first, key=repr) == sorted(again, key=repr)

    def rounded(rows):
        return sorted([repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in rows])

    assert rounded(first) == rounded(second)


def test_named_layers_are_replaced_and_serving_tables_keep_their_rows(spark, sf0001):
    listed = layers.build_named_layers(spark, sf0001, "named_layers_test").collect()
    assert len({r["table_name"] for r in listed}) == 12
    assert {r["rows"] for r in listed if r["table_name"].startswith("serving")} == {0}
    row = spark.createDataFrame([("S1", "VR", dt.date(2025, 1, 1), 1, None, 0, 0.0, None)], SERVING_SCHEMA)
    row.write.mode("append").saveAsTable("named_layers_test.serving_seller_month")
    again = layers.build_named_layers(spark, sf0001, "named_layers_test").collect()
    kept = [r for r in again if r["table_name"] != "serving_seller_month"]
    assert kept == [r for r in listed if r["table_name"] != "serving_seller_month"]
    assert spark.table("named_layers_test.serving_seller_month").count() == 1
