"""CSV round trips, test-data operators, checks and plan shape."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import assert_matches_sql
from rows import RAW_SCHEMAS, at, item, order, raw, seller
from scorekit.operators import analytics, quality, synth
from scorekit.plans import layers, reports as report_jobs, synthetic
from scorekit.plans import layers_sql, reports_sql, synthetic_sql
from scorekit.sources import csv as csv_io
from scorekit.sources import tables


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    # Made-up review texts with the awkward characters real comments carry.
    rows = [("R1", "O1", "5", 'said "great", fast\nsecond line', " padded ", "f"),
            ("R2", "O2", None, "entrega atrasada — 配送 😞", "", "f"),
            ("R3", "O3", "x", "   ", "2025-01-01", "f")]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score string, "
                                     "review_comment string, review_ts string, source_file string")
    path = os.path.join(scratch_dir, "drop")
    csv_io.write_csv(df, path)
    back = {r["review_id"]: tuple(r) for r in csv_io.read_csv_text(spark, path).collect()}
    assert back["R1"] == rows[0]
    assert back["R2"] == ("R2", "O2", None, "entrega atrasada — 配送 😞", None, "f")
    assert back["R3"] == rows[2]


def test_csv_line_with_an_extra_field_fails_the_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad")
    os.makedirs(path)
    # A made-up drop with one line that has a field too many.
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        csv_io.read_csv_text(spark, path).collect()


def test_fan_out_is_partition_independent_and_skips_counts_below_one(spark):
    df = spark.createDataFrame([("S1", 3), ("S2", 0), ("S3", -1), ("S4", 250_001)], "k string, n bigint")
    one = synth.fan_out(df.coalesce(1), "n", chunk=100_000)
    many = synth.fan_out(df.repartition(7), "n", chunk=100_000)
    assert one.count() == many.count() == 3 + 250_001
    agg = one.groupBy("k").agg(F.min("slot_no"), F.max("slot_no"), F.count("*")).collect()
    assert sorted(tuple(r) for r in agg) == [("S1", 1, 3, 3), ("S4", 1, 250_001, 250_001)]


def test_planted_duplicates_are_all_removed(spark, sf0001):
    (row,) = synthetic.planted_defect_recovery(spark, sf0001).collect()
    assert row["planted"] > 0 and row["recovered"]
    assert row["orders_before"] == row["orders_after"]


def test_synthetic_sellers_cycle_normalised_states(spark):
    sellers = raw(spark, "sellers", [seller("S1", " vr "), seller("S2", "MEN"), seller("S3", None),
                                      seller("S3", ""), seller("S4", "men")])
    states = synth.normalised_categories(sellers, "seller_state")
    got = synth.synthetic_table(spark, 4, states).orderBy("seller_id").collect()
    assert [tuple(r) for r in got] == [("X000001", "MEN", "Hub01"), ("X000002", "VR", "Hub02"),
                                       ("X000003", "MEN", "Hub01"), ("X000004", "VR", "Hub02")]


def test_more_states_than_rows_and_evenly_spread_days(spark):
    states = synth.normalised_categories(spark.range(10_001).selectExpr("cast(id as string) seller_state"), "seller_state")
    got = synth.synthetic_table(spark, 20_002, states, date_col="day", first_day=dt.date(2025, 1, 1), days=2)
    assert got.groupBy("seller_state").count().where("count = 2").count() == 10_001
    assert sorted(tuple(r) for r in got.groupBy("day").count().collect()) == [
        (dt.date(2025, 1, 1), 10_001), (dt.date(2025, 1, 2), 10_001)]


def test_drawn_amounts_and_days_repeat_and_follow_their_distribution(spark):
    rows = spark.range(4000).selectExpr("id", "date'2025-01-01' as start")
    drawn = synth.add_drawn_day(synth.add_drawn_amount(rows, "id", 1, "amount", 4.0, 0.5), "id", 2, "due", "start", 2, 5)
    stats = drawn.selectExpr("avg(ln(amount))", "stddev(ln(amount))", "min(due)", "max(due)", "count(distinct due)").first()
    assert abs(stats[0] - 4.0) < 0.05 and abs(stats[1] - 0.5) < 0.05
    assert stats[2:] == (dt.date(2025, 1, 3), dt.date(2025, 1, 6), 4)
    assert drawn.repartition(7).exceptAll(drawn).isEmpty()


def test_ensured_table_is_typed_like_another_and_kept(spark, scratch_dir):
    rows = spark.range(2)
    assert tables.ensure_table(spark, scratch_dir, "t", like=rows).schema.names == ["id"]
    tables.write_table(rows, scratch_dir, "t")
    assert tables.ensure_table(spark, scratch_dir, "t", "other string").count() == 2


def test_quarantine_audit_balances_and_dedupe_audit_counts_versions(spark):
    items = raw(spark, "order_items", [item("O1"), item("O1", seller="s1"), item("O2", seller=None)])
    (q,) = quality.quarantine_audit(items, raw(spark, "sellers", [seller("S1"), seller("S1")])).collect()
    assert (q["source"], q["kept"], q["rejected"], q["balanced"]) == (3, 1, 2, True)
    orders = raw(spark, "order_headers", [order("O1"), order("O1", status="shipped"), order("O2")])
    (d,) = quality.dedupe_audit(orders).collect()
    assert (d["before"], d["after"], d["dropped"]) == (3, 2, 1)


def test_duplicate_sellers_and_conflicting_versions(spark):
    sellers = raw(spark, "sellers", [seller("S1", "VR"), seller("S1", "VR"), seller("S2", "VR"),
                                      seller("S2", "MEN"), seller("S3")])
    got = {r["seller_id"]: (r["listings"], r["states"], r["identical"])
           for r in quality.duplicate_seller_check(sellers).collect()}
    assert got == {"S1": (2, 1, True), "S2": (2, 2, False)}
    orders = raw(spark, "order_headers", [order("O1", landed=at(0)), order("O1", landed=at(1)),
                                           order("O1", status="x", landed=at(1)), order("O2")])
    (c,) = analytics.conflicting_order_versions(orders).collect()
    assert (c["order_id"], c["versions"], c["rows"], c["same_instant"]) == ("O1", 2, 3, True)


def test_reconciliation_exposes_lost_and_doubled_revenue(spark):
    orders = raw(spark, "order_headers", [order("O1", seller="S1")])
    items = raw(spark, "order_items", [item("O1", seller="S1", price="10.00"),
                                       item("O1", no="2", seller="S2", price="7.00"),
                                       item("O404", seller="S1", price="3.00")])
    from scorekit.operators import bronze as bronze_ops
    from scorekit.plans.layers import gold_from_silver, silver_from_bronze

    def run(seller_rows):
        s = silver_from_bronze({
            "bronze_orders": bronze_ops.to_bronze(orders),
            "bronze_order_items": bronze_ops.to_bronze(items),
            "bronze_order_reviews": bronze_ops.to_bronze(raw(spark, "order_reviews", [])),
            "bronze_sellers": bronze_ops.to_bronze(raw(spark, "sellers", seller_rows))})
        (r,) = quality.revenue_reconciliation(gold_from_silver(s), s.items).collect()
        lost = {(u["seller_id"], u["lost_revenue"]) for u in
                analytics.unattributed_revenue(s.orders, s.items).collect()}
        return (r["gold_revenue"], r["silver_revenue"], r["difference"]), lost

    once, lost = run([seller("S1"), seller("S2")])
    assert once == (10.0, 20.0, -10.0) and lost == {("S2", 7.0)}
    twice, _ = run([seller("S1"), seller("S1", "MEN"), seller("S2")])
    assert twice == (20.0, 20.0, 0.0)


def test_heavy_sellers_are_exact_shares(spark, sf001):
    items = spark.read.parquet(os.path.join(sf001, "order_items.parquet"))
    total = items.count()
    exact = {r["seller_id"]: r["count"] / total
             for r in items.groupBy("seller_id").count().collect() if r["seller_id"] is not None}
    got = {r["seller_id"]: r["share_estimate"] for r in analytics.heavy_sellers(items).collect()}
    assert set(got) == {k for k, v in exact.items() if v >= 0.05}
    assert all(abs(got[k] - exact[k]) <= 0.005 for k in got)


def test_approximate_distinct_customers_within_five_percent(spark, sf001):
    s = layers.silver_frames(spark, sf001)
    approx = analytics.approx_distinct_customers(s.orders)
    exact = (s.orders.groupBy("seller_id", F.trunc("order_purchase_ts", "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("exact")))
    joined = approx.join(exact, ["seller_id", "month"]).collect()
    assert joined and all(abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_small_groups_of_customers_have_small_sketches(spark):
    at = dt.datetime(2025, 1, 5, 12)
    # Made-up customers; an empty text is one, NULL is none.
    rows = [(f"S{i}", at, c) for i in range(50) for c in ["C1", "C2", "C2", "", None][:i % 6]] + [("none", at, None)]
    got = analytics.approx_distinct_customers(spark.createDataFrame(rows, "seller_id string, order_purchase_ts timestamp, customer_id string"))
    customers = {s: {c for t, _, c in rows if t == s and c is not None} for s, _, _ in rows}
    assert {r["seller_id"]: round(r["customers_estimate"]) for r in got.collect()} == {s: len(c) for s, c in customers.items()}
    # An aggregate with buffers of fixed size gives every group a full sketch.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan


def test_core_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    plan = layers.gold_seller_month(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    items_scan = [line for line in plan.splitlines() if "order_items.parquet" in line]
    assert items_scan and all("freight_value" not in line for line in items_scan)
    dedupe = layers.silver_frames(spark, sf001).orders._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in dedupe


def test_delivery_percentiles_fall_between_exact_rank_bounds(spark, sf001):
    import math
    s = layers.silver_frames(spark, sf001)
    approx = {r["seller_id"]: r for r in analytics.approx_delivery_delay_quantiles(s.orders).collect()}
    hours = (s.orders.where(F.col("seller_id").isNotNull() & F.col("delivered_at").isNotNull()
                            & F.col("order_purchase_ts").isNotNull())
             .select("seller_id", ((F.unix_micros("delivered_at") - F.unix_micros("order_purchase_ts"))
                                   / 3.6e9).alias("h"))
             .groupBy("seller_id").agg(F.sort_array(F.collect_list("h")).alias("v")).collect())
    assert hours
    for row in hours:
        values, got = row["v"], approx[row["seller_id"]]
        n = len(values)
        assert got["orders_measured"] == n
        for q, name in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo - 1e-9 <= got[name] <= hi + 1e-9


def test_bronze_matches_the_raw_text_and_hash(spark, sf001):
    from frames import assert_matches_sql
    sql = ("SELECT order_id, item_no, seller_id, product_id, quantity, unit_price, freight_value, "
           "source_file, landed_at, sha256(concat_ws('|', order_id, item_no, seller_id, product_id, "
           "quantity, unit_price, freight_value)) FROM order_items")
    assert_matches_sql(layers.bronze_order_items(spark, sf001).drop("_ingested_at"), sql, sf001)


@pytest.mark.parametrize("job, sql", [
    (report_jobs.cast_failure_report, layers_sql.CAST_FAILURE_REPORT_SQL),
    (report_jobs.null_counts, layers_sql.NULL_COUNTS_SQL),
    (report_jobs.late_order_list, reports_sql.LATE_ORDER_LIST_SQL),
    (report_jobs.orphan_reviews, reports_sql.ORPHAN_REVIEWS_SQL),
    (report_jobs.review_score_histogram, reports_sql.REVIEW_SCORE_HISTOGRAM_SQL),
    (layers.review_score_by_seller_month, layers_sql.REVIEW_SCORE_BY_SELLER_MONTH_SQL),
    (synthetic.inject_bad_values, synthetic_sql.INJECT_BAD_VALUES_SQL),
])
def test_feed_checks_and_histograms_match_their_sql(spark, sf0001, job, sql):
    assert_matches_sql(job(spark, sf0001), sql, sf0001)
