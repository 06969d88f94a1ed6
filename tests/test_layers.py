"""Silver and gold rules on small hand-built drops, and agreement with the
cross-check SQL on the shared tables."""

import datetime as dt
import os
import threading

import pytest

from scorekit.operators import bronze as bronze_ops
from scorekit.operators import metrics
from scorekit.operators import silver as silver_ops
from scorekit.plans import layers, layers_sql
from frames import assert_matches_sql
from rows import at, item, order, raw, review, seller


def silver_of(spark, orders=(), items=(), reviews=(), sellers=()):
    b = {
        "bronze_orders": bronze_ops.to_bronze(raw(spark, "order_headers", list(orders))),
        "bronze_order_items": bronze_ops.to_bronze(raw(spark, "order_items", list(items))),
        "bronze_order_reviews": bronze_ops.to_bronze(raw(spark, "order_reviews", list(reviews))),
        "bronze_sellers": bronze_ops.to_bronze(raw(spark, "sellers", list(sellers))),
    }
    return layers.silver_from_bronze(b)


def gold_rows(spark, **kw):
    s = silver_of(spark, **kw)
    return layers.gold_from_silver(s).orderBy("seller_id", "month", "seller_state").collect()


def test_bronze_keeps_text_repeats_and_hashes_business_columns(spark):
    rows = [item("O1", price=" 10.00"), item("O1", price=" 10.00")]
    b = bronze_ops.to_bronze(raw(spark, "order_items", rows), dt.datetime(2025, 1, 1))
    got = b.collect()
    assert len(got) == 2 and got[0]["unit_price"] == " 10.00"
    assert got[0]["_row_hash"] == got[1]["_row_hash"]
    assert b.columns[-4:] == ["_source_file", "_landed_at", "_ingested_at", "_row_hash"]
    assert {r["_ingested_at"] for r in got} == {dt.datetime(2025, 1, 1)}


def test_newest_version_wins_even_when_it_lands_first_in_the_feed(spark):
    old = order("O1", status="shipped", landed=at(0), file="a")
    new = order("O1", delivered="2025-01-15 00:00:00", landed=at(5), file="b")
    s = silver_of(spark, orders=[new, old])
    got = s.orders.collect()
    assert len(got) == 1 and got[0]["order_status"] == "delivered"


def test_tied_versions_resolve_the_same_under_any_partitioning(spark):
    a = order("O1", status="shipped", file="a")
    b = order("O1", status="delivered", file="a")
    df = raw(spark, "order_headers", [a, b])
    one = silver_ops.silver_orders(bronze_ops.to_bronze(df.coalesce(1))).collect()[0]
    many = silver_ops.silver_orders(bronze_ops.to_bronze(df.repartition(5))).collect()[0]
    assert one["_row_hash"] == many["_row_hash"] == min(
        r["_row_hash"] for r in bronze_ops.to_bronze(df).collect())


def test_late_flag_rules(spark):
    rows = [
        order("U", delivered=None, status="shipped"),
        order("E", delivered="2025-01-20 00:00:00"),
        order("L", delivered="2025-01-20 00:00:01"),
        order("N", estimate=None, delivered="2025-01-20 00:00:01"),
    ]
    got = {r["order_id"]: r["late"] for r in silver_of(spark, orders=rows).orders.collect()}
    assert got == {"U": False, "E": False, "L": True, "N": None}


def test_undelivered_counts_in_the_denominator(spark):
    rows = [order("U", delivered=None, status="shipped"), order("E", delivered="2025-01-20 00:00:00"),
            order("L", delivered="2025-01-20 00:00:01")]
    (g,) = metrics.late_rate_by_period(silver_of(spark, orders=rows).orders).collect()
    assert (g["orders"], g["late_orders"]) == (3, 1)
    assert g["late_rate"] == pytest.approx(1 / 3)


def test_group_of_only_unknown_lateness_has_null_late_count(spark):
    (g,) = metrics.late_rate_by_period(
        silver_of(spark, orders=[order("N", estimate=None, delivered="2025-01-20 00:00:01")]).orders
    ).collect()
    assert g["orders"] == 1 and g["late_orders"] is None and g["late_rate"] is None


def test_quarantine_is_exact_and_keeps_repeats(spark):
    items = [item("O1", seller="S1"), item("O1", seller="S1"), item("O1", seller="s1"),
             item("O1", seller="S1 "), item("O1", seller=None)]
    s = silver_of(spark, orders=[order("O1")], items=items,
                  sellers=[seller("S1"), seller("S1", state="MEN")])
    assert s.items.count() == 2
    rejects = s.rejects.collect()
    assert len(rejects) == 3
    assert {r["reason"] for r in rejects} == {"seller_id not in master (orphan)"}


def test_bad_price_stays_in_silver_and_only_leaves_revenue(spark):
    items = [item("O1", qty="2", price="10.00"), item("O1", no="2", price="NA")]
    s = silver_of(spark, orders=[order("O1")], items=items, sellers=[seller("S1")])
    assert s.items.count() == 2
    (g,) = layers.gold_from_silver(s).collect()
    assert g["revenue"] == 20.0


def test_revenue_ignores_status_and_freight_and_rounds_half_up_once(spark):
    items = [item("O1", qty="1", price="0.005", freight="3.00"),
             item("O1", no="2", qty="1", price="0.005"), item("O1", no="3", qty="1", price="0.005")]
    s = silver_of(spark, orders=[order("O1", status="shipped", delivered=None)], items=items,
                  sellers=[seller("S1")])
    (g,) = layers.gold_from_silver(s).collect()
    assert g["revenue"] == 0.02


def test_order_with_only_rejected_lines_still_counts_with_null_revenue(spark):
    items = [item("O1", seller="S404"), item("O1", no="2", seller=None)]
    s = silver_of(spark, orders=[order("O1")], items=items, sellers=[seller("S1")])
    assert s.rejects.count() == 2
    (g,) = layers.gold_from_silver(s).collect()
    assert g["orders"] == 1 and g["revenue"] is None


def test_reviews_follow_the_purchase_month_and_repeats_count(spark):
    orders = [order("O1", purchase="2025-01-10 10:00:00")]
    items = [item("O1", price="4.00"), item("O1", price="4.00")]
    reviews = [review("R1", "O1", "1", ts="2025-02-03 00:00:00"),
               review("R2", "O1", "5", ts="2025-02-03 00:00:00"),
               review("R3", "O1", "x"), review("R9", "O404", "5")]
    (g,) = gold_rows(spark, orders=orders, items=items, reviews=reviews, sellers=[seller("S1")])
    assert g["month"] == dt.date(2025, 1, 1)
    assert (g["orders"], g["revenue"], g["avg_review_score"]) == (1, 8.0, 3.0)


def test_line_seller_without_orders_that_month_loses_revenue(spark):
    orders = [order("O1", seller="S1")]
    items = [item("O1", seller="S2", price="7.00")]
    s = silver_of(spark, orders=orders, items=items, sellers=[seller("S1"), seller("S2")])
    (g,) = layers.gold_from_silver(s).collect()
    assert g["seller_id"] == "S1" and g["revenue"] is None


def test_repeated_listing_repeats_gold_rows_and_unknown_seller_has_null_state(spark):
    orders = [order("O1", seller="S1"), order("O2", seller="S9")]
    rows = gold_rows(spark, orders=orders, sellers=[seller("S1", "VR"), seller("S1", " vr")])
    assert [(r["seller_id"], r["seller_state"]) for r in rows] == [
        ("S1", " vr"), ("S1", "VR"), ("S9", None)]


def test_null_seller_group_gets_neither_reviews_nor_revenue(spark):
    orders = [order("O1", seller=None)]
    items = [item("O1", seller="S1")]
    reviews = [review("R1", "O1", "4")]
    (g,) = gold_rows(spark, orders=orders, items=items, reviews=reviews, sellers=[seller("S1")])
    assert g["seller_id"] is None and g["avg_review_score"] is None and g["revenue"] is None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_gold_matches_cross_check_sql(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert_matches_sql(layers.gold_seller_month(spark, root), layers_sql.GOLD_SELLER_MONTH_SQL, root)


def test_silver_matches_cross_check_sql(spark, sf001):
    s = layers.silver_frames(spark, sf001)
    assert_matches_sql(s.orders.select("order_id", "customer_id", "seller_id", "order_status",
                                       "order_purchase_ts", "estimated_delivery_at",
                                       "delivered_at", "late"),
                       layers_sql.SILVER_ORDERS_SQL, sf001)
    assert_matches_sql(s.items.drop("_ingested_at"), layers_sql.SILVER_ITEMS_SQL, sf001)
    assert_matches_sql(s.rejects.drop("_ingested_at"), layers_sql.SILVER_REJECTS_SQL, sf001)


def test_writer_jobs_replace_rather_than_append(spark, sf0001, scratch_dir):
    first = layers.land_bronze(spark, sf0001, scratch_dir).collect()
    second = layers.land_bronze(spark, sf0001, scratch_dir).collect()
    assert first == second
    assert spark.read.parquet(os.path.join(scratch_dir, "bronze_orders")).count() == \
        spark.read.parquet(os.path.join(sf0001, "order_headers.parquet")).count()
    gold = layers.raw_to_gold_run(spark, sf0001, scratch_dir).collect()
    again = layers.raw_to_gold_run(spark, sf0001, scratch_dir).collect()
    assert sorted(gold, key=repr) == sorted(again, key=repr)
    export = os.path.join(scratch_dir, "gold_export")
    assert len([f for f in os.listdir(export) if f.endswith(".csv")]) == 1


def test_revenue_counts_prices_of_any_size_and_precision(spark):
    lines = [item("O1", price="100000000000000000000", qty="2"), item("O2", seller="S2", price="0.0000004", qty="2000000"),
             item("O3", seller="S3", price="10.01", qty="3"), item("O3", no="2", seller="S3", price="0.1")]
    got = gold_rows(spark, orders=[order("O1"), order("O2", seller="S2"), order("O3", seller="S3")], items=lines,
                    sellers=[seller("S1"), seller("S2"), seller("S3")])
    assert {r["seller_id"]: r["revenue"] for r in got} == {"S1": 2e20, "S2": 0.8, "S3": 30.13}


@pytest.mark.parametrize("job, lazy", [
    (layers.bronze_orders, lambda s, r: layers.bronze_frames(s, r)["bronze_orders"]),
    (layers.bronze_order_items, lambda s, r: layers.bronze_frames(s, r)["bronze_order_items"]),
    (layers.bronze_order_reviews, lambda s, r: layers.bronze_frames(s, r)["bronze_order_reviews"]),
    (layers.bronze_sellers, lambda s, r: layers.bronze_frames(s, r)["bronze_sellers"]),
    (layers.silver_orders, lambda s, r: layers.silver_frames(s, r).orders),
    (layers.silver_items, lambda s, r: layers.silver_frames(s, r).items),
    (layers.silver_rejects, lambda s, r: layers.silver_frames(s, r).rejects),
    (layers.silver_reviews, lambda s, r: layers.silver_frames(s, r).reviews),
    (layers.silver_sellers, lambda s, r: layers.silver_frames(s, r).sellers),
])
def test_table_jobs_write_replace_and_log_their_rows(spark, sf0001, scratch_dir, caplog, job, lazy):
    job(spark, sf0001, scratch_dir)
    with caplog.at_level("INFO"):
        written = job(spark, sf0001, scratch_dir)
    expected = lazy(spark, sf0001)
    assert f"wrote {job.__name__}: {expected.count()} rows" in caplog.text
    assert written.columns == expected.columns
    same = [c for c in written.columns if c != "_ingested_at"]
    assert written.count() == expected.count() and written.select(same).exceptAll(expected.select(same)).isEmpty()


def test_layer_tables_that_need_no_other_are_written_at_the_same_time(spark, sf0001, scratch_dir, monkeypatch):
    together, write = threading.Barrier(4, timeout=60), layers.write_table

    def write_when_all_are_there(df, root, name, **options):
        if name.startswith("bronze_"):
            together.wait()
        return write(df, root, name, **options)

    monkeypatch.setattr(layers, "write_table", write_when_all_are_there)
    assert sum(row["rows"] for row in layers.land_bronze(spark, sf0001, scratch_dir).collect()) > 0
