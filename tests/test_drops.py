"""CSV drops, defects traced to drop files, and the payments that late drops correct."""

import datetime as dt
import os

import pytest

from frames import assert_matches_sql, assert_same_rows, spark_rows
from rows import at, item, order, raw, seller
from scorekit.operators import bronze as bronze_ops
from scorekit.operators import ledger
from scorekit.operators.silver import type_items
from scorekit.plans import layers, layers_sql, reports, reports_sql
from scorekit.sources.csv import read_csv_by_name, read_drop


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_each_file_names_its_own_fields(spark, scratch_dir):
    write(scratch_dir, "a.csv", 'x,y\n1, two \n"a\n""b""",\n"",\n')
    write(scratch_dir, "b.csv", "y,x\n2,1\nx,y\n")
    write(scratch_dir, "none.csv", "x,y\n")
    rows = read_csv_by_name(spark, scratch_dir, ["x", "y"]).collect()
    found = sorted(((os.path.basename(r["file_name"]), r["x"], r["y"]) for r in rows), key=repr)
    assert found == sorted([("a.csv", "1", " two "), ("a.csv", 'a\n"b"', None), ("a.csv", None, None), ("b.csv", "1", "2"),
                            ("b.csv", "y", "x")], key=repr)
    write(scratch_dir, "c.csv", "x,z\n1,2\n")
    with pytest.raises(Exception, match="expected the columns x, y"):
        read_csv_by_name(spark, scratch_dir, ["x", "y"]).collect()


def test_files_without_a_landing_time_landed_when_they_changed(spark, scratch_dir):
    write(os.path.join(scratch_dir, "sellers"), "s.csv", "seller_city,seller_id,seller_state\nHub,S1,VR\n")
    changed = dt.datetime(2025, 2, 3, 4, 5, 6)
    os.utime(os.path.join(scratch_dir, "sellers", "s.csv"), (changed.replace(tzinfo=dt.timezone.utc).timestamp(),) * 2)
    row = bronze_ops.to_bronze(read_drop(spark, scratch_dir, "sellers")).first()
    assert tuple(row)[:3] == ("S1", "VR", "Hub")
    assert row["_source_file"].endswith("/sellers/s.csv") and row["_landed_at"] == changed


def test_the_scorecards_of_two_folders_stay_apart(spark, sf0001, sf001):
    built = [(folder, layers.build_gold_scorecard(spark, folder)) for folder in (sf0001, sf001)]
    for folder, gold in built:
        assert_matches_sql(gold, layers_sql.GOLD_SELLER_MONTH_SQL, folder)


@pytest.mark.parametrize("name", ["drop_file_defects", "monthly_payment_ledger"])
def test_jobs_match_cross_check_sql(spark, sf0001, name):
    assert_matches_sql(getattr(reports, name)(spark, sf0001), getattr(reports_sql, f"{name.upper()}_SQL"), sf0001)


def test_payments_follow_revised_orders_and_late_sellers(spark):
    day = dt.datetime
    orders = [order("O1", purchase="2025-01-10 10:00:00", landed=day(2025, 1, 11)),
              order("O1", purchase="2025-02-10 10:00:00", landed=day(2025, 3, 1)),
              order("O2", purchase="2025-01-12 10:00:00", landed=day(2025, 1, 13))]
    items = [item("O1", price="10.00", landed=day(2025, 1, 11)), item("O2", seller="S2", price="5.00", landed=day(2025, 1, 13)),
             item("O2", price="1.00", landed=day(2025, 2, 1))]
    sellers = [seller("S1", landed=at(-90)), seller("S2", landed=day(2025, 3, 20))]
    bronze = [bronze_ops.to_bronze(raw(spark, name, rows)) for name, rows in
              (("order_items", items), ("sellers", sellers), ("order_headers", orders))]
    booked = ledger.payment_ledger(type_items(bronze[0]), *bronze[1:])
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert_same_rows(spark_rows(booked)[1], [
        (dt.date(2025, 2, 1), "S1", january, 0.0, 10.0, 10.0, False),
        (dt.date(2025, 3, 1), "S1", january, 10.0, 11.0, 1.0, True),
        (dt.date(2025, 4, 1), "S1", january, 11.0, 1.0, -10.0, True),
        (dt.date(2025, 4, 1), "S1", february, 0.0, 10.0, 10.0, True),
        (dt.date(2025, 4, 1), "S2", january, 0.0, 5.0, 5.0, True)])
