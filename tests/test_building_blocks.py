"""Generic building blocks: typing, snapshot diffs, counts, reconciliation,
staged CSV loads and layout validation."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from scorekit.operators import quality, serving, silver
from scorekit.plans import layers
from scorekit.plans import reports as report_jobs
from scorekit.plans import serving as serving_jobs
from scorekit.sources import csv as csv_io

SUMMARY = ("seller_id string, seller_state string, month date, orders bigint, "
           "revenue decimal(12,2), late_orders bigint, late_rate double, avg_review_score double")


def test_safe_cast_types_in_place_and_keeps_bad_rows(spark):
    df = spark.createDataFrame([("1", " 2.50", "2025-01-02T03:04Z", "2025-01-31", "keep"),
                                ("x", "NaN", "N/A", "2025-02-30", "keep")],
                               "n string, p string, t string, d string, other string")
    got = silver.safe_cast(df, {"n": "int", "p": "double", "t": "timestamp", "d": "date"}).collect()
    assert got[0]["n"] == 1 and got[0]["p"] == 2.5 and got[0]["d"] == dt.date(2025, 1, 31)
    assert got[0]["t"] == dt.datetime(2025, 1, 2, 3, 4)
    assert (got[1]["n"], got[1]["p"], got[1]["t"], got[1]["d"], got[1]["other"]) == (
        None, None, None, None, "keep")


def test_table_changes_tag_inserts_updates_and_deletes(spark):
    m = dt.date(2025, 1, 1)
    before = spark.createDataFrame([("S1", "VR", m, 1, None, 0, 0.0, None),
                                    ("S2", "VR", m, 2, None, 0, 0.0, None),
                                    ("S3", "VR", m, 3, None, 0, 0.0, None)], SUMMARY)
    after = spark.createDataFrame([("S1", "MEN", m, 1, None, 0, 0.0, None),
                                   ("S2", "VR", m, 5, None, 0, 0.0, None),
                                   ("S4", "VR", m, 4, None, 0, 0.0, None)], SUMMARY)
    got = {r["seller_id"]: (r["change"], r["orders"])
           for r in serving.table_changes(after, before).collect()}
    assert got == {"S2": ("update", 5), "S3": ("delete", 3), "S4": ("insert", 4)}


def test_row_counts_and_reconcile_with_tolerance(spark):
    a = spark.createDataFrame([(1.005,), (2.0,)], "v double")
    b = spark.createDataFrame([(3.0,)], "v double")
    got = {r["table_name"]: r["rows"] for r in quality.row_counts({"a": a, "b": b}).collect()}
    assert got == {"a": 2, "b": 1}
    (r,) = quality.reconcile(a, F.col("v"), b, F.col("v"), tolerance=0.01).collect()
    assert r["difference"] == pytest.approx(0.005) and r["within_tolerance"]


def test_exported_csv_loads_back_strictly_by_position(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    exported = serving_jobs.export_gold_csv(spark, sf0001, out).collect()
    loaded = csv_io.read_serving_csv(spark, out).collect()
    assert len(loaded) == len(exported)
    assert sorted(r["row_no"] for r in loaded) == list(range(1, len(loaded) + 1))
    strip = sorted((tuple(r)[:8] for r in loaded), key=repr)
    assert strip == sorted((tuple(r) for r in exported), key=repr)
    assert all(isinstance(r["revenue"], (decimal.Decimal, type(None))) for r in loaded)


def test_staged_csv_with_a_bad_field_loads_nothing(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "staged")
    os.makedirs(folder)
    # A made-up staged file whose second line carries an impossible month.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("seller_id,seller_state,month,orders,revenue,late_orders,late_rate,avg_review_score\n"
                'S1,VR,2025-01-01,3,10.00,NULL,,"4.5"\n'
                "S2,VR,2025-13-01,3,10.00,1,0.3,4\n")
    with pytest.raises(serving.LoadError):
        csv_io.read_serving_csv(spark, folder)


def test_landing_stops_when_a_raw_layout_is_wrong(spark, sf0001, scratch_dir):
    raw_dir = os.path.join(scratch_dir, "raw")
    for name in ("sellers", "order_headers", "order_items", "order_reviews"):
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "order_items":
            df = df.withColumnRenamed("unit_price", "price")
        df.write.parquet(os.path.join(raw_dir, f"{name}.parquet"))
    report = {r["dataset"]: r for r in report_jobs.raw_schema_validation(spark, raw_dir).collect()}
    assert (report["order_items"]["missing"], report["order_items"]["extra"]) == ("unit_price", "price")
    assert not report["order_items"]["valid"] and report["sellers"]["valid"]
    with pytest.raises(ValueError, match="order_items"):
        layers.land_bronze(spark, raw_dir, os.path.join(scratch_dir, "out"))
    assert not os.path.exists(os.path.join(scratch_dir, "out", "bronze_orders"))
