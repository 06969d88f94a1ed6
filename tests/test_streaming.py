"""Streaming jobs over drop files that arrive across several runs."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from frames import assert_same_rows
from rows import RAW_SCHEMAS, at, item, order
from scorekit.operators import bronze as bronze_ops
from scorekit.operators import silver as silver_ops
from scorekit.plans.serving import EXPORTS_SCHEMA, ORDER_HEADERS_SCHEMA, ORDER_ITEMS_SCHEMA
from scorekit.streaming import landing, late_counts, versions


def drop(folder, name, columns, rows):
    """Write one drop file the way an upstream system would deliver it."""
    os.makedirs(folder, exist_ok=True)
    data = {c: [r[i] for r in rows] for i, c in enumerate(columns)}
    fields = []
    for c in columns:
        if c in ("landed_at", "file_modified_at"):
            fields.append(pa.field(c, pa.timestamp("us", tz="UTC")))
        elif c == "row_no":
            fields.append(pa.field(c, pa.int32()))
        else:
            fields.append(pa.field(c, pa.string()))
    table = pa.table(data, schema=pa.schema(fields))
    pq.write_table(table, os.path.join(folder, name))


def utc(t):
    return t.replace(tzinfo=dt.timezone.utc)


ITEM_COLS = [f.split()[0] for f in RAW_SCHEMAS["order_items"].split(", ")]
ORDER_COLS = [f.split()[0] for f in RAW_SCHEMAS["order_headers"].split(", ")]


def test_each_drop_lands_once_across_reruns(spark, scratch_dir):
    drops, target = os.path.join(scratch_dir, "drops"), os.path.join(scratch_dir, "bronze")
    first = [item("O1", file="a", landed=utc(at(0))), item("O1", file="a", landed=utc(at(0)))]
    drop(drops, "a.parquet", ITEM_COLS, first)
    landing.land_files_once(spark, drops, target, ORDER_ITEMS_SCHEMA)
    assert spark.read.parquet(target).count() == 2
    landing.land_files_once(spark, drops, target, ORDER_ITEMS_SCHEMA)
    assert spark.read.parquet(target).count() == 2
    drop(drops, "b.parquet", ITEM_COLS, [item("O2", file="b", landed=utc(at(1)))])
    landing.land_files_once(spark, drops, target, ORDER_ITEMS_SCHEMA)
    got = spark.read.parquet(target).drop("_ingested_at", "batch")
    expected = bronze_ops.to_bronze(spark.createDataFrame(
        [r[:-1] + (r[-1].replace(tzinfo=None),) for r in first + [item("O2", file="b", landed=at(1))]],
        RAW_SCHEMAS["order_items"])).drop("_ingested_at")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_a_drop_in_several_files_and_batches_lands_whole(spark, scratch_dir):
    table, target = os.path.join(scratch_dir, "order_items.parquet"), os.path.join(scratch_dir, "bronze")
    for part in range(3):
        drop(table, f"part-{part}.parquet", ITEM_COLS, [item(f"O{part}", file="a", landed=utc(at(0)))] * 2)
    land = lambda: landing.land_files_once(spark, scratch_dir, target, ORDER_ITEMS_SCHEMA, "order_items*.parquet", max_files=1)
    land()
    assert landing.landed(spark, target).count() == 6
    drop(table, "part-3.parquet", ITEM_COLS, [item("O3", file="a", landed=utc(at(0)))])
    drop(scratch_dir, "order_items-2.parquet", ITEM_COLS, [item("O4", file="b", landed=utc(at(1)))])
    land()
    assert landing.landed(spark, target).groupBy("order_id").count().count() == 5
    assert landing.landed(spark, target).count() == 8


def test_replayed_batch_adds_nothing_twice(spark, scratch_dir):
    drops, target = os.path.join(scratch_dir, "drops"), os.path.join(scratch_dir, "bronze")
    drop(drops, "a.parquet", ITEM_COLS, [item("O1", file="a", landed=utc(at(0)))])
    landing.land_files_once(spark, drops, target, ORDER_ITEMS_SCHEMA)
    # A restart whose progress was lost replays the same drop.
    landing.land_files_once(spark, drops, target, ORDER_ITEMS_SCHEMA,
                            checkpoint=os.path.join(scratch_dir, "fresh-progress"))
    assert spark.read.parquet(target).count() == 1


def test_newest_version_survives_an_older_version_arriving_late(spark, scratch_dir):
    drops, state = os.path.join(scratch_dir, "drops"), os.path.join(scratch_dir, "state")
    newer = order("O1", delivered="2025-01-25 00:00:00", file="b", landed=utc(at(10)))
    late_one = order("O2", delivered="2025-01-25 00:00:00", file="b", landed=utc(at(10)))
    older = order("O1", status="shipped", delivered=None, file="a", landed=utc(at(1)))
    drop(drops, "b.parquet", ORDER_COLS, [newer, late_one])
    versions.maintain_newest_orders(spark, drops, state, ORDER_HEADERS_SCHEMA)
    drop(drops, "a.parquet", ORDER_COLS, [older])
    revision = order("O2", delivered="2025-01-15 00:00:00", file="c", landed=utc(at(20)))
    drop(drops, "c.parquet", ORDER_COLS, [revision])
    versions.maintain_newest_orders(spark, drops, state, ORDER_HEADERS_SCHEMA)
    got = {r["order_id"]: r for r in versions.newest_orders(spark, state).collect()}
    assert got["O1"]["order_status"] == "delivered" and got["O1"]["late"] is True
    assert got["O2"]["late"] is False
    all_rows = spark.createDataFrame(
        [r[:-1] + (r[-1].replace(tzinfo=None),) for r in (newer, late_one, older, revision)],
        RAW_SCHEMAS["order_headers"])
    batch = silver_ops.silver_orders(bronze_ops.to_bronze(all_rows))
    assert_same_rows([tuple(r) for r in versions.newest_orders(spark, state).drop("_ingested_at").collect()],
                     [tuple(r) for r in batch.drop("_ingested_at").collect()])


def test_running_late_counts_withdraw_revised_orders(spark, scratch_dir):
    drops, counts = os.path.join(scratch_dir, "drops"), os.path.join(scratch_dir, "counts")
    first = [order("O1", delivered="2025-01-25 00:00:00", file="a", landed=utc(at(1))),
             order("O2", delivered="2025-01-25 08:00:00", file="a", landed=utc(at(1))),
             order("O3", seller="S2", delivered="2025-01-26 00:00:00", file="a", landed=utc(at(1)))]
    drop(drops, "a.parquet", ORDER_COLS, first)
    late_counts.maintain_late_counts(spark, drops, counts, ORDER_HEADERS_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in late_counts.late_counts(spark, counts).collect()}
    assert got == {("S1", dt.date(2025, 1, 25)): 2, ("S2", dt.date(2025, 1, 26)): 1}
    # O1 is revised to on time; an older O3 version arrives late and must not win;
    # O4 arrives late by landing but is the only version.
    later = [order("O1", delivered="2025-01-19 00:00:00", file="b", landed=utc(at(5))),
             order("O3", seller="S2", delivered=None, status="shipped", file="b", landed=utc(at(0))),
             order("O4", seller="S2", delivered="2025-01-26 09:00:00", file="b", landed=utc(at(5)))]
    drop(drops, "b.parquet", ORDER_COLS, later)
    late_counts.maintain_late_counts(spark, drops, counts, ORDER_HEADERS_SCHEMA)
    late_counts.maintain_late_counts(spark, drops, counts, ORDER_HEADERS_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in late_counts.late_counts(spark, counts).collect()}
    assert got == {("S1", dt.date(2025, 1, 25)): 1, ("S2", dt.date(2025, 1, 26)): 2}
    all_rows = spark.createDataFrame([r[:-1] + (r[-1].replace(tzinfo=None),) for r in first + later],
                                     RAW_SCHEMAS["order_headers"])
    batch = silver_ops.silver_orders(bronze_ops.to_bronze(all_rows))
    expected = (batch.where("late").groupBy("seller_id", F.to_date("delivered_at").alias("d"))
                .count().collect())
    assert_same_rows([(k[0], k[1], v) for k, v in got.items()], [tuple(r) for r in expected])


def test_twice_staged_export_loads_once(spark, scratch_dir):
    drops, target = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "serving")
    cols = [f.split()[0] for f in EXPORTS_SCHEMA.split(", ")]
    t = utc(dt.datetime(2025, 6, 1))
    lines = [("e1", t, 1, "S1", "VR", "2025-01-01", "3", "10.00", "1", "0.33", "4.5"),
             ("e1", t, 2, "S2", "VR", "2025-01-01", "1", "", "NULL", "", "")]
    drop(drops, "e1.parquet", cols, lines + lines)
    landing.load_serving_once(spark, drops, target, EXPORTS_SCHEMA)
    drop(drops, "e1-again.parquet", cols, lines)
    landing.load_serving_once(spark, drops, target, EXPORTS_SCHEMA)
    got = spark.read.parquet(target)
    assert got.count() == 2
    assert got.where("seller_id = 'S2'").first()["revenue"] is None


def test_order_state_survives_a_stop_in_the_middle_of_a_batch(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")

    def versions_of(*rows):
        return bronze_ops.to_bronze(spark.createDataFrame(list(rows), RAW_SCHEMAS["order_headers"]))

    versions.add_versions(spark, state, versions_of(order("O1", status="shipped"), order("O2")), 0, merge_every=2)
    second = versions_of(order("O1", landed=at(3), file="b"), order("O3", file="b"))
    versions.add_versions(spark, state, second, 1, merge_every=2)
    # A stopped batch leaves its folders unfinished: no rows of its own, no committed snapshot.
    for folder in ("batches/batch=1", "merged/v=1"):
        for name in os.listdir(os.path.join(state, folder)):
            if not name.endswith(".parquet") or folder.startswith("merged"):
                os.remove(os.path.join(state, folder, name))
    assert versions.newest_versions(spark, state, before=1).count() == 2
    versions.add_versions(spark, state, second, 1, merge_every=2)
    versions.add_versions(spark, state, versions_of(order("O2", status="shipped", landed=at(-5))), 2, merge_every=2)
    got = {r["order_id"]: r["order_status"] for r in versions.newest_orders(spark, state).collect()}
    assert got == {"O1": "delivered", "O2": "delivered", "O3": "delivered"}
    assert os.path.exists(os.path.join(state, "merged/v=1/_SUCCESS"))


def test_summary_refresh_over_successive_staged_files(spark, scratch_dir):
    from scorekit.plans.serving import refresh_summary
    staged, out = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "serving")
    cols = [f.split()[0] for f in EXPORTS_SCHEMA.split(", ")]
    empty = spark.createDataFrame([], "seller_id string, seller_state string, month date, "
                                      "orders bigint, revenue decimal(12,2), late_orders bigint, "
                                      "late_rate double, avg_review_score double")
    t1 = utc(dt.datetime(2025, 6, 1))
    first = [("e1", t1, 1, "S1", "VR", "2025-01-01", "3", "10.00", "1", "0.33", "4.5"),
             ("e1", t1, 2, "S2", "MEN", "2025-01-01", "1", "", "NULL", "", "")]
    drop(staged, "e1.parquet", cols, first)
    got = {r["seller_id"]: r for r in refresh_summary(spark, staged, empty, out, glob="*").collect()}
    assert set(got) == {"S1", "S2"} and got["S2"]["revenue"] is None
    versions_before = sorted(os.listdir(os.path.join(out, "summary")))
    again = refresh_summary(spark, staged, empty, out, glob="*").collect()
    assert sorted(os.listdir(os.path.join(out, "summary"))) == versions_before
    assert len(again) == 2
    t2 = utc(dt.datetime(2025, 7, 1))
    drop(staged, "e2.parquet", cols, [("e2", t2, 1, "S1", "OSK", "2025-01-01", "4", "12.00", "2", "0.5", "3.0")])
    got = {r["seller_id"]: r for r in refresh_summary(spark, staged, empty, out, glob="*").collect()}
    assert len(got) == 2
    assert (got["S1"]["orders"], got["S1"]["seller_state"]) == (4, "VR")
    assert spark.read.parquet(os.path.join(out, "serving")).count() == 3


def test_exported_scorecard_loads_into_serving_once(spark, sf0001, scratch_dir):
    from scorekit.plans.serving import export_gold_csv
    export, target = os.path.join(scratch_dir, "export"), os.path.join(scratch_dir, "serving")
    exported = export_gold_csv(spark, sf0001, export)
    for _ in range(2):
        landing.load_exports_once(spark, export, target)
        loaded = landing.landed(spark, target)
        assert loaded.count() == exported.count() == loaded.select("file_name", "row_no").distinct().count()
    assert loaded.select(exported.columns).exceptAll(exported).isEmpty()
