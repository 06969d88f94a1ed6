"""Incremental scorecard refresh equals a full rebuild after every arrival."""

from frames import assert_same_rows
from rows import at, item, order, raw, review, seller
from scorekit.operators import bronze as bronze_ops
from scorekit.plans import incremental as incremental_jobs
from scorekit.plans.layers import gold_from_silver, silver_from_bronze
from scorekit.sources.tables import read_latest


def full_gold(spark, batches):
    merged = {}
    for batch in batches:
        for name, rows in batch.items():
            merged.setdefault(name, []).extend(rows)
    b = {f"bronze_{n}": bronze_ops.to_bronze(raw(spark, src, merged.get(src, [])))
         for n, src in (("orders", "order_headers"), ("order_items", "order_items"),
                        ("order_reviews", "order_reviews"), ("sellers", "sellers"))}
    return gold_from_silver(silver_from_bronze(b))


def test_each_arrival_recomputes_only_what_it_touches(spark, scratch_dir):
    batches = [
        {"sellers": [seller("S1", "VR")],
         "order_headers": [order("O1", seller="S1", status="shipped", landed=at(0)),
                           order("O2", seller="S2", purchase="2025-02-03 10:00:00", landed=at(0))],
         "order_items": [item("O1", seller="S1", price="10.00"), item("O2", seller="S2", price="5.00"),
                         item("O3", seller="S1", price="2.00")],
         "order_reviews": [review("R1", "O1", "5")]},
        # A new version moves O1 to February, O3 finally arrives, S2 gets listed,
        # a second listing of S1 appears and a review lands for O2.
        {"sellers": [seller("S2", "MEN", landed=at(2)), seller("S1", "OSK", landed=at(2))],
         "order_headers": [order("O1", seller="S1", purchase="2025-02-01 00:00:00",
                                 delivered="2025-02-20 00:00:00", landed=at(2)),
                           order("O3", seller=None, landed=at(2))],
         "order_reviews": [review("R2", "O2", "2", landed=at(2))]},
        {"order_items": [item("O1", no="2", seller="S2", price="1.00", landed=at(3))]},
    ]
    empty = {"sellers": [], "order_headers": [], "order_items": [], "order_reviews": []}
    for i, batch in enumerate(batches):
        arrived = {n: raw(spark, n, {**empty, **batch}[n]) for n in empty}
        incremental_jobs.apply_arrival(spark, scratch_dir, arrived)
        got = read_latest(spark, f"{scratch_dir}/gold")
        expected = full_gold(spark, batches[: i + 1])
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_rerunning_an_arrival_changes_nothing(spark, scratch_dir):
    empty = {"sellers": [], "order_headers": [], "order_items": [], "order_reviews": []}
    batch = {"sellers": [seller("S1")], "order_headers": [order("O1")],
             "order_items": [item("O1"), item("O1")], "order_reviews": [review("R1", "O1", "4")]}
    arrived = {n: raw(spark, n, {**empty, **batch}[n]) for n in empty}
    incremental_jobs.apply_arrival(spark, scratch_dir, arrived)
    first = sorted(read_latest(spark, f"{scratch_dir}/gold").collect(), key=repr)
    incremental_jobs.apply_arrival(spark, scratch_dir, arrived)
    again = sorted(read_latest(spark, f"{scratch_dir}/gold").collect(), key=repr)
    assert first == again and first[0]["revenue"] == 20.0


def test_a_drop_that_arrives_in_two_parts_counts_whole(spark, scratch_dir):
    first = {"sellers": [seller("S1")], "order_headers": [order("O1")], "order_items": [item("O1", price="10.00")], "order_reviews": []}
    second = {"sellers": [], "order_headers": [], "order_items": [item("O1", no="2", price="5.00")], "order_reviews": []}
    for rows in (first, second, second, second):
        incremental_jobs.apply_arrival(spark, scratch_dir, {n: raw(spark, n, rows[n]) for n in rows})
    got = read_latest(spark, f"{scratch_dir}/gold").collect()
    expected = full_gold(spark, [first, second]).collect()
    assert got == expected


def test_a_small_arrival_reads_only_its_orders_buckets(spark, scratch_dir):
    orders = [order(f"O{i}", seller=f"S{i % 3}") for i in range(400)]
    items = [item(f"O{i}", seller=f"S{i % 3}", price=f"{i}.00") for i in range(400)]
    first = {"sellers": [seller("S1"), seller("S2")], "order_headers": orders, "order_items": items, "order_reviews": []}
    # One order moves to another seller and month.
    second = {"sellers": [], "order_headers": [order("O7", seller="S2", purchase="2025-02-10 10:00:00", landed=at(9))],
              "order_items": [], "order_reviews": []}
    for rows in (first, second):
        incremental_jobs.apply_arrival(spark, scratch_dir, {n: raw(spark, n, rows[n]) for n in rows})
    (number,) = read_latest(spark, f"{scratch_dir}/arrivals").first()["buckets"]
    held = incremental_jobs.history(spark, scratch_dir, "bronze_order_items", [number], upto=1)
    assert 0 < held.count() < 400 / 16
    assert "bucket" in held._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1].split("PushedFilters")[0]
    got = read_latest(spark, f"{scratch_dir}/gold").collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in full_gold(spark, [first, second]).collect()])


def test_a_landing_period_is_read_without_the_others(spark):
    raws = {"sellers": raw(spark, "sellers", [seller("S1")]),
            "order_headers": raw(spark, "order_headers", [order("O1", landed=at(0)), order("O2", landed=at(400)), order("O2", landed=at(400))])}
    first, last = incremental_jobs.split_by_landing(spark, raws, months=12)
    assert [row["order_id"] for row in first["order_headers"].collect()] == ["O1"]
    assert [row["order_id"] for row in last["order_headers"].collect()] == ["O2", "O2"] and last["sellers"].count() == 0
    plan = last["order_headers"]._jdf.queryExecution().executedPlan().toString()
    assert "_period" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
