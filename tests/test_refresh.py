"""Refresh runs of the served summary: what each run reads, merges and logs."""

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq

from frames import assert_matches_sql
from scorekit.plans import serving as jobs
from scorekit.plans import serving_sql
from scorekit.schemas import SERVING_SCHEMA
from scorekit.sources.tables import committed_versions, latest_version
from scorekit.streaming import landing, refresh

COLUMNS = [c.split()[0] for c in jobs.EXPORTS_SCHEMA.split(", ")]


def stage(folder, name, hour, lines, minute=30):
    """One made-up staged file; ``lines`` are (seller, orders, state)."""
    os.makedirs(folder, exist_ok=True)
    time = dt.datetime(2025, 6, 1, hour, minute, tzinfo=dt.timezone.utc)
    rows = [(name, time, i, seller, state, "2025-01-01", str(orders), "1.00", "0", "0.0", "") for i, (seller, orders, state) in enumerate(lines, 1)]
    kinds = {"file_modified_at": pa.timestamp("us", "UTC"), "row_no": pa.int32()}
    pq.write_table(pa.table({c: pa.array([r[i] for r in rows], kinds.get(c, pa.string())) for i, c in enumerate(COLUMNS)}),
                   os.path.join(folder, f"{name}.parquet"))


def run(spark, scratch_dir):
    initial = spark.createDataFrame([("S0", "VR", dt.date(2025, 1, 1), 7, None, 0, 0.0, None)], SERVING_SCHEMA)
    log = jobs.refresh_hourly(spark, os.path.join(scratch_dir, "staged"), initial, os.path.join(scratch_dir, "out"), glob="*")
    return [(r["refreshed_at"].hour, *tuple(r)[1:6]) for r in log.orderBy("refreshed_at").collect()]


def orders(spark, scratch_dir):
    return {r["seller_id"]: (r["orders"], r["seller_state"]) for r in refresh.current_summary(spark, os.path.join(scratch_dir, "out")).collect()}


def test_hourly_runs_take_each_line_once(spark, scratch_dir):
    staged, out = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "out")
    stage(staged, "a", 8, [("S0", 7, "AB"), ("S1", 1, "VR"), ("S1", 2, "VR")])
    stage(staged, "b", 10, [("S1", 3, "AB")], minute=0)
    first = run(spark, scratch_dir)
    # The summary has no revenue for S0, so the same orders with revenue are an update.
    assert first == [(9, 1, 3, 1, 1, 0), (10, 1, 1, 0, 1, 0)]
    assert run(spark, scratch_dir) == first
    # Staged late: lines older than those merged take part in the next run but don't win; a copy of a file adds nothing.
    stage(staged, "c", 9, [("S1", 9, "VR"), ("S2", 4, "VR")], minute=10)
    table = pq.read_table(os.path.join(staged, "a.parquet"))
    pq.write_table(table, os.path.join(staged, "a-again.parquet"))
    assert run(spark, scratch_dir) == [*first, (11, 1, 2, 1, 0, 1)]
    assert orders(spark, scratch_dir) == {"S0": (7, "VR"), "S1": (3, "VR"), "S2": (4, "VR")}
    # A run without changes is logged and publishes nothing.
    version = latest_version(spark, os.path.join(out, "summary"))
    stage(staged, "d", 14, [("S2", 4, "AB")])
    assert run(spark, scratch_dir)[-1] == (15, 1, 1, 0, 0, 1)
    assert latest_version(spark, os.path.join(out, "summary")) == version


def test_due_runs_are_made_up_for_together(spark, scratch_dir):
    staged, out = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "out")
    for hour, lines in {3: [("S1", 1, "VR")], 5: [("S1", 2, "AB"), ("S0", 8, "AB")], 6: [("S1", 2, "AB")], 9: [("S2", 5, "AB"), ("S1", 1, "AB")]}.items():
        stage(staged, f"f{hour}", hour, lines)
    assert run(spark, scratch_dir) == [(4, 1, 1, 1, 0, 0), (6, 1, 2, 0, 2, 0), (7, 1, 1, 0, 0, 1), (10, 1, 2, 1, 1, 0)]
    last = refresh.last_run(spark, out)
    assert committed_versions(spark, os.path.join(out, "runs")) == [last]
    # The summary is whole as each of the runs left it.
    left = {back: {r["seller_id"]: (r["orders"], r["seller_state"]) for r in refresh.summary_after(spark, out, last - back).collect()}
            for back in (7, 6, 4, 3, 0)}
    assert left == {7: {"S0": (7, "VR")}, 6: {"S0": (7, "VR"), "S1": (1, "VR")}, 4: {"S0": (8, "VR"), "S1": (2, "VR")},
                    3: {"S0": (8, "VR"), "S1": (2, "VR")}, 0: {"S0": (8, "VR"), "S1": (1, "VR"), "S2": (5, "AB")}}
    assert orders(spark, scratch_dir) == left[0]


def test_a_run_stopped_before_its_log_is_done_again(spark, scratch_dir):
    staged, out = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "out")
    stage(staged, "a", 8, [("S1", 1, "VR")])
    first = run(spark, scratch_dir)
    stage(staged, "b", 9, [("S1", 2, "VR"), ("S2", 2, "VR")])
    done = run(spark, scratch_dir)
    unfinished = os.path.join(out, "runs", f"v={refresh.last_run(spark, out)}")
    for name in os.listdir(unfinished):  # as a stop between the summary and the log leaves it
        os.remove(os.path.join(unfinished, name))
    assert refresh.last_run(spark, out) % 24 == first[0][0]
    assert run(spark, scratch_dir) == done == [*first, (10, 1, 2, 1, 1, 0)]
    assert orders(spark, scratch_dir) == {"S0": (7, "VR"), "S1": (2, "VR"), "S2": (2, "VR")}


def test_a_refresh_reads_only_new_batches(spark, scratch_dir):
    staged, out = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "out")
    empty = spark.createDataFrame([], SERVING_SCHEMA)
    stage(staged, "a", 8, [("S1", 1, "VR")])
    jobs.refresh_summary(spark, staged, empty, out, glob="*")
    start = refresh.last_run(spark, out)
    stage(staged, "b", 9, [("S2", 1, "VR")])
    landing.load_serving_once(spark, staged, os.path.join(out, "serving"), jobs.EXPORTS_SCHEMA)  # then the job stops
    new = landing.landed(spark, os.path.join(out, "serving"), since=start)
    assert [r["seller_id"] for r in new.collect()] == ["S2"]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^]]*batch#\d+ >= {start}\)", plan)
    summary = jobs.refresh_summary(spark, staged, empty, out, glob="*")
    assert {r["seller_id"] for r in summary.collect()} == {"S1", "S2"}


def test_hourly_refreshes_match_cross_check_sql(spark, sf001, scratch_dir):
    log = jobs.scheduled_summary_refresh(spark, sf001, scratch_dir)
    assert_matches_sql(log, serving_sql.SCHEDULED_SUMMARY_REFRESH_SQL, sf001)
    assert_matches_sql(refresh.current_summary(spark, scratch_dir), serving_sql.SUMMARY_REFRESH_BY_FILE_SQL, sf001)
