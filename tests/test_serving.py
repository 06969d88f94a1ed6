"""Serving: conform, strict loads, upserts, replays and change feeds.

Replay and change feed are checked against plain-Python versions that apply
files one at a time."""

import datetime as dt
import decimal
import os

import pytest

from frames import assert_matches_sql, assert_same_rows
from scorekit.operators import serving
from scorekit.plans import serving as serving_jobs
from scorekit.plans import serving_sql

SUMMARY = ("seller_id string, seller_state string, month date, orders bigint, "
           "revenue decimal(12,2), late_orders bigint, late_rate double, avg_review_score double")
LINES = ("file_name string, file_modified_at timestamp, row_no int, seller_id string, "
         "seller_state string, month string, orders string, revenue string, late_orders string, "
         "late_rate string, avg_review_score string")
T = dt.datetime(2025, 6, 1)


def line(file, minutes, row, seller, month, orders="5", revenue="10.00", state="VR",
         late="1", rate="0.2", score="4.0"):
    return (file, T + dt.timedelta(minutes=minutes), row, seller, state, month, orders, revenue,
            late, rate, score)


def test_conform_orders_types_and_rounds_half_up(spark):
    df = spark.createDataFrame([(2.0, "S1", 0.5, "VR", dt.date(2025, 1, 1), 3, 1234.565, 1)],
                               "avg_review_score double, seller_id string, late_rate double, "
                               "seller_state string, month date, orders int, revenue double, "
                               "late_orders int")
    once = serving.conform(df)
    assert once.columns == ["seller_id", "seller_state", "month", "orders", "revenue",
                            "late_orders", "late_rate", "avg_review_score"]
    assert once.collect()[0]["revenue"] == decimal.Decimal("1234.57")
    assert serving.conform(once).collect() == once.collect()


def test_conform_fails_when_revenue_does_not_fit(spark):
    df = spark.createDataFrame([("S1", None, dt.date(2025, 1, 1), 1, 1e12, None, None, None)],
                               "seller_id string, seller_state string, month date, orders bigint, "
                               "revenue double, late_orders bigint, late_rate double, "
                               "avg_review_score double")
    with pytest.raises(Exception):
        serving.conform(df).collect()


def test_strict_load_reads_null_tokens_and_fails_on_a_bad_field(spark):
    good = [line("f1", 0, 1, "S1", "2025-01-01", revenue="", late="NULL", rate="", score="NULL")]
    (row,) = serving.load_lines_strict(spark.createDataFrame(good, LINES)).collect()
    assert row["revenue"] is None and row["late_orders"] is None and row["month"] == dt.date(2025, 1, 1)
    bad = good + [line("f2", 1, 1, "S1", "2025-01-01", orders="5.5")]
    with pytest.raises(serving.LoadError):
        serving.load_lines_strict(spark.createDataFrame(bad, LINES))


def test_upsert_keeps_state_overwrites_with_nulls_and_inserts(spark):
    target = spark.createDataFrame([("S1", "VR", dt.date(2025, 1, 1), 5, decimal.Decimal("10.00"), 1, 0.2, 4.0)], SUMMARY)
    source = spark.createDataFrame([("S1", "MEN", dt.date(2025, 1, 1), 6, None, 1, 0.1, 4.5),
                                    ("S2", "OSK", dt.date(2025, 1, 1), 1, decimal.Decimal("1.00"), 0, 0.0, None)], SUMMARY)
    got = {r["seller_id"]: r for r in serving.upsert(target, source).collect()}
    assert got["S1"]["seller_state"] == "VR" and got["S1"]["revenue"] is None and got["S1"]["orders"] == 6
    assert got["S2"]["seller_state"] == "OSK"
    again = serving.upsert(serving.upsert(target, source), source).collect()
    assert sorted(again, key=repr) == sorted(got.values(), key=repr)


def _apply_files_one_by_one(summary_rows, lines):
    """Plain-Python replay: files in staging order, greatest row_no per key in a file."""
    state = {(r[0], r[2].isoformat()): list(r) for r in summary_rows}
    files = sorted({(ln[1], ln[0]) for ln in lines})
    for modified, name in files:
        in_file = {}
        for ln in sorted({(x[2], x) for x in lines if x[0] == name}):
            r = ln[1]
            in_file[(r[3], r[5])] = r
        for key, r in in_file.items():
            typed = [r[3], r[4], dt.date.fromisoformat(r[5]), int(r[6]), decimal.Decimal(r[7]),
                     int(r[8]), float(r[9]), float(r[10])]
            if key in state:
                state[key][3:] = typed[3:]
            else:
                state[key] = typed
    return [tuple(v) for v in state.values()]


def _feed_one_by_one(summary_keys, lines):
    seen = set(summary_keys)
    out = []
    for ln in sorted(set(lines), key=lambda x: (x[1], x[0], x[2])):
        key = (ln[3], ln[5])
        out.append((ln[0], ln[2], ln[3], dt.date.fromisoformat(ln[5]),
                    "update" if key in seen else "insert"))
        seen.add(key)
    return out


def _scenario():
    summary = [("S1", "VR", "2025-01-01", 5, "10.00", 1, 0.2, 4.0)]
    lines = [line("a", 0, 1, "S1", "2025-01-01", orders="6"),
             line("a", 0, 2, "S2", "2025-01-01", state="MEN"),
             line("a", 0, 3, "S2", "2025-01-01", state="MEN", orders="7"),
             line("b", 5, 1, "S2", "2025-01-01", state="OSK", orders="8"),
             line("b", 5, 1, "S2", "2025-01-01", state="OSK", orders="8"),
             line("c", 5, 1, "S3", "2025-02-01", state="ZEN"),
             line("c", 5, 2, "S1", "2025-01-01", orders="9")]
    return summary, lines


def test_replay_by_file_matches_applying_files_one_at_a_time(spark):
    summary, lines = _scenario()
    sdf = spark.createDataFrame([(a, b, dt.date.fromisoformat(c), d, decimal.Decimal(e), f, g, h)
                                 for a, b, c, d, e, f, g, h in summary], SUMMARY)
    typed = serving.load_lines_strict(spark.createDataFrame(lines, LINES))
    got = [tuple(r) for r in serving.replay_files(sdf, typed).collect()]
    expected = _apply_files_one_by_one(
        [(a, b, dt.date.fromisoformat(c), d, decimal.Decimal(e), f, g, h) for a, b, c, d, e, f, g, h in summary],
        lines)
    expected = [(r[0], r[1], r[2] if isinstance(r[2], dt.date) else dt.date.fromisoformat(r[2]), *r[3:])
                for r in expected]
    assert_same_rows(got, expected)


def test_change_feed_matches_tagging_lines_one_at_a_time(spark):
    summary, lines = _scenario()
    sdf = spark.createDataFrame([(a, b, dt.date.fromisoformat(c), d, decimal.Decimal(e), f, g, h)
                                 for a, b, c, d, e, f, g, h in summary], SUMMARY)
    typed = serving.load_lines_strict(spark.createDataFrame(lines, LINES))
    got = [tuple(r) for r in serving.change_feed(sdf, typed).collect()]
    assert_same_rows(got, _feed_one_by_one({("S1", "2025-01-01")}, lines))


def test_pending_changes_skip_equal_measures_and_ignore_state(spark):
    target = spark.createDataFrame([("S1", "VR", dt.date(2025, 1, 1), 5, decimal.Decimal("10.00"), 1, 0.2, None)], SUMMARY)
    same = spark.createDataFrame([("S1", "MEN", dt.date(2025, 1, 1), 5, decimal.Decimal("10.00"), 1, 0.2, None)], SUMMARY)
    assert serving.pending_changes(target, same).count() == 0
    changed = spark.createDataFrame([("S1", "VR", dt.date(2025, 1, 1), 5, decimal.Decimal("10.00"), 1, 0.2, 4.0),
                                     ("S2", "VR", dt.date(2025, 1, 1), 1, None, None, None, None)], SUMMARY)
    got = {r["seller_id"]: r["change"] for r in serving.pending_changes(target, changed).collect()}
    assert got == {"S1": "update", "S2": "insert"}


@pytest.mark.parametrize("name", ["summary_upsert", "summary_pending_changes",
                                  "summary_refresh_by_file", "load_serving_csv_strict",
                                  "serving_conform"])
def test_serving_queries_match_cross_check_sql(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_matches_sql(getattr(serving_jobs, name)(spark, root),
                       getattr(serving_sql, f"{name.upper()}_SQL"), root)


def test_summary_refresh_loads_once_and_skips_writes_when_nothing_is_pending(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = serving_jobs.summary_refresh(spark, root, scratch_dir).collect()
    versions = sorted(os.listdir(os.path.join(scratch_dir, "summary")))
    second = serving_jobs.summary_refresh(spark, root, scratch_dir).collect()
    assert sorted(first, key=repr) == sorted(second, key=repr)
    assert sorted(os.listdir(os.path.join(scratch_dir, "summary"))) == versions
    assert_matches_sql(spark.createDataFrame(second, SUMMARY), serving_sql.SUMMARY_REFRESH_SQL, root)


def test_upsert_can_refuse_a_source_that_repeats_a_key(spark):
    target = spark.createDataFrame([], SUMMARY)
    twice = spark.createDataFrame([("S1", "VR", dt.date(2025, 1, 1), 1, None, 0, 0.0, None),
                                   ("S1", "VR", dt.date(2025, 1, 1), 2, None, 0, 0.0, None)], SUMMARY)
    with pytest.raises(serving.DuplicateKeyError):
        serving.upsert(target, twice, check_unique=True)
    assert serving.upsert(target, twice.limit(1), check_unique=True).count() == 1
