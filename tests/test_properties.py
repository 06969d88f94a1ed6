"""Properties: randomised drops against the cross-check SQL, idempotence,
partition independence and plan shape."""

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frames import assert_matches_sql, assert_same_rows
from rows import RAW_SCHEMAS, T0
from scorekit.operators import bronze as bronze_ops
from scorekit.operators import silver as silver_ops
from scorekit.plans import layers, layers_sql, reports, reports_sql

# Made-up field values, including the dirty forms raw drops carry.
TIMESTAMPS = st.sampled_from([
    "2025-01-31 23:30:00", "2025-02-01T01:30:00Z", "2025-01-31T20:00:00-03:00", "2025-03-15 10:00",
    "2025-03-15T10:00+02:00", "15/03/2025 10:00", "", "N/A", None, " 2025-04-01 00:00:00 ",
    "2025-04-01 00:00:00", "2025-04-08 00:00:00"])
SELLERS = st.sampled_from(["S1", "S2", "S3", "s1", "S1 ", None])
PRICES = st.sampled_from(["10.00", "0.005", "NA", "NaN", "", "1,50", "-2.50", " 3.10", None, "72.408"])
QUANTITIES = st.sampled_from(["1", "2", " 3", "two", "", None, "4.5"])
SCORES = st.sampled_from(["1", "5", " 4", "x", "", None, "0", "6", "4.5"])
ORDER_IDS = st.sampled_from([f"O{i}" for i in range(6)])
LANDED = st.integers(min_value=0, max_value=3)


def order_rows():
    return st.lists(st.tuples(ORDER_IDS, st.sampled_from(["C1", "C2", None]), SELLERS,
                              st.sampled_from(["delivered", "shipped", None]), TIMESTAMPS,
                              TIMESTAMPS, TIMESTAMPS, st.sampled_from(["a", "b"]), LANDED),
                    min_size=1, max_size=12)


def item_rows():
    return st.lists(st.tuples(ORDER_IDS, st.sampled_from(["1", "2"]), SELLERS,
                              st.just("P1"), QUANTITIES, PRICES, PRICES, st.just("i"), LANDED),
                    max_size=12)


def review_rows():
    return st.lists(st.tuples(st.sampled_from(["R1", "R2", "R3"]), ORDER_IDS, SCORES, st.none(),
                              TIMESTAMPS, st.just("r"), LANDED), max_size=8)


def seller_rows():
    return st.lists(st.tuples(st.sampled_from(["S1", "S2", "s1"]), st.sampled_from(["VR", " vr", None]),
                              st.just("Hub"), st.just("s"), LANDED), max_size=4)


def _landed(rows):
    import datetime as dt
    return [r[:-1] + (T0 + dt.timedelta(days=r[-1]),) for r in rows]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=order_rows(), items=item_rows(), reviews=review_rows(), sellers=seller_rows())
def test_random_drops_match_the_cross_check_sql(spark, orders, items, reviews, sellers):
    root = tempfile.mkdtemp(prefix="scorekit-prop-")
    for name, rows in (("order_headers", orders), ("order_items", items),
                       ("order_reviews", reviews), ("sellers", sellers)):
        (spark.createDataFrame(_landed(rows), RAW_SCHEMAS[name]).coalesce(1)
         .write.parquet(os.path.join(root, f"{name}.parquet")))
    assert_matches_sql(layers.gold_seller_month(spark, root), layers_sql.GOLD_SELLER_MONTH_SQL, root)
    assert_matches_sql(layers.latest_order_versions(spark, root),
                       layers_sql.LATEST_ORDER_VERSIONS_SQL, root)
    for name in ("seller_lifetime_scorecard", "unattributed_revenue", "marketplace_monthly_totals",
                 "multi_seller_orders", "top_sellers_by_month", "review_drop_with_lateness",
                 "conflicting_order_versions", "orphan_order_items"):
        assert_matches_sql(getattr(reports, name)(spark, root),
                           getattr(reports_sql, f"{name.upper()}_SQL"), root)


def test_newest_versions_are_a_fixed_point(spark, sf001):
    once = layers.latest_order_versions(spark, sf001)
    from scorekit.functions.hashing import row_hash
    from scorekit.schemas import RAW_LAYOUT
    rest = [c for c in RAW_LAYOUT["order_headers"] if c != "order_id"]
    order = silver_ops.newest_version_order("landed_at", "_row_hash", "source_file", rest)
    twice = silver_ops.keep_newest(
        once.withColumn("_row_hash", row_hash(RAW_LAYOUT["order_headers"])), ["order_id"], order
    ).drop("_row_hash")
    assert_same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])


def test_gold_is_the_same_however_inputs_are_partitioned(spark, sf001):
    raws = layers.raw_tables(spark, sf001)

    def gold(parts):
        b = {f"bronze_{n}": bronze_ops.to_bronze(raws[src].repartition(parts))
             for n, src in (("orders", "order_headers"), ("order_items", "order_items"),
                            ("order_reviews", "order_reviews"), ("sellers", "sellers"))}
        return [tuple(r) for r in layers.gold_from_silver(layers.silver_from_bronze(b)).collect()]

    assert_same_rows(gold(1), gold(13))


@pytest.mark.parametrize("job", [layers.gold_seller_month, reports.top_sellers_by_month,
                                 reports.review_drop_with_lateness, layers.silver_orders,
                                 reports.seller_lifetime_scorecard])
def test_no_window_or_join_runs_in_a_single_partition(spark, sf001, job):
    df = job(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


SUMMARY_SCHEMA = ("seller_id string, seller_state string, month date, orders bigint, "
                  "revenue decimal(12,2), late_orders bigint, late_rate double, avg_review_score double")


def summary_rows():
    import datetime as dt
    import decimal
    key = st.tuples(st.sampled_from(["S1", "S2", "S3", "S4", "S5"]),
                    st.sampled_from([dt.date(2025, m, 1) for m in (1, 2, 3, 5, 6)]))
    values = st.tuples(st.sampled_from(["VR", "MEN"]), st.integers(1, 9),
                       st.sampled_from([None, decimal.Decimal("5.00"), decimal.Decimal("7.50"),
                                        decimal.Decimal("9.99")]),
                       st.sampled_from([None, 0, 1, 2]), st.sampled_from([None, 0.1, 0.2, 0.5]),
                       st.sampled_from([None, 2.0, 3.5, 4.0]))
    return st.dictionaries(key, values, max_size=14).map(
        lambda d: [(k[0], v[0], k[1], v[1], v[2], v[3], v[4], v[5]) for k, v in d.items()])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=summary_rows())
def test_random_summaries_rank_and_trend_like_the_cross_check_sql(spark, rows):
    from scorekit.plans import reports_sql
    root = tempfile.mkdtemp(prefix="scorekit-prop-")
    spark.createDataFrame(rows, SUMMARY_SCHEMA).coalesce(1).write.parquet(
        os.path.join(root, "scorecard_summary.parquet"))
    assert_matches_sql(reports.top_sellers_from_summary(spark, root),
                       reports_sql.TOP_SELLERS_FROM_SUMMARY_SQL, root)
    assert_matches_sql(reports.review_drop_from_summary(spark, root),
                       reports_sql.REVIEW_DROP_FROM_SUMMARY_SQL, root)


def staged_lines():
    import datetime as dt
    line = st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(1, 4),
                     st.sampled_from(["S1", "S2", "S3"]), st.sampled_from(["VR", "MEN", "OSK"]),
                     st.sampled_from(["2025-01-01", "2025-02-01"]), st.integers(0, 9))
    minutes = {"f1": 0, "f2": 5, "f3": 5}
    return st.lists(line, max_size=12).map(lambda ls: [
        (f, dt.datetime(2025, 6, 1, 0, minutes[f]), r, s, state, m, str(o), f"{o}.00", "0", "0.0", "4.0")
        for f, r, s, state, m, o in ls])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=staged_lines())
def test_random_staged_files_replay_like_applying_them_one_by_one(spark, lines):
    import datetime as dt
    import decimal

    from test_serving import LINES, _apply_files_one_by_one, _feed_one_by_one
    from scorekit.operators import serving

    # Lines sharing (file, row) are copies of one staged line, as when a file is staged twice.
    first = {}
    for ln in lines:
        first.setdefault((ln[0], ln[2]), ln)
    lines = [first[(ln[0], ln[2])] for ln in lines]
    summary = [("S1", "VR", dt.date(2025, 1, 1), 1, decimal.Decimal("1.00"), 0, 0.0, None)]
    sdf = spark.createDataFrame(summary, SUMMARY_SCHEMA)
    typed = serving.load_lines_strict(spark.createDataFrame(lines, LINES))
    got = [tuple(r) for r in serving.replay_files(sdf, typed).collect()]
    expected = _apply_files_one_by_one(summary, lines)
    assert_same_rows(got, expected)
    feed = [tuple(r) for r in serving.change_feed(sdf, typed).collect()]
    assert_same_rows(feed, _feed_one_by_one({("S1", "2025-01-01")}, lines))


# Made-up field texts: ISO-ish date-times, numbers and junk, assembled from parts.
_DATE = st.sampled_from(["2025-01-31", "2024-02-29", "2025-02-30", "2025-13-01", "2025-1-05"])
_SEP = st.sampled_from([" ", "T", "t", "  "])
_CLOCK = st.sampled_from(["23:30", "23:30:05", "23:30:05.5", "23:30:05.123456", "24:00", "7:05"])
_ZONE = st.sampled_from(["", "Z", "+02:00", "-03:00", "+0530", "z", " UTC"])
_PAD = st.sampled_from(["", " ", "  "])
TIMESTAMP_TEXT = st.one_of(
    st.builds(lambda p, d, s, c, z, q: p + d + s + c + z + q, _PAD, _DATE, _SEP, _CLOCK, _ZONE, _PAD),
    st.sampled_from(["", "N/A", "31/01/2025 23:30", "2025-01-31"]), st.none())
NUMBER_TEXT = st.one_of(
    st.builds(lambda p, sign, a, b, q: p + sign + a + b + q, _PAD, st.sampled_from(["", "-", "+"]),
              st.sampled_from(["0", "7", "42", "1299", "99999999999"]),
              st.sampled_from(["", ".5", ".50", ".005", ",50", "."]), _PAD),
    st.sampled_from(["", "NA", "NaN", "two", "1e3"]), st.none())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(stamps=st.lists(TIMESTAMP_TEXT, min_size=1, max_size=40),
       numbers=st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_strict_parsers_agree_with_the_cross_check_sql(spark, stamps, numbers):
    import duckdb
    from pyspark.sql import functions as F

    from scorekit.functions import parse_decimal_text, parse_utc_timestamp, parse_whole_number
    from scorekit.functions.parsing import with_utc_timestamps

    n = max(len(stamps), len(numbers))
    rows = [(stamps[i % len(stamps)], numbers[i % len(numbers)]) for i in range(n)]
    df = spark.createDataFrame(rows, "t string, x string")
    got = df.select(F.unix_micros(parse_utc_timestamp("t")).alias("t"),
                    parse_whole_number("x").alias("w"), parse_decimal_text("x").alias("d")).collect()
    staged = with_utc_timestamps(df, ["t"]).select(F.unix_micros("t")).collect()
    assert [r[0] for r in staged] == [r["t"] for r in got]
    con = duckdb.connect()
    con.execute("CREATE TABLE v (i INTEGER, t VARCHAR, x VARCHAR)")
    con.executemany("INSERT INTO v VALUES (?, ?, ?)", [(i, t, x) for i, (t, x) in enumerate(rows)])
    expected = con.execute(
        f"SELECT epoch_us({layers_sql.ts_sql('t')}), {layers_sql.whole_sql('x')}, "
        f"{layers_sql.decimal_sql('x')} FROM v ORDER BY i").fetchall()
    assert [(r["t"], r["w"], r["d"]) for r in got] == [tuple(e) for e in expected]
