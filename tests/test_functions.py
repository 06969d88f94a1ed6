"""Column expressions: strict parsers, hashes, periods and key arithmetic."""

import datetime as dt

from pyspark.sql import functions as F

from scorekit.functions import (derive_key, key_number, null_safe_hash, parse_decimal_text,
                                parse_utc_timestamp, parse_whole_number, row_hash, seeded_hash,
                                utc_month)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_timestamps_take_zone_into_account_and_reject_other_forms(spark):
    got = one_col(spark, [
        "2025-01-31 23:30:00", "2025-01-31T23:30:00Z", "2025-01-31T23:30:00-02:00",
        "2025-01-31T23:30Z", " 2025-01-31 23:30:00 ", "2025-01-31T23:30:00.250+05:30",
        "31/01/2025 23:30", "", "N/A", None, "2025-02-30 10:00:00", "2025-01-31"],
        lambda c: F.unix_micros(parse_utc_timestamp(c)))
    utc = dt.timezone.utc

    def micros(*args):
        return int(dt.datetime(*args, tzinfo=utc).timestamp() * 1_000_000)

    assert got[0] == micros(2025, 1, 31, 23, 30)
    assert got[1] == micros(2025, 1, 31, 23, 30)
    assert got[2] == micros(2025, 2, 1, 1, 30)
    assert got[3] == micros(2025, 1, 31, 23, 30)
    assert got[4] == micros(2025, 1, 31, 23, 30)
    assert got[5] == micros(2025, 1, 31, 18, 0) + 250_000
    assert got[6:] == [None] * 6


def test_month_is_the_utc_month_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = one_col(spark, ["2025-01-31T23:30:00-02:00", "2025-01-31T20:00:00-03:00"],
                      lambda c: utc_month(parse_utc_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2025, 2, 1), dt.date(2025, 1, 1)]


def test_whole_numbers(spark):
    got = one_col(spark, ["4", " 4 ", "4.5", "two", "", None, "0", "6", "-3", "99999999999"],
                  lambda c: parse_whole_number(c))
    assert got == [4, 4, None, None, None, None, 0, 6, -3, None]


def test_decimal_text(spark):
    got = one_col(spark, ["28.33", " 28.33", "NA", "NaN", "", "28,33", "1,299.00", "-94.04",
                          "72.408", "5", ".5", None],
                  lambda c: parse_decimal_text(c))
    assert got == [28.33, 28.33, None, None, None, None, None, -94.04, 72.408, 5.0, None, None]


def test_key_number_and_derived_key(spark):
    got = one_col(spark, ["O1000001", "Oxyz", None, "O", "O00000000040"],
                  lambda c: derive_key(c, 40, "S", 3))
    assert got == ["S002", None, None, None, "S001"]
    nums = one_col(spark, ["O1000001", "O12a"], lambda c: key_number(c))
    assert [None if n is None else int(n) for n in nums] == [1000001, None]


def test_landing_hash_skips_nulls_and_null_safe_hash_keeps_positions(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    rows = df.select(row_hash(["x", "y", "z"]).alias("h"),
                     null_safe_hash(["x", "y", "z"]).alias("n")).collect()
    assert rows[0]["h"] == rows[1]["h"]
    assert rows[0]["n"] != rows[1]["n"]
    import hashlib
    import json
    expected = hashlib.sha256(json.dumps(["a", None, "b"], separators=(",", ":")).encode()).hexdigest()
    assert rows[0]["n"] == expected
    assert rows[0]["h"] == hashlib.sha256(b"a|b").hexdigest()


def test_seeded_hash_is_independent_of_partitioning(spark):
    ids = [f"O{i:011d}" for i in range(200)]
    df = spark.createDataFrame([(i,) for i in ids], "order_id string")
    one = {r[0]: r[1] for r in df.coalesce(1).select("order_id", seeded_hash("order_id", 42)).collect()}
    seven = {r[0]: r[1] for r in df.repartition(7).select("order_id", seeded_hash("order_id", 42)).collect()}
    assert one == seven
    import hashlib
    assert one[ids[5]] == int(hashlib.md5(f"{ids[5]}|42".encode()).hexdigest()[:8], 16)


def test_staged_timestamp_parsing_equals_the_column_parser(spark):
    from scorekit.functions import with_utc_timestamps
    values = ["2025-01-31 23:30:00", "2025-01-31T23:30Z", " 2025-01-31T23:30:00-02:00 ",
              "2025-01-31 23:30", "2025-01-31T23:30+05:30", "31/01/2025 23:30", "", None,
              "2025-01-31T23:30:00.5Z"]
    df = spark.createDataFrame([(v, v) for v in values], "a string, b string")
    staged = with_utc_timestamps(df, ["a"]).select(F.unix_micros("a"), "b").collect()
    direct = df.select(F.unix_micros(parse_utc_timestamp("a")), "b").collect()
    assert staged == direct
    assert with_utc_timestamps(df, ["a"]).columns == ["a", "b"]


def test_derived_key_of_very_long_numbers(spark):
    long = "9" * 60 + "7"
    got = one_col(spark, ["O" + long, "O12\n", "O"], lambda c: derive_key(c, 40, "S", 3))
    assert got == [f"S{int(long) % 40 + 1:03d}", None, None]
