"""Data-quality checks.  Each returns a small DataFrame and never changes data.

Checks that compare two tables aggregate a tagged union in one pass rather
than joining one-row results, so each input is scanned once.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.functions.hashing import null_safe_hash
from scorekit.functions.parsing import (parse_decimal_text, parse_utc_timestamp,
                                        parse_whole_number)
from scorekit.operators.metrics import line_revenue, line_revenue_rest
from scorekit.schemas import LANDED_AT, RAW_LAYOUT, RAW_PROVENANCE, SOURCE_FILE


def raw_schema_validation(raws: Mapping[str, DataFrame],
                          layout: Mapping[str, Sequence[str]] = RAW_LAYOUT) -> DataFrame:
    """Per dataset: expected columns missing, unexpected extras, and validity.

    Only schemas are read, never data.
    """
    rows = []
    for dataset, business in layout.items():
        expected = [*business, *RAW_PROVENANCE]
        actual = raws[dataset].columns
        missing = [c for c in expected if c not in actual]
        extra = [c for c in actual if c not in expected]
        rows.append((dataset, ",".join(missing), ",".join(extra), not missing and not extra))
    spark = next(iter(raws.values())).sparkSession
    return spark.createDataFrame(rows, "dataset string, missing string, extra string, valid boolean")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` for each table (repeats counted), one scan each."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_range(df: DataFrame, keys: Sequence[str] = ("month",), measure: str = "orders") -> DataFrame:
    """Smallest and largest ``measure`` per group (NULL keys form a group)."""
    return (df.groupBy(*keys)
              .agg(F.min(measure).alias(f"min_{measure}"), F.max(measure).alias(f"max_{measure}"))
              .orderBy(*keys))


def reconcile(summary: DataFrame, summary_expr: Column, detail: DataFrame, detail_expr: Column,
              names: tuple[str, str] = ("summary_total", "detail_total"),
              tolerance: float | None = None, exact_type: str = "decimal(34,6)") -> DataFrame:
    """Total of ``summary_expr`` over ``summary`` against ``detail_expr`` over ``detail``.

    Both totals are summed exactly (as ``exact_type``) in one aggregation over
    a tagged union, so each input is scanned once and nothing is joined.
    Returns the two totals and their ``difference`` (summary minus detail),
    plus ``within_tolerance`` when a tolerance is given.
    """
    a = summary.select(summary_expr.cast(exact_type).alias("_a"),
                       F.lit(None).cast(exact_type).alias("_b"))
    b = detail.select(F.lit(None).cast(exact_type).alias("_a"),
                      detail_expr.cast(exact_type).alias("_b"))
    totals = a.unionByName(b).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    out = totals.select(F.col("a").cast("double").alias(names[0]),
                        F.col("b").cast("double").alias(names[1]),
                        (F.col("a") - F.col("b")).cast("double").alias("difference"))
    if tolerance is not None:
        out = out.withColumn("within_tolerance", F.abs(F.col("difference")) <= tolerance)
    return out


def revenue_reconciliation(gold: DataFrame, items: DataFrame) -> DataFrame:
    """Total gold revenue against total priced line revenue in silver."""
    return reconcile(gold, F.col("revenue"), items, F.coalesce(line_revenue_rest().cast("decimal(34,6)"), line_revenue()),
                     names=("gold_revenue", "silver_revenue"))


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: NULLs in it and the table's rows.

    Each table is scanned once (one aggregate of ``count_if`` per column),
    then unpivoted.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                          for i, c in enumerate(df.columns)])
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
        parts.append(counts.selectExpr(
            f"'{name}' as table_name",
            f"stack({len(df.columns)}, {pairs}) as (column_name, nulls)",
            "_rows as rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_audit(order_headers: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows before deduplication, distinct keys after, and rows dropped."""
    return (order_headers.agg(F.count(F.lit(1)).alias("before"),
                              F.count_distinct(key).alias("after"))
            .withColumn("dropped", F.col("before") - F.col("after")))


def dedupe_audit_counts(before: int, after: int, spark: SparkSession) -> DataFrame:
    """The dedupe audit from counts already observed during writes."""
    return spark.createDataFrame([(before, after, before - after)],
                                 "before bigint, after bigint, dropped bigint")


def quarantine_audit(items: DataFrame, sellers: DataFrame, key: str = "seller_id") -> DataFrame:
    """Lines read, kept (known seller) and rejected, in one pass over lines."""
    known = sellers.select(key).distinct().withColumn("_known", F.lit(True))
    tagged = items.select(key).join(known, key, "left")
    return (tagged.agg(F.count(F.lit(1)).alias("source"),
                       F.count_if(F.col("_known").isNotNull()).alias("kept"),
                       F.count_if(F.col("_known").isNull()).alias("rejected"))
            .withColumn("balanced", (F.col("kept") + F.col("rejected")) == F.col("source")))


def quarantine_audit_counts(source: int, kept: int, rejected: int, spark: SparkSession) -> DataFrame:
    """The quarantine audit from counts already observed during writes."""
    return spark.createDataFrame([(source, kept, rejected, kept + rejected == source)],
                                 "source bigint, kept bigint, rejected bigint, balanced boolean")


def duplicate_seller_check(sellers: DataFrame) -> DataFrame:
    """Seller ids listed more than once, how many states they carry, and
    whether the listings are identical copies."""
    listing = F.struct(F.col("seller_id"), F.col("seller_state"), F.col("seller_city"))
    return (sellers.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_distinct("seller_state").alias("states"),
                 F.count_distinct(F.to_json(listing)).alias("_variants"))
            .where(F.col("listings") > 1)
            .select("seller_id", "listings", "states",
                    (F.col("_variants") == 1).alias("identical")))


def _failure_counts(df: DataFrame, table: str, parsers: Mapping[str, Column]) -> DataFrame:
    """present / failed / rows for each typed column of one raw table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (col, parsed) in enumerate(parsers.items()):
        aggs.append(F.count(col).alias(f"_p{i}"))
        aggs.append(F.count_if(F.col(col).isNotNull() & parsed.isNull()).alias(f"_f{i}"))
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _p{i}, _f{i}" for i, c in enumerate(parsers))
    return counts.selectExpr(f"'{table}' as table_name",
                             f"stack({len(parsers)}, {stack}) as (column_name, present, failed)",
                             "_rows as rows")


def typed_columns() -> dict[str, dict[str, Column]]:
    """Per raw dataset, the columns that silver types and how it parses them."""
    return {
        "sellers": {},
        "order_headers": {c: parse_utc_timestamp(c) for c in ("order_purchase_ts", "estimated_delivery_at", "delivered_at")},
        "order_items": {"item_no": parse_whole_number("item_no"), "quantity": parse_whole_number("quantity"),
                        "unit_price": parse_decimal_text("unit_price"), "freight_value": parse_decimal_text("freight_value")},
        "order_reviews": {"review_score": parse_whole_number("review_score"), "review_ts": parse_utc_timestamp("review_ts")},
    }


def cast_failure_report(order_headers: DataFrame, order_items: DataFrame,
                        order_reviews: DataFrame) -> DataFrame:
    """Per typed raw column: values present and values that fail to parse."""
    typed = typed_columns()
    parts = [_failure_counts(df, name, typed[name]) for name, df in
             (("order_headers", order_headers), ("order_items", order_items), ("order_reviews", order_reviews))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def drop_file_defects(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Per dataset and drop file: its rows, unparseable values, orphans and rows received before.

    Orphans are order lines of an unknown seller or order and reviews of an
    unknown order.  Of rows that are equal but for their file and landing time, the
    first to land isn't re-sent.  Repeats of a row within a file are counted
    together before any shuffle, so a row sent very often stays cheap.
    """
    known = {"seller_id": raws["sellers"], "order_id": raws["order_headers"]}
    references = {"order_items": ("seller_id", "order_id"), "order_reviews": ("order_id",)}
    parts = []
    for name, parsers in typed_columns().items():
        cols = RAW_LAYOUT[name]
        bad = [(F.col(c).isNotNull() & parsed.isNull()).cast("long") for c, parsed in parsers.items()]
        held = raws[name].groupBy(null_safe_hash(cols).alias("content"), SOURCE_FILE, LANDED_AT, *references.get(name, ())).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(sum(bad, F.lit(0).cast("long"))).alias("unparseable"))
        is_orphan = F.lit(False)
        for key in references.get(name, ()):
            ids = known[key].select(F.col(key).alias(f"_{key}")).distinct()
            held = held.join(ids, F.col(key) == F.col(f"_{key}"), "left")
            is_orphan = is_orphan | F.col(f"_{key}").isNull()
        first = F.row_number().over(Window.partitionBy("content").orderBy(LANDED_AT, SOURCE_FILE)) == 1
        counted = held.withColumn("resent", F.col("rows") - first.cast("long"))
        parts.append(counted.groupBy(F.lit(name).alias("dataset"), SOURCE_FILE).agg(
            F.sum("rows").alias("rows"), F.sum("unparseable").alias("unparseable"),
            F.sum(F.when(is_orphan, F.col("rows")).otherwise(0)).alias("orphans"), F.sum("resent").alias("resent")))
    return functools.reduce(DataFrame.unionByName, parts)
