"""Operators for load-test data and for checking a pipeline against planted
defects.  They run on any DataFrame, at any size, and every draw is seeded by
the row's key so results never depend on partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.functions.hashing import HASH_RANGE, seeded_hash, seeded_normal, seeded_unit

# A fan-out row is first cut into chunks of this many children, so one huge
# parent is spread over many tasks instead of exploding inside one.
FAN_OUT_CHUNK = 100_000


def synthetic_table(spark: SparkSession, rows: int, categories: DataFrame,
                    key_prefix: str = "X", key_width: int = 6,
                    key_col: str = "seller_id", category_col: str = "seller_state",
                    hub_col: str = "seller_city", date_col: str | None = None,
                    first_day: dt.date | None = None, days: int = 1) -> DataFrame:
    """``rows`` rows with formatted keys and cycling categories.

    ``categories`` is a table from :func:`normalised_categories` with ``k``
    rows.  Row ``i`` gets key ``prefix + (i+1)`` zero-padded, category
    ``i mod k`` and hub ``'Hub' + (i mod k + 1)`` zero-padded.  With
    ``date_col``, rows are spread evenly over ``days`` days from ``first_day``.
    """
    k = categories.count()
    if k == 0:
        raise ValueError("at least one category is needed")
    columns = [F.format_string(f"{key_prefix}%0{key_width}d", F.col("id") + 1).alias(key_col),
               F.col("category").alias(category_col),
               F.format_string("Hub%02d", F.col("slot") + 1).alias(hub_col)]
    if date_col:
        columns.append(F.date_add(F.lit(first_day), F.floor(F.col("id") * days / rows).cast("int")).alias(date_col))
    return spark.range(rows).withColumn("slot", F.pmod("id", F.lit(k))).join(categories, "slot").select(*columns)


def normalised_categories(df: DataFrame, col: str) -> DataFrame:
    """``slot, category``: distinct non-empty values of ``col``, trimmed, upper-cased, numbered in order.

    Slots start at zero.  Only the distinct values pass through the numbering.
    """
    values = (df.select(F.upper(F.trim(F.col(col))).alias("category"))
              .where(F.col("category") != "").distinct())
    slot = F.row_number().over(Window.orderBy("category")) - 1
    return values.select(slot.cast("bigint").alias("slot"), "category")


def add_seeded_columns(df: DataFrame, key: str, seed: int, buckets: int = 1000,
                       flag_below: int = 120) -> DataFrame:
    """Add ``h`` (seeded 32-bit hash of the key), ``bucket``, ``flag`` and ``unit``."""
    h = seeded_hash(key, seed)
    return (df.withColumn("h", h)
              .withColumn("bucket", F.pmod(F.col("h"), F.lit(buckets)).cast("int"))
              .withColumn("flag", F.col("bucket") < F.lit(flag_below))
              .withColumn("unit", F.col("h") / F.lit(float(HASH_RANGE))))


def add_drawn_amount(df: DataFrame, key: str, seed: int, out: str, log_mean: float, log_sd: float) -> DataFrame:
    """Add a log-normal amount, rounded to cents."""
    return df.withColumn(out, F.round(F.exp(F.lit(log_mean) + seeded_normal(key, seed) * log_sd), 2))


def add_drawn_day(df: DataFrame, key: str, seed: int, out: str, start: str, least: int, most: int) -> DataFrame:
    """Add the date ``least`` to ``most`` days after the date or time ``start``, each as likely."""
    offset = F.pmod(seeded_hash(key, seed), F.lit(most - least + 1)) + least
    return df.withColumn(out, F.date_add(F.to_date(start), offset.cast("int")))


def synthetic_order_lines(spark: SparkSession, orders: int, sellers: int, seed: int,
                          first_day: dt.date = dt.date(2025, 1, 1), days: int = 181) -> DataFrame:
    """Stand-in lines of ``orders`` orders, dealt in turn to ``sellers`` sellers.

    Purchases spread evenly over ``days`` days.  The last twentieth of orders is
    undelivered; the others take 2 to 5 days, late ones 8 to 11 of the 7
    promised.  The chance of late grows from 2% for the first seller to 35% for
    the last.  Orders have one to four lines with log-normal prices.
    """
    i, s = F.col("id"), F.pmod("id", F.lit(sellers))
    first = (first_day - dt.date(1970, 1, 1)).days
    bought = F.expr(f"{first} + {days} * id div {orders}")
    late = seeded_unit("order_id", f"{seed}-late") < 0.02 + 0.33 * s / max(sellers - 1, 1)
    taken = F.pmod(seeded_hash("order_id", f"{seed}-days"), F.lit(4)) + F.when(late, 8).otherwise(2)

    def midnight(day: Column) -> Column:
        return F.timestamp_seconds(day * 86_400)

    lines = spark.range(orders).withColumn("order_id", F.format_string("X%011d", i)).select(
        "order_id", F.explode(F.sequence(F.lit(1), (i % 4 + 1).cast("int"))).alias("item_no"),
        F.format_string("X%06d", s + 1).alias("seller_id"),
        midnight(bought).alias("order_purchase_ts"), midnight(bought + 7).alias("estimated_delivery_at"),
        F.when(i * 20 < orders * 19, midnight(bought + taken)).alias("delivered_at"))
    keyed = lines.withColumn("line", F.concat_ws("-", "order_id", "item_no"))
    keyed = keyed.withColumn("quantity", (F.pmod(seeded_hash("line", f"{seed}-quantity"), F.lit(3)) + 1).cast("int"))
    return add_drawn_amount(keyed, "line", seed, "unit_price", 4.79, 0.5).drop("line")


def fan_out(df: DataFrame, count_col: str, index_col: str = "slot_no",
            chunk: int = FAN_OUT_CHUNK) -> DataFrame:
    """Expand each row into ``count_col`` rows numbered from one.

    Rows with a count below one yield nothing.  Each row is first cut into
    chunks of at most ``chunk`` children and the chunks are spread over tasks,
    so a single huge count cannot land whole in one task.
    """
    n = F.col(count_col)
    chunks = (df.where(n >= 1)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                         ((n - 1) / chunk).cast("bigint"))))
              .repartition("_chunk", *[c for c in df.columns if c != count_col]))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least((F.col("_chunk") + 1) * chunk, n.cast("bigint"))
    return (chunks.withColumn(index_col, F.explode(F.sequence(lo, hi)))
            .withColumn(index_col, F.col(index_col).cast("int"))
            .drop("_chunk"))


def inject_duplicates(df: DataFrame, where: Column) -> DataFrame:
    """Every row once, plus an exact extra copy of the rows matching ``where``."""
    return df.unionByName(df.where(where))


def inject_value(df: DataFrame, col: str, where: Column, value: str) -> DataFrame:
    """Replace ``col`` with ``value`` where ``where`` holds (NULL counts as false)."""
    return df.withColumn(col, F.when(F.coalesce(where, F.lit(False)), F.lit(value))
                         .otherwise(F.col(col)))
