"""Reports over a seller-month table (gold or the served summary).

"Previous" always means the same seller's row in the latest *earlier* month
that has a row: gaps are not filled, a NULL month sorts after every date and
a NULL seller is one seller.  Rows repeated by duplicate seller listings share
their values, so they also share their previous row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.periods import month_index

# A NULL month sorts after every real month.
_NULL_MONTH_KEY = 2**40
BANDS_PER_DOUBLING = 64


def _period_key(period: str) -> Column:
    return F.coalesce(month_index(period).cast("bigint"), F.lit(_NULL_MONTH_KEY).cast("bigint"))


def _earlier_rows(entity: str, period: str) -> Window:
    """All of an entity's rows in strictly earlier periods."""
    return (Window.partitionBy(entity).orderBy(_period_key(period))
            .rangeBetween(Window.unboundedPreceding, -1))


def previous_values(df: DataFrame, cols: Mapping[str, str], entity: str = "seller_id",
                    period: str = "month") -> DataFrame:
    """Add, for each ``source -> target`` in ``cols``, the previous row's value.

    The previous row is the entity's row with the latest earlier period; one
    window serves every column.
    """
    w = _earlier_rows(entity, period)
    return df.select("*", *[F.last(src).over(w).alias(dst) for src, dst in cols.items()])


def rank_in_period(df: DataFrame, period: str = "month", measure: str = "revenue",
                   out: str = "rank_now") -> DataFrame:
    """Rank rows within each period, highest ``measure`` first, NULLs last.

    Ties share a rank and the next rank skips (1, 2, 2, 4): a rank is one more
    than the number of rows with a higher measure.  Those are counted per value,
    in bands of values about a hundredth apart, so one period with very many
    rows is spread over many tasks.  ``df`` is read twice: pass a written table.
    """
    value = F.col(measure).cast("double")
    band = F.signum(value) * F.rint(F.log2(F.abs(value) + 1) * BANDS_PER_DOUBLING)
    counts = df.groupBy(period, measure).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_band", band)
    higher = Window.partitionBy(period, "_band").orderBy(F.col(measure).desc_nulls_last())
    # One row per band: a few thousand at most in any period.
    bands = Window.partitionBy(period).orderBy(F.col("_band").desc_nulls_last())

    def rows_before(w: Window, rows: str) -> Column:
        return F.coalesce(F.sum(rows).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = counts.groupBy(period, "_band").agg(F.sum("_rows").alias("_total")).select(
        F.col(period).alias("_p"), F.col("_band").alias("_b"), rows_before(bands, "_total").alias("_above"))
    ranks = counts.withColumn("_inside", rows_before(higher, "_rows")).join(
        totals, F.col(period).eqNullSafe(F.col("_p")) & F.col("_band").eqNullSafe(F.col("_b")))
    ranks = ranks.select(F.col(period).alias("_period"), F.col(measure).alias("_measure"),
                         (F.col("_above") + F.col("_inside") + 1).cast("bigint").alias(out))
    same = df[period].eqNullSafe(ranks["_period"]) & df[measure].eqNullSafe(ranks["_measure"])
    return df.join(ranks, same).select(*(df[c] for c in df.columns), out)


def rank_movement(ranked: DataFrame, entity: str = "seller_id", period: str = "month",
                  rank_col: str = "rank_now") -> DataFrame:
    """Add ``rank_prev`` and ``places_gained`` (= previous minus current)."""
    moved = previous_values(ranked, {rank_col: "rank_prev"}, entity, period)
    return moved.withColumn("places_gained", F.col("rank_prev") - F.col(rank_col))


def revenue_rank_by_month(scorecard: DataFrame) -> DataFrame:
    """Every row with its revenue rank within its month."""
    return rank_in_period(scorecard).select("month", "seller_id", "revenue", "rank_now")


def revenue_rank_movement(scorecard: DataFrame) -> DataFrame:
    """Every row's revenue rank with the previous rank and places gained."""
    return (rank_movement(rank_in_period(scorecard))
            .select("month", "seller_id", "revenue", "rank_now", "rank_prev", "places_gained"))


def top_sellers(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` sellers by revenue per month, with rank movement.

    The cut to ``n`` happens after the previous rank is found, so
    ``rank_prev`` may exceed ``n`` and ties may return more than ``n`` rows.
    """
    return (revenue_rank_movement(scorecard)
            .where(F.col("rank_now") <= n)
            .orderBy(F.col("month").asc_nulls_last(), "rank_now", "seller_id"))


def previous_month_metrics(scorecard: DataFrame) -> DataFrame:
    """Each row with the previous row's month, late rate and review score."""
    return (previous_values(scorecard, {"month": "prev_month", "late_rate": "late_rate_prev",
                                        "avg_review_score": "review_prev"})
            .select("seller_id", "month", "late_rate", "avg_review_score", "prev_month",
                    "late_rate_prev", "review_prev"))


def diverging_trends(scorecard: DataFrame, rising: str = "late_rate",
                     falling: str = "avg_review_score") -> DataFrame:
    """Rows where ``rising`` went strictly up and ``falling`` strictly down
    against the previous row; any NULL comparison drops the row."""
    prev = previous_values(scorecard, {rising: f"{rising}_prev", falling: "review_prev"})
    return (prev.where((F.col(rising) > F.col(f"{rising}_prev"))
                       & (F.col(falling) < F.col("review_prev")))
            .select("seller_id", "month", f"{rising}_prev", rising, "review_prev", falling)
            .orderBy("seller_id", "month"))


def late_share(scorecard: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summed late orders over summed orders per group; never a mean of rates.

    ``late_orders`` is NULL when every input is NULL; the share is NULL when
    orders sum to zero or late orders are NULL.  NULL keys form groups.
    """
    return (scorecard.groupBy(*keys)
            .agg(F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"))
            .withColumn("late_share", F.try_divide(F.col("late_orders"), F.col("orders")))
            .orderBy(F.col("late_share").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]))


def seller_month_gaps(scorecard: DataFrame) -> DataFrame:
    """Months that follow a gap in the seller's series, and the months skipped."""
    pairs = (scorecard.where(F.col("seller_id").isNotNull() & F.col("month").isNotNull())
             .select("seller_id", "month").distinct())
    w = Window.partitionBy("seller_id").orderBy("month")
    return (pairs.withColumn("prev_month", F.lag("month").over(w))
            .withColumn("months_skipped",
                        (month_index("month") - month_index("prev_month") - 1).cast("int"))
            .where(F.col("months_skipped") > 0)
            .select("seller_id", "month", "prev_month", "months_skipped"))


def rising_streaks(scorecard: DataFrame, measure: str = "late_rate") -> DataFrame:
    """Longest run of consecutive calendar months in which ``measure`` rose.

    A step month has a row for the calendar month just before it and a
    strictly higher value.  Consecutive step months form a streak (gaps and
    islands: month index minus step number is constant along a streak).
    """
    series = (scorecard.where(F.col("seller_id").isNotNull() & F.col("month").isNotNull()
                              & F.col(measure).isNotNull())
              .groupBy("seller_id", "month").agg(F.max(measure).alias("_v")))
    by_month = Window.partitionBy("seller_id").orderBy("month")
    steps = (series
             .withColumn("_prev_month", F.lag("month").over(by_month))
             .withColumn("_prev_v", F.lag("_v").over(by_month))
             .where((month_index("_prev_month") == month_index("month") - 1)
                    & (F.col("_v") > F.col("_prev_v"))))
    islands = steps.withColumn(
        "_island", month_index("month") - F.row_number().over(by_month))
    runs = (islands.groupBy("seller_id", "_island")
            .agg(F.count(F.lit(1)).cast("int").alias("streak_months"),
                 F.max("month").alias("streak_end")))
    best = F.max(F.struct("streak_months", "streak_end"))
    return (runs.groupBy("seller_id").agg(best.alias("_best"))
            .select("seller_id", "_best.streak_months", "_best.streak_end"))
