"""Answers to questions about disputed figures.

Which orders a seller's revenue comes from, when a seller's deliveries turned
late, which published figures were revised, why lines were quarantined, and
what the feeds said about a seller's state or an order's status over time.

Everything is grouped before it is joined or windowed: windows run over a
seller's months, landings or publications, never over its orders or lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.parsing import parse_decimal_text, parse_whole_number
from scorekit.functions.periods import utc_date, utc_month
from scorekit.operators.metrics import line_revenue, line_revenue_rest, money_total
from scorekit.operators.silver import keep_known, keep_newest
from scorekit.schemas import RAW_LAYOUT, SCORECARD_KEYS, SCORECARD_MEASURES

OUTCOMES = ("on_time", "late", "undelivered", "canceled")


def _normal(text: str, case: str = "upper") -> Column:
    """Text in one case without surrounding spaces; NULL when nothing is left."""
    plain = F.trim(F.upper(text) if case == "upper" else F.lower(text))
    return F.when(plain != "", plain)


# ---------------------------------------------------------------- revenue and lateness

def order_outcome() -> Column:
    """How a silver order ended: canceled, else undelivered, else late, else on time."""
    return (F.when(_normal("order_status", "lower") == "canceled", "canceled")
             .when(F.col("delivered_at").isNull(), "undelivered")
             .when(F.col("late"), "late")
             .otherwise("on_time"))


def revenue_by_outcome(raw_items: DataFrame, sellers: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per line seller and purchase month, split by how the orders ended.

    ``repeated_revenue`` is the part of it that comes from exact repeats of a
    line.  Repeats are counted first, so a line sent many times joins once.
    """
    lines = raw_items.groupBy(*RAW_LAYOUT["order_items"]).agg(F.count(F.lit(1)).alias("copies"))
    priced = keep_known(lines, sellers).select(
        "seller_id", "order_id", "copies", parse_whole_number("quantity").alias("quantity"),
        parse_decimal_text("unit_price").alias("unit_price"),
    ).where("quantity IS NOT NULL AND unit_price IS NOT NULL")
    ended = orders.select("order_id", utc_month("order_purchase_ts").alias("month"), order_outcome().alias("outcome"))
    values = priced.join(ended, "order_id").select(
        "seller_id", "month", "outcome", "copies", line_revenue().alias("exact"), line_revenue_rest().alias("rest"))

    def total(name: str, copies: Column, where: Column = F.lit(True)) -> Column:
        value = money_total(F.when(where, F.col("exact") * copies), F.when(where, F.col("rest") * copies))
        return F.coalesce(value, F.lit(0.0)).alias(name)

    copies = F.col("copies")
    return values.groupBy("seller_id", "month").agg(
        total("revenue", copies),
        *(total(f"{outcome}_revenue", copies, F.col("outcome") == outcome) for outcome in OUTCOMES),
        total("repeated_revenue", copies - 1))


def late_escalations(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller, the month from which its deliveries turned late more often.

    It is the month from which late orders exceed most what the seller's
    overall late share predicts, the earliest if several do.  Compared as
    whole numbers (the excess times the seller's orders), so ties are exact.
    """
    scores = reviews.groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))
    dated = orders.select("order_id", "seller_id", "late", utc_month("order_purchase_ts").alias("month"))
    monthly = (dated.where("seller_id IS NOT NULL AND month IS NOT NULL").join(scores, "order_id", "left")
               .groupBy("seller_id", "month")
               .agg(F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late"),
                    F.coalesce(F.sum("score"), F.lit(0)).alias("score"), F.coalesce(F.sum("scores"), F.lit(0)).alias("scores")))
    seller = Window.partitionBy("seller_id")
    onwards = seller.orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    counts = ("orders", "late", "score", "scores")
    split = monthly.select("seller_id", "month", F.min("month").over(seller).alias("first_month"),
                           *(F.sum(c).over(seller).alias(f"all_{c}") for c in counts),
                           *(F.sum(c).over(onwards).alias(f"{c}_after") for c in counts))

    def product(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    excess = product("late_after", "all_orders") - product("all_late", "orders_after")
    turns = split.withColumn("excess", excess).where("month > first_month AND excess > 0")

    def before(count: str) -> Column:
        return F.col(f"all_{count}") - F.col(f"{count}_after")

    return keep_newest(turns, ["seller_id"], [F.desc("excess"), F.asc("month")]).select(
        "seller_id", F.col("month").alias("escalation_month"),
        (F.col("excess").cast("double") / F.col("all_orders")).alias("excess_late_orders"),
        (before("late") / before("orders")).alias("late_share_before"),
        (F.col("late_after") / F.col("orders_after")).alias("late_share_after"),
        F.try_divide(before("score"), before("scores")).alias("review_before"),
        F.try_divide("score_after", "scores_after").alias("review_after"))


# ---------------------------------------------------------------- published figures

def restatements(lines: DataFrame) -> DataFrame:
    """Published seller-months whose figures a later file revised.

    ``lines`` are typed staged lines.  A file publishes, per key, its line with
    the greatest number; a file staged twice publishes once.
    """
    keys = list(SCORECARD_KEYS)
    published = keep_newest(lines, ["file_name", *keys], [F.desc("row_no")])
    in_order = Window.partitionBy(*keys).orderBy("file_modified_at", "file_name")
    figures = published.select(*keys, F.struct(*SCORECARD_MEASURES).alias("figures"), F.row_number().over(in_order).alias("place"))
    previous = F.lag("figures").over(Window.partitionBy(*keys).orderBy("place"))
    revised = figures.withColumn("revised", (F.col("place") > 1) & ~F.col("figures").eqNullSafe(previous))
    shown = ("orders", "revenue", "late_rate", "avg_review_score")
    return (revised.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("publications"), F.count_if("revised").alias("restatements"),
                 F.min_by("figures", "place").alias("first"), F.max_by("figures", "place").alias("last"))
            .where("restatements > 0")
            .select(*keys, "publications", "restatements",
                    *(F.col(f"{end}.{c}").alias(f"{end}_{c}") for c in shown for end in ("first", "last"))))


# ---------------------------------------------------------------- feeds

def triage_rejects(rejects: DataFrame, sellers: DataFrame) -> DataFrame:
    """Quarantined lines per rejected seller id: the cause, the seller probably meant, the value at stake."""
    stakes = rejects.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        money_total(line_revenue(), line_revenue_rest()).alias("priced_value"))
    listed = (sellers.groupBy(_normal("seller_id").alias("spelling")).agg(F.min("seller_id").alias("suggested_seller_id"))
              .where("spelling IS NOT NULL"))
    cause = (F.when(F.col("spelling").isNull(), "missing")
              .when(F.col("suggested_seller_id").isNotNull(), "misspelled")
              .otherwise("unknown"))
    return (stakes.withColumn("spelling", _normal("seller_id")).join(listed, "spelling", "left")
            .select("seller_id", cause.alias("cause"), "suggested_seller_id", "lines", "orders", "priced_value"))


def state_history(sellers: DataFrame) -> DataFrame:
    """Each seller's listed state over time, one row per unbroken period.

    Case and padding never make a change.  Listings of one instant that differ
    count as the smallest state.
    """
    instants = (sellers.groupBy("seller_id", "landed_at")
                .agg(F.min(_normal("seller_state")).alias("seller_state"), F.count(F.lit(1)).alias("listings")))
    in_time = Window.partitionBy("seller_id").orderBy("landed_at")
    changed = (F.row_number().over(in_time) == 1) | ~F.col("seller_state").eqNullSafe(F.lag("seller_state").over(in_time))
    periods = (instants.withColumn("changed", changed.cast("int"))
               .withColumn("period", F.sum("changed").over(in_time))
               .groupBy("seller_id", "period", "seller_state")
               .agg(F.min("landed_at").alias("valid_from"), F.sum("listings").alias("listings")))
    next_start = F.lead("valid_from").over(Window.partitionBy("seller_id").orderBy("period"))
    return periods.select("seller_id", "seller_state", "valid_from", next_start.alias("valid_to"), "listings")


def status_spellings(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each spelling of ``order_status`` with its canonical form, feed rows, orders and late orders."""
    seen = headers.select("order_status", F.lit(1).alias("row"), F.lit(0).alias("order"), F.lit(0).alias("late"))
    current = orders.select("order_status", F.lit(0).alias("row"), F.lit(1).alias("order"),
                            F.coalesce(F.col("late").cast("int"), F.lit(0)).alias("late"))
    return (seen.unionByName(current).groupBy("order_status")
            .agg(F.sum("row").alias("rows"), F.sum("order").alias("orders"), F.sum("late").alias("late_orders"))
            .select("order_status", _normal("order_status", "lower").alias("canonical_status"), "rows", "orders", "late_orders"))


# ---------------------------------------------------------------- customers and peers

RETURN_DAYS = 90
MICROS_PER_DAY = 86_400_000_000


def _next_purchases(orders: DataFrame, keys: list[str], span: int) -> DataFrame:
    """(keys, slab, next_orders): purchases that decide whether any follows a moment of a time slab within ``span``.

    Slabs are ``span`` long.  If anything follows in the slab itself, its latest
    purchase does; if anything does in the next slab, its earliest one does.  Two
    of each are kept, since one may be the order that is asked about.
    """
    at = F.unix_micros("order_purchase_ts")
    bought = orders.where(F.col("order_purchase_ts").isNotNull()).select(*keys, "order_id", at.alias("at"), F.floor(at / span).alias("slab"))

    def edge(order: Column, slab: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys, "slab").orderBy(order, "order_id"))
        return bought.withColumn("rank", rank).where("rank <= 2").select(*keys, slab.alias("slab"), F.struct("order_id", "at").alias("bought"))

    edges = edge(F.col("at").desc(), F.col("slab")).unionByName(edge(F.col("at").asc(), F.col("slab") - 1))
    return edges.groupBy(*keys, "slab").agg(F.collect_list("bought").alias("next_orders"))


def repeat_purchases(orders: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per seller and lateness: delivered orders, and those whose customer bought again within ``days``.

    Orders delivered less than ``days`` before the last purchase on record are left
    out, since their customers still have time.  ``returned_to_seller`` counts those
    who bought from the same seller.
    """
    span = days * MICROS_PER_DAY
    last = orders.agg(F.max(F.unix_micros("order_purchase_ts")).alias("last"))
    at = F.unix_micros("delivered_at")
    taken = orders.where("customer_id IS NOT NULL AND delivered_at IS NOT NULL AND late IS NOT NULL").select(
        "order_id", "customer_id", "seller_id", "late", at.alias("delivered"), F.floor(at / span).alias("slab")
    ).where(F.col("delivered") <= last.scalar() - F.lit(span))
    for keys, name in ((["customer_id"], "returned"), (["customer_id", "seller_id"], "returned_to_seller")):
        follows = F.exists("next_orders", lambda o: (o["order_id"] != F.col("order_id")) & (o["at"] > F.col("delivered"))
                           & (o["at"] <= F.col("delivered") + span))
        joined = taken.join(_next_purchases(orders, keys, span), [*keys, "slab"], "left")
        taken = joined.withColumn(name, F.coalesce(follows, F.lit(False))).drop("next_orders")
    return taken.groupBy("seller_id", "late").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("returned").alias("returned"), F.count_if("returned_to_seller").alias("returned_to_seller"))


def lateness_against_peers(orders: DataFrame) -> DataFrame:
    """Per seller: late orders, and how many the marketplace had among as many orders of the same month and promise.

    An order's peers are all orders bought in its month with as many days
    promised.  A ratio above 1 means later than peers; it is NULL when none of the
    peers was late.
    """
    promised = F.datediff(utc_date("estimated_delivery_at"), utc_date("order_purchase_ts"))
    grouped = orders.groupBy("seller_id", utc_month("order_purchase_ts").alias("month"), promised.alias("promised_days")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late_orders"))
    peers = grouped.groupBy(F.col("month").alias("peer_month"), F.col("promised_days").alias("peer_days")).agg(
        (F.sum("late_orders") / F.sum("orders")).alias("late_share"))
    same = F.col("month").eqNullSafe(F.col("peer_month")) & F.col("promised_days").eqNullSafe(F.col("peer_days"))
    totals = grouped.join(peers, same).groupBy("seller_id").agg(
        F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"),
        F.sum(F.col("orders") * F.col("late_share")).alias("expected_late_orders"))
    return totals.withColumn("lateness_ratio", F.try_divide("late_orders", "expected_late_orders"))
