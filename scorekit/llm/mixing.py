"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.4 times its words repeats every document once and
40 % of its words a second time.  Which documents those are is settled by
pairs: words of fractional copies move from one document of a pair to the
other, in a random direction that keeps every document's expected copies,
until one of the two has a whole number.  The other goes on to the next pair.
Pairs are settled in small groups; what each group leaves over meets the
others' in a tree, so that a source's taken words differ from its target by
less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.common import draw, stored

GROUP = 32
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: float = 3.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes.  A target stops at ``most_repeats`` times its source's
    size, and the others share the excess by weight until none is above: the
    water level at which all targets add up, found from running sums over the
    sources in the order in which they fill.  The table has one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier, all_rows = fills.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    full = (sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
            .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("left_size", F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
            .withColumn("left_weight", F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
            .withColumn("level", F.col("left_size") / F.col("left_weight"))
            .withColumn("is_full", F.col("fills_at") <= F.col("level")))
    level = F.max(F.when(~F.col("is_full"), F.col("level"))).over(all_rows)
    target = F.when(F.col("is_full"), F.col("limit")).otherwise(level * F.col("weight"))
    return full.select("source", "source_size", target.alias("target"))


def _settle(units: Column) -> Column:
    """Folds an array of (unit, size, part, chance) into settled units and the one left open.

    ``part`` is the fraction of a further copy.  Of two units, either the next
    gains the words that the open one loses or the other way round, with odds
    that keep both expectations; whichever becomes whole is settled.
    """
    def step(state: Column, unit: Column) -> Column:
        held = state["open"]
        gain, loss = unit["size"] * (1 - unit["part"]), unit["size"] * unit["part"]
        held_gain, held_loss = held["size"] * (1 - held["part"]), held["size"] * held["part"]
        up, down = F.least(gain, held_loss), F.least(loss, held_gain)
        rises = unit["chance"] * (up + down) < down
        unit_done = F.when(rises, gain <= held_loss).otherwise(loss <= held_gain)
        done = F.when(unit_done, F.struct(unit["unit"].alias("unit"), rises.alias("more"))).otherwise(
            F.struct(held["unit"].alias("unit"), (~rises).alias("more")))
        words = F.when(unit_done, F.when(rises, held_loss - gain).otherwise(held_loss + loss)).otherwise(
            F.when(rises, loss + held_loss).otherwise(loss - held_gain))
        left = F.when(unit_done, held).otherwise(unit)
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), words / left["size"]))
        still_open = F.struct(left["unit"].alias("unit"), left["size"].alias("size"), part.alias("part"), left["chance"].alias("chance"))
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), still_open.alias("open"))

    first = F.get(units, F.lit(0))
    nothing = F.filter(F.array(F.struct(first["unit"].alias("unit"), F.lit(True).alias("more"))), lambda _: F.lit(False))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))),
                       F.struct(nothing.alias("done"), first.alias("open")), step)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = (1, 2, 3), most_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (id, text_key, source, rows, size, source_size, target, copies).

    ``size`` counts words that blanks separate (null text: 0), ``source_size``
    and ``target`` are those of the source, and no document has more than
    ``most_repeats`` copies rounded up.  ``text_key`` is the hash of the text;
    rows that repeat id, text and source share one row, count in ``rows`` and
    get the same copies.  Documents without words have no weight in the sums
    and are rounded one by one.  Null ids and null sources are values like any
    other.  The result depends on the rows and ``seed`` alone, so reruns agree;
    an empty table gives an empty result.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_key"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    units = stored(sized.groupBy("id", "source", "text_key", "size").agg(F.count("*").alias("rows")), "mix-units")
    counted = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                          F.count("*").alias("units"))
    targets = source_targets(counted.select("source", "source_size"), weights, most_repeats)
    sources = stored(targets.join(counted.select(F.col("source").alias("same"), "units"), F.col("source").eqNullSafe(F.col("same")))
                     .drop("same")
                     .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))), "mix-sources")

    renamed = sources.withColumnRenamed("source", "of")
    rated = units.join(renamed, units["source"].eqNullSafe(renamed["of"])).drop("of")
    whole, part = F.floor("rate"), F.col("rate") - F.floor("rate")
    open_units = rated.where((F.col("size") > 0) & (part > 0)).select(
        "source", F.floor(draw(F.lit(seed), "id", "text_key") * F.ceil(F.col("units") / GROUP)).alias("place"),
        F.struct(F.struct("id", "text_key", "size", "rows").alias("unit"),
                 (F.col("size") * F.col("rows")).cast("double").alias("size"), part.alias("part"),
                 draw(F.lit(seed), F.lit("first"), "id", "text_key").alias("chance")).alias("item"))

    settled = []
    groups = (sources.agg(F.max("units")).first()[0] or 0) / GROUP
    while True:
        state = _settle(F.array_sort(F.collect_list("item")))
        level = stored(open_units.groupBy("source", "place").agg(state.alias("state")), "mix-level")
        settled.append(level.select("source", F.explode("state.done").alias("done")).select("source", "done.unit.*", "done.more"))
        last = level.select("source", "place", "state.open.*")
        chance = draw(F.lit(seed), F.lit(len(settled)), "unit.id", "unit.text_key")
        if groups <= 1:
            settled.append(last.select("source", "unit.*", (chance < F.col("part")).alias("more")))
            break
        groups /= GROUP
        open_units = last.select("source", F.floor(F.col("place") / GROUP).alias("place"),
                                 F.struct("unit", "size", "part", chance.alias("chance")).alias("item"))
    settled.append(rated.where((F.col("size") == 0) | (part == 0)).select(
        "source", "id", "text_key", "size", "rows", (draw(F.lit(seed), "id", "text_key") < part).alias("more")))

    result = settled[0]
    for rows in settled[1:]:
        result = result.unionByName(rows)
    result = result.join(renamed, result["source"].eqNullSafe(renamed["of"]))
    return result.select(F.col("id").alias(id_col), "text_key", F.col("source").alias(source_col), "rows", "size",
                         "source_size", "target", (whole + F.col("more").cast("long")).cast("long").alias("copies"))
