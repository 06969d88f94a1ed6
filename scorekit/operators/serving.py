"""Serving: the fixed serving schema, strict loads and keyed upserts.

The served summary holds one row per ``(seller_id, month)``.  Staged export
files revise it: per key the newest staged line wins (latest
``file_modified_at``, then greatest ``file_name``, then greatest ``row_no``).
An upsert updates the five measures of matched keys (NULLs included) and
keeps the summary's ``seller_state``; unmatched source keys are inserted
whole; nothing is deleted.  All of it is joins and aggregates - no ``MERGE``
is needed, so plain Parquet serves as storage.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions.parsing import null_token, parse_iso_date, parse_whole_number
from scorekit.operators.silver import keep_newest
from scorekit.schemas import (SCORECARD_COLUMNS, SCORECARD_KEYS, SCORECARD_MEASURES,
                              SERVING_TYPES)

LINE_ORDER = ("file_modified_at", "file_name", "row_no")


class LoadError(ValueError):
    """A staged line holds a field that does not parse; nothing was loaded."""


def conform(df: DataFrame) -> DataFrame:
    """Select the serving columns in order with their serving types.

    Revenue rounds half-up to cents; a value too large for ``decimal(12,2)``
    fails the job whatever the session's ANSI setting.  Idempotent.
    """
    cols = []
    for name in SCORECARD_COLUMNS:
        dtype = SERVING_TYPES[name]
        src = F.col(name)
        if name == "revenue":
            fitted = src.try_cast(dtype)
            cols.append(F.when(src.isNotNull() & fitted.isNull(),
                               F.raise_error(F.concat(F.lit("revenue does not fit decimal(12,2): "),
                                                      src.cast("string"))).cast(dtype))
                         .otherwise(fitted).alias(name))
        else:
            cols.append(src.cast(dtype).alias(name))
    return df.select(*cols)


def _number(text: Column) -> Column:
    """Decimal text as a double; NULL for anything else, such as ``0.5f`` or ``NaN``."""
    plain = F.trim(text)
    return F.when(plain.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), plain.try_cast("double"))


def _parsers() -> dict[str, Column]:
    t = {c: null_token(c) for c in SCORECARD_COLUMNS}
    return {
        "seller_id": t["seller_id"],
        "seller_state": t["seller_state"],
        "month": parse_iso_date(t["month"]),
        "orders": parse_whole_number(t["orders"], "bigint"),
        "revenue": F.trim(t["revenue"]).try_cast("decimal(12,2)"),
        "late_orders": parse_whole_number(t["late_orders"], "bigint"),
        "late_rate": _number(t["late_rate"]),
        "avg_review_score": _number(t["avg_review_score"]),
    }


def bad_field_count(lines: DataFrame) -> Column:
    """Number of present fields of a staged line that fail to parse."""
    flags = [F.when(null_token(c).isNotNull() & p.isNull(), 1).otherwise(0)
             for c, p in _parsers().items()]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total


def parse_serving_lines(lines: DataFrame, fail_fast: bool = True) -> DataFrame:
    """Staged text lines (serving field order) -> typed serving rows.

    Empty fields and the text ``NULL`` are NULL.  With ``fail_fast`` a line
    with an unparseable field makes the evaluation raise (so a write or an
    action over the result loads nothing); use :func:`validate_lines` to
    check eagerly.  ``file_name``, ``file_modified_at`` and ``row_no`` pass
    through.
    """
    parsed = [p.alias(c) for c, p in _parsers().items()]
    extra = [c for c in ("file_name", "file_modified_at", "row_no") if c in lines.columns]
    out = lines.select(*parsed, *extra, bad_field_count(lines).alias("_bad"))
    if fail_fast:
        guard = F.when(F.col("_bad") > 0, F.raise_error(F.concat(
            F.lit("unparseable staged line: "),
            F.coalesce(F.col("file_name").cast("string") if "file_name" in extra else F.lit("?"),
                       F.lit("?")),
            F.lit(" row "),
            F.coalesce(F.col("row_no").cast("string") if "row_no" in extra else F.lit("?"),
                       F.lit("?")))))
        out = out.where(guard.isNull())
    return out.drop("_bad")


def validate_lines(lines: DataFrame) -> None:
    """Raise :class:`LoadError` when any staged line has a bad field."""
    bad = lines.where(bad_field_count(lines) > 0)
    sample = bad.limit(5).collect()
    if sample:
        where = ", ".join(f"{r['file_name']}#{r['row_no']}" if "file_name" in r else str(r)
                          for r in sample)
        raise LoadError(f"staged lines with unparseable fields: {where}")


def load_lines_strict(lines: DataFrame) -> DataFrame:
    """Validate every staged line, then return them typed (repeats kept)."""
    validate_lines(lines)
    return parse_serving_lines(lines, fail_fast=False)


def newest_per_key(rows: DataFrame, keys: Sequence[str] = SCORECARD_KEYS,
                   order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Per key, the staged row with the latest file time, then greatest file
    name, then greatest line number."""
    return keep_newest(rows, keys, [F.col(c).desc_nulls_last() for c in order])


class DuplicateKeyError(ValueError):
    """An upsert source holds more than one row for a key."""


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = SCORECARD_KEYS,
           update_cols: Sequence[str] = SCORECARD_MEASURES,
           columns: Sequence[str] = SCORECARD_COLUMNS, check_unique: bool = False) -> DataFrame:
    """Merge ``source`` (one row per key) into ``target``.

    Matched keys take the source's ``update_cols`` (NULLs included) and keep
    the target's other columns; source-only keys are inserted whole;
    target-only keys stay.  Presence markers, not ``coalesce``, choose each
    value, so a NULL source measure overwrites.  Keys match by ``=``.

    With ``check_unique`` the source is checked first (one aggregation) and a
    key held twice raises :class:`DuplicateKeyError`; otherwise the caller
    guarantees uniqueness, as :func:`newest_per_key` does.
    """
    if check_unique:
        dup = (source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1).limit(3).collect())
        if dup:
            shown = ", ".join(str(tuple(r[k] for k in keys)) for r in dup)
            raise DuplicateKeyError(f"upsert source repeats keys: {shown}")
    others = [c for c in columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in others],
                      F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in others],
                      F.lit(True).alias("_in_s"))
    joined = t.join(s, list(keys), "full_outer")
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_s"), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
    return joined.select(*out)


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str] = SCORECARD_KEYS,
               update_cols: Sequence[str] = SCORECARD_MEASURES,
               columns: Sequence[str] = SCORECARD_COLUMNS) -> DataFrame:
    """Like :func:`upsert`, for keys that may be NULL: NULL equals NULL.

    Both sides hold a key once.  One grouping instead of a join.
    """
    others = [c for c in columns if c not in keys]
    held, new = F.struct(*others).alias("held"), F.struct(*others).alias("new")
    nothing = F.lit(None).cast(target.select(held).schema["held"].dataType)
    both = (target.select(*keys, held, nothing.alias("new"))
            .unionByName(source.select(*keys, nothing.alias("held"), new))
            .groupBy(*keys).agg(F.first("held", ignorenulls=True).alias("held"), F.first("new", ignorenulls=True).alias("new")))

    def value(column: str) -> Column:
        chosen, other = ("new", "held") if column in update_cols else ("held", "new")
        return F.when(F.col(chosen).isNotNull(), F.col(f"{chosen}.{column}")).otherwise(F.col(f"{other}.{column}")).alias(column)

    return both.select(*(F.col(c) if c in keys else value(c) for c in columns))


def pending_changes(summary: DataFrame, source: DataFrame, keys: Sequence[str] = SCORECARD_KEYS,
                    compare: Sequence[str] = SCORECARD_MEASURES,
                    columns: Sequence[str] = SCORECARD_COLUMNS) -> DataFrame:
    """Source keys whose values differ from the summary, tagged insert/update.

    Only ``compare`` columns are compared (NULL equals NULL), so a key whose
    measures all match yields nothing even if its state differs.
    """
    t = summary.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in compare],
                       F.lit(True).alias("_in_t"))
    joined = source.select(*columns).join(t, list(keys), "left")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    change = F.when(F.col("_in_t").isNull(), F.lit("insert")).when(differs, F.lit("update"))
    return (joined.withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select(*columns, "change"))


def merge_by_run(summary: DataFrame, lines: DataFrame, earlier: DataFrame | None = None, keys: Sequence[str] = SCORECARD_KEYS,
                 order: Sequence[str] = LINE_ORDER, compare: Sequence[str] = SCORECARD_MEASURES,
                 columns: Sequence[str] = SCORECARD_COLUMNS) -> DataFrame:
    """What each run merges into the summary, for many runs at once: one row per ``run`` and key that it has lines of.

    ``lines`` have the number of their ``run``.  A row holds the key as the run leaves
    it, with its ``change``: insert, update or NULL.  Of all lines up to a run the
    newest one counts, those ``earlier`` merged included.  Keys match by ``=``, so a
    key with a NULL is inserted by every run.
    """
    others = [c for c in columns if c not in keys and c not in compare]
    steps = newest_per_key(lines.select("run", *columns, *order), ["run", *keys], order)
    if earlier is not None:
        held = newest_per_key(earlier.join(lines.select(*keys), list(keys), "left_semi"), keys, order)
        steps = steps.unionByName(held.select(F.lit(None).cast("bigint").alias("run"), *columns, *order))
    by_run = Window.partitionBy(*keys).orderBy("run")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_named = functools.reduce(Column.__and__, (F.col(c).isNotNull() for c in keys))
    line = F.struct(*order, *compare)
    steps = steps.select("run", *keys, F.when(is_named, F.max(line).over(so_far)).otherwise(line).alias("_now"),
                         *(F.when(is_named, F.first(c).over(so_far)).otherwise(F.col(c)).alias(c) for c in others))
    steps = steps.withColumn("_before", F.when(is_named, F.lag("_now").over(by_run))).where("run IS NOT NULL")
    held = summary.select(*keys, F.struct(*others, *compare).alias("_held"))
    is_first = F.col("_before").isNull()

    def differs(state: str) -> Column:
        return functools.reduce(Column.__or__, (~F.col(f"_now.{c}").eqNullSafe(F.col(f"{state}.{c}")) for c in compare))

    change = (F.when(is_first & F.col("_held").isNull(), F.lit("insert"))
              .when(F.when(is_first, differs("_held")).otherwise(differs("_before")), F.lit("update")))
    value = {c: F.col(c) for c in keys} | {c: F.col(f"_now.{c}") for c in compare}
    value |= {c: F.when(F.col("_held").isNotNull(), F.col(f"_held.{c}")).otherwise(F.col(c)) for c in others}
    return steps.join(held, list(keys), "left").select("run", *(value[c].alias(c) for c in columns), change.alias("change"))


def after_runs(summary: DataFrame, steps: DataFrame, keys: Sequence[str] = SCORECARD_KEYS) -> DataFrame:
    """The summary after the runs whose ``steps`` :func:`merge_by_run` gave."""
    is_named = functools.reduce(Column.__and__, (F.col(c).isNotNull() for c in keys))
    changes = steps.where("change IS NOT NULL")
    last = keep_newest(changes.where(is_named), keys, [F.col("run").desc()])
    return upsert(summary, last.unionByName(changes.where(~is_named)), keys)


def table_changes(current: DataFrame, previous: DataFrame, keys: Sequence[str] = SCORECARD_KEYS,
                  compare: Sequence[str] = SCORECARD_MEASURES) -> DataFrame:
    """Rows changed between two snapshots of a keyed table.

    ``insert``: key only in ``current``; ``delete``: key only in ``previous``
    (its old values are returned); ``update``: a ``compare`` column differs
    (NULL equals NULL).  Unchanged keys yield nothing.
    """
    cols = [c for c in current.columns]
    now = current.select(*[F.col(c).alias(c) for c in cols], F.lit(True).alias("_now"))
    before = previous.select(*keys, *[F.col(c).alias(f"_p_{c}") for c in cols if c not in keys],
                             F.lit(True).alias("_before"))
    joined = now.join(before, list(keys), "full_outer")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    change = (F.when(F.col("_before").isNull(), F.lit("insert"))
              .when(F.col("_now").isNull(), F.lit("delete"))
              .when(differs, F.lit("update")))
    values = [F.col(c) if c in keys else
              F.when(F.col("_now").isNull(), F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c)
              for c in cols]
    return (joined.select(*values, change.alias("change"))
            .where(F.col("change").isNotNull()))


def replay_files(summary: DataFrame, lines: DataFrame, keys: Sequence[str] = SCORECARD_KEYS,
                 update_cols: Sequence[str] = SCORECARD_MEASURES,
                 columns: Sequence[str] = SCORECARD_COLUMNS) -> DataFrame:
    """The summary after merging staged files one at a time in staging order.

    Applying files in order (each file: its greatest ``row_no`` per key) has a
    closed form, computed here in one pass instead of one job per file: a
    key's measures come from the last file holding it, and an inserted key's
    other columns from the first file holding it.  Files staged twice count
    once.
    """
    distinct_lines = lines.dropDuplicates(["file_name", "row_no"])
    last = newest_per_key(distinct_lines, keys)
    first = keep_newest(distinct_lines, keys,
                        [F.col("file_modified_at").asc_nulls_last(),
                         F.col("file_name").asc_nulls_last(), F.col("row_no").desc_nulls_last()])
    others = [c for c in columns if c not in keys and c not in update_cols]
    source = (last.select(*keys, *update_cols)
              .join(first.select(*keys, *others), list(keys)))
    return upsert(summary, source.select(*columns), keys, update_cols, columns)


def change_feed(summary: DataFrame, lines: DataFrame,
                keys: Sequence[str] = SCORECARD_KEYS) -> DataFrame:
    """Tag each distinct staged line insert/update against the state before it.

    In staging order a line inserts when its key is in neither the summary
    nor any earlier line - i.e. it is the first line of a key unknown to the
    summary.  Every other line updates.
    """
    distinct_lines = lines.dropDuplicates(["file_name", "row_no"])
    first = keep_newest(distinct_lines, keys,
                        [F.col(c).asc_nulls_last() for c in LINE_ORDER])
    new_keys = (first.join(summary.select(*keys), list(keys), "left_anti")
                .select("file_name", "row_no", F.lit(True).alias("_inserts")))
    return (distinct_lines.join(new_keys, ["file_name", "row_no"], "left")
            .select("file_name", "row_no", *keys,
                    F.when(F.col("_inserts"), F.lit("insert")).otherwise(F.lit("update"))
                    .alias("change")))
