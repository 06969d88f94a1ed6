"""Strict text parsers.

Raw drops carry every field as text.  Spark's own casts are lenient in places
that matter here (a plain cast accepts ``NaN``, ``1e3`` or a date without a
time), so each parser first checks the text against the accepted form and only
then casts with ``try_cast``.  Text of any other form becomes NULL; nothing
raises.  All of it stays inside Spark's generated code: no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO date-time: date, space or T, hh:mm, optional :ss and fraction, optional
# Z or +hh:mm / -hh:mm; surrounding spaces allowed.
ISO_DATETIME = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\s*$"
# Whole number with optional sign; surrounding spaces allowed.
WHOLE_NUMBER = r"^\s*[+-]?\d+\s*$"
# Decimal text: optional minus, digits, optional point and digits.
DECIMAL_TEXT = r"^\s*-?\d+(\.\d+)?\s*$"
# Characters trimmed around a value (what ``\s`` matches).
WHITESPACE = " \t\n\r\f\u000b"
# Calendar date YYYY-MM-DD, nothing else.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO date-time text -> timestamp instant; text without a zone is UTC.

    One regular-expression match validates the text; the few accepted forms
    Spark's cast does not read as UTC (no seconds before a zone, ``Z``, no
    zone at all) are completed with plain string functions, so the cast
    always sees an explicit offset and never consults the session time zone.
    """
    s = _col(c)
    t = F.btrim(s, F.lit(WHITESPACE))
    no_seconds = (F.length(t) == 16) | F.substring(t, 17, 1).isin("Z", "+", "-")
    full = F.when(no_seconds, F.concat(F.substring(t, 1, 16), F.lit(":00"),
                                       F.substring(t, 17, 16))).otherwise(t)
    has_offset = F.substring(full, -6, 1).isin("+", "-")
    zoned = (F.when(F.endswith(full, F.lit("Z")),
                    F.concat(F.substring(full, 1, F.length(full) - 1), F.lit("+00:00")))
             .when(has_offset, full)
             .otherwise(F.concat(full, F.lit("+00:00"))))
    return F.when(s.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def with_utc_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace text columns ``cols`` of ``df`` with parsed UTC timestamps.

    Same result as :func:`parse_utc_timestamp` per column, computed in three
    projections (trim and validate; complete the seconds; add the zone and
    cast) so each intermediate text is computed once per row rather than once
    per branch that reads it.
    """
    tmp = {c: (f"__t_{i}", f"__ok_{i}", f"__f_{i}") for i, c in enumerate(cols)}
    staged = df.select("*", *[F.btrim(F.col(c), F.lit(WHITESPACE)).alias(tmp[c][0]) for c in cols],
                       *[F.col(c).rlike(ISO_DATETIME).alias(tmp[c][1]) for c in cols])

    def full(c: str) -> Column:
        t = F.col(tmp[c][0])
        no_seconds = (F.length(t) == 16) | F.substring(t, 17, 1).isin("Z", "+", "-")
        return F.when(no_seconds, F.concat(F.substring(t, 1, 16), F.lit(":00"),
                                           F.substring(t, 17, 16))).otherwise(t)

    staged = staged.select("*", *[full(c).alias(tmp[c][2]) for c in cols])

    def zoned(c: str) -> Column:
        f = F.col(tmp[c][2])
        text = (F.when(F.endswith(f, F.lit("Z")),
                       F.concat(F.substring(f, 1, F.length(f) - 1), F.lit("+00:00")))
                .when(F.substring(f, -6, 1).isin("+", "-"), f)
                .otherwise(F.concat(f, F.lit("+00:00"))))
        return F.when(F.col(tmp[c][1]), text.try_cast("timestamp"))

    return staged.select(*[zoned(c).alias(c) if c in tmp else F.col(c) for c in df.columns])


def parse_whole_number(c: Column | str, dtype: str = "int") -> Column:
    """Whole-number text (spaces around allowed) -> integer; else NULL."""
    s = _col(c)
    return F.when(s.rlike(WHOLE_NUMBER), F.trim(s).try_cast(dtype))


def parse_decimal_text(c: Column | str, dtype: str = "double") -> Column:
    """Plain decimal text (``-12.50``) -> number; NA, NaN, commas -> NULL."""
    s = _col(c)
    return F.when(s.rlike(DECIMAL_TEXT), F.trim(s).try_cast(dtype))


def parse_iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text -> date; anything else (or an invalid day) -> NULL."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE), s.try_cast("date"))


def null_token(c: Column | str, tokens: tuple[str, ...] = ("", "NULL")) -> Column:
    """Text with the given NULL spellings turned into real NULLs."""
    s = _col(c)
    return F.when(~s.isin(*tokens), s)
