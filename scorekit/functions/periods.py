"""UTC calendar periods of timestamp instants.

Months and days are taken in UTC from the epoch value of the instant, so the
result never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")


def month_index(month: Column | str) -> Column:
    """Months since 1970-01 of a date: consecutive months differ by one."""
    m = _col(month)
    return (F.year(m) - F.lit(1970)) * F.lit(12) + F.month(m) - F.lit(1)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact seconds from ``earlier`` to ``later`` (fractional), as a double."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros / F.lit(1_000_000.0)
