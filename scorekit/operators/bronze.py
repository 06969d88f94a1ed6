"""Bronze: raw drops as text, with provenance and a row hash.

Nothing is trimmed, cased or typed.  Each row keeps the file it came from,
when that file landed, when this run ingested it, and a hash of its business
columns that later layers use to break ties deterministically.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.functions.hashing import null_safe_hash, row_hash
from scorekit.schemas import LANDED_AT, RAW_PROVENANCE, SOURCE_FILE


def run_timestamp() -> dt.datetime:
    """One ingest time for a whole run, shared by every table it writes."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_time(ingested_at: dt.datetime | Column | None) -> Column:
    """A fixed UTC ingest time as a timestamp literal, or the query's time."""
    if ingested_at is None:
        return F.current_timestamp()
    if isinstance(ingested_at, Column):
        return ingested_at
    value = ingested_at
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    # Render as UTC text with an explicit offset, so the session zone is unused.
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00").cast("timestamp")


def business_columns(df: DataFrame, provenance: Sequence[str] = RAW_PROVENANCE) -> list[str]:
    """Columns of a raw drop other than its provenance, in table order."""
    return [c for c in df.columns if c not in provenance]


def add_provenance(df: DataFrame, ingested_at: dt.datetime | Column | None = None,
                   source_col: str = SOURCE_FILE, landed_col: str = LANDED_AT) -> DataFrame:
    """Rename drop provenance to ``_source_file``/``_landed_at``; add ``_ingested_at``."""
    return (df.withColumnRenamed(source_col, "_source_file")
              .withColumnRenamed(landed_col, "_landed_at")
              .withColumn("_ingested_at", ingest_time(ingested_at)))


def add_row_hash(df: DataFrame, cols: Sequence[str], null_safe: bool = False,
                 out: str = "_row_hash") -> DataFrame:
    """Add a SHA-256 hash of ``cols``.

    By default the landing hash (NULLs skipped, values joined with ``|``);
    with ``null_safe`` the hash of a JSON array that keeps NULL positions.
    """
    return df.withColumn(out, null_safe_hash(cols) if null_safe else row_hash(cols))


def to_bronze(raw: DataFrame, ingested_at: dt.datetime | Column | None = None) -> DataFrame:
    """A raw drop as a bronze table.

    Output: the business columns as text in table order, then
    ``_source_file, _landed_at, _ingested_at, _row_hash``.  One row per input
    row, repeats kept.
    """
    cols = business_columns(raw)
    text = [F.col(c).cast("string").alias(c) for c in cols]
    return raw.select(
        *text,
        F.col(SOURCE_FILE).alias("_source_file"),
        F.col(LANDED_AT).alias("_landed_at"),
        ingest_time(ingested_at).alias("_ingested_at"),
        row_hash(cols).alias("_row_hash"),
    )
