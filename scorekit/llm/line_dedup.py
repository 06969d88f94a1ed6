"""Removing lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.llm.common import BLANKS, ascii_lower, stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: A line that very many documents hold is joined in this many parts.
SPLITS = 16


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, text_key, position, high, low) of each line long enough to count.

    ``high`` and ``low`` are a 128-bit hash of the trimmed, lower-cased line.
    """
    keys = docs.select(id_col, F.xxhash64(text_col).alias("text_key"), F.posexplode(_lines(F.col(text_col))).alias("position", "line"))
    keys = keys.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= min_chars)
    keys = keys.withColumn("line", ascii_lower(F.col("line")))
    return keys.select(id_col, "text_key", "position", F.xxhash64("line").alias("high"),
                       F.xxhash64(F.lit(1), "line").alias("low"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` or more documents hold.

    A shared line stays in the document with the largest id that holds it, as
    often as it stands there.  Lines are compared trimmed and with A-Z
    lower-cased; shorter ones than ``min_chars`` characters always stay.  The
    text is put together again by line position, and columns ``n_lines`` and
    ``n_dropped`` are added (columns of these names are replaced).  A null or empty text is one empty line.  Rows
    that repeat an id count as documents of their own unless they are the same
    text, and a null id counts as the smallest.  An empty table stays empty.
    """
    keys = stored(line_keys(docs, id_col, text_col, min_chars), "line-keys")
    shared = (keys.groupBy("high", "low")
              .agg(F.count_distinct(F.struct(id_col, "text_key")).alias("documents"), F.max(id_col).alias("keeper"))
              .where(F.col("documents") >= min_documents)
              .select("high", "low", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))).alias("split")))
    split = F.pmod(F.xxhash64(id_col, "text_key"), F.lit(SPLITS)).cast("int")
    dropped = (keys.withColumn("split", split).join(shared, ["high", "low", "split"]).where(~F.col(id_col).eqNullSafe(F.col("keeper")))
               .groupBy(F.col(id_col).alias("at_id"), F.col("text_key").alias("at_key"))
               .agg(F.collect_set("position").alias("at_lines")))
    joined = docs.join(dropped, docs[id_col].eqNullSafe(dropped["at_id"])
                       & (F.xxhash64(docs[text_col]) == dropped["at_key"]), "left")
    lines = _lines(docs[text_col])
    n_lines, n_dropped = F.size(lines), F.coalesce(F.size(dropped["at_lines"]), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), dropped["at_lines"])
    text = F.when(dropped["at_lines"].isNull(), docs[text_col]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, n_lines.cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"))
