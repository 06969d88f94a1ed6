"""Exact duplicates found as documents stream in.

A streaming aggregation keeps one entry per text digest in a RocksDB state
store, without expiry: the digest, the id of the document that stays, where its
content lies, and the number of copies.  State and progress live in one folder,
so a later run reads new files only.  A digest that repeats is a hit; the full
text behind it is then compared, byte by byte, with the others of its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.common import ascii_lower, stored

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _normal(text_col: str) -> Column:
    return ascii_lower(F.coalesce(F.col(text_col), F.lit("")))


def sha256_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def track_copies(spark: SparkSession, path: str, state_dir: str, id_col: str = "doc_id",
                 text_col: str = "text", digest=sha256_digest) -> DataFrame:
    """Read the Parquet files at ``path`` that ``state_dir`` has not seen; return all groups.

    Columns: ``digest``, ``keep_id`` (the largest id), ``locator`` (file and
    row of its text) and ``group_size``.  ``path`` may be a pattern.  Each
    micro-batch writes the groups it changed to a folder of its own, so a
    repeated batch replaces itself.
    """
    schema = spark.read.parquet(path).schema
    files = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(path)
    locator = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    groups = (files.select(digest(_normal(text_col)).alias("digest"), F.struct(F.col(id_col).alias("id"), locator.alias("locator")).alias("entry"))
              .groupBy("digest").agg(F.max("entry").alias("entry"), F.count("*").alias("group_size")))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_dir}/groups/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        query = (groups.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", f"{state_dir}/progress").trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    newest = spark.read.parquet(f"{state_dir}/groups").groupBy("digest").agg(
        F.max_by(F.struct("entry", "group_size"), "batch").alias("group"))
    return newest.select("digest", F.col("group.entry.id").alias("keep_id"),
                         F.col("group.entry.locator").alias("locator"), "group.group_size")


def exact_duplicates(spark: SparkSession, path: str, state_dir: str, id_col: str = "doc_id",
                     text_col: str = "text", digest=sha256_digest) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after lower-casing A-Z; null counts
    as empty.  Of equal texts the row with the largest id stays; a null id is
    the smallest.  Rows that repeat an id and a text are copies too, and the
    one that comes first in the last file by name stays.  Where texts share a
    digest but differ, they are grouped by the texts themselves.
    """
    groups = stored(track_copies(spark, path, state_dir, id_col, text_col, digest), "copy-groups")
    docs = spark.read.parquet(path).select(
        F.col(id_col).alias("id"), _normal(text_col).alias("text"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"))
    docs = docs.withColumn("digest", digest(F.col("text")))

    # Copies fall together before the shuffle, so a large group costs one text per task.
    texts = docs.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    differs = stored(texts.where("low <> high").select("digest"), "digest-clashes")
    columns = [F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"]
    if differs.isEmpty():
        marked = docs.select("id", "digest", "at", *([] if digest is sha256_digest else ["text"])).join(groups, "digest")
        sha = F.col("digest") if digest is sha256_digest else F.sha2("text", 256)
        return marked.withColumn("kept", F.col("at") == F.col("locator")).withColumn("text_sha256", sha).select(*columns)

    exact = docs.join(differs, "digest", "left_semi").groupBy("digest", "text").agg(
        F.max(F.struct("id", "at")).alias("entry"), F.count("*").alias("group_size"))
    agreed = groups.join(differs, "digest", "left_anti").select(
        "digest", F.lit(None).cast("string").alias("text"), F.struct(F.col("keep_id").alias("id"), F.col("locator").alias("at")).alias("entry"), "group_size")
    by_text = docs.join(exact, ["digest", "text"])
    by_digest = docs.join(agreed.drop("text"), "digest")
    both = by_text.unionByName(by_digest.select(by_text.columns))
    return (both.withColumn("keep_id", F.col("entry.id")).withColumn("kept", F.col("at") == F.col("entry.at"))
            .withColumn("text_sha256", F.sha2("text", 256)).select(*columns))
