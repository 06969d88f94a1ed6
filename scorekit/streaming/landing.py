"""Load-once landing with Structured Streaming.

A file-source stream remembers, in its checkpoint, every file it has read, so
a rerun or a restart picks up only files it has not seen.  Each micro-batch
writes a folder of its own (``<target>/batch=<id>``), so a batch replayed after
a crash replaces what it left behind and adds nothing twice, and a drop that
arrives in several files or batches lands whole.  The checkpoint lives beside
the target (``<target>.progress``).

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived, then stops; schedule it as often as drops arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorekit.functions.parsing import parse_iso_date
from scorekit.operators import bronze as bronze_ops
from scorekit.operators import serving as serving_ops
from scorekit.schemas import EXPORT_LINE_KEYS, SCORECARD_COLUMNS
from scorekit.sources.csv import DIALECT, number_lines, with_file
from scorekit.sources.tables import path_exists

#: Keys that streams remember are kept on disk, within bounded memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

BatchWriter = Callable[[DataFrame, int], None]


def progress_dir(target: str) -> str:
    """Where a stream keeps its progress: next to the table it feeds."""
    return target.rstrip("/") + ".progress"


def file_stream(spark: SparkSession, source_dir: str, schema: StructType | str,
                glob: str = "*", fmt: str = "parquet", max_files: int | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """A stream of the files under ``source_dir``, or of the files and folders there that match ``glob``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(source_dir if glob == "*" else f"{source_dir.rstrip('/')}/{glob}")


def run_until_caught_up(stream: DataFrame, write_batch: BatchWriter, checkpoint: str) -> None:
    """Process everything that has arrived, then stop.  State that the stream keeps is on disk."""
    spark = stream.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
        query = (stream.writeStream.foreachBatch(write_batch)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch_folder(rows: DataFrame, target: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{target}/batch={batch_id}")


def landed(spark: SparkSession, target: str, before: int | None = None, since: int = 0) -> DataFrame | None:
    """The rows landed in ``target`` by batches from ``since`` on and before ``before``, or None when nothing has.

    Folders of other batches aren't read.
    """
    if not path_exists(spark, target):
        return None
    rows = spark.read.parquet(target).where(F.col("batch") >= since)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def land_files_once(spark: SparkSession, source_dir: str, target: str, schema: StructType | str,
                    glob: str = "*", fmt: str = "parquet", max_files: int | None = None,
                    checkpoint: str | None = None) -> None:
    """Land each file of the source in a bronze table exactly once.

    All rows of a file are kept, repeats included, and a drop may be spread
    over several files.  ``_ingested_at`` is the time of the micro-batch that landed a row.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(bronze_ops.to_bronze(batch), target, batch_id)

    stream = file_stream(spark, source_dir, schema, glob, fmt, max_files)
    run_until_caught_up(stream, write_batch, checkpoint or progress_dir(target))


def load_serving_once(spark: SparkSession, source_dir: str, target: str,
                      schema: StructType | str, glob: str = "*", fmt: str = "parquet",
                      max_files: int | None = None) -> None:
    """Append staged scorecard lines to the serving table, each file once.

    Lines are typed strictly: one unparseable field fails the batch and
    nothing of it is appended.  A file staged twice loads once: the stream keeps
    every ``(file_name, row_no)`` it has seen in its own state, on disk, so no batch
    reads the table.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One action only: every action on a batch runs its state anew.
        write_batch_folder(serving_ops.parse_serving_lines(batch), target, batch_id)

    stream = file_stream(spark, source_dir, schema, glob, fmt, max_files)
    run_until_caught_up(stream.dropDuplicates(list(EXPORT_LINE_KEYS)), write_batch, progress_dir(target))


def load_exports_once(spark: SparkSession, export_dir: str, target: str, glob: str = "*.csv",
                      max_files: int | None = None) -> None:
    """Append exported scorecard CSV files to the serving table, each file once.

    Like :func:`load_serving_once`, with each line's file, change time and
    number taken from the file itself.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(serving_ops.load_lines_strict(number_lines(batch)), target, batch_id)

    schema = ", ".join(f"{column} string" for column in SCORECARD_COLUMNS)
    stream = file_stream(spark, export_dir, schema, glob, "csv", max_files, DIALECT | {"multiLine": "true", "mode": "FAILFAST"})
    run_until_caught_up(with_file(stream), write_batch, progress_dir(target))


def emit_change_feed(spark: SparkSession, source_dir: str, target: str, summary: DataFrame,
                     schema: StructType | str, glob: str = "*", fmt: str = "parquet",
                     keys: Sequence[str] = ("seller_id", "month"),
                     max_files: int | None = None) -> None:
    """Append one tagged row per new staged line to a change-feed table.

    A line inserts when its key is in neither the summary nor any line
    emitted before it (in staging order), else it updates.  The stream's state
    has the lines already seen, so a line staged twice is emitted once; of the feed
    only the keys that it inserted are read, which are filed apart.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Read more than once below; the state should run only once.
        lines = batch.withColumn("month", parse_iso_date("month")).persist()
        emitted = landed(batch.sparkSession, target, batch_id)
        known = summary.select(*keys)
        if emitted is not None:
            known = known.unionByName(emitted.where("change = 'insert'").select(*keys))
        write_batch_folder(serving_ops.change_feed(known, lines, keys), target, batch_id, ["change"])
        lines.unpersist()

    stream = file_stream(spark, source_dir, schema, glob, fmt, max_files)
    run_until_caught_up(stream.dropDuplicates(list(EXPORT_LINE_KEYS)), write_batch, progress_dir(target))
