"""Reading raw datasets and writing layer tables and versioned snapshots.

Every layer write replaces the table (``mode("overwrite")``), so reruns never
accumulate rows.  Served tables that readers query while a refresh runs are
published as numbered versions: a reader takes the newest version folder that
has a ``_SUCCESS`` marker, so it sees the old or the new snapshot, never a mix.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorekit.session import workspace_dir

_NUMBERED_DIR = re.compile(r"^[a-z]+=(\d+)$")


def table_path(root: str, name: str) -> str:
    return os.path.join(root.rstrip("/"), name)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw dataset stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, f"{name}.parquet"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A layer table written by :func:`write_table` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
    """Replace the table ``<root>/<name>`` with ``df``; returns its path."""
    path = table_path(root, name)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared working folder and read back.

    For plans that read it more than once: it is computed once, and a lost
    executor costs a reread.
    """
    path = workspace_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_table(spark: SparkSession, root: str, name: str, schema: str | None = None,
                 like: DataFrame | None = None) -> DataFrame:
    """Create an empty table when absent, typed by ``schema`` or ``like`` another; return the table."""
    path = table_path(root, name)
    if not path_exists(spark, path):
        schema = like.schema if like is not None else schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_named(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Replace the named table ``schema.name`` with ``df``; returns the table."""
    df.write.mode("overwrite").saveAsTable(f"`{schema}`.`{name}`")
    return df.sparkSession.table(f"`{schema}`.`{name}`")


def ensure_named(spark: SparkSession, schema: str, name: str, columns: StructType | str) -> DataFrame:
    """Create an empty named table when absent; an existing one keeps its rows.  Returns the table."""
    spark.createDataFrame([], columns).write.mode("ignore").saveAsTable(f"`{schema}`.`{name}`")
    return spark.table(f"`{schema}`.`{name}`")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all committed snapshots or batches under ``root``, in order."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        match = _NUMBERED_DIR.match(status.getPath().getName())
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(match.group(1)))
    return sorted(versions)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Number of the newest committed snapshot or batch under ``root`` (below ``before``), or None."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed snapshot under ``root`` (below ``before``), or None when there is none."""
    version = latest_version(spark, root, before)
    if version is None:
        return None
    return spark.read.parquet(os.path.join(root, f"v={version}"))


def publish_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as the next numbered snapshot, or as ``version``, and return its number.

    The committer writes ``_SUCCESS`` only after every file is in place, and
    readers ignore folders without it, so publishing is all-or-nothing.  One
    writer per root is assumed.
    """
    spark = df.sparkSession
    if version is None:
        current = latest_version(spark, root)
        version = 0 if current is None else current + 1
    df.write.mode("overwrite").parquet(os.path.join(root, f"v={version}"))
    return version
