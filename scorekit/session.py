"""Session setup and the shared working folder.

Jobs that write tables need a folder every executor can reach.  They take it
as an argument; when a caller does not pass one, :func:`workspace_dir` derives
it from the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every job in the library relies on.  UTC makes the session render
# timestamps the way the data defines them; the library's own period logic
# does not depend on it (see scorekit.functions.periods).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "scorekit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when the session has none."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """A stable output folder per job and input folder, so reruns find what they wrote."""
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return workspace_dir(spark, f"{job}/{tag}")


def workspace_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder named ``name`` for a job's outputs on shared storage.

    Under the session's checkpoint folder when one is set, else under the
    session's warehouse folder (``spark.sql.warehouse.dir``), which a cluster
    also keeps on shared storage.  With ``fresh=True`` a unique sub-folder is
    returned, so concurrent runs of the same job never share outputs.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = os.path.join(root.rstrip("/"), "scorekit", name)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def side_by_side(jobs: Iterable[Callable[[], object]]) -> list:
    """Run Spark jobs that don't need each other at the same time; returns their results in order.

    Cores that one job leaves idle, while it is planned or its last tasks end, work for the others.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        return [job.result() for job in [pool.submit(job) for job in jobs]]
