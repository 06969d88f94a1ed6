"""CSV drops and exports.

Writer and reader share one dialect: header line, comma separator, fields
quoted with ``"`` when they hold a separator, quote or line break, quotes
doubled inside quoted fields, NULL written as an empty field.  Readers take
every column as text and accept quoted fields that span lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.functions.parsing import parse_utc_timestamp
from scorekit.operators.serving import load_lines_strict
from scorekit.schemas import LANDED_AT, RAW_LAYOUT, SCORECARD_COLUMNS, SOURCE_FILE
from scorekit.sources.tables import path_exists, read_raw, table_path

DIALECT = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
           "nullValue": "", "lineSep": "\n",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, files: int | None = None) -> str:
    """Replace the CSV folder at ``path`` with ``df`` (header, quoted, doubled quotes).

    ``files`` repartitions to that many part files; the default keeps the
    DataFrame's own partitioning so the write stays parallel.
    """
    out = df.repartition(files) if files else df
    (out.write.mode("overwrite").options(**DIALECT)
        .option("emptyValue", '""').option("quoteAll", "false")
        .csv(path))
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as exactly one header CSV file under ``path``.

    ``repartition(1)`` (not ``coalesce``) keeps the stages before it parallel;
    only the final, already aggregated rows pass through one writer task.
    """
    return write_csv(df, path, files=1)


def read_csv_text(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read a header CSV folder with every column as text.

    Quoted fields may span lines.  With ``strict``, a line with more fields
    than the header fails the read.  NULL and empty fields both come back as
    NULL.
    """
    reader = (spark.read.options(**DIALECT).option("multiLine", "true")
              .option("inferSchema", "false")
              .option("mode", "FAILFAST" if strict else "PERMISSIVE"))
    df = reader.csv(path)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])


def read_csv_positional(spark: SparkSession, path: str, columns: list[str],
                        glob: str = "*.csv") -> DataFrame:
    """Read header CSV files by position as text columns named ``columns``.

    Files are matched by ``glob``; the header line is skipped, not trusted.
    Extra or missing fields fail the read.  Adds ``file_name`` (the file's
    path) and ``file_modified_at``.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (spark.read.options(**DIALECT).option("multiLine", "true")
          .option("enforceSchema", "true").option("mode", "FAILFAST")
          .option("pathGlobFilter", glob)
          .schema(schema).csv(path))
    return with_file(df)


def read_csv_by_name(spark: SparkSession, path: str, columns: Sequence[str], glob: str = "*.csv") -> DataFrame:
    """Read header CSV files whose headers may order ``columns`` differently, as text.

    Each file's own header says which field is which.  A header with other names
    than ``columns``, or a line with more or fewer fields, fails the read.  Empty
    fields are NULL.  Adds ``file_name`` and ``file_modified_at``.  Files are read
    once: a task reads a file from its start, so it meets the header first.
    """
    fields = ", ".join(f"_{i} string" for i in range(len(columns)))
    lines = (spark.read.options(**DIALECT | {"header": "false"}).option("multiLine", "true").option("mode", "FAILFAST")
             .option("pathGlobFilter", glob).schema(fields).csv(path))

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places = None, []
        for batch in batches:
            files = batch.column("file_name")
            starts = np.flatnonzero(np.diff(files.dictionary_encode().indices.to_numpy(), prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                if files[start].as_py() != current:
                    current = files[start].as_py()
                    header = [batch.column(i)[start].as_py() for i in range(len(columns))]
                    if set(header) != set(columns):
                        raise ValueError(f"{current}: expected the columns {', '.join(columns)}, found {header}")
                    places = [*map(header.index, columns), len(columns), len(columns) + 1]
                    start += 1
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(start, end - start) for i in places], names)

    names = [*columns, "file_name", "file_modified_at"]
    schema = ", ".join([*(f"`{c}` string" for c in columns), "file_name string", "file_modified_at timestamp"])
    named = with_file(lines).mapInArrow(by_name, schema)
    return named.select(*(F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns), "file_name", "file_modified_at")


def read_drop(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw dataset with its provenance: ``<root>/<name>.parquet``, or header CSV files in ``<root>/<name>``.

    Rows of CSV files come from the file that holds them.  They landed at the time
    in their ``landed_at`` field or, where files have no such field, when the file
    was last changed.
    """
    if path_exists(spark, table_path(root, f"{name}.parquet")):
        return read_raw(spark, root, name)
    folder = table_path(root, name)
    has_time = LANDED_AT in spark.read.options(**DIALECT).option("pathGlobFilter", "*.csv").csv(folder).columns
    rows = read_csv_by_name(spark, folder, [*RAW_LAYOUT[name], *([LANDED_AT] if has_time else [])])
    landed = parse_utc_timestamp(LANDED_AT) if has_time else F.col("file_modified_at")
    return rows.select(*RAW_LAYOUT[name], F.col("file_name").alias(SOURCE_FILE), landed.alias(LANDED_AT))


def with_file(lines: DataFrame) -> DataFrame:
    """Lines read from files, with ``file_name`` (the file's path) and ``file_modified_at``."""
    return lines.select("*", F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("file_modified_at"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``row_no``, each line's place in its file, to lines of files that are read whole."""
    placed = lines.select("*", F.monotonically_increasing_id().alias("_pos"))
    in_file = Window.partitionBy("file_name").orderBy("_pos")
    return placed.withColumn("row_no", F.row_number().over(in_file)).drop("_pos")


def read_serving_csv(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Load staged scorecard CSV files strictly into the serving schema.

    Fields are taken by position (the header line is skipped); empty fields
    and the text ``NULL`` are NULL; one unparseable field fails the load.
    Adds ``file_name``, ``file_modified_at`` and the data line number
    ``row_no`` within each file.
    """
    return load_lines_strict(number_lines(read_csv_positional(spark, path, list(SCORECARD_COLUMNS), glob)))
