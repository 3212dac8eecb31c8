"""Reading the input tables of a data folder, in batch or as a stream.

Each input is one Parquet table per name under a data folder, e.g.
``<data_dir>/visit_log.parquet``.  Readers select only the columns a job uses, so the
scan reads no other column.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, restricted to ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The lines of input ``name``, in the string column ``line``.

    They come from the table ``<name>.parquet``, or where there is none, from the raw text
    file or folder of text files ``<name>``.
    """
    try:
        return read_table(spark, data_dir, name, "line")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_text_lines(spark, f"{data_dir.rstrip('/')}/{name}")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files at ``path`` (a file, folder or glob) as one row per line, column ``line``.

    Only a line feed ends a line, so a carriage return inside a line stays part of it.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def _stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    A file stream watches a folder; a single file is watched through a pattern whose
    last character is written as a one-character class, which matches only that file.
    """
    if os.path.isdir(path) or path.endswith("/") or not path:
        return path
    last = path[-1]
    return path[:-1] + ("[" + last + "]" if last.isalnum() else "\\" + last)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder, a glob or one file).

    A micro-batch takes ``max_files_per_trigger`` files, or by default about
    ``BATCH_BYTES`` of them, so a backlog never becomes one batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(_stream_glob(path))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of line tables: one string column ``line``."""
    return stream_table(spark, path, "line string", max_files_per_trigger)
