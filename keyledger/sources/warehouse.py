"""Tab-delimited warehouse tables: create, load a text file, read back with a schema.

A delimited table stores the file's lines unchanged (like a warehouse ``LOAD DATA``,
which copies the file without parsing it) in a text table ``<name>_lines``, and a view
``<name>`` applies the schema on read with the usual delimited-text rules:

* fields are split on the separator; a missing field is null; extra fields are ignored;
* the null marker ``\\N`` is null; an empty string field stays an empty string and a
  blank line gives an empty first field; quotes are kept as characters;
* an int field holds the integer part of a decimal number ('95.5' gives 95); anything
  else (' 95', 'x', '1e3', values beyond 32 bits) is null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from keyledger.functions.text import literal_regex
from keyledger.session import run_dir, shared_dir

# A decimal number over the whole field; \z (not $) so a trailing line break never matches.
_DECIMAL_SQL = r"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\z'"


def _field_sql(index: int, kind: str) -> str:
    field = f"get(_f, {index})"
    if kind == "string":
        return f"CASE WHEN {field} = '\\\\N' THEN NULL ELSE {field} END"
    if kind == "int":
        integer_part = f"regexp_extract({field}, '^([+-]?[0-9]*)', 1)"
        return (
            f"CASE WHEN {field} <> '\\\\N' AND {field} RLIKE {_DECIMAL_SQL} THEN "
            f"try_cast(CASE WHEN {integer_part} RLIKE '[0-9]' THEN {integer_part} ELSE '0' END AS INT) END"
        )
    raise ValueError(f"unsupported column type {kind!r}")


def lines_table(name: str) -> str:
    return f"{name}_lines"


def create_delimited_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[tuple[str, str]],
    sep: str = "\t",
    location: str | None = None,
) -> None:
    """Drop and recreate the delimited table ``name`` with ``columns`` (name, 'string'|'int').

    The lines live at ``location`` (by default a new folder of this run below the shared
    checkpoint folder), so a table recreated in a later session never meets files left
    by an earlier one, and dropping the table never deletes data.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    drop_delimited_table(spark, name)
    spark.catalog.createTable(
        lines_table(name),
        path=location or run_dir(spark, f"tables/{name}"),
        source="text",
        schema=StructType([StructField("line", StringType())]),
        lineSep="\n",
    )
    sep_sql = literal_regex(sep).replace("\\", "\\\\").replace("'", "\\'")
    fields = ", ".join(f"{_field_sql(i, kind)} AS {col}" for i, (col, kind) in enumerate(columns))
    spark.sql(
        f"CREATE VIEW {name} AS SELECT {fields} "
        f"FROM (SELECT split(line, '{sep_sql}', -1) AS _f FROM {lines_table(name)})"
    )


def drop_delimited_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {lines_table(name)}")


def load_lines(lines: DataFrame, name: str, column: str = "line") -> None:
    """Append the text lines of ``lines`` to the delimited table ``name``, unparsed."""
    lines.select(column).write.insertInto(lines_table(name))


def save_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Replace the table ``name`` with ``df`` and return the table as stored.

    The rows are written to ``location`` (by default a new folder of this run below the
    shared checkpoint folder) and the table is pointed at it; the previous rows stay
    where they were, untouched.
    """
    spark = df.sparkSession
    path = location or run_dir(spark, f"tables/{name}")
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int, location: str | None = None) -> DataFrame:
    """Replace the table ``name`` with ``df`` hashed into ``buckets`` files by ``key``, sorted by it.

    Two tables bucketed the same way on the join key join without a shuffle and without
    a sort: each task reads the matching bucket of both sides.  Worth it for tables
    joined again and again on the same key, such as people and their scores by name.
    """
    spark = df.sparkSession
    path = location or run_dir(spark, f"tables/{name}")
    df.write.mode("overwrite").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return spark.table(name)


def append_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Append ``df`` to the table ``name``, creating it over ``location`` when it is missing.

    The default location is fixed per table name below the shared checkpoint folder, so
    a new session finds the rows appended by earlier ones.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        path = location or f"{shared_dir(spark)}/keyledger/tables/{name.replace('.', '/')}"
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    df.write.insertInto(name)


@contextmanager
def in_database(spark: SparkSession, database: str | None) -> Iterator[None]:
    """Run the enclosed statements with ``database`` as the current database, then restore it."""
    if database is None:
        yield
        return
    previous = spark.catalog.currentDatabase()
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)
