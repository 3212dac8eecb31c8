"""Database tables over JDBC: read in parallel slices, append query results.

Reads split a table on a numeric column into ``slices`` ranges between its minimum and
maximum; Spark adds ``OR column IS NULL`` to the first range, so every row is read
exactly once whatever the slice count.  Writes append through Spark's JDBC writer in
batches, one connection per task; errors propagate.  Appends are not idempotent under
task retry, so targets that must not see duplicates should load into a staging table
and move rows in one transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    slices: int,
    properties: dict[str, str],
    fetch_size: int = 10_000,
) -> DataFrame:
    """The whole table ``table``, read by ``slices`` parallel range queries on ``column``."""
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties={**properties, "fetchsize": str(fetch_size)})
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, slices),
        properties={**properties, "fetchsize": str(fetch_size)},
    )


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Append the rows of ``df`` to the existing table ``table``; errors fail the job."""
    df.write.jdbc(url, table, mode="append", properties={**properties, "batchsize": str(batch_size)})
