"""Helpers shared by the streaming jobs: batch-keyed writes and running a query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.session import local_cores

BATCH = "batch_id"


def stream_session(spark: SparkSession) -> SparkSession:
    """The session a stateful stream is built in.

    The number of state partitions of a stream is fixed when it first starts, from
    ``spark.sql.shuffle.partitions``.  On a cluster that setting is used as it is.  In
    local mode the stream is built in a child session (same SparkContext, own SQL
    settings) with one state partition per core, since more only adds per-batch
    overhead there; the caller's session is left unchanged.
    """
    cores = local_cores(spark)
    if cores is None or int(spark.conf.get("spark.sql.shuffle.partitions")) <= cores:
        return spark
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(cores))
    return child


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as the partition ``batch_id=<batch_id>`` of the table at ``root``.

    Only that partition is replaced, so replaying a batch after a restart rewrites its
    own rows and leaves other batches untouched.
    """
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .format(fmt)
        .save(root)
    )


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows that ``write_batch`` has written at ``root``; none if no batch had any."""
    schema = f"{schema}, {BATCH} long"
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_updates(spark: SparkSession, root: str, schema: str, upto: int | None = None) -> DataFrame:
    """The rows that make up the table at ``root``: its last snapshot and the batches after it.

    With ``upto``, the table as of that batch, from snapshots before it.
    """
    snapshots, batches = read_batches(spark, f"{root}-snapshots", schema), read_batches(spark, root, schema)
    if upto is not None:
        snapshots, batches = snapshots.where(F.col(BATCH) < upto), batches.where(F.col(BATCH) <= upto)
    last = snapshots.agg(F.max(BATCH)).first()[0]
    if last is None:
        return batches
    return snapshots.where(F.col(BATCH) == last).unionByName(batches.where(F.col(BATCH) > last))


def write_update(
    df: DataFrame, root: str, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = 50
) -> None:
    """Write a batch as ``write_batch`` does, and after every ``every`` batches a snapshot.

    ``merge`` turns rows of many batches into one row per key.  A snapshot holds the merged
    table so far, so that readers need at most ``every`` batches besides it; older batches
    and snapshots may then be deleted.  A replayed batch writes the same snapshot again.
    """
    write_batch(df, root, batch_id)
    if (batch_id + 1) % every == 0:
        write_batch(merge(read_updates(df.sparkSession, root, schema, upto=batch_id)), f"{root}-snapshots", batch_id)


def start(
    stream: DataFrame,
    checkpoint: str,
    foreach_batch=None,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with its checkpoint; by default process what is available and stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; a failed query raises its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
