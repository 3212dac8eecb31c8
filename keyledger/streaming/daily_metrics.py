"""Daily distinct visitors and sales over a stream of access-log lines.

State: the (day, visitor) pairs seen so far, kept by Spark's streaming deduplication in
the checkpointed state store (no watermark, so a late line is never dropped).  Each
micro-batch contributes, per day, the number of pairs seen for the first time and the
sum of its amounts; these increments are written under the batch id, and the result
table is their sum per day.  Invalid lines go to a quarantine under the same batch id.
Replaying a batch after a stop rewrites exactly the same partitions, so no line is lost
or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.session import run_dir
from keyledger.sources.tables import stream_lines, table_path
from keyledger.sources.text_records import parse_visit_lines
from keyledger.streaming.common import read_batches, read_updates, run_until_done, start, stream_session, write_batch, write_update

INCREMENTS = "day string, visitors long, sales long"


def daily_totals(increments: DataFrame) -> DataFrame:
    return increments.groupBy("day").agg(
        F.sum("visitors").cast("long").alias("visitors"), F.sum("sales").cast("long").alias("sales")
    )


def daily_increments(lines: DataFrame) -> DataFrame:
    """The tagged rows of a log stream: first (day, visitor) pairs, then sales and bad lines.

    Two branches read the stream: the deduplicated pairs, and one pass that tags each
    line as a sale (valid) or a bad line (quarantined).
    """
    parsed = parse_visit_lines(lines)
    firsts = (
        parsed.where(F.col("reason").isNull())
        .select("day", "visitor")
        .dropDuplicates(["day", "visitor"])
        .select(
            "day", F.lit("visitor").alias("kind"), F.lit(1).cast("long").alias("v"),
            F.lit(None).cast("string").alias("line"), F.lit(None).cast("string").alias("reason"),
        )
    )
    good = F.col("reason").isNull()
    rest = parsed.select(
        F.when(good, F.col("day")).alias("day"),
        F.when(good, F.lit("sales")).otherwise(F.lit("bad")).alias("kind"),
        F.when(good, F.col("amount").cast("long")).otherwise(F.lit(0).cast("long")).alias("v"),
        F.when(~good, F.col("line")).alias("line"),
        "reason",
    )
    return firsts.unionByName(rest)


def start_daily_metrics(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the stream over the log files at ``source``; outputs go below ``out_root``.

    ``on_batch(batch_id)`` is called after a batch's outputs are written and before
    Spark commits the batch, e.g. to report progress.  If it raises, the query stops
    and the batch is replayed on restart, rewriting the same outputs.
    """
    increments_root = f"{out_root}/increments"
    quarantine_root = f"{out_root}/quarantine"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(F.col("kind") != "bad")
            per_day = good.groupBy("day").agg(
                F.sum(F.when(F.col("kind") == "visitor", F.col("v")).otherwise(0)).alias("visitors"),
                F.sum(F.when(F.col("kind") == "sales", F.col("v")).otherwise(0)).alias("sales"),
            )
            write_update(per_day, increments_root, batch_id, INCREMENTS, daily_totals)
            write_batch(batch.where(F.col("kind") == "bad").select("line", "reason"), quarantine_root, batch_id)
        finally:
            batch.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    lines = stream_lines(stream_session(spark), source, max_files_per_trigger)
    return start(daily_increments(lines), checkpoint, per_batch, processing_time=processing_time)


def daily_metrics_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The current result table: per day, distinct visitors and sales so far."""
    return daily_totals(read_updates(spark, f"{out_root}/increments", INCREMENTS))


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/quarantine", "line string, reason string").select("line", "reason")


def streaming_daily_metrics(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the stream over the access log until all lines are processed; return the result table."""
    root = out_root or run_dir(spark, "streaming_daily_metrics")
    run_until_done(start_daily_metrics(spark, table_path(data_dir, "visit_log"), root, f"{root}/checkpoint"))
    return daily_metrics_result(spark, root)
