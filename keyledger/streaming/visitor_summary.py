"""Per-visitor totals kept up to date over a stream of access-log lines.

State: the (visitor, date) pairs seen so far, kept by Spark's streaming deduplication
(no watermark, so late lines still count).  Each micro-batch contributes, per visitor,
its lines, its sales, the dates seen for the first time and the batch's earliest and
latest date; these increments are written under the batch id and the result table
combines them (sums, minimum, maximum).  Invalid lines go to a quarantine under the
same batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.plans.visits import DATE_PATTERN
from keyledger.session import run_dir
from keyledger.sources.tables import stream_lines, table_path
from keyledger.sources.text_records import parse_visit_lines
from keyledger.streaming.common import read_updates, run_until_done, start, stream_session, write_batch, write_update

INCREMENTS = "visitor int, visits long, active_days long, sales long, first_day date, last_day date"


def visitor_totals(increments: DataFrame) -> DataFrame:
    return increments.groupBy("visitor").agg(
        F.sum("visits").cast("long").alias("visits"),
        F.sum("active_days").cast("long").alias("active_days"),
        F.sum("sales").cast("long").alias("sales"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def visitor_increments(lines: DataFrame) -> DataFrame:
    """Tagged rows: first (visitor, date) pairs, and every line as a visit or a bad line."""
    parsed = parse_visit_lines(lines).withColumn("date", F.try_to_date("day", DATE_PATTERN))
    good = F.col("reason").isNull()
    firsts = (
        parsed.where(good & F.col("date").isNotNull())
        .select("visitor", "date")
        .dropDuplicates(["visitor", "date"])
        .select("visitor", "date", F.lit("day").alias("kind"), F.lit(0).cast("long").alias("amount"),
                F.lit(None).cast("string").alias("line"), F.lit(None).cast("string").alias("reason"))
    )
    rest = parsed.select(
        F.when(good, F.col("visitor")).alias("visitor"),
        F.when(good, F.col("date")).alias("date"),
        F.when(good, F.lit("visit")).otherwise(F.lit("bad")).alias("kind"),
        F.when(good, F.col("amount").cast("long")).otherwise(F.lit(0).cast("long")).alias("amount"),
        F.when(~good, F.col("line")).alias("line"),
        "reason",
    )
    return firsts.unionByName(rest)


def start_visitor_summary(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the stream over the log files at ``source``; outputs go below ``out_root``.

    ``on_batch(batch_id)`` runs after each batch's writes, before Spark commits it.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            per_visitor = (
                batch.where(F.col("kind") != "bad")
                .groupBy("visitor")
                .agg(
                    F.count(F.when(F.col("kind") == "visit", 1)).alias("visits"),
                    F.count(F.when(F.col("kind") == "day", 1)).alias("active_days"),
                    F.sum(F.when(F.col("kind") == "visit", F.col("amount")).otherwise(0)).alias("sales"),
                    F.min("date").alias("first_day"),
                    F.max("date").alias("last_day"),
                )
            )
            write_update(per_visitor, f"{out_root}/increments", batch_id, INCREMENTS, visitor_totals)
            write_batch(batch.where(F.col("kind") == "bad").select("line", "reason"), f"{out_root}/quarantine", batch_id)
        finally:
            batch.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    lines = stream_lines(stream_session(spark), source, max_files_per_trigger)
    return start(visitor_increments(lines), checkpoint, per_batch)


def visitor_summary_result(spark: SparkSession, out_root: str) -> DataFrame:
    """The current result table: per visitor, visits, active days, sales, first and last date."""
    return visitor_totals(read_updates(spark, f"{out_root}/increments", INCREMENTS))


def streaming_visitor_summary(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the per-visitor stream over the access log to the end; return the result table."""
    root = out_root or run_dir(spark, "streaming_visitor_summary")
    run_until_done(start_visitor_summary(spark, table_path(data_dir, "visit_log"), root, f"{root}/checkpoint"))
    return visitor_summary_result(spark, root)
