"""Running token counts over a stream of tab-separated text lines.

State: one running count per token in the checkpointed state store (a streaming
aggregation).  Each micro-batch emits the tokens it touched with their new totals
(update mode); these are written under the batch id and the result table takes, per
token, its latest total (totals only grow, so the latest is the largest).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.session import run_dir
from keyledger.sources.tables import stream_lines, table_path
from keyledger.sources.text_records import tokens
from keyledger.streaming.common import read_updates, run_until_done, start, stream_session, write_update

COUNTS = "word string, n long"


def latest_counts(updates: DataFrame) -> DataFrame:
    return updates.groupBy("word").agg(F.max("n").alias("n"))


def start_word_count(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the token-count stream; ``on_batch(batch_id)`` runs after each batch's writes."""
    counts = tokens(stream_lines(stream_session(spark), source, max_files_per_trigger)).groupBy(
        F.col("token").alias("word")
    ).agg(F.count(F.lit(1)).alias("n"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_update(batch, f"{out_root}/updates", batch_id, COUNTS, latest_counts)
        if on_batch is not None:
            on_batch(batch_id)

    return start(counts, checkpoint, per_batch, output_mode="update", processing_time=processing_time)


def word_count_result(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_counts(read_updates(spark, f"{out_root}/updates", COUNTS))


def streaming_word_count(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the token count stream over the word lines to the end; return the counts."""
    root = out_root or run_dir(spark, "streaming_word_count")
    run_until_done(start_word_count(spark, table_path(data_dir, "word_lines"), root, f"{root}/checkpoint"))
    return word_count_result(spark, root)
