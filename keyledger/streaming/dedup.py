"""Each distinct access-log line passed downstream once, over a stream.

State: every line seen so far, kept by Spark's streaming deduplication (no watermark,
so a repeat is dropped however late it comes).  First occurrences go to a Parquet file
sink, whose log makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.session import run_dir
from keyledger.sources.tables import stream_lines, table_path
from keyledger.streaming.common import run_until_done, stream_session


def start_dedup(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    by_digest: bool = False,
) -> StreamingQuery:
    """Start the deduplicating stream over the line files at ``source``.

    By default the state holds every distinct line.  With ``by_digest`` it holds the
    lines' SHA-256 digests instead (32 bytes per line however long the line is); two
    different lines would only be taken for one on a digest collision.
    """
    lines = stream_lines(stream_session(spark), source, max_files_per_trigger)
    if by_digest:
        firsts = lines.withColumn("_digest", F.sha2("line", 256)).dropDuplicates(["_digest"]).drop("_digest")
    else:
        firsts = lines.dropDuplicates(["line"])
    return (
        firsts.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streaming_dedup_visits(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the deduplicating stream over the access log; return the emitted lines."""
    root = out_root or run_dir(spark, "streaming_dedup_visits")
    run_until_done(start_dedup(spark, table_path(data_dir, "visit_log"), f"{root}/lines", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/lines")


STREAMING_DEDUP_VISITS_SQL = "SELECT DISTINCT line FROM visit_log"
