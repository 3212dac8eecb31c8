"""Ages attached to a stream of JSON score lines, keeping scores above a bound.

The ages are a fixed table parsed once from JSON lines (its malformed lines are
quarantined at start).  Each score line is parsed, filtered and joined with the ages
inside its micro-batch (a stream-static join, no state needed); the pairs are
appended as JSON lines under the batch id, and malformed score lines go to a
quarantine under the same batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.plans.enrich import enrich_high_scores, json_records
from keyledger.plans.people import BOUND
from keyledger.session import run_dir
from keyledger.sources.json_lines import parse_json_lines
from keyledger.sources.tables import stream_lines, table_path
from keyledger.streaming.common import run_until_done, start, write_batch


def start_json_enrich(
    spark: SparkSession,
    source: str,
    age_rows: DataFrame,
    out_root: str,
    checkpoint: str,
    bound: int = BOUND,
    max_files_per_trigger: int | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the enrichment stream; ``on_batch(batch_id)`` runs after each batch's writes."""
    parsed = parse_json_lines(stream_lines(spark, source, max_files_per_trigger), {"name": "string", "score": "int32"})
    pairs = enrich_high_scores(parsed.where(F.col("reason").isNull()), age_rows, bound)
    tagged = pairs.withColumn("line", F.lit(None).cast("string")).unionByName(
        parsed.where(F.col("reason").isNotNull()).select(
            F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("age"),
            F.lit(None).cast("int").alias("score"), "line",
        )
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(F.col("line").isNull()).select("name", "age", "score")
            write_batch(good, f"{out_root}/pairs", batch_id, fmt="json")
            write_batch(batch.where(F.col("line").isNotNull()).select("line"), f"{out_root}/quarantine", batch_id)
        finally:
            batch.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    return start(tagged, checkpoint, per_batch)


def json_enrich_result(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema("name string, age int, score int, batch_id long").json(f"{out_root}/pairs").select(
        "name", "age", "score"
    )


def streaming_json_enrich(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the enrichment stream over the JSON score lines to the end; return the pairs."""
    root = out_root or run_dir(spark, "streaming_json_enrich")
    ages = json_records(spark, data_dir, "age_json", {"name": "string", "age": "int32"}, "streaming_json_enrich")
    run_until_done(start_json_enrich(spark, table_path(data_dir, "score_json"), ages, root, f"{root}/checkpoint"))
    return json_enrich_result(spark, root)
