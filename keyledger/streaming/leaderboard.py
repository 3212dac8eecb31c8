"""Top scores per name maintained over a stream of ``name score`` lines.

State: per name, its ``n`` largest scores so far (at most ``n`` integers), kept by a
pandas stateful function in the checkpointed state store.  Each micro-batch merges the
name's new scores into its state and emits the updated list; lists are written under
the batch id and the result table takes each name's latest list.  Invalid lines go to
a quarantine under the same batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyledger.session import run_dir
from keyledger.sources.tables import stream_lines, table_path
from keyledger.sources.text_records import parse_score_lines
from keyledger.streaming.common import BATCH, read_updates, run_until_done, start, stream_session, write_batch, write_update

TOPS = "name string, top array<int>"


def latest_tops(updates: DataFrame) -> DataFrame:
    return updates.groupBy("name").agg(F.max_by("top", BATCH).alias("top"))


def _merge_top(n: int):
    def merge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        top = list(state.get[0]) if state.exists else []
        for batch in batches:
            top = np.sort(np.concatenate([np.asarray(top, "int64"), batch["score"].to_numpy("int64")]))[::-1][:n].tolist()
        state.update((top,))
        yield pd.DataFrame({"name": [key[0]], "top": [top]})

    return merge


def _own_top(n: int):
    """Each batch of rows reduced to the ``n`` largest scores per name, before any shuffle."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values("score", ascending=False).groupby("name", sort=False).head(n)

    return reduce


def start_leaderboard(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    n: int = 5,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the leaderboard stream; ``on_batch(batch_id)`` runs after each batch's writes."""
    parsed = parse_score_lines(stream_lines(stream_session(spark), source, max_files_per_trigger))
    valid = parsed.where(F.col("reason").isNull()).select("name", "score")
    tops = valid.mapInPandas(_own_top(n), valid.schema).groupBy("name").applyInPandasWithState(
        _merge_top(n),
        outputStructType="name string, top array<int>",
        stateStructType="top array<bigint>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    tagged = tops.select("name", "top", F.lit(None).cast("string").alias("line")).unionByName(
        parsed.where(F.col("reason").isNotNull()).select(
            F.lit(None).cast("string").alias("name"), F.lit(None).cast("array<int>").alias("top"), "line"
        )
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            tops_now = batch.where(F.col("line").isNull()).select("name", "top")
            write_update(tops_now, f"{out_root}/updates", batch_id, TOPS, latest_tops)
            write_batch(batch.where(F.col("line").isNotNull()).select("line"), f"{out_root}/quarantine", batch_id)
        finally:
            batch.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    return start(tagged, checkpoint, per_batch, output_mode="update", processing_time=processing_time)


def leaderboard_result(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_tops(read_updates(spark, f"{out_root}/updates", TOPS))


def streaming_leaderboard(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the leaderboard stream over the score lines to the end; return the lists."""
    root = out_root or run_dir(spark, "streaming_leaderboard")
    run_until_done(start_leaderboard(spark, table_path(data_dir, "group_score_lines"), root, f"{root}/checkpoint"))
    return leaderboard_result(spark, root)
