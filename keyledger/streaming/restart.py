"""The daily-metrics stream stopped part-way and resumed from its checkpoint.

The stream first reads the access log file by file.  It is stopped twice, after one and then two
more batches (possibly in the middle of the next one).  A last run with the same checkpoint and
output processes the rest in batches of the usual size, so that a log of very many files does not
need as many batches.  A log that ends sooner ends the run at once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from keyledger.session import run_dir
from keyledger.sources.tables import table_path
from keyledger.streaming.common import run_until_done
from keyledger.streaming.daily_metrics import daily_metrics_result, start_daily_metrics


def _run_until_batches(spark: SparkSession, source: str, root: str, checkpoint: str, batches: int) -> None:
    """Start the stream and stop it once it has committed ``batches`` batches with rows
    in this run, which may be in the middle of the next batch."""
    query = start_daily_metrics(spark, source, root, checkpoint, max_files_per_trigger=1)
    while query.isActive:
        if sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0) >= batches:
            break
        time.sleep(0.05)
    query.stop()


def restart_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "restart_daily_metrics")
    source = table_path(data_dir, "visit_log")
    checkpoint = f"{root}/checkpoint"
    _run_until_batches(spark, source, root, checkpoint, batches=1)
    _run_until_batches(spark, source, root, checkpoint, batches=2)
    run_until_done(start_daily_metrics(spark, source, root, checkpoint))
    return daily_metrics_result(spark, root)
