"""Session helpers: where jobs keep intermediate tables, checkpoints and quarantines.

Jobs never use a machine-local temporary folder on a cluster.  The shared folder is the
one the cluster names in ``spark.checkpoint.dir``; every run writes below it into a
fresh sub-folder, so concurrent runs never collide and nothing is ever deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "keyledger"


def local_cores(spark: SparkSession) -> int | None:
    """The number of task threads when Spark runs in local mode, else None."""
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        return None
    if master == "local":
        return 1
    inside = master[master.index("[") + 1 : master.index("]")].split(",")[0]
    return (os.cpu_count() or 1) if inside == "*" else int(inside)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (a test or a laptop), a
    fresh local folder is created and registered as the checkpoint folder.  On a
    cluster the setting is required, because a machine-local folder would not be
    visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if local_cores(spark) is None:
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="keyledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of one job step."""
    return f"{shared_dir(spark)}/{_PACKAGE_FOLDER}/{purpose}/{uuid.uuid4().hex}"
