"""Executors run this package's Python functions without an installed copy of it."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from keyledger.plans import keyed, scores
print("rows", keyed.udf_scalar_double(spark, {data!r}).count(), scores.udf_group_top_n(spark, {data!r}).count())
"""


def test_user_functions_run_from_another_folder():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    elsewhere = tempfile.mkdtemp(prefix="keyledger-elsewhere-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=repo, data=data)],
        cwd=elsewhere, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows 2500" in done.stdout
