"""The job catalogue and the command line."""

import os

from keyledger.__main__ import main
from keyledger.jobs import JOBS


def test_every_catalogued_job_is_callable():
    assert len(JOBS) >= 60 and all(callable(f) for f in JOBS.values())


def test_command_line_writes_a_result(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    assert main(["daily_metrics", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["daily_metrics"](spark, sf_small).count()


def test_command_line_writes_nested_columns_to_csv(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "board")
    assert main(["group_leaderboard", sf_small, "--out", out, "--format", "csv"]) == 0
    first = spark.read.csv(out).first()
    assert first[1].startswith("[")


def test_command_line_reads_raw_text_and_json_files(spark, sf_small, scratch_dir):
    for name in ("word_lines", "age_json", "score_json"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").select("line").write.text(os.path.join(scratch_dir, name))
    for job in ("word_count", "json_enrich"):
        out = os.path.join(scratch_dir, f"{job}-out")
        assert main([job, scratch_dir, "--out", out]) == 0
        assert sorted(map(str, spark.read.parquet(out).collect())) == sorted(map(str, JOBS[job](spark, sf_small).collect()))
