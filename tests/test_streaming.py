"""Streaming jobs: equal to their batch counterparts, across several batches and a restart."""

import os
import re

import pytest
from pyspark.sql import functions as F

from keyledger.plans import enrich, scores, visits, words
from keyledger.streaming import daily_metrics, dedup, json_enrich, leaderboard, restart, word_count
from keyledger.streaming.common import run_until_done
from tests.conftest import assert_matches_sql, normalise


def ODD():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def split_into_files(spark, table, folder, files=5):
    """Cut a line table into ``files`` Parquet files in line order, for multi-batch streams."""
    lines = spark.read.parquet(f"{ODD()}/{table}.parquet").withColumn("_pos", F.monotonically_increasing_id())
    lines.repartitionByRange(files, "_pos").sortWithinPartitions("_pos").drop("_pos").write.parquet(folder)


def same_rows(a, b):
    return normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


@pytest.mark.parametrize(
    "job,sql",
    [
        (daily_metrics.streaming_daily_metrics, visits.DAILY_METRICS_SQL),
        (word_count.streaming_word_count, words.WORD_COUNT_SQL),
        (dedup.streaming_dedup_visits, dedup.STREAMING_DEDUP_VISITS_SQL),
        (json_enrich.streaming_json_enrich, enrich.JSON_ENRICH_SQL),
        (leaderboard.streaming_leaderboard, scores.GROUP_LEADERBOARD_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_over_whole_table_matches_sql(spark, job, sql):
    assert_matches_sql(job(spark, ODD()), ODD(), sql)


def test_daily_metrics_over_many_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_into_files(spark, "visit_log", src, files=6)
    root = os.path.join(scratch_dir, "out")
    q = daily_metrics.start_daily_metrics(spark, src, root, os.path.join(root, "ckpt"), max_files_per_trigger=1)
    run_until_done(q)
    assert len(q.recentProgress) >= 6
    assert same_rows(daily_metrics.daily_metrics_result(spark, root), visits.daily_metrics(spark, ODD()))
    bad = spark.read.parquet(f"{ODD()}/visit_log.parquet").count() - visits.parse_visit_log(spark, ODD()).count()
    assert daily_metrics.quarantined_lines(spark, root).count() == bad


def test_daily_metrics_restart_counts_each_line_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_into_files(spark, "visit_log", src, files=6)
    root = os.path.join(scratch_dir, "out")
    ckpt = os.path.join(root, "ckpt")
    first = daily_metrics.start_daily_metrics(spark, src, root, ckpt, max_files_per_trigger=2)
    first.awaitTermination(timeout=3)
    first.stop()
    for _ in range(2):
        run_until_done(daily_metrics.start_daily_metrics(spark, src, root, ckpt, max_files_per_trigger=1))
    assert same_rows(daily_metrics.daily_metrics_result(spark, root), visits.daily_metrics(spark, ODD()))


def test_word_count_and_leaderboard_over_many_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "words")
    split_into_files(spark, "word_lines", src)
    root = os.path.join(scratch_dir, "wc")
    run_until_done(word_count.start_word_count(spark, src, root, os.path.join(root, "ckpt"), max_files_per_trigger=1))
    assert same_rows(word_count.word_count_result(spark, root), words.count_tokens(spark.read.parquet(f"{ODD()}/word_lines.parquet")))

    src = os.path.join(scratch_dir, "scores")
    split_into_files(spark, "group_score_lines", src)
    root = os.path.join(scratch_dir, "lb")
    run_until_done(leaderboard.start_leaderboard(spark, src, root, os.path.join(root, "ckpt"), max_files_per_trigger=1))
    assert same_rows(leaderboard.leaderboard_result(spark, root), scores.group_leaderboard(spark, ODD()))


def test_dedup_over_many_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_into_files(spark, "visit_log", src)
    root = os.path.join(scratch_dir, "dd")
    run_until_done(dedup.start_dedup(spark, src, os.path.join(root, "lines"), os.path.join(root, "ckpt"), max_files_per_trigger=1))
    got = spark.read.parquet(os.path.join(root, "lines"))
    assert got.count() == got.distinct().count() == spark.read.parquet(f"{ODD()}/visit_log.parquet").distinct().count()


def test_restarted_job_takes_the_rest_of_many_files_in_few_batches(spark, scratch_dir):
    # Made-up log lines: repeated lines, visitors who come back in other files, and one bad line a file.
    lines = [line for i in range(20) for line in (f"2023-1-{i % 3},{i % 7},http://a.test/x,{i}", "2023-1-1,001,http://a.test/x,5", f"bad {i}")]
    spark.createDataFrame([(line,) for line in lines], "line string").repartition(20).write.parquet(f"{scratch_dir}/visit_log.parquet")
    got = restart.restart_daily_metrics(spark, scratch_dir)
    assert same_rows(got, visits.daily_metrics(spark, scratch_dir))
    batches = {re.search(r"batch_id=(\d+)", path)[1] for path in got.inputFiles()}
    assert 3 < len(batches) < 12


def test_daily_metrics_batch_failing_after_its_writes_is_replayed_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_into_files(spark, "visit_log", src, files=4)
    root = os.path.join(scratch_dir, "out")
    ckpt = os.path.join(root, "ckpt")

    def fail_on_second_batch(batch_id):
        if batch_id == 1:
            raise RuntimeError("made-up crash after the batch's outputs were written")

    first = daily_metrics.start_daily_metrics(spark, src, root, ckpt, max_files_per_trigger=1, on_batch=fail_on_second_batch)
    with pytest.raises(Exception):
        run_until_done(first)
    run_until_done(daily_metrics.start_daily_metrics(spark, src, root, ckpt, max_files_per_trigger=1))
    assert same_rows(daily_metrics.daily_metrics_result(spark, root), visits.daily_metrics(spark, ODD()))
    bad = spark.read.parquet(f"{ODD()}/visit_log.parquet").count() - visits.parse_visit_log(spark, ODD()).count()
    assert daily_metrics.quarantined_lines(spark, root).count() == bad


def _stop_after_first_batch(query):
    import time

    deadline = time.time() + 120
    while time.time() < deadline and query.isActive:
        if any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            break
        time.sleep(0.05)
    query.stop()


def test_word_count_and_leaderboard_resume_after_a_stop(spark, scratch_dir):
    src = os.path.join(scratch_dir, "words")
    split_into_files(spark, "word_lines", src, files=4)
    root = os.path.join(scratch_dir, "wc")
    ckpt = os.path.join(root, "ckpt")
    _stop_after_first_batch(word_count.start_word_count(spark, src, root, ckpt, 1, processing_time="0 seconds"))
    run_until_done(word_count.start_word_count(spark, src, root, ckpt, 1))
    assert same_rows(word_count.word_count_result(spark, root), words.count_tokens(spark.read.parquet(f"{ODD()}/word_lines.parquet")))

    src = os.path.join(scratch_dir, "scores")
    split_into_files(spark, "group_score_lines", src, files=4)
    root = os.path.join(scratch_dir, "lb")
    ckpt = os.path.join(root, "ckpt")
    _stop_after_first_batch(leaderboard.start_leaderboard(spark, src, root, ckpt, max_files_per_trigger=1, processing_time="0 seconds"))
    run_until_done(leaderboard.start_leaderboard(spark, src, root, ckpt, max_files_per_trigger=1))
    assert same_rows(leaderboard.leaderboard_result(spark, root), scores.group_leaderboard(spark, ODD()))


def test_dedup_resumes_without_emitting_a_line_twice(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_into_files(spark, "visit_log", src, files=4)
    root = os.path.join(scratch_dir, "dd")
    first = dedup.start_dedup(spark, src, os.path.join(root, "lines"), os.path.join(root, "ckpt"), max_files_per_trigger=1)
    first.awaitTermination(timeout=2)
    first.stop()
    run_until_done(dedup.start_dedup(spark, src, os.path.join(root, "lines"), os.path.join(root, "ckpt"), max_files_per_trigger=1))
    got = spark.read.parquet(os.path.join(root, "lines"))
    assert got.count() == got.distinct().count() == spark.read.parquet(f"{ODD()}/visit_log.parquet").distinct().count()


def test_visitor_summary_stream_over_many_batches_equals_batch_job(spark, scratch_dir):
    from keyledger.streaming import visitor_summary

    src = os.path.join(scratch_dir, "src")
    split_into_files(spark, "visit_log", src, files=5)
    root = os.path.join(scratch_dir, "vs")
    run_until_done(visitor_summary.start_visitor_summary(spark, src, root, os.path.join(root, "ckpt"), 1))
    assert same_rows(visitor_summary.visitor_summary_result(spark, root), visits.visitor_summary(spark, ODD()))
    assert_matches_sql(visitor_summary.streaming_visitor_summary(spark, ODD()), ODD(), visits.VISITOR_SUMMARY_SQL)


def test_dedup_by_digest_emits_the_same_lines(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_into_files(spark, "visit_log", src, files=3)
    root = os.path.join(scratch_dir, "dd")
    run_until_done(dedup.start_dedup(spark, src, os.path.join(root, "lines"), os.path.join(root, "ckpt"),
                                     max_files_per_trigger=1, by_digest=True))
    got = spark.read.parquet(os.path.join(root, "lines"))
    expected = spark.read.parquet(f"{ODD()}/visit_log.parquet").distinct()
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_json_enrich_stream_over_many_batches(spark, scratch_dir):
    from keyledger.plans.enrich import json_records

    src = os.path.join(scratch_dir, "scores")
    split_into_files(spark, "score_json", src, files=4)
    ages = json_records(spark, ODD(), "age_json", {"name": "string", "age": "int32"}, "stream_case",
                        os.path.join(scratch_dir, "ages"))
    root = os.path.join(scratch_dir, "je")
    q = json_enrich.start_json_enrich(spark, src, ages, root, os.path.join(root, "ckpt"), max_files_per_trigger=1)
    run_until_done(q)
    assert len([p for p in q.recentProgress if p.get("numInputRows", 0) > 0]) >= 4
    assert same_rows(json_enrich.json_enrich_result(spark, root), enrich.json_enrich(spark, ODD()))
