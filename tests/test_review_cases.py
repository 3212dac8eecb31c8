"""Cases at the edges of the contracts: text after a document, empty logs, user functions, repeated rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyledger.operators.ranking import sort_spread
from keyledger.operators.udfs import apply_grouped, user_fold
from keyledger.plans import keyed
from keyledger.sources.json_lines import parse_json_lines
from keyledger.streaming import daily_metrics, leaderboard, restart, visitor_summary, word_count
from keyledger.streaming.common import read_updates, write_update


def test_only_complete_json_objects_are_accepted(spark):
    good = ['{"a.b":"x","n":1}', ' {"n":2} ', "{}"]
    bad = ['{"n":1} trailing', '{"n":1}{"n":2}', '{"n":1}}', '{"n":1},', '{"n":1},{"n":2}', '{"n":1}]', "[1]", "", '{"n":']
    rows = spark.createDataFrame([(x,) for x in good + bad], "line string")
    got = {r.line: r for r in parse_json_lines(rows, {"a.b": "string", "n": "int64"}).collect()}
    assert [x for x in good if got[x].reason] == []
    assert [x for x in bad if not got[x].reason] == []
    assert got[good[0]]["a.b"] == "x" and got[good[1]].n == 2


def test_the_last_of_a_repeated_json_member_counts(spark):
    good = {'{"s":"x","s":"y","n":1}': ("y", 1), '{"n":5,"n":"6","s":"z"}': ("z", None), '{"s":"t","o":{"a":1,"a":2}}': ("t", None),
            '{"s":{"a":1,"a":2},"n":4}': (None, 4)}
    bad = ['{"n":1,"n":2} trailing', '{"n":1,"n":2}}', '{"n":1,"n":2},', "{'n':1}", '{"s":"a\tb"}', '{"n":1,"n":2}] [', '{"n":1,"n":']
    rows = spark.createDataFrame([(x,) for x in [*good, *bad]], "line string")
    got = {r.line: r for r in parse_json_lines(rows, {"s": "string", "n": "int64"}).collect()}
    assert {x: (got[x].s, got[x].n) for x in good} == good and not any(got[x].reason for x in good)
    assert all(got[x].reason == "malformed" for x in bad)


def test_snapshots_replace_older_batches_and_survive_replays(spark, scratch_dir):
    root = f"{scratch_dir}/updates"

    def write(batch_id, n):
        rows = spark.createDataFrame([("a", n), (f"w{batch_id}", 1)], word_count.COUNTS)
        write_update(rows, root, batch_id, word_count.COUNTS, word_count.latest_counts, every=2)

    for batch_id in (0, 1, 2, 3, 3, 4):
        write(batch_id, 10 * batch_id)
    updates = read_updates(spark, root, word_count.COUNTS)
    assert {r.batch_id for r in updates.select("batch_id").distinct().collect()} == {3, 4}
    assert dict(word_count.latest_counts(updates).collect()) == {"a": 40, "w0": 1, "w1": 1, "w2": 1, "w3": 1, "w4": 1}


@pytest.mark.parametrize("lines", [[], ["", "no log line"]])
def test_streams_over_logs_without_valid_lines_return_no_rows(spark, scratch_dir, lines):
    for name in ("visit_log", "group_score_lines"):
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    for job in (daily_metrics.streaming_daily_metrics, leaderboard.streaming_leaderboard,
                visitor_summary.streaming_visitor_summary, restart.restart_daily_metrics):
        assert job(spark, scratch_dir).collect() == []


def test_word_stream_over_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "line string").coalesce(1).write.parquet(os.path.join(scratch_dir, "word_lines.parquet"))
    assert word_count.streaming_word_count(spark, scratch_dir).collect() == []


def test_a_clean_log_has_an_empty_quarantine(spark, scratch_dir):
    spark.createDataFrame([("2024-5-1,17,http://fern.test/mug,250",)], "line string").write.parquet(f"{scratch_dir}/visit_log.parquet")
    out = f"{scratch_dir}/out"
    assert len(daily_metrics.streaming_daily_metrics(spark, scratch_dir, out).collect()) == 1
    assert daily_metrics.quarantined_lines(spark, out).collect() == []


def test_a_counting_function_sees_the_whole_group(spark):
    df = spark.range(9).select(F.lit("a").alias("k"), F.col("id").alias("v")).repartition(3)
    assert apply_grouped(df, "k", "v", lambda v: [len(np.asarray(v))], "long", "n").first().n == [9]


def test_an_additive_fold_counts_its_seed_once_per_bucket(spark):
    df = spark.range(9).select(F.lit(1).alias("k"), F.lit(1).alias("v"), F.lit(0).alias("bucket")).repartition(3)
    fold = user_fold(df, "k", "v", "bucket", 1, keyed.added, keyed.added, keyed.added, neutral=0, chunk_rows=2)
    assert fold.first().result == 10


def test_repeats_of_one_row_spread_over_sort_tasks(spark, scratch_dir):
    spark.range(40_000).select(F.lit(1).alias("k")).repartition(4).write.parquet(f"{scratch_dir}/t")
    rows = spark.read.parquet(f"{scratch_dir}/t").select("k", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = sort_spread(rows, [F.col("k")], ["f", "r"]).select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts >= 6
