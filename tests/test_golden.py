"""Small worked examples with known answers, run end to end through the jobs.

Each test writes its rows as tables of a fresh data folder and runs the job on it.
The named scores, number pairs and grouped pairs are worked examples with recorded answers; the
people and log lines are made up for the tests.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from keyledger.operators.aggregates import collect_sorted, sum_by_key, two_level_aggregate
from keyledger.operators.joins import cogroup, join_on
from keyledger.plans import enrich, pairs, people, scores, visits, words
from keyledger.sources.text_records import tokens


def write_tables(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def lines(values):
    return ([(v,) for v in values], "line string")


PAIRS = [(5, 10), (5, 8), (3, 9), (3, 6), (3, 6), (1, 55), (1, 20), (1, 20)]


@pytest.fixture
def pair_data(spark, scratch_dir):
    shuffled = PAIRS[:]
    random.Random(7).shuffle(shuffled)
    return write_tables(spark, scratch_dir, pair_lines=lines([f"{a}\t{b}" for a, b in shuffled]))


def test_secondary_sort_orders_both_fields_descending(spark, pair_data):
    got = [(r.first, r.second) for r in pairs.secondary_sort(spark, pair_data).collect()]
    assert got == PAIRS


def test_token_counts_and_top_three_of_the_pair_file(spark, pair_data):
    counts = {r.word: r.n for r in words.pair_token_count(spark, pair_data).collect()}
    assert counts == {"1": 3, "3": 3, "20": 2, "5": 2, "6": 2, "10": 1, "55": 1, "8": 1, "9": 1}
    top = [(r.rank, r.n, r.word) for r in words.pair_top_tokens(spark, pair_data).collect()]
    assert top == [(1, 3, "3"), (2, 3, "1"), (3, 2, "6")]


def test_five_best_scores_per_name(spark, scratch_dir):
    hadoop = [65, 61, 60, 69, 64, 98, 99, 60, 97, 96]
    spark_scores = [100, 99, 195, 98, 91, 89, 88, 68, 79, 69]
    data = write_tables(spark, scratch_dir, group_score_lines=lines(
        [f"Hadoop {s}" for s in hadoop] + [f"Spark {s}" for s in spark_scores]))
    expected = [("Hadoop", [99, 98, 97, 96, 69]), ("Spark", [195, 100, 99, 98, 91])]
    assert [(r.name, r.top) for r in scores.group_leaderboard(spark, data).collect()] == expected
    assert sorted((r.name, r.top) for r in scores.udf_group_top_n(spark, data).collect()) == expected


def test_cogroup_of_names_and_scores(spark):
    left = spark.createDataFrame([(1, "hadoop"), (2, "hbase"), (3, "spark")], "id int, name string")
    right = spark.createDataFrame([(1, 90), (1, 100), (2, 90), (2, 800), (3, 70), (3, 80), (4, 60), (4, 70)],
                                  "id int, score int")
    got = {r.id: (r.names, r.scores) for r in cogroup(left, right, "id", "name", "score", "names", "scores").collect()}
    assert got == {1: (["hadoop"], [90, 100]), 2: (["hbase"], [90, 800]), 3: (["spark"], [70, 80]), 4: ([], [60, 70])}


def test_small_transforms(spark):
    nums = spark.range(1, 11).select(F.col("id").cast("int").alias("n"))
    assert [r.d for r in nums.select((F.col("n") * 2).alias("d")).orderBy("d").collect()] == list(range(2, 21, 2))
    assert [r.n for r in nums.where(F.col("n") % 3 == 0).orderBy("n").collect()] == [3, 6, 9]
    text = spark.createDataFrame([("oak elm",), ("ash elm",), ("",), ("yew  oak",)], "line string")
    found = tokens(text, " ")
    assert sorted(r.token for r in found.collect()) == ["", "", "ash", "elm", "elm", "oak", "oak", "yew"]
    ones = found.select(F.col("token").alias("k"), F.lit(1).alias("v"))
    assert {r.k: r.total for r in sum_by_key(ones, "k", "v").collect()} == {"": 2, "ash": 1, "elm": 2, "oak": 2, "yew": 1}
    kv = spark.createDataFrame([(4, "pear"), (4, "fig"), (9, "plum"), (4, "fig")], "k int, v string")
    assert {r.k: r.vs for r in collect_sorted(kv, "k", "v", "vs").collect()} == {4: ["fig", "fig", "pear"], 9: ["plum"]}
    jugs = spark.createDataFrame([(5, "blue"), (6, "green"), (7, "grey")], "id int, colour string")
    sold = spark.createDataFrame([(6, 31), (5, 12), (6, 8), (8, 1)], "id int, n int")
    assert sorted(map(tuple, join_on(jugs, sold, "id").collect())) == [(5, "blue", 12), (6, "green", 8), (6, "green", 31)]


@pytest.mark.parametrize("buckets,key1", [([0, 0, 0, 0, 0], 4), ([0, 0, 1, 1, 1], 7), ([0, 1, 2, 3, 3], 9)])
def test_two_level_aggregate_by_slices(spark, buckets, key1):
    rows = [(k, v, b) for (k, v), b in zip([(1, 3), (1, 2), (1, 4), (2, 1), (2, 4)], buckets)]
    df = spark.createDataFrame(rows, "k int, v int, bucket int")
    assert {r.k: r.total for r in two_level_aggregate(df, "k", "v", "bucket", 1).collect()} == {1: key1, 2: 4}


def test_daily_visitors_and_sales(spark, scratch_dir):
    log = ["2024-5-1,17,http://fern.test/mug,250", "2024-5-1,23,http://fern.test/jug,1200",
           "2024-5-1,17,http://moss.test/pan,-250", "2024-5-2,23,http://moss.test/pan,0",
           "2024-5-2,040,http://fern.test/mug,75", "2024-5-2,40,http://fern.test/cup,25"]
    data = write_tables(spark, scratch_dir, visit_log=lines(log))
    got = {r.day: (r.visitors, r.sales) for r in visits.daily_metrics(spark, data).collect()}
    assert got == {"2024-5-1": (2, 1200), "2024-5-2": (2, 100)}


AGES = [("Michael", 20), ("Andy", 17), ("Justin", 19), ("O'Neil", 22), ("Kim", 30)]
SCORES = [("Michael", 98), ("Michael", 91), ("Andy", 90), ("Justin", 68), ("O'Neil", 95), ("Lee", 99)]
HIGH = [("Michael", 20, 91), ("Michael", 20, 98), ("O'Neil", 22, 95)]


def _sorted(df):
    return sorted(map(tuple, df.collect()))


def test_json_enrichment(spark, scratch_dir):
    data = write_tables(
        spark, scratch_dir,
        age_json=lines(['{"name":"%s","age":%d}' % a for a in AGES]),
        score_json=lines(['{"name":"%s","score":%d}' % s for s in SCORES]),
    )
    assert _sorted(enrich.json_enrich(spark, data)) == HIGH


def test_warehouse_enrichment(spark, scratch_dir):
    data = write_tables(
        spark, scratch_dir,
        person_tsv=lines([f"{n}\t{a}" for n, a in AGES]),
        score_tsv=lines([f"{n}\t{s}" for n, s in SCORES]),
    )
    assert _sorted(enrich.warehouse_enrich(spark, data)) == HIGH


def test_table_enrichment_without_filter(spark, scratch_dir):
    data = write_tables(
        spark, scratch_dir,
        person_ages=(AGES, "name string, age int"),
        person_scores=(SCORES, "name string, score int"),
    )
    got = _sorted(people.database_enrich(spark, data, target="golden_enriched"))
    assert got == sorted(HIGH + [("Andy", 17, 90), ("Justin", 19, 68)])


@pytest.mark.parametrize("buckets,key1", [([0, 0, 0, 0, 0], 4), ([0, 0, 1, 1, 1], 7), ([0, 1, 2, 3, 3], 9)])
def test_user_fold_by_slices(spark, buckets, key1):
    from keyledger.operators.udfs import user_fold

    rows = [(k, v, b) for (k, v), b in zip([(1, 3), (1, 2), (1, 4), (2, 1), (2, 4)], buckets)]
    df = spark.createDataFrame(rows, "k int, v int, bucket int")
    got = user_fold(df, "k", "v", "bucket", 1, step=lambda a, v: F.greatest(a, v), merge=lambda a, b: a + b)
    assert {r.k: r.result for r in got.collect()} == {1: key1, 2: 4}


@pytest.mark.parametrize("sep", ["==", "==="])
def test_rendered_counts_of_word_lines(spark, scratch_dir, sep):
    data = write_tables(spark, scratch_dir, word_lines=lines(["spark\tdata", "hadoop\tdata", "hbase\tgood"]))
    assert [r.line for r in words.render_word_counts(spark, data, separator=sep).collect()] == [
        f"data{sep}2", f"good{sep}1", f"hadoop{sep}1", f"hbase{sep}1", f"spark{sep}1"]
