"""Plan shapes that keep the jobs scalable, and results that do not depend on partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from keyledger.operators.aggregates import collect_sorted, sum_by_key, two_level_aggregate
from keyledger.operators.joins import cogroup
from keyledger.operators.ranking import sort_spread, top_k, top_n_per_group
from keyledger.plans import keyed, people, visits, words


def ODD():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_top_k_keeps_k_rows_per_task(spark):
    counts = words.count_tokens(spark.read.parquet(f"{ODD()}/word_lines.parquet"))
    assert "TakeOrderedAndProject" in plan_of(top_k(counts, [F.col("n").desc()], 3))


def test_top_n_per_key_is_cut_before_the_shuffle(spark):
    plan = plan_of(keyed.top_n_per_key(spark, ODD()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cogroup_combines_before_each_shuffle(spark):
    plan = plan_of(people.cogroup_people(spark, ODD()))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan and "partial_collect_list" in plan


def test_aggregates_combine_before_the_shuffle(spark):
    df = spark.read.parquet(f"{ODD()}/keyed_ints.parquet")
    for result in (sum_by_key(df, "k", "v"), two_level_aggregate(df, "k", "v", "bucket"), collect_sorted(df, "k", "v", "vs")):
        assert "partial_" in result._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    "job",
    [visits.daily_metrics, words.word_count, keyed.group_values_by_key, people.cogroup_people, people.database_enrich],
    ids=lambda j: j.__name__,
)
def test_no_python_in_built_in_jobs(spark, job):
    plan = plan_of(job(spark, ODD()))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_shortened_names_are_shuffled_however_small_their_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "names")
    spark.createDataFrame([("Nofi",), ("Nofu",)], "name string").write.parquet(path)
    names = spark.read.parquet(path)
    pairs = people.one_edit_apart(names, names, "name", "other")
    assert "SortMergeJoin [_form" in plan_of(pairs)
    assert sorted(map(tuple, pairs.collect())) == [("Nofi", "Nofu"), ("Nofu", "Nofi")]


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(people.high_scores(spark, ODD()))
    assert "ReadSchema: struct<name:string,score:int>" in plan
    assert "GreaterThan(score,90)" in plan


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 4, 17])
def test_results_do_not_depend_on_partitioning(spark, parts):
    base = spark.read.parquet(f"{ODD()}/keyed_ints.parquet")
    spread = base.repartition(parts)
    assert _rows(two_level_aggregate(spread, "k", "v", "bucket")) == _rows(two_level_aggregate(base, "k", "v", "bucket"))
    assert _rows(collect_sorted(spread, "k", "v", "vs")) == _rows(collect_sorted(base, "k", "v", "vs"))
    assert _rows(top_n_per_group(spread, ["k"], [F.col("v").desc()], 5).select("k", "rank", "v")) == _rows(
        top_n_per_group(base, ["k"], [F.col("v").desc()], 5).select("k", "rank", "v")
    )
    ages = spark.read.parquet(f"{ODD()}/person_ages.parquet")
    scores = spark.read.parquet(f"{ODD()}/person_scores.parquet")
    assert _rows(cogroup(ages.repartition(parts), scores.repartition(parts), "name", "age", "score", "a", "s")) == _rows(
        cogroup(ages, scores, "name", "age", "score", "a", "s")
    )
    ordered = [r.k for r in sort_spread(spread, [F.col("k").asc()]).collect()]
    assert ordered == sorted(ordered)


def test_bucketed_tables_join_without_a_shuffle(spark):
    from keyledger.operators.joins import join_on
    from keyledger.sources.warehouse import save_bucketed

    ages = save_bucketed(spark.read.parquet(f"{ODD()}/person_ages.parquet"), "ages_by_name", "name", 8)
    scores = save_bucketed(spark.read.parquet(f"{ODD()}/person_scores.parquet"), "scores_by_name", "name", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_on(scores, ages, "name")
        plan = plan_of(joined)
        rows = joined.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    expected = join_on(spark.read.parquet(f"{ODD()}/person_scores.parquet"),
                       spark.read.parquet(f"{ODD()}/person_ages.parquet"), "name").count()
    assert rows == expected
