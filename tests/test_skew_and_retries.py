"""A key holding a third of the rows, and tasks that fail once and are retried."""

import os

import pytest

from pyspark.sql import functions as F

from keyledger.operators.aggregates import collect_sorted, two_level_aggregate
from keyledger.operators.ranking import sort_spread, top_n_per_group
from keyledger.sources.sinks import FolderStore
from keyledger.sources.sinks import export_partitions


def hot_key_rows(spark, n=30_000):
    """Made-up keyed rows: key 7 holds a third of them, the rest spread over 1,000 keys."""
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise((F.col("id") % 1000).cast("int")).alias("k"),
        (F.col("id") % 101).cast("int").alias("v"),
        (F.col("id") % 8).cast("int").alias("bucket"),
    ).repartition(8)


def test_global_sort_spreads_a_hot_key_over_several_tasks(spark):
    df = hot_key_rows(spark)
    # Keep the eight range partitions apart: at this size adaptive execution would merge them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = sort_spread(df, [F.col("k").asc()]).withColumn("part", F.spark_partition_id())
        parts_of_hot_key = ordered.where(F.col("k") == 7).select("part").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts_of_hot_key > 1
    ks = [r.k for r in sort_spread(df, [F.col("k").asc()]).collect()]
    assert ks == sorted(ks) and len(ks) == 30_000


def test_hot_key_aggregates_are_exact(spark):
    df = hot_key_rows(spark)
    vs = {r.k: r.vs for r in collect_sorted(df, "k", "v", "vs").where(F.col("k") == 7).collect()}[7]
    hot = [(i % 101, i % 8) for i in range(30_000) if i % 3 == 0 or i % 1000 == 7]
    assert vs == sorted(v for v, _ in hot)
    totals = {r.k: r.total for r in two_level_aggregate(df, "k", "v", "bucket").collect()}
    best = {}
    for v, b in hot:
        best[b] = max(best.get(b, 1), v)
    assert totals[7] == sum(best.values())
    top = top_n_per_group(df, ["k"], [F.col("v").desc()], 5).where(F.col("k") == 7).select("v").collect()
    assert [r.v for r in top] == [100] * 5


def test_per_slice_export_survives_a_failed_attempt(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "store")
    store = FolderStore(folder)

    def flaky_write(conn, rows):
        from pyspark import TaskContext

        FolderStore.write(conn, rows)
        if TaskContext.get().attemptNumber() == 0 and conn["slice"] % 2 == 0:
            raise RuntimeError("made-up failure after writing, to force a retry")

    df = spark.range(1000).select(F.col("id").cast("int").alias("score"), F.lit("x").alias("name")).repartition(4)
    export_partitions(df, store.open, flaky_write, store.close)
    back = spark.read.schema("name string, score int").json(folder + "/slice-*.json")
    assert back.count() == 1000 and back.select("score").distinct().count() == 1000


def test_salted_join_equals_plain_join_and_spreads_a_hot_key(spark):
    from keyledger.operators.joins import join_on, salted_join

    left = hot_key_rows(spark)
    right = spark.range(1000).select(F.col("id").cast("int").alias("k"), (F.col("id") * 10).alias("w"))
    right = right.unionByName(right.where(F.col("k") == 7))  # a key with two matches
    plain = sorted(map(tuple, join_on(left, right, "k").collect()))
    salted = salted_join(left, right, "k", 8)
    assert sorted(map(tuple, salted.collect())) == plain
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = salted_join(left, right, "k", 8).where(F.col("k") == 7).select(F.spark_partition_id().alias("p"))
        assert tasks.distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_batched_slice_export_survives_a_failed_attempt(spark, scratch_dir):
    from keyledger.sources.sinks import export_batches

    folder = os.path.join(scratch_dir, "store")
    store = FolderStore(folder)

    def flaky_write(conn, frame):
        from pyspark import TaskContext

        FolderStore.write_frame(conn, frame)
        if TaskContext.get().attemptNumber() == 0 and conn["slice"] == 1:
            raise RuntimeError("made-up failure after writing, to force a retry")

    # Made-up rows with null scores and null names.
    rows = [(None if i % 7 == 0 else f"n{i}", None if i % 5 == 0 else i) for i in range(1000)]
    df = spark.createDataFrame(rows, "name string, score int").repartition(4)
    assert export_batches(df, store.open, flaky_write, store.close) == 1000
    back = spark.read.schema("name string, score int").json(folder + "/slice-*.json")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("shape", ["one_half", "all_distinct"])
def test_heavy_hitters_stay_within_their_bound(spark, shape):
    from keyledger.operators.approx import heavy_hitters

    n = 40_000
    ids = spark.range(n)
    if shape == "one_half":
        # Made-up tokens: one token is half of the stream, the rest follow a long tail.
        col = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("t"), (F.col("id") % 997).cast("string")))
    else:
        col = F.concat(F.lit("u"), F.col("id").cast("string"))
    df = ids.select(col.alias("token")).repartition(6)
    capacity = 100
    got = {r.token: r.n_est for r in heavy_hitters(df, "token", 5, capacity).collect()}
    exact = {r.token: r["count"] for r in df.groupBy("token").count().collect()}
    bound = 3.5 * n / capacity
    assert len(got) <= 5
    for token, est in got.items():
        assert abs(est - exact[token]) <= bound
    # Every token above the bound is found; here only "hot" is above it.
    above = {t for t, c in exact.items() if c > bound}
    assert above <= set(got)
    assert above == ({"hot"} if shape == "one_half" else set())


def test_heavy_hitters_of_a_numeric_column(spark):
    from keyledger.operators.approx import heavy_hitters

    df = spark.range(3000).select((F.col("id") % 3).alias("v"))
    got = {r.v: r.n_est for r in heavy_hitters(df, "v", 3, 10).collect()}
    assert got == {0: 1000, 1: 1000, 2: 1000}


@pytest.mark.parametrize("max_list", [1, 7, 1000, 10**6])
def test_chunked_lists_concatenate_to_the_whole_list(spark, max_list):
    from keyledger.operators.aggregates import collect_sorted_chunks

    # Made-up keyed values with a hot key, repeats, a null value and a large repeat count.
    rows = [(7, i % 13) for i in range(3000)] + [(7, None), (7, None), (8, 5), (9, 2)] + [(10, 4)] * 2500
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    chunks = collect_sorted_chunks(df, "k", "v", "vs", max_list).collect()
    whole = {r.k: r.vs for r in collect_sorted(df, "k", "v", "vs").collect()}
    by_key = {}
    for r in sorted(chunks, key=lambda r: (r.k, r.part)):
        assert 0 < len(r.vs) <= max_list
        by_key.setdefault(r.k, []).append((r.part, r.vs))
    for k, parts in by_key.items():
        assert [p for p, _ in parts] == list(range(len(parts)))
        assert [x for _, vs in parts for x in vs] == whole[k]
    assert set(by_key) == set(whole)


@pytest.mark.parametrize("max_list", [1, 3, 100])
def test_chunked_cogroup_concatenates_to_cogroup(spark, max_list):
    from keyledger.operators.joins import cogroup, cogroup_chunks

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ages = spark.read.parquet(f"{odd}/person_ages.parquet")
    scores = spark.read.parquet(f"{odd}/person_scores.parquet")
    whole = {r.name: (r.a, r.s) for r in cogroup(ages, scores, "name", "age", "score", "a", "s").collect()}
    parts = {}
    for r in sorted(cogroup_chunks(ages, scores, "name", "age", "score", "a", "s", max_list).collect(),
                    key=lambda r: (r.name or "", r.name is None, r.part)):
        assert len(r.a) <= max_list and len(r.s) <= max_list and (r.a or r.s)
        entry = parts.setdefault(r.name, ([], [], []))
        entry[0].append(r.part)
        entry[1].extend(r.a)
        entry[2].extend(r.s)
    assert set(parts) == set(whole)
    for name, (idx, a, s) in parts.items():
        assert idx == list(range(len(idx)))
        assert (a, s) == whole[name]


def test_a_failing_slice_releases_its_connection_and_leaves_no_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "store")
    store = FolderStore(folder)

    def fail(conn, rows):
        FolderStore.write(conn, rows)
        raise RuntimeError("the store went away")

    with pytest.raises(Exception, match="the store went away"):
        export_partitions(spark.range(10).coalesce(1), store.open, fail, store.close, store.abort)
    assert os.listdir(folder) == []


def test_list_parts_hold_the_whole_lists(spark):
    from keyledger.plans import keyed, people
    from tests.conftest import assert_matches_sql

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_sql(keyed.value_list_parts(spark, odd), odd, keyed.VALUE_LIST_PARTS_SQL)
    whole = {r.name: (r.ages, r.scores) for r in people.cogroup_people(spark, odd).collect()}
    parts = {}
    for r in people.people_list_parts(spark, odd, max_list=2).orderBy("part").collect():
        assert max(len(r.ages), len(r.scores)) <= 2
        ages, scores = parts.setdefault(r.name, ([], []))
        ages += r.ages
        scores += r.scores
    assert parts == whole
